"""Records delivered after the source tables: their quality per day, and the tables they lead to.

A delivery has the columns of its source table and ``delivered_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import SOURCES, TableSpec
from .quality import missing_flag


def _daily(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    return delivered.select(F.to_date("delivered_at").alias("run_date"), *spec.columns)


def rejected_per_day(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """run_date, rows: distinct rows of a day that lack a required field or share their key with another row.

    Equal rows are counted where they lie, then the keys, so that a key sent
    very often is a few rows when it is shuffled.
    """
    versions = _daily(delivered, spec).groupBy("run_date", *spec.columns).agg(F.count(F.lit(1)).alias("copies"))
    keys = versions.withColumn("missing", missing_flag(versions, spec).cast("int")).groupBy("run_date", spec.key).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"), F.sum("missing").alias("missing"))
    return keys.groupBy("run_date").agg(
        F.sum(F.when(F.col("copies") > 1, F.col("versions")).otherwise(F.col("missing"))).alias("rows"))


def orphans_per_day(delivered: DataFrame, spec: TableSpec, fk: str, parent: DataFrame, parent_delivered: DataFrame,
                    parent_key: str) -> DataFrame:
    """run_date, rows: a day's rows whose non-NULL foreign key no parent row had by then.

    A parent counts from the day of its first delivery, one of the source table from the start.
    """
    known = parent.select(F.col(parent_key).alias("key"), F.lit("0001-01-01").cast("date").alias("since")).unionByName(
        parent_delivered.select(F.col(parent_key).alias("key"), F.to_date("delivered_at").alias("since"))
    ).groupBy("key").agg(F.min("since").alias("since"))
    named = _daily(delivered, spec).where(F.col(fk).isNotNull()).groupBy("run_date", F.col(fk).alias("key")).agg(
        F.count(F.lit(1)).alias("n"))
    late = F.col("since").isNull() | (F.col("since") > F.col("run_date"))
    return named.join(known, "key", "left").groupBy("run_date").agg(
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("rows"))


def quarantine_trend(sources: dict[str, DataFrame], delivered: dict[str, DataFrame]) -> DataFrame:
    """Rejected and orphan rows of every delivery day: run_date, dataset, checked_rows, rows, failing_share.

    Every day with any delivery has a row per quarantine set, with 0 rows where nothing was found.
    """
    def union(frames: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, frames)

    checked = union([_daily(delivered[s.name], s).groupBy("run_date").agg(F.count(F.lit(1)).alias("checked_rows"))
                     .withColumn("table", F.lit(s.name)) for s in SOURCES])
    sets = [(s.name, f"{s.name}_rejected", rejected_per_day(delivered[s.name], s)) for s in SOURCES]
    sets += [(s.name, f"{s.name}_orphan_{r.column}", orphans_per_day(
        delivered[s.name], s, r.column, sources[r.parent], delivered[r.parent], r.parent_key))
        for s in SOURCES for r in s.foreign_keys]
    found = union([rows.withColumn("dataset", F.lit(name)) for _, name, rows in sets])
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(name).alias("dataset")) for t, name, _ in sets])
    zero = F.lit(0).cast("long")
    return checked.select("run_date").distinct().select("run_date", F.inline(names)).join(
        checked, ["run_date", "table"], "left").join(found, ["run_date", "dataset"], "left").select(
        "run_date", "dataset", F.coalesce("checked_rows", zero).alias("checked_rows"),
        F.coalesce("rows", zero).alias("rows")).withColumn("failing_share", F.try_divide(
            F.coalesce("rows", zero).cast("double"), F.col("checked_rows")))


def with_deliveries(source: DataFrame, delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """The source table after its deliveries: per delivered key the latest row replaces all earlier ones.

    Of rows delivered at the same time, the one that sorts first by the other
    columns counts (NULLs last). Applying deliveries twice changes nothing.
    """
    others = [F.asc_nulls_last(c) for c in spec.columns if c != spec.key]
    latest = Window.partitionBy(spec.key).orderBy(F.desc("delivered_at"), *others)
    newest = delivered.withColumn("place", F.row_number().over(latest)).where("place = 1").select(*spec.columns)
    return source.join(newest.select(spec.key), spec.key, "left_anti").select(*spec.columns).unionByName(newest)


def current_versions(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The latest version of every key, as one aggregate, so that it also runs over a stream.

    ``records`` has the table's columns and ``delivered_at``, NULL for rows older
    than any delivery. Ties are settled as in ``with_deliveries``. The order and
    number in which records come don't matter.
    """
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("delivered_at")
    others = [c for c in spec.columns if c != spec.key]
    order = [F.col("delivered_at").isNull().alias("undelivered"), age.alias("age")]
    for c in others:
        order += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    return records.groupBy(spec.key).agg(F.min(F.struct(*order)).alias("version")).select(
        spec.key, *[F.col(f"version.{c}").alias(c) for c in others])


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows after, and how many of them are new and how many from before are gone (repeats count)."""
    counted = after.withColumn("now", F.lit(1)).withColumn("then", F.lit(0)).unionByName(
        before.withColumn("now", F.lit(0)).withColumn("then", F.lit(1))).groupBy(*after.columns).agg(
        F.sum("now").alias("now"), F.sum("then").alias("then"))
    more = F.col("now") - F.col("then")
    zero = F.lit(0).cast("long")
    return counted.agg(*[F.coalesce(F.sum(c), zero).cast("long").alias(name) for name, c in (
        ("rows", F.col("now")), ("added_rows", F.greatest(more, zero)), ("removed_rows", F.greatest(-more, zero)))])
