"""Rows quarantined for a missing patient or doctor, retried as later deliveries come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import ForeignKey, TableSpec

# The columns that ``quarantined_rows`` adds to those of the table.
STATE = ["quarantined_on", "outcome", "settled_on"]


def daily_rows(source: DataFrame, delivered: DataFrame, spec: TableSpec, start: str) -> DataFrame:
    """All source rows, as of ``start``, and each day's last version of every delivered record; adds ``quarantined_on``.

    Of versions delivered at the same time, the one that sorts first by the
    other columns counts (NULLs last), as when deliveries are merged.
    """
    day = F.to_date("delivered_at")
    latest = Window.partitionBy(spec.key, day).orderBy(
        F.desc("delivered_at"), *[F.asc_nulls_last(c) for c in spec.columns if c != spec.key])
    return source.select(*spec.columns, F.lit(start).cast("date").alias("quarantined_on")).unionByName(
        delivered.withColumn("place", F.row_number().over(latest)).where("place = 1").select(
            *spec.columns, day.alias("quarantined_on")))


def quarantined_rows(rows: DataFrame, delivered: DataFrame, spec: TableSpec, ref: ForeignKey, parent: DataFrame,
                     parent_delivered: DataFrame, start: str) -> DataFrame:
    """Rows whose non-NULL foreign key no parent row had by their day, and what became of them.

    ``rows`` comes from ``daily_rows``. The outcome is 'released' once the
    parent is delivered, 'replaced' if another version of the row comes on a
    later day and no later than the parent, and 'waiting' otherwise; settled_on
    is the day of it. All columns are kept, and repeated rows stay.
    """
    parents = parent.select(F.col(ref.parent_key).alias("parent"), F.lit(start).cast("date").alias("day")).unionByName(
        parent_delivered.select(F.col(ref.parent_key).alias("parent"), F.to_date("delivered_at").alias("day"))
    ).groupBy("parent").agg(F.min("day").alias("parent_on"))
    # A record's later days are few; they are looked up for the quarantined rows only.
    days = delivered.groupBy(F.col(spec.key).alias("record")).agg(
        F.array_sort(F.collect_set(F.to_date("delivered_at"))).alias("days"))
    missing = rows.where(F.col(ref.column).isNotNull()).join(parents, F.col(ref.column) == F.col("parent"), "left").where(
        F.col("parent_on").isNull() | (F.col("parent_on") > F.col("quarantined_on")))
    replaced_on = F.get(F.filter("days", lambda d: d > F.col("quarantined_on")), F.lit(0))
    replaced = F.col("replaced_on").isNotNull() & (F.col("parent_on").isNull() | (F.col("parent_on") >= F.col("replaced_on")))
    return missing.join(days, F.col(spec.key) == F.col("record"), "left").withColumn("replaced_on", replaced_on).select(
        *spec.columns, "quarantined_on",
        F.when(replaced, "replaced").when(F.col("parent_on").isNotNull(), "released").otherwise("waiting").alias("outcome"),
        F.when(replaced, F.col("replaced_on")).otherwise(F.col("parent_on")).alias("settled_on"))
