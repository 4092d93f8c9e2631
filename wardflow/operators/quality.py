"""Data-quality checks on raw and staged tables.

The checks report; they never remove rows. Duplicate detection is done by
aggregation (count per distinct row, then per key) rather than a window
over the key, so a key repeated on a large share of the rows is reduced by
map-side partial aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_missing, nan_to_null
from ..schema import SOURCES, SPECS, TableSpec
from ..sources.scratch import Scratch


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def missing_flag(df: DataFrame, spec: TableSpec) -> F.Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return reduce(lambda a, b: a | b, [is_missing(c, types[c]) for c in spec.required])


def missing_required(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows lacking a required field, with the missing fields named in spec order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = F.array_compact(F.array(*[
        F.when(is_missing(c, types[c]), F.lit(c)) for c in spec.required
    ]))
    return df.where(missing_flag(df, spec)).select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).cast("bigint").alias("record_id"),
        names.alias("missing_columns"),
    )


def row_versions(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of identical raw copies (NULLs compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values on two or more rows, NULL counting as one value, with their row counts.

    Only the key column is shuffled, after map-side partial counting.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("key_rows")).where(F.col("key_rows") >= 2)


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` (NULL-safe equality).

    The keys are stored first. Repeated keys are normally a small share, so
    Spark then sees that it can broadcast them, and the full table is filtered
    in place, without a shuffle; otherwise it is a skew-splittable sort-merge
    join.
    """
    k = Scratch(df.sparkSession, "keys").save(keys.select(F.col(key).alias("_key")), "keys")
    return df.join(k, df[key].eqNullSafe(k["_key"]), "left_semi")


def key_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys on two or more raw rows, with raw copies and distinct versions.

    Keys are counted first; only the rows of repeated keys are then compared
    whole, so the full-row shuffle covers the duplicates, not the table.
    """
    candidates = rows_with_keys(df, repeated_keys(df, spec.key), spec.key)
    return (
        row_versions(candidates).groupBy(spec.key)
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .select(F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("bigint").alias("record_id"),
                F.col("copies").cast("bigint").alias("copies"),
                F.col("versions").cast("bigint").alias("versions"))
    )


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct raw rows that miss a required field or share their key.

    Rows missing a field are found by a filter; rows sharing their key (NULL
    keys counting as one value) by counting keys first and selecting the
    rows of repeated keys. Only these candidates are made distinct, so the
    full-row shuffle is sized by the rejects, not by the table.
    """
    duplicated = rows_with_keys(df, repeated_keys(df, spec.key), spec.key)
    missing = df.where(missing_flag(df, spec))
    return duplicated.unionByName(missing).distinct()


def unknown_ids(children: list[DataFrame], fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The non-NULL values of ``fk`` in any of ``children`` that no parent row has, once each.

    Ids are grouped instead of joined: nothing but ids is shuffled, repeats
    are gone before that, and no task holds the ids of the whole parent table.
    """
    ids = [c.select(F.col(fk), F.lit(False).alias("known")) for c in children]
    ids.append(parent.select(F.col(parent_key).alias(fk), F.lit(True).alias("known")))
    return (_union(ids).where(F.col(fk).isNotNull()).groupBy(fk).agg(F.max("known").alias("known"))
            .where(~F.col("known")).select(fk))


def stored_unknown_ids(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per foreign key column, the ids in any source table that have no parent row.

    They are few in most data. As they are stored, Spark sees that and
    broadcasts them, so tables are tested against them without a shuffle.
    """
    scratch, references = Scratch(tables["patients"].sparkSession, "unknown"), {}
    for spec in SOURCES:
        for ref in spec.foreign_keys:
            references.setdefault((ref.column, ref.parent, ref.parent_key), []).append(tables[spec.name])
    return {fk: scratch.save(unknown_ids(children, fk, tables[parent], parent_key), fk)
            for (fk, parent, parent_key), children in references.items()}


def orphans(child: DataFrame, fk: str, unknown: DataFrame) -> DataFrame:
    """Child rows whose foreign key is among the ``unknown`` ids (all child columns)."""
    return child.join(unknown, fk, "left_semi").select(*child.columns)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    frames, unknown = [], stored_unknown_ids(tables)
    for spec in SPECS.values():
        for ref in spec.foreign_keys:
            found = orphans(tables[spec.name], ref.column, unknown[ref.column])
            frames.append(found.select(
                F.lit(spec.name).alias("child_table"), F.lit(ref.column).alias("fk_column"),
                F.col(spec.key).cast("bigint").alias("record_id"),
                F.col(ref.column).cast("bigint").alias("missing_id"),
            ))
    return _union(frames)


def quality_summary(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Rows checked and failing per table rule and per foreign key.

    Row counts are plain counts; failing rows are counted over the distinct
    rejected rows, which are found without shuffling whole clean rows.
    """
    frames = []
    for spec in specs:
        table = tables[spec.name]
        frames.append(table.agg(F.count(F.lit(1)).alias("checked_rows")).select(
            F.lit(spec.name).alias("table_name"), F.lit("required_or_duplicate").alias("check_name"),
            F.col("checked_rows").cast("bigint").alias("checked_rows"),
            rejected_rows(table, spec).select(F.count(F.lit(1))).scalar().cast("bigint").alias("failing_rows"),
        ))
    unknown = stored_unknown_ids(tables)
    for spec in specs:
        for ref in spec.foreign_keys:
            child = tables[spec.name]
            found = orphans(child, ref.column, unknown[ref.column])
            frames.append(child.agg(F.count(F.lit(1)).alias("checked_rows")).select(
                F.lit(spec.name).alias("table_name"), F.lit(f"orphan_{ref.column}").alias("check_name"),
                F.col("checked_rows").cast("bigint").alias("checked_rows"),
                found.select(F.count(F.lit(1))).scalar().cast("bigint").alias("failing_rows"),
            ))
    return _union(frames)


def unexpected_category_values(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Non-NULL category values outside each column's known list, with row counts.

    One scan per table: each category column becomes a (column, value) pair
    where the value is unexpected, and the pairs are counted together.
    """
    frames = []
    for spec in specs:
        if not spec.categories:
            continue
        df = tables[spec.name]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for c in spec.categories
        ])).alias("p")
        keep = reduce(lambda a, b: a | b, [
            (F.col("p.column_name") == c) & ~F.col("p.value").isin(*known)
            for c, known in spec.categories.items()
        ])
        frames.append(
            df.select(pairs).where(F.col("p.value").isNotNull() & keep)
            .groupBy(F.lit(spec.name).alias("table_name"), F.col("p.column_name").alias("column_name"),
                     F.col("p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return _union(frames)


def _as_text(c: str, dtype: T.DataType) -> F.Column:
    """A value's text form for distinct counting: NaN is NULL and -0.0 equals 0.0."""
    v = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = nan_to_null(v)
        v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return v.cast("string")


def column_values(df: DataFrame, table_name: str) -> DataFrame:
    """A table unpivoted to (table_name, column_name, value) text rows, one per cell."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(c, types[c]).alias("value"))
        for c in df.columns
    ])).alias("p")
    return df.select(F.lit(table_name).alias("table_name"), pairs).select(
        "table_name", "p.column_name", "p.value")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values for every column of the given tables.

    All tables are unpivoted to (table, column, value) and counted together:
    one count per distinct value (partial aggregation shrinks repeated values
    before the shuffle), then one sum per column, so the whole profile is two
    shuffles however many tables and columns there are.
    """
    cells = reduce(DataFrame.unionByName, [column_values(df, name) for name, df in tables.items()])
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )


def row_count(df: DataFrame) -> F.Column:
    return df.select(F.count(F.lit(1))).scalar()


def load_reconciliation(raw: dict[str, DataFrame], staged: dict[str, DataFrame],
                        names: list[str]) -> DataFrame:
    frames = []
    for name in names:
        frames.append(raw[name].agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(name).alias("table_name"), F.col("raw_rows").cast("bigint").alias("raw_rows"),
            row_count(staged[name]).cast("bigint").alias("staged_rows"),
        ))
    return _union(frames).withColumn("dropped_rows", F.col("raw_rows") - F.col("staged_rows"))


def billing_difference(df: DataFrame) -> F.Column:
    return (F.col("service_charges") - F.col("insurance_amount") - F.col("total_bill")).cast("decimal(12,2)")


def unreconciled_bills(clean_billing: DataFrame) -> DataFrame:
    """Staged bills whose total is not charges minus insurance, in exact cents."""
    diff = billing_difference(clean_billing)
    return clean_billing.select(
        "bill_id", "service_charges", "insurance_amount", "total_bill", diff.alias("difference")
    ).where(F.col("difference").isNull() | (F.col("difference") != 0))


def repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once (a uniqueness check for any table)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return df.join(counts.select(key), key, "left_semi")


def missing_parent_rows(child: DataFrame, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key is NULL or matches no parent (a referential check).

    Unlike ``orphans``, a NULL key fails here: after cleaning every row must
    point at a parent.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, F.col(fk) == F.col("_parent_key"), "left_anti")


def post_load_checks(clean_patients: DataFrame, clean_appointments: DataFrame,
                     clean_billing: DataFrame) -> DataFrame:
    """Invariants of a load: unique patient ids, known patients, reconciled bills."""
    failing = {
        "patients_unique_id": repeated_key_rows(clean_patients, "patient_id"),
        "appointments_known_patient": missing_parent_rows(
            clean_appointments, "patient_id", clean_patients, "patient_id"),
        "billing_reconciles": unreconciled_bills(clean_billing),
    }
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("failing_rows"))
        .select(F.lit(name).alias("check_name"), "failing_rows")
        for name, df in failing.items()
    ]
    return _union(frames).withColumn("passed", F.col("failing_rows") == 0)
