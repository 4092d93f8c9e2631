"""Key-based merge (upsert) of newly arrived records into a staged table.

Parquet has no in-place update, so a merge is a rewrite expressed as two
joins: the staged rows whose key did not arrive (anti join) plus the
arrived rows. Both joins are on the key, so the staged table is shuffled
once and adaptive execution can split a hot key; the result is written
back as a new version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(staged: DataFrame, arrived: DataFrame, key: str) -> DataFrame:
    """Replace every staged row of an arrived key with the arrived rows of that key.

    Keys that are new are inserted; staged keys that did not arrive are
    kept unchanged. Arrived rows that repeat exactly are kept once, so a
    record delivered twice does not double; distinct arrived versions of
    one key are all kept, as the source sent them. Rows with a NULL key
    cannot match and are appended as they come.
    """
    arrived = arrived.select(*staged.columns)
    keyed = arrived.where(F.col(key).isNotNull()).distinct()
    arrived_keys = keyed.select(key).distinct()
    kept = staged.join(arrived_keys, key, "left_anti").select(*staged.columns)
    return kept.unionByName(keyed).unionByName(arrived.where(F.col(key).isNull()))


def merge_summary(staged: DataFrame, arrived: DataFrame, key: str) -> DataFrame:
    """Per arrived key: whether it updated a staged key or inserted a new one."""
    staged_keys = staged.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_staged", F.lit(True))
    return (
        arrived.select(key).where(F.col(key).isNotNull()).distinct()
        .join(staged_keys, key, "left")
        .select(key, F.when(F.col("_staged"), "updated").otherwise("inserted").alias("action"))
    )


def key_range(key: str, width: int) -> F.Column:
    """A partition value that depends on the key alone: ``floor(key / width)``.

    Partitioning a keyed table this way keeps every version of a key in one
    partition, so a merge never empties a partition it does not rewrite.
    With keys assigned in arrival order, new keys land in the newest ranges
    and most updates in recent ones.
    """
    return F.floor(F.col(key) / width).cast("long")


def range_width(rows: DataFrame, key: str, rows_per_range: int = 5_000_000) -> int:
    """Width for ``key_range`` at which a range holds about so many rows, if keys are evenly spread."""
    n, low, high = rows.agg(F.count(key), F.min(key), F.max(key)).first()
    return max(1, (high - low + 1) * rows_per_range // n) if n else rows_per_range


def merged_partitions(staged: DataFrame, arrived: DataFrame, key: str, partition_by: str) -> DataFrame:
    """The merged rows of the partitions the arrived rows fall in: what an overwrite of those writes.

    ``partition_by`` must be a function of the key (see ``key_range``), so a
    key's staged versions sit in the partition its arrived rows fall in.
    Untouched partitions are neither read nor rewritten, so a batch costs the
    size of the partitions it touches, not of the table. The touched values,
    at most one per partition folder, are put into the filter, which prunes
    the scan whatever the join strategy.
    """
    values = [r[0] for r in arrived.select(partition_by).distinct().collect()]
    touched = F.col(partition_by).isin([v for v in values if v is not None])
    if None in values:
        touched = touched | F.col(partition_by).isNull()
    return upsert_by_key(staged.where(touched), arrived, key)
