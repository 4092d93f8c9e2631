"""Sizes of shuffled tasks for tables that outgrow a fixed number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows a task sorts or groups at most, apart from keys that hold more by themselves.
ROWS_PER_TASK = 200_000
# Tables that need fewer tasks than this are left to Spark's own shuffles.
FEWEST_TASKS = 8


def deal_out(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` partitioned by ``key`` for a job over ``rows`` rows; small jobs get ``df`` unchanged.

    Adaptive execution merges shuffle partitions until there is about one per
    core, so what a task holds grows with the table. The number of partitions
    asked for here is kept, also by joins and groupings that follow on the
    same key, which then need no shuffle of their own.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks < FEWEST_TASKS:
        return df
    # With fewer partitions than Spark's setting, a join would shuffle once more.
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)
