"""Columns whose values change from one delivery day to the next.

What is kept of a day is how often each value came in each column. Days are
compared from those counts alone, so deliveries are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import TableSpec
from ..sources.scratch import Scratch

# Two samples of one distribution lie further apart than this, over the root of their size, once in a hundred times.
CRITICAL = 1.63

SERIES = ["table_name", "column_name", "judged"]


def _ascending() -> list[Column]:
    """Order of values: numbers or text, and missing ones last."""
    return [F.asc_nulls_last("number"), F.asc_nulls_last("text")]


def _value(f: T.StructField) -> Column:
    """A column's value as (number, text), both NULL if it is missing; of ids and dates only whether there is one."""
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    if f.name.endswith("_id") or isinstance(f.dataType, T.DateType):
        number = F.when(F.col(f.name).isNotNull(), F.lit(0.0))
    elif isinstance(f.dataType, T.StringType):
        text = F.col(f.name)
    else:
        number = F.col(f.name).cast("double")
        number = F.when(~F.isnan(number), number)
    return F.struct(F.lit(f.name).alias("column_name"), number.alias("number"), text.alias("text"))


def daily_values(delivered: DataFrame, spec: TableSpec) -> DataFrame:
    """How often each value came per day: run_date, table_name, column_name, number, text, rows.

    Covers all columns but the table's key. Repeated rows count each time.
    """
    columns = F.array(*[_value(f) for f in spec.schema.fields if f.name != spec.key])
    return delivered.select(F.to_date("delivered_at").alias("run_date"), F.inline(columns)).groupBy(
        "run_date", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "table_name", F.lit(spec.name))


def delivery_drift(values: DataFrame, since: str | None = None) -> DataFrame:
    """Compare each day's values with those of all earlier days of the table together.

    ``values`` are those of ``daily_values``. One row per day (from ``since``
    on), table and column; a table's first day has nothing before it and no
    row. distance is the largest difference between the shares of rows up to
    any value (Kolmogorov-Smirnov), and drifted says that it is larger than
    chance explains. rows is the number of rows on the day.

    A value is counted once for every later day that is judged: once in a daily
    run, as often as there are days when a whole history is judged.
    """
    line = Window.partitionBy("table_name").orderBy("run_date")
    days = values.select("table_name", "run_date").distinct().withColumn("first", F.row_number().over(line) == 1)
    judged = days.withColumn("judged", F.collect_list(
        F.when(~F.col("first") & (F.col("run_date") >= F.lit(since or "0001-01-01").cast("date")), F.col("run_date"))
    ).over(line.rowsBetween(0, Window.unboundedFollowing))).drop("first")
    own = F.col("judged") == F.col("run_date")
    counts = values.join(F.broadcast(judged), ["table_name", "run_date"]).withColumn("judged", F.explode("judged")).groupBy(
        *SERIES, "number", "text").agg(F.sum(F.when(own, F.col("rows")).otherwise(0)).alias("own"),
                                       F.sum(F.when(own, 0).otherwise(F.col("rows"))).alias("past"))

    # Shares up to a value need running totals in order of values: first within blocks of neighbouring values, then over
    # the blocks' totals, so that no task sees all values of a column.
    blocks = Scratch(values.sparkSession, "drift").save(counts.repartitionByRange(
        *SERIES, *_ascending()).withColumn("block", F.spark_partition_id()), "blocks")
    totals = blocks.groupBy(*SERIES, "block").agg(F.sum("own").alias("all_own"), F.sum("past").alias("all_past"))
    series, before = Window.partitionBy(*SERIES), Window.partitionBy(*SERIES).orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = totals.select(*SERIES, "block", *[F.coalesce(F.sum(f"all_{c}").over(before), F.lit(0)).alias(f"start_{c}")
                                               for c in ("own", "past")],
                           F.sum("all_own").over(series).alias("n"), F.sum("all_past").over(series).alias("m"))
    upto = Window.partitionBy(*SERIES, "block").orderBy(*_ascending()).rowsBetween(Window.unboundedPreceding, 0)
    n, m = F.col("n"), F.col("m")
    gap = F.abs((F.col("start_own") + F.col("own")) / n - (F.col("start_past") + F.col("past")) / m)
    return blocks.select(*SERIES, "block", *[F.sum(c).over(upto).alias(c) for c in ("own", "past")]).join(
        starts, [*SERIES, "block"]).groupBy(*SERIES).agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.max(gap).alias("distance")).select(
        F.col("judged").alias("run_date"), "table_name", "column_name", n.alias("rows"), "distance",
        (F.col("distance") > CRITICAL * F.sqrt((n + m) / (n.cast("double") * m))).alias("drifted"))
