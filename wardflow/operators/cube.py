"""Stays, patients and billed amounts at every level of four dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_start, sum_cents
from ..sources.scratch import Scratch

DIMENSIONS = ("department", "admission_month", "age_group", "insurance_type")
# The level with all dimensions; a level has one bit for each dimension inside it.
FINEST = (1 << len(DIMENSIONS)) - 1


def _levels() -> Column:
    return F.sequence(F.lit(0), F.lit(FINEST))


def _inside(dimension: str) -> Column:
    """Whether the row's level, ``at``, contains a dimension."""
    return F.col("at").bitwiseAND(1 << DIMENSIONS.index(dimension)) != 0


def _rolled_up(cells: DataFrame, measure: str, levels: Column) -> DataFrame:
    """A measure of cells at each of the levels, where it adds up; dimensions outside a level are NULL."""
    return cells.withColumn("at", F.explode(levels)).select(
        "at", *[F.when(_inside(d), F.col(d)).alias(d) for d in DIMENSIONS], measure)


def distinct_per_level(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many different keys each group of each level has, in parts to be added up.

    A key found in a single cell counts once in every group above that cell, so
    such keys are counted per cell and those counts are added up. Only keys
    in several cells are looked at level by level.
    """
    cells = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*DIMENSIONS)).alias("cells"))
    alone = F.size("cells") == 1
    groups = F.array_distinct(F.transform("cells", lambda c: F.struct(*[F.when(_inside(d), c[d]).alias(d) for d in DIMENSIONS])))
    counts = cells.select("cells", alone.alias("alone"), F.explode(F.when(alone, F.array(F.lit(FINEST))).otherwise(_levels())).alias(
        "at")).select("alone", "at", F.inline(groups)).groupBy("alone", "at", *DIMENSIONS).agg(F.count(F.lit(1)).alias(name))
    return _rolled_up(counts, name, F.when(F.col("alone"), _levels()).otherwise(F.array("at")))


def billing_cube(fact: DataFrame, patient_overview: DataFrame) -> DataFrame:
    """Totals for each of the 16 subsets of ``DIMENSIONS``.

    ``level`` names a row's dimensions, joined by ``+``, or is ``total``.
    Dimensions outside the level are NULL; a NULL value inside it is a group
    of its own, which only ``level`` tells apart. stays and patients count
    distinct ids; total_billed adds up exactly.

    Bills are summed up per stay, then per cell, the finest groups. Levels are
    made from the cells, so stays are not repeated for each of them.
    """
    details = patient_overview.select("patient_id", "age_group", "insurance_type")
    stays = Scratch(fact.sparkSession, "cube").save(
        fact.groupBy("admission_id", "patient_id", "department", month_start("admission_date").alias(
            "admission_month")).agg(F.sum("total_bill").alias("total_bill")).join(details, "patient_id", "left"), "stays")
    billed = _rolled_up(stays.groupBy(*DIMENSIONS).agg(sum_cents("total_bill").alias("total_billed")), "total_billed", _levels())
    parts = billed.unionByName(distinct_per_level(stays, "admission_id", "stays"), True).unionByName(
        distinct_per_level(stays, "patient_id", "patients"), True)
    inside = [F.when(_inside(d), d) for d in DIMENSIONS]
    zero = F.lit(0).cast("bigint")
    found = parts.groupBy("at", *DIMENSIONS).agg(
        F.coalesce(F.sum("stays"), zero).alias("stays"), F.coalesce(F.sum("patients"), zero).alias("patients"),
        sum_cents("total_billed").alias("total_billed"))
    return found.select(
        F.coalesce(F.nullif(F.concat_ws("+", *inside), F.lit("")), F.lit("total")).alias("level"), *DIMENSIONS,
        "stays", "patients", "total_billed")
