"""Running totals over a table of any size.

Rows are dealt into blocks that follow each other in the wanted order. Each
block sums its own rows, the blocks' totals (one row per block) are summed
in order, and every row adds its block's start. No task sees more than one
block, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch


def running_totals(rows: DataFrame, block: str, order: list[str], measures: list[str],
                   groups: list[str] | None = None) -> DataFrame:
    """Add ``before_<measure>``: the measure's sum over all earlier rows of the group.

    Earlier rows are those of smaller ``block``, and those of the same block
    that come first by ``order``. ``groups``, ``block`` and the measures must
    not be NULL. Tied rows get different totals, in no promised order. The
    result is a written table, so reading it again gives the same totals.
    """
    groups = groups or []
    within = Window.partitionBy(*groups, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = Scratch(rows.sparkSession, "running-totals").save(
        rows.select("*", *[F.sum(m).over(within).alias(f"before_{m}") for m in measures]), "rows")
    totals = summed.groupBy(*groups, block).agg(*[F.sum(m).alias(f"all_{m}") for m in measures])
    earlier = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy(
        block).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*groups, block, *[
        F.coalesce(F.sum(f"all_{m}").over(earlier), F.lit(0)).alias(f"start_{m}") for m in measures])
    return summed.join(starts, [*groups, block]).select(*[
        (F.col(f"start_{c[7:]}") + F.col(c) - F.col(c[7:])).alias(c)
        if c.startswith("before_") and c[7:] in measures else F.col(c) for c in summed.columns])
