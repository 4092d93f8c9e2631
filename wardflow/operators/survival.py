"""How long stays last, with stays that are still open counted for as long as they are known to last.

The product-limit (Kaplan-Meier) estimate needs only how many stays ended and
how many were last seen on each day of stay, so stays are counted per
department and day first. All that follows works on those few counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import keep_known_patients

# Room for rounding when a share is compared with one half.
ROUNDING = 1e-9


def stay_survival(admissions: DataFrame, patients: DataFrame, as_of: str) -> DataFrame:
    """Share of stays longer than each day, per department, as known on ``as_of``.

    Counts distinct stays of known patients that began before ``as_of`` and
    did not end before they began. A stay without discharge by ``as_of`` is
    open: it counts as at risk up to that day and never as discharged. One row
    per department (NULL is one) and day on which a stay ended: day, at_risk
    (stays of at least that length), discharged, still_in (share of stays that
    last longer) and median_days (the first day with at most half still in,
    NULL if there is none).
    """
    end = F.lit(as_of).cast("date")
    stays = admissions.where((F.col("admission_date") < end) & (
        F.col("discharge_date").isNull() | (F.col("discharge_date") >= F.col("admission_date")))).distinct()
    ended = F.coalesce(F.col("discharge_date") <= end, F.lit(False))
    days = F.datediff(F.when(ended, F.col("discharge_date")).otherwise(end), "admission_date")
    counts = keep_known_patients(stays, patients).groupBy("department", days.alias("day")).agg(
        F.count(F.lit(1)).alias("seen"), F.sum(ended.cast("long")).alias("discharged"))
    later = Window.partitionBy("department").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    sofar = Window.partitionBy("department").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curve = counts.withColumn("at_risk", F.sum("seen").over(later)).where("discharged > 0").withColumn(
        "still_in", F.product(1 - F.col("discharged") / F.col("at_risk")).over(sofar))
    half = F.min(F.when(F.col("still_in") <= 0.5 + ROUNDING, F.col("day"))).over(Window.partitionBy("department"))
    return curve.select("department", "day", "at_risk", "discharged", "still_in", half.alias("median_days"))
