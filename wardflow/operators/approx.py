"""Approximate dashboard aggregates for very large inputs.

Distinct counts use Spark's DataSketches HLL sketch (``hll_sketch_agg``)
and percentiles use its Greenwald-Khanna summary (``percentile_approx``):
both are mergeable partial aggregates, so each partition ships a bounded
sketch to the reducer instead of its distinct values. The HLL sketch keeps
exact coupons while a group is small (list and set modes), so small groups
are counted exactly, and switches to registers beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_start

# log2 of the HLL sketch's register count: 2^14 registers give a relative
# standard error of about 0.8%, keeping estimates well inside a 5% budget.
HLL_LG_K = 14
# Percentile summary accuracy: rank error is at most 1 / accuracy of n.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(c: str) -> F.Column:
    """Estimated distinct non-NULL values of a column, as BIGINT."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("bigint")


def approx_distinct_patients_by_department(clean_admissions: DataFrame) -> DataFrame:
    return (
        clean_admissions.where(F.col("department").isNotNull() & F.col("admission_date").isNotNull())
        .groupBy("department", month_start("admission_date").alias("month"))
        .agg(approx_distinct("patient_id").alias("est_patients"))
        .orderBy("department", "month")
    )


def approx_monthly_active_patients(clean_appointments: DataFrame) -> DataFrame:
    return (
        clean_appointments.where(F.col("appointment_date").isNotNull())
        .groupBy(month_start("appointment_date").alias("month"))
        .agg(approx_distinct("patient_id").alias("est_patients"))
        .orderBy("month")
    )


def approx_stay_percentiles(clean_admissions: DataFrame) -> DataFrame:
    values = clean_admissions.where(
        F.col("department").isNotNull() & F.col("length_of_stay_days").isNotNull())
    q = F.percentile_approx("length_of_stay_days", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        values.groupBy("department")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("department", "n",
                F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"),
                F.col("q")[2].cast("int").alias("p99"))
        .orderBy("department")
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, with their counts.

    The per-key count is a partial aggregate (one row per key and partition
    is shuffled, however skewed the keys are) and the total is a scalar
    subquery, so the result is exact and well inside any approximation
    budget; no sketch is needed for it to scale.
    """
    rows = df.where(F.col(key).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) >= F.lit(min_share) * total)
        .orderBy(F.desc(name), key)
    )


def approx_top_doctors(clean_appointments: DataFrame, min_share: float = 0.01) -> DataFrame:
    return heavy_hitters(clean_appointments, "doctor_id", min_share, "est_appointments")
