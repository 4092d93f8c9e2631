"""Daily inpatient census forecast per department.

The history is the midnight census (see ``care.bed_occupancy``): one row per
department and occupied day. The forecast is a seasonal profile with a
level adjustment, which needs no iterative fitting:

* profile: the mean census on each weekday over the last ``weeks`` weeks
  (days without inpatients count as 0);
* level: the mean of the last 7 days divided by the mean of the whole
  window, so a department that is filling up or emptying carries that
  shift into the forecast;
* band: the lowest and highest census seen on that weekday in the window.

A window of whole weeks holds each weekday exactly ``weeks`` times, so the
means are sums divided by a constant and the census is read in one grouped
pass, without building a calendar of empty days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import iso_weekday


def census_forecast(census: DataFrame, as_of: str = "2025-01-01", weeks: int = 8,
                    horizon_days: int = 28) -> DataFrame:
    """Forecast rows (department, forecast_date, forecast_inpatients, low, high).

    ``census`` has columns census_date, department, inpatients. Forecast days
    run from ``as_of`` for ``horizon_days`` days; the history window is the
    ``weeks`` weeks before ``as_of``. Departments with no inpatient in the
    window are not forecast; each one that is gets every day of the horizon.
    """
    end = F.lit(as_of).cast(T.DateType())
    first = F.date_sub(end, 7 * weeks)
    recent = census.where(
        F.col("department").isNotNull() & (F.col("census_date") >= first) & (F.col("census_date") < end)
    ).select("department", iso_weekday("census_date").alias("weekday"),
             F.col("inpatients").cast("double").alias("inpatients"),
             (F.col("census_date") >= F.date_sub(end, 7)).alias("last_week"))
    per_weekday = recent.groupBy("department", "weekday").agg(
        F.sum("inpatients").alias("total"),
        F.count(F.lit(1)).alias("days"),
        F.min("inpatients").alias("seen_low"),
        F.max("inpatients").alias("high_inpatients"),
        F.sum(F.when(F.col("last_week"), F.col("inpatients")).otherwise(0.0)).alias("last_week_total"),
    )
    # Every weekday of every department, weekdays without inpatients as 0.
    all_days = per_weekday.select("department").distinct().select(
        "department", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    full = all_days.join(per_weekday, ["department", "weekday"], "left").fillna(
        0.0, ["total", "seen_low", "high_inpatients", "last_week_total"]).fillna(0, ["days"])
    by_dept = Window.partitionBy("department")
    profile = full.select(
        "department", "weekday",
        (F.col("total") / weeks).alias("profile"),
        F.when(F.col("days") < weeks, F.lit(0.0)).otherwise(F.col("seen_low")).alias("low_inpatients"),
        "high_inpatients",
        (F.sum("total").over(by_dept) / (7 * weeks)).alias("window_mean"),
        (F.sum("last_week_total").over(by_dept) / 7).alias("week_mean"),
    )
    level = F.when(F.col("window_mean") > 0, F.col("week_mean") / F.col("window_mean")).otherwise(1.0)
    days = F.explode(F.sequence(end, F.date_add(end, horizon_days - 1))).alias("forecast_date")
    return (
        profile.select("*", days)
        .where(iso_weekday("forecast_date") == F.col("weekday"))
        .select("department", "forecast_date", (F.col("profile") * level).alias("forecast_inpatients"),
                "low_inpatients", "high_inpatients")
        .orderBy("department", "forecast_date")
    )


def census_forecast_backtest(census: DataFrame, as_of: str = "2025-01-01", weeks: int = 8,
                             horizon_days: int = 28) -> DataFrame:
    """How well the forecast would have done over the last ``horizon_days`` before ``as_of``.

    The forecast is made from the history before ``as_of - horizon_days`` only
    and compared day by day with the census that followed (days without
    inpatients count as 0). One row per forecast department: days compared,
    mean absolute error, mean actual census and the error relative to it.
    """
    cutoff = (dt.date.fromisoformat(as_of) - dt.timedelta(days=horizon_days)).isoformat()
    predicted = census_forecast(census.where(F.col("census_date") < F.lit(cutoff).cast(T.DateType())),
                                cutoff, weeks, horizon_days)
    actual = census.where(F.col("department").isNotNull()).select(
        "department", F.col("census_date").alias("forecast_date"),
        F.col("inpatients").cast("double").alias("actual"))
    errors = predicted.join(actual, ["department", "forecast_date"], "left").select(
        "department", "forecast_inpatients", F.coalesce("actual", F.lit(0.0)).alias("actual"))
    return (
        errors.groupBy("department").agg(
            F.count(F.lit(1)).alias("days"),
            F.avg(F.abs(F.col("forecast_inpatients") - F.col("actual"))).alias("mean_abs_error"),
            F.avg("actual").alias("mean_census"))
        .withColumn("relative_error",
                    F.when(F.col("mean_census") > 0, F.col("mean_abs_error") / F.col("mean_census")))
        .orderBy("department")
    )
