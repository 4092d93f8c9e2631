"""Approximate dashboards, record linkage, no-show risk and census forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, care, forecast, linkage, noshow
from ..sources.scratch import Scratch
from .model import HospitalModel
from .staging import STAGED_CTES


def approx_distinct_patients_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct admitted patients per department and month."""
    return approx.approx_distinct_patients_by_department(HospitalModel(spark, folder).clean_admissions)


def approx_stay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stay per department."""
    return approx.approx_stay_percentiles(HospitalModel(spark, folder).clean_admissions)


def approx_top_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors carrying at least 1% of all bookings."""
    return approx.approx_top_doctors(HospitalModel(spark, folder).clean_appointments)


def approx_monthly_active_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct patients with a booking per month."""
    return approx.approx_monthly_active_patients(HospitalModel(spark, folder).clean_appointments)


def patient_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of staged patient ids that probably belong to one person."""
    return linkage.link_patients(HospitalModel(spark, folder).clean_patients)


def no_show_model(spark: SparkSession, folder: str) -> DataFrame:
    """No-show probabilities for held-out labelled bookings and future bookings."""
    m = HospitalModel(spark, folder)
    patients = Scratch(spark, "no-show").save(m.clean_patients, "patients")
    return noshow.no_show_scores(m.raw.appointments, patients, m.doctors)


def _recent_census(spark: SparkSession, folder: str, as_of: str, days: int) -> DataFrame:
    """The inpatient census of the last ``days`` days before ``as_of``."""
    raw = HospitalModel(spark, folder).raw
    since = (dt.date.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat()
    return care.inpatient_census(care.inpatient_intervals(raw.admissions, as_of, since, raw.patients))


def census_forecast(spark: SparkSession, folder: str, as_of: str = "2025-01-01") -> DataFrame:
    """Daily inpatient census forecast per department for the four weeks after ``as_of``."""
    return forecast.census_forecast(_recent_census(spark, folder, as_of, 8 * 7), as_of)


def census_forecast_backtest(spark: SparkSession, folder: str, as_of: str = "2025-01-01") -> DataFrame:
    """Accuracy of the census forecast over the four weeks before ``as_of``, per department."""
    return forecast.census_forecast_backtest(_recent_census(spark, folder, as_of, 8 * 7 + 28), as_of)


# Exact counterparts of the approximate reports, used to check their error.
EXACT_DISTINCT_PATIENTS_BY_DEPARTMENT_SQL = STAGED_CTES + """
SELECT department, CAST(date_trunc('month', admission_date) AS DATE) AS month,
       count(DISTINCT patient_id) AS patients
FROM clean_admissions WHERE department IS NOT NULL AND admission_date IS NOT NULL GROUP BY 1, 2
"""

EXACT_MONTHLY_ACTIVE_PATIENTS_SQL = STAGED_CTES + """
SELECT CAST(date_trunc('month', appointment_date) AS DATE) AS month, count(DISTINCT patient_id) AS patients
FROM clean_appointments WHERE appointment_date IS NOT NULL GROUP BY 1
"""

EXACT_DOCTOR_BOOKINGS_SQL = STAGED_CTES + """
SELECT doctor_id, count(*) AS appointments,
       (SELECT count(*) FROM clean_appointments WHERE doctor_id IS NOT NULL) AS total
FROM clean_appointments WHERE doctor_id IS NOT NULL GROUP BY doctor_id
"""

STAY_VALUES_SQL = STAGED_CTES + """
SELECT department, length_of_stay_days AS v FROM clean_admissions
WHERE department IS NOT NULL AND length_of_stay_days IS NOT NULL
"""

LINKED_PATIENTS_SQL = STAGED_CTES + """
SELECT patient_id, name, city, registration_date FROM clean_patients WHERE name IS NOT NULL
"""
