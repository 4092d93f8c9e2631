"""Inpatient-care analytics as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import care, cleaning
from .model import HospitalModel
from .staging import STAGED_CTES


def stay_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw admissions with a missing start, open stay, negative or year-long stay."""
    return care.stay_anomalies(HospitalModel(spark, folder).raw.admissions)


def bill_patient_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatient bills whose patient is not the billed admission's patient."""
    m = HospitalModel(spark, folder)
    return care.bill_patient_mismatch(m.clean_billing, m.clean_admissions)


def conflicting_booking_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings sent more than once with different content, each version listed."""
    return care.conflicting_versions(HospitalModel(spark, folder).raw.appointments, "appointment_id")


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of one patient's stays that overlap in time."""
    m = HospitalModel(spark, folder)
    return care.overlapping_stays(m.raw.admissions, m.raw.patients)


def readmissions_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Stays starting within 30 days of the same patient's earlier discharge."""
    m = HospitalModel(spark, folder)
    # Looked for among all patients' stays: what is left to test for known patients is small.
    return cleaning.keep_known_patients(care.readmissions(m.all_admissions, 30), m.raw.patients)


def bed_occupancy_daily(spark: SparkSession, folder: str, as_of: str = "2025-01-01") -> DataFrame:
    """Midnight census per day and department, including patients not yet discharged."""
    m = HospitalModel(spark, folder)
    return care.bed_occupancy(m.dealt("admissions", "patient_id"), as_of, m.raw.patients)


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's back-to-back stays chained into care episodes."""
    m = HospitalModel(spark, folder)
    return cleaning.keep_known_patients(care.care_episodes(m.all_admissions), m.raw.patients)


# ---------------------------------------------------------------------------
# The same results stated in SQL over the source tables.

STAY_ANOMALIES_SQL = """
SELECT * FROM (
    SELECT admission_id, patient_id, admission_date, discharge_date,
           CAST(discharge_date - admission_date AS INTEGER) AS stay_days,
           CASE WHEN admission_date IS NULL THEN 'missing_admission_date'
                WHEN discharge_date IS NULL THEN 'open_stay'
                WHEN discharge_date < admission_date THEN 'negative_stay'
                WHEN discharge_date - admission_date > 365 THEN 'long_stay' END AS issue
    FROM admissions
) WHERE issue IS NOT NULL
"""

BILL_PATIENT_MISMATCH_SQL = STAGED_CTES + """
SELECT b.bill_id, b.admission_id, b.patient_id, b.total_bill FROM clean_billing b
WHERE EXISTS (SELECT 1 FROM clean_admissions a WHERE a.admission_id = b.admission_id)
  AND NOT EXISTS (SELECT 1 FROM clean_admissions a
                  WHERE a.admission_id = b.admission_id AND a.patient_id = b.patient_id)
"""

CONFLICTING_BOOKING_VERSIONS_SQL = """
SELECT appointment_id, patient_id, doctor_id, appointment_date, status, visit_type, versions, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY appointment_id) AS versions FROM (
        SELECT appointment_id, patient_id, doctor_id, appointment_date, status, visit_type,
               count(*) AS copies
        FROM appointments WHERE appointment_id IS NOT NULL GROUP BY ALL
    )
) WHERE versions >= 2
"""

OVERLAPPING_STAYS_SQL = STAGED_CTES + """
, s AS (
    SELECT DISTINCT admission_id, patient_id, admission_date, discharge_date FROM clean_admissions
    WHERE admission_date IS NOT NULL AND (discharge_date IS NULL OR discharge_date >= admission_date)
)
SELECT a.patient_id, least(a.admission_id, b.admission_id) AS first_admission_id,
       greatest(a.admission_id, b.admission_id) AS second_admission_id,
       greatest(a.admission_date, b.admission_date) AS overlap_start
FROM s a JOIN s b ON a.patient_id = b.patient_id AND a.admission_id < b.admission_id
WHERE (a.discharge_date IS NULL OR b.admission_date < a.discharge_date)
  AND (b.discharge_date IS NULL OR a.admission_date < b.discharge_date)
"""

READMISSIONS_30D_SQL = STAGED_CTES + """
, s AS (
    SELECT DISTINCT * FROM clean_admissions
    WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date
),
c AS (
    SELECT a.admission_id, a.patient_id, a.department, a.admission_date, a.discharge_date,
           a.length_of_stay_days, b.admission_id AS prev_id, b.discharge_date AS prev_discharge,
           row_number() OVER (
               PARTITION BY a.admission_id, a.patient_id, a.department, a.admission_date,
                            a.discharge_date, a.length_of_stay_days
               ORDER BY b.discharge_date DESC, b.admission_id DESC) AS rn
    FROM s a JOIN s b ON a.patient_id = b.patient_id AND a.admission_id <> b.admission_id
     AND b.discharge_date <= a.admission_date AND a.admission_date <= b.discharge_date + 30
)
SELECT admission_id, patient_id, department, admission_date, prev_id AS previous_admission_id,
       CAST(admission_date - prev_discharge AS INTEGER) AS days_since_discharge
FROM c WHERE rn = 1
"""

BED_OCCUPANCY_DAILY_SQL = STAGED_CTES + """
, s AS (
    SELECT DISTINCT * FROM clean_admissions
    WHERE admission_date IS NOT NULL AND admission_date < DATE '2025-01-01'
      AND (discharge_date IS NULL OR discharge_date >= admission_date)
),
d AS (
    SELECT s.patient_id, s.department, CAST(g.day AS DATE) AS census_date
    FROM s, LATERAL (SELECT unnest(generate_series(CAST(s.admission_date AS TIMESTAMP),
        CAST(least(coalesce(s.discharge_date, DATE '2025-01-01'), DATE '2025-01-01') AS TIMESTAMP)
            - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day) g
)
SELECT census_date, department, count(*) AS inpatients, count(DISTINCT patient_id) AS distinct_patients
FROM d GROUP BY census_date, department
"""

CARE_EPISODES_SQL = STAGED_CTES + """
, s AS (
    SELECT DISTINCT * FROM clean_admissions
    WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date
),
r AS (
    SELECT *, max(discharge_date) OVER (
        PARTITION BY patient_id ORDER BY admission_date, admission_id, discharge_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM s
),
n AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR admission_date > reach + 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY patient_id ORDER BY admission_date, admission_id, discharge_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM r
)
SELECT patient_id, min(admission_date) AS episode_start, max(discharge_date) AS episode_end,
       count(*) AS stays, count(DISTINCT department) AS departments
FROM n GROUP BY patient_id, episode
"""
