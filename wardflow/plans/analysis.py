"""Patient details as of admission, survival of stays, totals at all levels and the network of doctors, as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import asof, cube, referrals, survival
from ..operators.cleaning import keep_known_patients
from .model import HospitalModel
from .staging import STAGED_CTES


def billing_patient_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Stays and bills with the patient's age, city and insurance as they were on admission."""
    m = HospitalModel(spark, folder)
    return asof.billing_patient_as_of(m.fact_admissions_billing, m.raw.patients)


def stay_survival(spark: SparkSession, folder: str, as_of: str = "2025-01-01") -> DataFrame:
    """Share of stays that last longer than each day per department, patients still in hospital included."""
    raw = HospitalModel(spark, folder).raw
    return survival.stay_survival(raw.admissions, raw.patients, as_of)


def billing_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, patients and billed amounts by department, month, age group and insurance, with all subtotals."""
    m = HospitalModel(spark, folder)
    return cube.billing_cube(m.fact_admissions_billing, m.patient_overview)


def doctor_referral_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors ranked by how patients pass from one doctor to the next."""
    raw = HospitalModel(spark, folder).raw
    visits = referrals.completed_visits(raw.appointments)
    return referrals.doctor_referral_ranking(keep_known_patients(visits, raw.patients).selectExpr(
        "*", "'Completed' AS status"))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the source tables.

BILLING_PATIENT_AS_OF_SQL = STAGED_CTES + """
, versions AS (
    SELECT *, CASE WHEN age IS NULL OR isnan(age) OR age >= 2147483648 OR age <= -2147483649
                   THEN 0 ELSE CAST(trunc(age) AS INTEGER) END AS years
    FROM patients WHERE patient_id IS NOT NULL AND registration_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, registration_date
        ORDER BY name ASC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST, city ASC NULLS LAST,
                 insurance_type ASC NULLS LAST) = 1
)
SELECT f.admission_id, f.bill_id, f.department, f.admission_date, f.total_bill,
       v.registration_date AS registered_on, v.years AS age, v.city, v.insurance_type
FROM fact f LEFT JOIN versions v ON v.patient_id = f.patient_id AND v.registration_date = (
    SELECT max(registration_date) FROM versions w
    WHERE w.patient_id = f.patient_id AND w.registration_date <= f.admission_date)
"""

STAY_SURVIVAL_SQL = STAGED_CTES + """
, stays AS (
    SELECT DISTINCT * FROM clean_admissions WHERE admission_date < DATE '2025-01-01'
      AND (discharge_date IS NULL OR discharge_date >= admission_date)
),
lasting AS (
    SELECT department, coalesce(discharge_date <= DATE '2025-01-01', false) AS ended,
           CAST(CASE WHEN discharge_date <= DATE '2025-01-01' THEN discharge_date ELSE DATE '2025-01-01' END
                - admission_date AS INTEGER) AS days
    FROM stays
),
risk AS (
    SELECT e.department, e.day, count(*) AS at_risk, count(*) FILTER (l.ended AND l.days = e.day) AS discharged
    FROM (SELECT DISTINCT department, days AS day FROM lasting WHERE ended) e
    JOIN lasting l ON l.department IS NOT DISTINCT FROM e.department AND l.days >= e.day
    GROUP BY e.department, e.day
),
curve AS (
    SELECT a.department, a.day, a.at_risk, a.discharged, product(1 - b.discharged / b.at_risk) AS still_in
    FROM risk a JOIN risk b ON b.department IS NOT DISTINCT FROM a.department AND b.day <= a.day
    GROUP BY ALL
)
SELECT *, min(CASE WHEN still_in <= 0.5 + 1e-9 THEN day END) OVER (PARTITION BY department) AS median_days FROM curve
"""

BILLING_CUBE_SQL = STAGED_CTES + """
, rows AS (
    SELECT f.*, CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, p.age_group, p.insurance_type
    FROM fact f LEFT JOIN patient_overview p ON p.patient_id = f.patient_id
)
SELECT coalesce(nullif(concat_ws('+',
           CASE WHEN grouping(department) = 0 THEN 'department' END,
           CASE WHEN grouping(admission_month) = 0 THEN 'admission_month' END,
           CASE WHEN grouping(age_group) = 0 THEN 'age_group' END,
           CASE WHEN grouping(insurance_type) = 0 THEN 'insurance_type' END), ''), 'total') AS level,
       department, admission_month, age_group, insurance_type, count(DISTINCT admission_id) AS stays,
       count(DISTINCT patient_id) AS patients, CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS total_billed
FROM rows GROUP BY CUBE (department, admission_month, age_group, insurance_type)
"""

# Passages between doctors; the scores have no closed form in SQL.
PATIENT_PASSAGES_SQL = STAGED_CTES + """
, visits AS (
    SELECT DISTINCT patient_id, appointment_date, doctor_id FROM clean_appointments
    WHERE status = 'Completed' AND appointment_date IS NOT NULL AND doctor_id IS NOT NULL
),
steps AS (
    SELECT doctor_id, lead(doctor_id) OVER (PARTITION BY patient_id ORDER BY appointment_date, doctor_id) AS target FROM visits
)
SELECT doctor_id, target, count(*) FILTER (target <> doctor_id) AS passages FROM steps GROUP BY doctor_id, target
"""
