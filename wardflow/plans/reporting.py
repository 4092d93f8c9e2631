"""Reporting views and dashboard reports, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from .model import HospitalModel
from .staging import STAGED_CTES


def patient_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Staged patients with age group and registration month."""
    return HospitalModel(spark, folder).patient_overview


def appointments_with_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Staged appointments with month, doctor department and specialization."""
    return HospitalModel(spark, folder).appointments_with_doctor


def admissions_view(spark: SparkSession, folder: str) -> DataFrame:
    """Admission columns of the fact, once per bill, with admission month."""
    return HospitalModel(spark, folder).in_bounded_tasks("admissions", "billing").admissions_view


def billing_view(spark: SparkSession, folder: str) -> DataFrame:
    """Billed fact rows with the admission's department and month."""
    return HospitalModel(spark, folder).billing_view


def kpi_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts: patients, appointments, admission rows and distinct admissions."""
    m = HospitalModel(spark, folder).in_bounded_tasks("appointments", "admissions", "billing")
    return reports.kpi_counts(m.patient_overview, m.appointments_with_doctor, m.admissions_view)


def kpi_total_billed(spark: SparkSession, folder: str) -> DataFrame:
    """The 'Total Billed' card: patient-owed sum over billed fact rows, with its label."""
    return reports.kpi_total_billed(HospitalModel(spark, folder).billing_view)


def patients_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Staged patients per age group."""
    return reports.patients_by_age_group(HospitalModel(spark, folder).patient_overview)


def patients_by_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Staged patients and their share per insurance type."""
    return reports.patients_by_insurance(HospitalModel(spark, folder).patient_overview)


def registrations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Patient registrations per month, ascending."""
    return reports.registrations_by_month(HospitalModel(spark, folder).patient_overview)


def appointments_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Appointments per status, largest first."""
    return reports.appointments_by_status(HospitalModel(spark, folder).appointments_with_doctor)


def appointments_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Appointments per doctor's department, largest first."""
    return reports.appointments_by_department(HospitalModel(spark, folder).appointments_with_doctor)


def admissions_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Admission rows and distinct admissions per department, largest first."""
    m = HospitalModel(spark, folder).in_bounded_tasks("admissions", "billing")
    return reports.admissions_by_department(m.admissions_view)


def stay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of length of stay per department."""
    return reports.stay_distribution(HospitalModel(spark, folder).admissions_view)


def billing_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Total patient-owed billing per admitting department: the flagship report."""
    return reports.billing_by_department(HospitalModel(spark, folder).billing_view)


def charges_vs_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Charges and insurer payment per billed fact row, with department."""
    return reports.charges_vs_insurance(HospitalModel(spark, folder).billing_view)


def monthly_billing_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Billed rows and patient-owed totals per billing month and department."""
    return reports.monthly_billing_by_department(HospitalModel(spark, folder).billing_view)


def insurance_coverage_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Charges, insurer payments, patient-owed totals and insured share per department."""
    return reports.insurance_coverage_by_department(HospitalModel(spark, folder).billing_view)


def unlinked_billing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Staged bills by whether they reach the admission fact."""
    m = HospitalModel(spark, folder)
    return reports.unlinked_billing_summary(m.clean_billing, m.clean_admissions)


def top_patients_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 patients owing the most over all staged bills."""
    m = HospitalModel(spark, folder)
    return reports.top_patients_by_spend(m.all_billing, m.raw.patients)


def billing_by_insurance_type(spark: SparkSession, folder: str) -> DataFrame:
    """Staged bills, patients and patient-owed totals per insurance type."""
    m = HospitalModel(spark, folder)
    return reports.billing_by_insurance_type(m.all_billing, m.clean_patients)


def department_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, stay, appointments and billed amounts per department and month."""
    m = HospitalModel(spark, folder)
    return reports.department_monthly_scorecard(m.clean_admissions, m.appointments_with_doctor,
                                                m.billing_view)


def doctor_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, distinct patients, outcomes and no-show rate per doctor."""
    return reports.doctor_workload(HospitalModel(spark, folder).in_bounded_tasks("appointments").clean_appointments)


def patient_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, completed visits, admissions and amount owed per staged patient."""
    m = HospitalModel(spark, folder)
    return reports.patient_activity_summary(m.clean_patients, m.raw.appointments,
                                            m.raw.admissions, m.all_billing)


def no_show_rates(spark: SparkSession, folder: str) -> DataFrame:
    """No-show rate of held or missed appointments by visit type and weekday."""
    return reports.no_show_rates(HospitalModel(spark, folder).clean_appointments)


def admissions_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions and mean stay per patient age group and department."""
    m = HospitalModel(spark, folder)
    return reports.admissions_by_age_group(m.all_admissions, m.patient_overview)


def registration_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Patients of each registration month completing a visit k months later."""
    m = HospitalModel(spark, folder)
    return reports.registration_cohort_activity(m.clean_patients, m.raw.appointments)


def upcoming_appointments_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Booked future appointments per week and doctor department."""
    return reports.upcoming_appointments_by_week(HospitalModel(spark, folder).appointments_with_doctor)


def admission_billing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of admissions with a bill, and billed amounts, per department and month."""
    m = HospitalModel(spark, folder)
    return reports.admission_billing_coverage(m.clean_admissions, m.clean_billing)


# ---------------------------------------------------------------------------
# The same results stated in SQL over the source tables.

PATIENT_OVERVIEW_SQL = STAGED_CTES + "SELECT * FROM patient_overview"
APPOINTMENTS_WITH_DOCTOR_SQL = STAGED_CTES + "SELECT * FROM appointments_with_doctor"
ADMISSIONS_VIEW_SQL = STAGED_CTES + "SELECT * FROM admissions_view"
BILLING_VIEW_SQL = STAGED_CTES + "SELECT * FROM billing_view"

KPI_COUNTS_SQL = STAGED_CTES + """
SELECT (SELECT count(*) FROM patient_overview) AS total_patients,
       (SELECT count(*) FROM appointments_with_doctor) AS total_appointments,
       (SELECT count(*) FROM admissions_view) AS total_admissions,
       (SELECT count(DISTINCT admission_id) FROM admissions_view) AS distinct_admissions
"""

KPI_TOTAL_BILLED_SQL = STAGED_CTES + """
SELECT t AS total_billed,
       '$' || CASE WHEN r < 0 THEN '-' ELSE '' END || format('{:,}', CAST(abs(r) AS HUGEINT)) AS total_billed_label
FROM (SELECT t, round_even(t, 0) AS r
      FROM (SELECT CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS t FROM billing_view))
"""

PATIENTS_BY_AGE_GROUP_SQL = STAGED_CTES + """
SELECT age_group, count(*) AS patients FROM patient_overview GROUP BY age_group
"""

PATIENTS_BY_INSURANCE_SQL = STAGED_CTES + """
SELECT insurance_type, count(*) AS patients,
       count(*) / CAST((SELECT count(*) FROM patient_overview) AS DOUBLE) AS share
FROM patient_overview GROUP BY insurance_type
"""

REGISTRATIONS_BY_MONTH_SQL = STAGED_CTES + """
SELECT registration_month, count(*) AS registrations FROM patient_overview
WHERE registration_month IS NOT NULL GROUP BY registration_month ORDER BY registration_month
"""

APPOINTMENTS_BY_STATUS_SQL = STAGED_CTES + """
SELECT status, count(*) AS appointments FROM appointments_with_doctor WHERE status IS NOT NULL
GROUP BY status ORDER BY appointments DESC, status
"""

APPOINTMENTS_BY_DEPARTMENT_SQL = STAGED_CTES + """
SELECT department, count(*) AS appointments FROM appointments_with_doctor
WHERE department IS NOT NULL GROUP BY department ORDER BY appointments DESC, department
"""

ADMISSIONS_BY_DEPARTMENT_SQL = STAGED_CTES + """
SELECT department, count(*) AS admission_rows, count(DISTINCT admission_id) AS distinct_admissions
FROM admissions_view WHERE department IS NOT NULL GROUP BY department
ORDER BY admission_rows DESC, department
"""

STAY_DISTRIBUTION_SQL = STAGED_CTES + """
, v AS (
    SELECT department, length_of_stay_days AS x,
           row_number() OVER (PARTITION BY department ORDER BY length_of_stay_days) AS rk,
           count(*) OVER (PARTITION BY department) AS n
    FROM admissions_view WHERE department IS NOT NULL AND length_of_stay_days IS NOT NULL
),
h AS (
    SELECT DISTINCT department, n,
           least(greatest(n * 0.25 + 0.5, 1), n) AS h1,
           least(greatest(n * 0.5 + 0.5, 1), n) AS h2,
           least(greatest(n * 0.75 + 0.5, 1), n) AS h3
    FROM v
),
q AS (
    SELECT h.department, h.n,
        (SELECT min(x) FROM v WHERE v.department = h.department) AS min_stay,
        (SELECT max(x) FROM v WHERE v.department = h.department) AS max_stay,
        (SELECT x FROM v WHERE v.department = h.department AND rk = floor(h1)) * 1.0
          + (h1 - floor(h1)) * ((SELECT x FROM v WHERE v.department = h.department AND rk = ceil(h1))
                                - (SELECT x FROM v WHERE v.department = h.department AND rk = floor(h1))) AS q1,
        (SELECT x FROM v WHERE v.department = h.department AND rk = floor(h2)) * 1.0
          + (h2 - floor(h2)) * ((SELECT x FROM v WHERE v.department = h.department AND rk = ceil(h2))
                                - (SELECT x FROM v WHERE v.department = h.department AND rk = floor(h2))) AS median,
        (SELECT x FROM v WHERE v.department = h.department AND rk = floor(h3)) * 1.0
          + (h3 - floor(h3)) * ((SELECT x FROM v WHERE v.department = h.department AND rk = ceil(h3))
                                - (SELECT x FROM v WHERE v.department = h.department AND rk = floor(h3))) AS q3
    FROM h
)
SELECT q.department, q.n, CAST(min_stay AS INTEGER) AS min_stay,
       CAST(q1 AS DOUBLE) AS q1, CAST(median AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3,
       CAST(max_stay AS INTEGER) AS max_stay,
       CAST((SELECT min(x) FROM v WHERE v.department = q.department AND x >= q1 - 1.5 * (q3 - q1)) AS INTEGER) AS lower_whisker,
       CAST((SELECT max(x) FROM v WHERE v.department = q.department AND x <= q3 + 1.5 * (q3 - q1)) AS INTEGER) AS upper_whisker,
       (SELECT count(*) FROM v WHERE v.department = q.department
          AND (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS outliers
FROM q
"""

BILLING_BY_DEPARTMENT_SQL = STAGED_CTES + """
SELECT department, CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS total_bill
FROM billing_view WHERE department IS NOT NULL GROUP BY department ORDER BY department
"""

CHARGES_VS_INSURANCE_SQL = STAGED_CTES + """
SELECT bill_id, service_charges, insurance_amount, department FROM billing_view
"""

MONTHLY_BILLING_BY_DEPARTMENT_SQL = STAGED_CTES + """
SELECT billing_month, department, count(*) AS bills,
       CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS total_bill
FROM billing_view GROUP BY billing_month, department
ORDER BY billing_month NULLS FIRST, department NULLS FIRST
"""

INSURANCE_COVERAGE_BY_DEPARTMENT_SQL = STAGED_CTES + """
SELECT department, bills, service_charges, insurance_amount, total_bill,
       CASE WHEN service_charges <> 0
            THEN CAST(insurance_amount AS DOUBLE) / CAST(service_charges AS DOUBLE) END AS covered_share
FROM (
    SELECT department, count(*) AS bills,
           CAST(coalesce(sum(service_charges), 0) AS DECIMAL(20,2)) AS service_charges,
           CAST(coalesce(sum(insurance_amount), 0) AS DECIMAL(20,2)) AS insurance_amount,
           CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS total_bill
    FROM billing_view WHERE department IS NOT NULL GROUP BY department
)
"""

UNLINKED_BILLING_SUMMARY_SQL = STAGED_CTES + """
SELECT reason, count(*) AS bills, CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS total_bill
FROM (
    SELECT total_bill,
           CASE WHEN admission_id IS NULL THEN 'outpatient'
                WHEN admission_id IN (SELECT admission_id FROM clean_admissions) THEN 'linked'
                ELSE 'unknown_admission' END AS reason
    FROM clean_billing
) GROUP BY reason
"""

TOP_PATIENTS_BY_SPEND_SQL = STAGED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_bill DESC, patient_id) AS INTEGER) AS rank,
       patient_id, bills, total_bill
FROM (
    SELECT patient_id, count(*) AS bills,
           CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS total_bill
    FROM clean_billing GROUP BY patient_id
)
ORDER BY rank LIMIT 100
"""

BILLING_BY_INSURANCE_TYPE_SQL = STAGED_CTES + """
SELECT p.insurance_type, count(*) AS bills, count(DISTINCT b.patient_id) AS patients,
       CAST(coalesce(sum(b.total_bill), 0) AS DECIMAL(20,2)) AS total_bill
FROM clean_billing b JOIN clean_patients p ON b.patient_id = p.patient_id
GROUP BY p.insurance_type
"""

DEPARTMENT_MONTHLY_SCORECARD_SQL = STAGED_CTES + """
, a AS (
    SELECT department, CAST(date_trunc('month', admission_date) AS DATE) AS month,
           count(*) AS admissions, count(DISTINCT patient_id) AS distinct_patients,
           avg(length_of_stay_days) AS avg_length_of_stay
    FROM clean_admissions WHERE department IS NOT NULL AND admission_date IS NOT NULL
    GROUP BY 1, 2
),
p AS (
    SELECT department, appointment_month AS month, count(*) AS appointments
    FROM appointments_with_doctor WHERE department IS NOT NULL AND appointment_month IS NOT NULL
    GROUP BY 1, 2
),
b AS (
    SELECT department, billing_month AS month, count(*) AS billed_rows,
           CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS total_billed
    FROM billing_view WHERE department IS NOT NULL AND billing_month IS NOT NULL
    GROUP BY 1, 2
),
k AS (SELECT department, month FROM a UNION SELECT department, month FROM p
      UNION SELECT department, month FROM b)
SELECT k.department, k.month,
       coalesce(a.admissions, 0) AS admissions, coalesce(a.distinct_patients, 0) AS distinct_patients,
       a.avg_length_of_stay, coalesce(p.appointments, 0) AS appointments,
       coalesce(b.billed_rows, 0) AS billed_rows,
       coalesce(b.total_billed, CAST(0 AS DECIMAL(20,2))) AS total_billed
FROM k LEFT JOIN a ON k.department = a.department AND k.month = a.month
       LEFT JOIN p ON k.department = p.department AND k.month = p.month
       LEFT JOIN b ON k.department = b.department AND k.month = b.month
"""

DOCTOR_WORKLOAD_SQL = STAGED_CTES + """
SELECT doctor_id, count(*) AS appointments, count(DISTINCT patient_id) AS distinct_patients,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'No-show') AS no_shows,
       CASE WHEN count(*) FILTER (WHERE status IN ('Completed', 'No-show')) > 0
            THEN count(*) FILTER (WHERE status = 'No-show')
                 / CAST(count(*) FILTER (WHERE status IN ('Completed', 'No-show')) AS DOUBLE) END AS no_show_rate
FROM clean_appointments WHERE doctor_id IS NOT NULL GROUP BY doctor_id
"""

PATIENT_ACTIVITY_SUMMARY_SQL = STAGED_CTES + """
SELECT p.patient_id,
       coalesce(a.appointments, 0) AS appointments,
       coalesce(a.completed_appointments, 0) AS completed_appointments,
       a.last_completed_date,
       coalesce(d.admissions, 0) AS admissions,
       coalesce(b.bills, 0) AS bills,
       coalesce(b.total_billed, CAST(0 AS DECIMAL(20,2))) AS total_billed
FROM clean_patients p
LEFT JOIN (SELECT patient_id, count(*) AS appointments,
                  count(*) FILTER (WHERE status = 'Completed') AS completed_appointments,
                  max(appointment_date) FILTER (WHERE status = 'Completed') AS last_completed_date
           FROM clean_appointments GROUP BY patient_id) a ON a.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, count(DISTINCT admission_id) AS admissions
           FROM clean_admissions GROUP BY patient_id) d ON d.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, count(*) AS bills,
                  CAST(coalesce(sum(total_bill), 0) AS DECIMAL(20,2)) AS total_billed
           FROM clean_billing GROUP BY patient_id) b ON b.patient_id = p.patient_id
"""

NO_SHOW_RATES_SQL = STAGED_CTES + """
SELECT visit_type, CAST(isodow(appointment_date) AS INTEGER) AS weekday, count(*) AS appointments,
       count(*) FILTER (WHERE status = 'No-show') AS no_shows,
       count(*) FILTER (WHERE status = 'No-show') / CAST(count(*) AS DOUBLE) AS no_show_rate
FROM clean_appointments
WHERE appointment_date IS NOT NULL AND status IN ('Completed', 'No-show')
GROUP BY 1, 2
"""

ADMISSIONS_BY_AGE_GROUP_SQL = STAGED_CTES + """
SELECT o.age_group, a.department, count(*) AS admissions, avg(a.length_of_stay_days) AS avg_length_of_stay
FROM clean_admissions a JOIN patient_overview o ON a.patient_id = o.patient_id
GROUP BY 1, 2
"""

REGISTRATION_COHORT_ACTIVITY_SQL = STAGED_CTES + """
, c AS (
    SELECT patient_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
    FROM clean_patients WHERE registration_date IS NOT NULL
),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
v AS (
    SELECT c.cohort_month, c.patient_id,
           CAST(date_diff('month', c.cohort_month, CAST(date_trunc('month', a.appointment_date) AS DATE)) AS INTEGER) AS months_after
    FROM clean_appointments a JOIN c ON a.patient_id = c.patient_id
    WHERE a.status = 'Completed' AND a.appointment_date IS NOT NULL
)
SELECT v.cohort_month, v.months_after, s.cohort_size, count(DISTINCT v.patient_id) AS active_patients
FROM v JOIN s ON v.cohort_month = s.cohort_month
WHERE v.months_after >= 0
GROUP BY 1, 2, 3
"""

UPCOMING_APPOINTMENTS_BY_WEEK_SQL = STAGED_CTES + """
SELECT CAST(date_trunc('week', appointment_date) AS DATE) AS week_start, department,
       count(*) AS appointments, count(DISTINCT patient_id) AS distinct_patients
FROM appointments_with_doctor
WHERE status = 'Scheduled' AND appointment_date >= DATE '2025-01-01'
GROUP BY 1, 2
"""

ADMISSION_BILLING_COVERAGE_SQL = STAGED_CTES + """
, a AS (
    SELECT DISTINCT department, CAST(date_trunc('month', admission_date) AS DATE) AS month, admission_id
    FROM clean_admissions WHERE department IS NOT NULL AND admission_date IS NOT NULL
),
o AS (
    SELECT admission_id, count(*) AS bills, sum(total_bill) AS owed
    FROM clean_billing WHERE admission_id IS NOT NULL GROUP BY admission_id
)
SELECT department, month, count(*) AS admissions, count(o.bills) AS billed_admissions,
       count(o.bills) / CAST(count(*) AS DOUBLE) AS coverage,
       CAST(coalesce(sum(o.owed), 0) AS DECIMAL(20,2)) AS total_billed,
       CASE WHEN count(o.bills) > 0
            THEN CAST(coalesce(sum(o.owed), 0) AS DOUBLE) / count(o.bills) END AS billed_per_admission
FROM a LEFT JOIN o ON a.admission_id = o.admission_id
GROUP BY department, month
"""
