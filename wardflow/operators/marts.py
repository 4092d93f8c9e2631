"""Star schema and reporting views built on the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import age_group_sql, month_start_sql


FACT_COLUMNS = ["admission_id", "patient_id", "department", "admission_date", "discharge_date",
                "length_of_stay_days", "bill_id", "service_charges", "insurance_amount", "total_bill"]


def fact_admissions_billing(admissions: DataFrame, billing: DataFrame) -> DataFrame:
    """Each staged admission row with every staged bill of that admission.

    The result of a left join on admission_id: admissions without bills keep
    one row with NULL bill columns; bills whose admission_id is NULL or
    unknown drop out; the bill's own patient_id is not carried.

    It is planned as an inner join plus the admissions that have no bill
    (an anti join against the billed admission ids). Adaptive
    execution can split a skewed key on either side of an inner join, but
    only on the preserved side of an outer join, so an admission carrying a
    large share of all bills stays splittable. Both joins shuffle the
    admissions by the same key, so Spark reuses that exchange. Admissions
    without an id can match no bill and pass through with NULL bill columns.
    """
    bills = billing.where(F.col("admission_id").isNotNull()).select(
        "admission_id", "bill_id", "service_charges", "insurance_amount", "total_bill")
    keyed = admissions.where(F.col("admission_id").isNotNull())
    no_bill = [F.lit(None).cast(bills.schema[c].dataType).alias(c)
               for c in ("bill_id", "service_charges", "insurance_amount", "total_bill")]
    billed = keyed.join(bills, "admission_id", "inner")
    unbilled = keyed.join(bills.select("admission_id"), "admission_id", "left_anti")
    unkeyed = admissions.where(F.col("admission_id").isNull())
    return (billed.select(*FACT_COLUMNS)
            .unionByName(unbilled.select(*admissions.columns, *no_bill).select(*FACT_COLUMNS))
            .unionByName(unkeyed.select(*admissions.columns, *no_bill).select(*FACT_COLUMNS)))


def daily_admissions(admissions: DataFrame) -> DataFrame:
    """Admission rows and mean stay per (admission_date, department), by date."""
    return (
        admissions.groupBy("admission_date", "department")
        .agg(F.count(F.lit(1)).alias("admissions_count"),
             F.avg("length_of_stay_days").cast("double").alias("avg_length_of_stay"))
        .orderBy(F.asc_nulls_first("admission_date"), F.asc_nulls_first("department"))
    )


def daily_appointments(appointments: DataFrame) -> DataFrame:
    """Appointment rows per (appointment_date, status), by date."""
    return (
        appointments.groupBy("appointment_date", "status")
        .agg(F.count(F.lit(1)).alias("appointment_count"))
        .orderBy(F.asc_nulls_first("appointment_date"), F.asc_nulls_first("status"))
    )


# Columns of the reporting views as SQL expressions: the DataFrame views below and
# the views in the catalog are both made from them.
PATIENT_OVERVIEW = ["patient_id", "gender", "age", f"{age_group_sql()} AS age_group", "city", "insurance_type",
                    "registration_date", f"{month_start_sql('registration_date')} AS registration_month"]
APPOINTMENTS_VIEW = ["appointment_id", "appointment_date", f"{month_start_sql('appointment_date')} AS appointment_month",
                     "status", "visit_type", "patient_id", "doctor_id", "department", "specialization"]
ADMISSIONS_VIEW = ["admission_id", "patient_id", "department", "admission_date", "discharge_date",
                   "length_of_stay_days", f"{month_start_sql('admission_date')} AS admission_month"]
BILLING_VIEW = ["bill_id", "admission_id", "patient_id", "department", "service_charges", "insurance_amount",
                "total_bill", "admission_date", f"{month_start_sql('admission_date')} AS billing_month"]
DOCTOR_COLUMNS = ["doctor_id", "department", "specialization"]


def patient_overview(patients: DataFrame) -> DataFrame:
    """Staged patients with age group and registration month; the name is left out."""
    return patients.selectExpr(*PATIENT_OVERVIEW)


def appointments_with_doctor(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Appointments with month, doctor department and specialization.

    Doctors are joined as stored, so a doctor listed twice gives two rows.
    """
    return appointments.join(doctors.select(*DOCTOR_COLUMNS), "doctor_id", "left").selectExpr(*APPOINTMENTS_VIEW)


def admissions_view(fact: DataFrame) -> DataFrame:
    """Admission columns of the fact, once per bill, with the admission month."""
    return fact.selectExpr(*ADMISSIONS_VIEW)


def billing_view(fact: DataFrame) -> DataFrame:
    """Billed fact rows with department and month taken from the admission."""
    return fact.where(F.col("bill_id").isNotNull()).selectExpr(*BILLING_VIEW)


def view_statements() -> dict[str, str]:
    """Queries of the catalog's reporting views, over the published tables."""
    def select(columns: list[str], source: str) -> str:
        return f"SELECT {', '.join(columns)} FROM {source}"

    doctors = select(DOCTOR_COLUMNS, "analytics.dim_doctors")
    return {
        "vw_patient_overview": select(PATIENT_OVERVIEW, "analytics.dim_patients"),
        "vw_appointments": select(
            APPOINTMENTS_VIEW, f"analytics.fact_appointments LEFT JOIN ({doctors}) USING (doctor_id)"),
        "vw_admissions": select(ADMISSIONS_VIEW, "analytics.fact_admissions_billing"),
        "vw_billing": select(BILLING_VIEW, "analytics.fact_admissions_billing WHERE bill_id IS NOT NULL"),
        "vw_daily_admissions": select(["*"], "analytics.agg_daily_admissions"),
        "vw_daily_appointments": select(["*"], "analytics.agg_daily_appointments"),
        "vw_pipeline_last_run": select(
            ["status", "run_time", "message"], "raw.pipeline_audit ORDER BY run_time DESC NULLS FIRST, id DESC LIMIT 1"),
    }
