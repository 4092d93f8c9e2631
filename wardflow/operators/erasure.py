"""Patients to be erased because nothing has been recorded of them for long."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables with rows that belong to a patient.
PERSONAL = ("patients", "appointments", "admissions", "billing")


def inactive_patients(raw: dict[str, DataFrame], inactive_since: str) -> DataFrame:
    """Registered patients whose latest date on any row lies before ``inactive_since``: patient_id.

    Counts registrations, appointments, admissions and discharges. Patients
    without any date stay, and so do those with an admission that has no
    discharge date. Dates are summed up per patient before rows are shuffled.
    """
    def seen(table: str, date: str, staying: str = "false") -> DataFrame:
        return raw[table].selectExpr("patient_id", f"{date} AS date", f"{staying} AS staying",
                                     f"{table == 'patients'} AS registered")

    dates = [seen("patients", "registration_date"), seen("appointments", "appointment_date"),
             seen("admissions", "greatest(admission_date, discharge_date)", "discharge_date IS NULL")]
    return reduce(DataFrame.unionByName, dates).groupBy("patient_id").agg(
        F.max("date").alias("date"), F.max("staying").alias("staying"), F.max("registered").alias("registered")).where(
        F.col("registered") & ~F.col("staying") & (F.col("date") < F.lit(inactive_since).cast("date"))).select("patient_id")


def without_patients(raw: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The raw tables without any row of the erased patients; rows without a patient stay."""
    return {name: rows.join(erased, "patient_id", "left_anti").select(*rows.columns) if name in PERSONAL else rows
            for name, rows in raw.items()}
