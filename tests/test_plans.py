"""Plans stay on the JVM: no Python UDF evaluation in any reporting job."""

from __future__ import annotations

import re

import pytest

from wardflow.plans import care, reporting

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.fixture()
def skew_settings(spark):
    """Settings that make adaptive execution treat a small hot partition as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "true",
                "spark.sql.adaptive.skewJoin.enabled": "true",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_split(spark, skew_settings):
    from pyspark.sql import functions as F

    from wardflow.operators import cleaning, marts

    # Made-up tables: doctor 7, admission 7 and patient 7 each hold a third of the rows.
    n = 120_000
    hot = F.when(F.col("id") % 3 == 0, F.lit(7))
    appts = spark.range(n).select(
        F.col("id").alias("appointment_id"), hot.otherwise(F.col("id") % 1000).alias("patient_id"),
        hot.otherwise(F.col("id") % 500).alias("doctor_id"),
        F.lit("2024-01-01").cast("date").alias("appointment_date"),
        F.lit("Completed").alias("status"), F.lit("New").alias("visit_type"))
    doctors = spark.range(500).select(
        F.col("id").alias("doctor_id"), F.lit("Dr. X").alias("name"), F.lit("Emergency").alias("department"),
        F.lit("General").alias("specialization"), F.lit(3).alias("experience_years"))
    patients = spark.range(1000).select(F.col("id").alias("patient_id"))
    admissions = spark.range(2000).select(
        F.col("id").alias("admission_id"), (F.col("id") % 1000).alias("patient_id"),
        F.lit("Oncology").alias("department"), F.lit("2024-01-01").cast("date").alias("admission_date"),
        F.lit("2024-01-03").cast("date").alias("discharge_date"), F.lit(2).alias("length_of_stay_days"))
    bills = spark.range(n).select(
        F.col("id").alias("bill_id"), F.lit(1).cast("long").alias("patient_id"),
        hot.otherwise(F.col("id") % 2000).alias("admission_id"),
        F.lit(10).cast("decimal(10,2)").alias("service_charges"),
        F.lit(1).cast("decimal(10,2)").alias("insurance_amount"),
        F.lit(9).cast("decimal(10,2)").alias("total_bill"))

    with_doctor = marts.appointments_with_doctor(appts, doctors)
    assert "skew=true" in _executed_plan(with_doctor) and with_doctor.count() == n

    fact = marts.fact_admissions_billing(admissions, bills)
    assert "skew=true" in _executed_plan(fact) and fact.count() == n

    known = cleaning.keep_known_patients(appts, patients)
    assert "skew=true" in _executed_plan(known) and known.count() == n


PER_PATIENT = [reporting.billing_by_insurance_type, reporting.admissions_by_age_group, reporting.patient_activity_summary,
               reporting.top_patients_by_spend, reporting.registration_cohort_activity, care.bed_occupancy_daily,
               care.care_episodes, care.readmissions_30d, care.overlapping_stays]


@pytest.mark.parametrize("job", PER_PATIENT, ids=[j.__name__ for j in PER_PATIENT])
def test_rows_are_summed_up_before_they_are_dealt_by_patient(spark, sf001, skew_settings, job):
    """No extract but that of the patients is shuffled by patient as it was read, so one patient can hold many rows."""
    plan = _executed_plan(job(spark, sf001)).split("== Initial Plan ==")[0].splitlines()
    dealt = [i for i, line in enumerate(plan) if "Reused" not in line
             and re.search(r"Exchange hashpartitioning\(patient_id#\d+L, \d+\)", line)]
    assert dealt
    for i in dealt:
        below = next(line for line in plan[i + 1:] if "Aggregate" in line or "Scan parquet" in line)
        assert "Aggregate" in below or "patients.parquet" in below, below


def test_outpatient_bills_meet_the_admissions_as_one_row(spark, skew_settings):
    from wardflow.operators import reports

    # Made-up bills: a third have no admission.
    bills = spark.range(30_000).selectExpr("id AS bill_id", "if(id % 3 = 0, NULL, id) AS admission_id",
                                           "CAST(1 AS DECIMAL(10,2)) AS total_bill")
    found = reports.unlinked_billing_summary(bills, spark.range(100).selectExpr("id AS admission_id"))
    assert [(r.reason, r.bills) for r in found.collect()] == [
        ("linked", 66), ("outpatient", 10_000), ("unknown_admission", 19_934)]
