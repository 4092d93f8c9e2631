"""Operators on small hand-built tables with the awkward rows the extracts contain.

The rows below are made up for the test: repeated and conflicting records, NULL keys,
unknown references, a one-cent billing error and the text 'None' as an insurance type.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardflow.operators import care, cleaning, marts, quality, reports
from wardflow.plans.model import HospitalModel
from wardflow.schema import APPOINTMENTS, BILLING, PATIENTS, SPECS

D = dt.date


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SPECS[name].schema)


@pytest.fixture(scope="module")
def model(spark):
    patients = _frame(spark, "patients", [
        (1, "A", 17.0, "Male", "X", D(2023, 1, 5), "Private"),
        (2, "B", 18.0, "Female", "X", D(2023, 2, 5), "None"),
        (2, "B", 18.0, "Female", "X", D(2023, 2, 5), "None"),
        (3, "C", None, "Other", "X", D(2023, 3, 5), "Government"),
        (4, "D", 36.0, "Male", "X", D(2023, 4, 5), "Corporate"),
        (4, "D", 35.0, "Male", "X", D(2023, 4, 5), "Corporate"),
        (5, "E", 76.0, None, "X", None, "Private"),
        (None, "F", 40.0, "Male", "X", D(2023, 6, 5), "Private"),
    ])
    doctors = _frame(spark, "doctors", [(10, "Dr. K", "Cardiology", "Heart; valves, rhythm", 12)])
    appointments = _frame(spark, "appointments", [
        (100, 1, 10, D(2024, 1, 31), "Completed", "New"),
        (101, 99999, 10, D(2024, 1, 31), "Completed", "New"),
        (102, None, 10, D(2024, 2, 1), "Scheduled", "New"),
        (103, 2, 77, D(2024, 2, 29), "No-show", "Follow-up"),
    ])
    admissions = _frame(spark, "admissions", [
        (200, 1, "Oncology", D(2024, 2, 28), D(2024, 3, 1)),
        (201, 2, "Oncology", D(2024, 2, 28), D(2024, 3, 4)),
        (202, 99999, "Emergency", D(2024, 3, 1), D(2024, 3, 2)),
    ])
    billing = _frame(spark, "billing", [
        (300, 1, 200, 1000.0, 200.0, 800.0),
        (301, 3, 200, 500.0, 0.0, 500.0),
        (302, 2, None, 600.0, 100.0, 500.0),
        (303, 1, 202, 700.0, 100.0, 599.99),
        (304, 99999, 201, 900.0, 0.0, 900.0),
    ])
    return HospitalModel.from_frames(spark, patients=patients, doctors=doctors,
                                     appointments=appointments, admissions=admissions, billing=billing)


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_rejected_patients(model):
    rejected = quality.rejected_rows(model.raw.patients, PATIENTS)
    # Identical copies of 2 collapse to one row; 4's conflicting versions stay two rows.
    assert sorted((r.patient_id, r.age) for r in rejected.collect() if r.patient_id is not None) == [
        (2, 18.0), (3, None), (4, 35.0), (4, 36.0), (5, 76.0)]
    # A NULL id is a missing required field.
    assert rejected.where("patient_id IS NULL").count() == 1


def test_rejected_appointments_and_orphans(model):
    assert ids(quality.rejected_rows(model.raw.appointments, APPOINTMENTS), "appointment_id") == [102]
    tables = {n: getattr(model.raw, n) for n in ("patients", "doctors", "appointments", "admissions", "billing")}
    found = {(r.child_table, r.fk_column, r.record_id) for r in quality.orphan_references(tables).collect()}
    assert found == {("appointments", "patient_id", 101), ("admissions", "patient_id", 202),
                     ("billing", "patient_id", 304), ("appointments", "doctor_id", 103)}


def test_staged_patients_and_age_groups(model):
    staged = {r.patient_id: r.age for r in model.clean_patients.collect()}
    assert staged == {1: 17, 2: 18, 3: 0, 4: 35, 5: 76}
    groups = {r.age_group: r.patients for r in reports.patients_by_age_group(model.patient_overview).collect()}
    assert groups == {"0-17": 2, "18-35": 2, "76+": 1}
    shares = {r.insurance_type: r.patients for r in reports.patients_by_insurance(model.patient_overview).collect()}
    assert shares["None"] == 1


def test_known_patients_and_fact(model):
    assert ids(model.clean_appointments, "appointment_id") == [100, 103]
    assert ids(model.clean_admissions, "admission_id") == [200, 201]
    assert ids(model.clean_billing, "bill_id") == [300, 301, 302, 303]
    pairs = sorted((r.admission_id, r.bill_id) for r in model.fact_admissions_billing.collect())
    assert pairs == [(200, 300), (200, 301), (201, None)]
    billed = model.billing_view.collect()
    assert sorted(r.bill_id for r in billed) == [300, 301] and {r.patient_id for r in billed} == {1}


def test_daily_admissions_and_kpis(model):
    daily = marts.daily_admissions(model.clean_admissions).collect()
    assert [(r.admission_date, r.department, r.admissions_count, r.avg_length_of_stay) for r in daily] == [
        (D(2024, 2, 28), "Oncology", 2, 3.5)]
    kpi = reports.kpi_counts(model.patient_overview, model.appointments_with_doctor,
                             model.admissions_view).first()
    assert (kpi.total_patients, kpi.total_appointments, kpi.total_admissions, kpi.distinct_admissions) == (5, 2, 3, 2)
    total = reports.kpi_total_billed(model.billing_view).first()
    assert total.total_billed == Decimal("1300.00") and total.total_billed_label == "$1,300"


def test_department_counts_skip_unknown_doctors(model):
    rows = reports.appointments_by_department(model.appointments_with_doctor).collect()
    assert [(r.department, r.appointments) for r in rows] == [("Cardiology", 1)]


def test_stay_quartiles(model):
    extra = model.spark.createDataFrame(
        [(1, "Oncology", 2), (2, "Oncology", 2), (3, "Oncology", 5)],
        "admission_id long, department string, length_of_stay_days int")
    row = reports.stay_distribution(extra).first()
    assert (row.q1, row.median, row.q3) == (2.0, 2.0, 4.25)


def test_one_cent_error_fails_reconciliation(model):
    assert ids(quality.unreconciled_bills(model.clean_billing), "bill_id") == [303]
    checks = {r.check_name: r.passed for r in quality.post_load_checks(
        model.clean_patients, model.clean_appointments, model.clean_billing).collect()}
    assert checks == {"patients_unique_id": True, "appointments_known_patient": True,
                      "billing_reconciles": False}
    assert BILLING.required == ("bill_id", "patient_id", "total_bill")


def test_mismatched_bill_patient(model):
    assert ids(care.bill_patient_mismatch(model.clean_billing, model.clean_admissions), "bill_id") == [301]


def test_empty_inputs(spark):
    empty = {n: spark.createDataFrame([], SPECS[n].schema)
             for n in ("patients", "doctors", "appointments", "admissions", "billing")}
    m = HospitalModel.from_frames(spark, **empty)
    assert reports.billing_by_department(m.billing_view).count() == 0
    total = reports.kpi_total_billed(m.billing_view).first()
    assert total.total_billed == Decimal("0.00") and total.total_billed_label == "$0"
    assert care.care_episodes(m.clean_admissions).count() == 0
    assert care.bed_occupancy(m.clean_admissions).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = HospitalModel(spark, sf001)
    before = sorted(reports.billing_by_department(base.billing_view).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = HospitalModel(spark, sf001)
        assert sorted(reports.billing_by_department(again.billing_view).collect()) == before
        assert cleaning.clean_patients(again.raw.patients.repartition(7)).count() == base.clean_patients.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_upsert_replaces_inserts_and_keeps(spark):
    from wardflow.operators import merge

    # Made-up bookings: 1 is updated, 2 is kept, 3 is new, 4 arrives twice identically.
    staged = _frame(spark, "appointments", [
        (1, 10, 7, D(2024, 5, 1), "Scheduled", "New"),
        (1, 10, 7, D(2024, 5, 1), "Scheduled", "New"),
        (2, 11, 7, D(2024, 5, 2), "Completed", "New"),
    ])
    arrived = _frame(spark, "appointments", [
        (1, 10, 7, D(2024, 5, 3), "Completed", "New"),
        (3, 12, 8, D(2024, 6, 1), "Scheduled", "Follow-up"),
        (4, 13, 8, D(2024, 6, 2), "Scheduled", "New"),
        (4, 13, 8, D(2024, 6, 2), "Scheduled", "New"),
    ])
    merged = sorted(tuple(r) for r in merge.upsert_by_key(staged, arrived, "appointment_id").collect())
    assert merged == [
        (1, 10, 7, D(2024, 5, 3), "Completed", "New"),
        (2, 11, 7, D(2024, 5, 2), "Completed", "New"),
        (3, 12, 8, D(2024, 6, 1), "Scheduled", "Follow-up"),
        (4, 13, 8, D(2024, 6, 2), "Scheduled", "New"),
    ]
    actions = {r.appointment_id: r.action for r in merge.merge_summary(staged, arrived, "appointment_id").collect()}
    assert actions == {1: "updated", 3: "inserted", 4: "inserted"}


def test_money_label_rounding(spark):
    from wardflow.functions.columns import money_label

    df = spark.createDataFrame([(v,) for v in ("2.50", "3.50", "1234567.50", "-1234.50", "-0.40", "0.00")],
                               "v string").select(F.col("v").cast("decimal(20,2)").alias("v"))
    labels = [r[0] for r in df.select(money_label("v")).collect()]
    assert labels == ["$2", "$4", "$1,234,568", "$-1,234", "$0", "$0"]

