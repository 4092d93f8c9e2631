"""Warehouse stages, the daily run and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wardflow.config import WAREHOUSE_CONF
from wardflow.plans import reporting, stages
from wardflow.schema import ADMISSIONS, PATIENTS
from wardflow.sources.tables import SourceTables, delivery_schema
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming import jobs

from .oracle import assert_same, spark_rows


@pytest.fixture()
def wh(spark):
    root = tempfile.mkdtemp(prefix="wardflow-wh-")
    spark.conf.set(WAREHOUSE_CONF, root)
    yield Warehouse(spark, root)
    spark.conf.unset(WAREHOUSE_CONF)


def test_raw_ingest_appends_log_rows(spark, wh, sf001):
    first = stages.raw_ingest(spark, sf001).collect()
    source_log = SourceTables(spark, sf001).ingestion_metadata
    previous_max = source_log.agg(F.max("id")).first()[0]
    assert [r.file_name for r in first] == [
        "patients.csv", "doctors.csv", "appointments.csv", "admissions.csv", "billing.csv"]
    assert [r.id for r in first] == [previous_max + i for i in range(1, 6)]
    counts = {s: SourceTables(spark, sf001).table(s).count()
              for s in ("patients", "doctors", "appointments", "admissions", "billing")}
    assert {r.file_name[:-4]: r.row_count for r in first} == counts
    assert all(r.status == "SUCCESS" for r in first)
    second = stages.raw_ingest(spark, sf001).collect()
    assert min(r.id for r in second) == previous_max + 6
    log = wh.read("raw", "ingestion_metadata")
    assert log.count() == source_log.count() + 10
    assert spark_rows(wh.read("raw", "patients")) == spark_rows(SourceTables(spark, sf001).patients)


def test_validation_writes_every_set_and_replaces(spark, wh, sf001):
    assert_same(stages.raw_validation(spark, sf001), sf001, stages.RAW_VALIDATION_SQL)
    sets = sorted(os.listdir(os.path.join(wh.root, "quarantine")))
    assert sets == sorted(stages.QUARANTINE_SETS)
    assert_same(wh.read("quarantine", "patients_rejected"), sf001,
                __import__("wardflow.plans.quality", fromlist=["x"]).REJECTED_PATIENT_ROWS_SQL)
    again = {r.dataset: r.rows for r in stages.raw_validation(spark, sf001).collect()}
    assert again["patients_rejected"] == wh.read("quarantine", "patients_rejected").count()


def test_load_audits_success_and_failure(spark, wh, sf001):
    assert_same(stages.warehouse_load(spark, sf001), sf001, stages.WAREHOUSE_LOAD_SQL)
    last = wh.read("raw", "pipeline_audit").orderBy(F.desc("id")).first()
    assert (last.status, last.message) == ("SUCCESS", "Pipeline completed")
    broken = Warehouse(spark, tempfile.mkdtemp(prefix="wardflow-empty-"))
    with pytest.raises(Exception):
        stages.load(broken)
    failed = broken.read("raw", "pipeline_audit").orderBy(F.desc("id")).first()
    assert failed.status == "FAILED" and failed.message


def test_views_publish_and_follow_reloads(spark, wh, sf001, odd):
    assert_same(stages.publish_reporting_views(spark, sf001), sf001, stages.PUBLISH_REPORTING_VIEWS_SQL)
    names = {t.name for t in spark.catalog.listTables("reporting")}
    assert set(stages.REPORTING_VIEWS) <= names
    assert spark_rows(spark.table("reporting.vw_billing")) == spark_rows(reporting.billing_view(spark, sf001))
    assert spark_rows(spark.table("reporting.vw_patient_overview")) == spark_rows(
        reporting.patient_overview(spark, sf001))
    stages.transform(wh, {s: SourceTables(spark, odd).table(s) for s in
                          ("patients", "doctors", "appointments", "admissions", "billing")})
    stages.load(wh)
    assert spark.table("reporting.vw_appointments").count() == reporting.appointments_with_doctor(
        spark, odd).count()


def test_csv_export_reads_back(spark, wh, odd):
    assert_same(stages.export_reporting_csv(spark, odd), odd, stages.PUBLISH_REPORTING_VIEWS_SQL)
    path = wh.path("exports", "vw_patient_overview")
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .schema(spark.table("reporting.vw_patient_overview").schema).csv(path))
    assert spark_rows(back) == spark_rows(spark.table("reporting.vw_patient_overview"))


def test_daily_run_retries_and_resumes(spark, wh, sf001, monkeypatch):
    calls = {"validate": 0}
    real_validate = stages.validate

    def flaky_validate(*args):
        calls["validate"] += 1
        if calls["validate"] == 1:
            raise RuntimeError("made-up transient failure for the test")
        return real_validate(*args)

    monkeypatch.setattr(stages, "validate", flaky_validate)
    monkeypatch.setattr(stages, "transform", lambda *a: (_ for _ in ()).throw(RuntimeError("down")))
    sleeps = []
    src = SourceTables(spark, sf001)
    with pytest.raises(RuntimeError):
        stages.daily_refresh(wh, src, run_key="day-1", sleep=sleeps.append)
    assert calls["validate"] == 2 and sleeps == [120.0, 120.0, 120.0]
    log_rows = wh.read("raw", "ingestion_metadata").count()
    monkeypatch.undo()
    report = stages.daily_refresh(wh, src, run_key="day-1", sleep=sleeps.append).collect()
    assert [(r.stage, r.stage_order, r.status) for r in report] == [
        (n, i, "SUCCESS") for i, n in enumerate(stages.STAGE_NAMES, start=1)]
    # Resumed at the transform: ingestion was not repeated.
    assert wh.read("raw", "ingestion_metadata").count() == log_rows
    assert spark.table("reporting.vw_billing").count() == reporting.billing_view(spark, sf001).count()


def _split_source(spark, folder: str, parts: int) -> str:
    """A scratch source folder whose appointments and billing arrive as several files."""
    out = tempfile.mkdtemp(prefix="wardflow-src-")
    src = SourceTables(spark, folder)
    for name in ("patients", "admissions"):
        src.table(name).write.parquet(os.path.join(out, f"{name}.parquet"))
    for name in ("appointments", "billing"):
        src.table(name).repartition(parts).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_ward_census_follows_late_repeated_and_corrected_records(spark, wh):
    # Made-up stays; each list of deliveries arrives as a file of its own, the later one first.
    folder = tempfile.mkdtemp(prefix="wardflow-ward-")
    day, at = dt.date(2025, 1, 1), dt.datetime(2025, 1, 2, 8)

    def write(name, rows, schema, mode="overwrite"):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))

    write("patients", [(p, None, None, None, None, None, None) for p in (1, 2, 3)], PATIENTS.schema)
    write("patients_deliveries", [(4, None, None, None, None, None, None, at)], delivery_schema(PATIENTS))
    write("admissions", [
        (1, 1, "Oncology", day, None), (2, 2, "Oncology", day, None), (3, 3, None, day, None),
        (4, 4, "Oncology", dt.date(2024, 5, 1), None), (5, 99, "Oncology", day, None), (6, 1, "Oncology", None, None),
        (7, 3, "Surgery", day, None), (7, 2, "Emergency", day, None)], ADMISSIONS.schema)
    batches = [
        [(1, 1, "Oncology", day, day, at + dt.timedelta(hours=2)), (8, 1, "Surgery", day, None, at)],
        [(1, 1, "Oncology", day, None, at), (2, 2, "Surgery", day, None, at), (2, 2, "Neurology", day, None, at),
         (8, 1, "Surgery", day, None, at), (3, 3, None, dt.date(2024, 12, 1), None, at)]]
    seen = []
    for rows in batches:
        write("admissions_deliveries", rows, delivery_schema(ADMISSIONS), "append")
        seen.append({r.department: (r.inpatients, r.longest_since)
                     for r in jobs.stream_ward_census(spark, folder, wh).collect()})
    old = dt.date(2024, 5, 1)
    assert seen[0] == {"Oncology": (2, old), None: (1, day), "Emergency": (1, day), "Surgery": (1, day)}
    assert seen[1] == {"Oncology": (1, old), None: (1, dt.date(2024, 12, 1)), "Emergency": (1, day),
                       "Surgery": (1, day), "Neurology": (1, day)}


def test_create_warehouse_is_idempotent_and_typed(spark, wh):
    stages.create_warehouse(wh)
    stages.create_warehouse(wh)
    assert spark.table("staging.billing").schema["total_bill"].dataType.simpleString() == "decimal(10,2)"
    assert spark.table("analytics.fact_admissions_billing").count() == 0
    assert spark.table("raw.pipeline_audit").columns == ["id", "run_time", "status", "message"]
    assert {t.name for t in spark.catalog.listTables("analytics")} >= {
        t for t, _ in stages.ANALYTICS_TABLES}


def test_merge_rewrites_only_touched_partitions(spark, wh):
    import datetime as dt

    from wardflow.operators import merge

    # Made-up bookings: ids 1-2 in range 0, 25 in range 2; 1 is updated with a moved date, 15 is new.
    schema = "appointment_id long, status string, appointment_date date"
    staged = spark.createDataFrame([(1, "Scheduled", dt.date(2024, 5, 1)), (2, "Completed", dt.date(2024, 6, 2)),
                                    (25, "Completed", dt.date(2024, 7, 2))], schema)
    arrived = spark.createDataFrame([(1, "Completed", dt.date(2024, 9, 3)), (15, "Scheduled", dt.date(2024, 8, 1))],
                                    schema)
    part = merge.key_range("appointment_id", 10).alias("id_range")
    wh.write_partitioned(staged.select("*", part), "staging", "bookings", "id_range")
    untouched = os.path.join(wh.path("staging", "bookings"), "id_range=2")
    before = sorted(os.listdir(untouched))
    wh.merge_into("staging", "bookings", arrived.select("*", part), "appointment_id", "id_range")
    rows = sorted((r.appointment_id, r.status, r.appointment_date)
                  for r in wh.read("staging", "bookings").collect())
    assert rows == [(1, "Completed", dt.date(2024, 9, 3)), (2, "Completed", dt.date(2024, 6, 2)),
                    (15, "Scheduled", dt.date(2024, 8, 1)), (25, "Completed", dt.date(2024, 7, 2))]
    assert sorted(os.listdir(untouched)) == before


def test_tables_are_written_with_dense_compression(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.write(spark.range(10), "staging", "numbers")
    assert all(f.endswith(".zstd.parquet") for f in wh.read("staging", "numbers").inputFiles())
