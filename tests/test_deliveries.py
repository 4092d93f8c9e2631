"""Deliveries, CSV extracts, the research extract and the pruned merge, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from wardflow.operators import deliveries, merge, release
from wardflow.plans import stages
from wardflow.schema import ADMISSIONS, DOCTORS, SOURCES
from wardflow.sources.tables import SourceTables, parsed
from wardflow.sources.warehouse import Warehouse

DAY1, DAY2 = dt.datetime(2025, 1, 2, 8), dt.datetime(2025, 1, 3, 9)


def _delivered(spark, spec, rows):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields)
    return spark.createDataFrame(rows, f"{schema}, delivered_at timestamp_ntz")


def test_quarantine_trend_counts_each_day(spark):
    sources = {s.name: spark.createDataFrame([], s.schema) for s in SOURCES}
    sent = {s.name: _delivered(spark, s, []) for s in SOURCES}
    sent["doctors"] = _delivered(spark, DOCTORS, [
        (1, "a", "Oncology", None, 3, DAY1), (1, "a", "Oncology", None, 3, DAY1),  # a repeat: one distinct row
        (2, "b", None, None, 3, DAY1), (3, "c", "Oncology", None, 3, DAY1), (1, "a", "Oncology", None, 3, DAY2)])
    sent["patients"] = spark.createDataFrame(
        [(7, "p", 1.0, "Male", "x", None, None, DAY2)], sent["patients"].schema)
    sent["admissions"] = _delivered(spark, ADMISSIONS, [
        (1, 7, "Oncology", None, None, DAY1), (2, 7, "Oncology", None, None, DAY2), (3, None, "Oncology", None, None, DAY2)])
    found = {(r.run_date.day, r.dataset): (r.checked_rows, r.rows, r.failing_share)
             for r in deliveries.quarantine_trend(sources, sent).collect()}
    assert len(found) == 18
    assert found[2, "doctors_rejected"] == (4, 2, 0.5) and found[3, "doctors_rejected"] == (1, 0, 0.0)
    assert found[2, "admissions_orphan_patient_id"] == (1, 1, 1.0)  # its patient came a day later
    assert found[3, "admissions_orphan_patient_id"] == (2, 0, 0.0) and found[3, "admissions_rejected"] == (2, 1, 0.5)
    assert found[2, "billing_rejected"] == (0, 0, None)


def test_latest_delivery_replaces_all_rows_of_its_key(spark):
    source = spark.createDataFrame([(1, "a", "x", None, 1), (1, "b", "x", None, 1), (2, "c", "x", None, 1),
                                    (2, "c", "x", None, 1)], DOCTORS.schema)
    sent = _delivered(spark, DOCTORS, [(1, "old", "x", None, 1, DAY1), (1, None, "x", None, 1, DAY2),
                                       (1, "new", "x", None, 1, DAY2), (9, "added", "x", None, 1, DAY1)])
    after = deliveries.with_deliveries(source, sent, DOCTORS)
    assert sorted((r.doctor_id, r.name) for r in after.collect()) == [(1, "new"), (2, "c"), (2, "c"), (9, "added")]
    again = deliveries.with_deliveries(after, sent, DOCTORS)
    assert tuple(deliveries.row_changes(after, again).first()) == (4, 0, 0)
    assert tuple(deliveries.row_changes(source, after).first()) == (4, 2, 2)


def test_rare_patients_are_withheld(spark):
    day = dt.date(2024, 1, 1)
    stays = [(i, i, "Oncology", day + dt.timedelta(days=i), None, None) for i in range(12)]
    stays += [(100, 0, "Oncology", day + dt.timedelta(days=5), None, None), (3, 3, "Oncology", day + dt.timedelta(days=3), None, None)]
    people = [(i, "18-35", None if i < 10 else "Male", "None") for i in range(12)]
    found = release.deidentified_stays(
        spark.createDataFrame(stays, "admission_id long, patient_id long, department string, admission_date date, "
                                     "discharge_date date, length_of_stay_days int"),
        spark.createDataFrame(people, "patient_id long, age_group string, gender string, insurance_type string")).collect()
    per_key = defaultdict(list)
    for r in found:
        assert r.gender is None
        per_key[r.patient_key].append(r.days_since_first_stay)
    assert len(per_key) == 10 and sorted(map(sorted, per_key.values())) == [[0]] * 9 + [[0, 5]]


def test_csv_extracts_are_landed_with_what_cannot_be_read(spark, scratch_dir):
    # Made-up extracts, with quotes, line breaks and a value that is no number.
    texts = {s.name: ",".join(s.columns) + "\n" for s in SOURCES}
    texts["patients"] += '9007199254740993,"A ""B"",\nC",34.0,Male, x ,2024-01-02,None\n2,,unknown,,,,\n'
    texts["doctors"] += "1,Dr. X,Oncology,,3.5\n"
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    wh = Warehouse(spark, os.path.join(scratch_dir, "warehouse"))
    report = {(r.table_name, r.column_name): r.unreadable for r in stages.ingest_csv(
        wh, SourceTables(spark, scratch_dir)).collect()}
    assert {k: n for k, n in report.items() if n} == {("patients", "age"): 1, ("doctors", "experience_years"): 1}
    assert [tuple(r) for r in wh.read("raw", "patients").orderBy("patient_id").collect()] == [
        (2, None, None, None, None, None, None),
        (9007199254740993, 'A "B",\nC', 34.0, "Male", " x ", dt.date(2024, 1, 2), "None")]
    assert tuple(wh.read("quarantine", "patients_unreadable").first()) == ("2", "age", "unknown")
    with open(os.path.join(scratch_dir, "doctors.csv"), "w", encoding="utf-8") as f:
        f.write("doctor_id,name\n1,x\n")
    with pytest.raises(ValueError, match="lacks the columns department"):
        stages.ingest(wh, SourceTables(spark, scratch_dir))


def test_csv_values_are_taken_as_written_or_not_at_all(spark):
    # Made-up values of a file, each with whether it fits.
    numbers = {"34": 34, "34.0": 34, "-7": -7, "34.0000001": None, "3e1": None, "": None, "34 ": None, "99999999999": None}
    dates = {"2024-05-03": dt.date(2024, 5, 3), "2024": None, "2024-05": None, "2024-05-03 x": None, "2024-02-30": None}
    for values, kind in ((numbers, T.IntegerType()), (dates, T.DateType())):
        rows = spark.createDataFrame([(v,) for v in values], "v string")
        assert {r.v: r.read for r in rows.select("v", parsed("v", kind).alias("read")).collect()} == values


def test_merge_reads_touched_partitions_only(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    rows = spark.range(100).selectExpr("id", "id * 2 AS v", "id div 10 AS part")
    wh.write_partitioned(rows, "staging", "numbers", "part")
    staged = wh.read("staging", "numbers")
    merged = merge.merged_partitions(staged, rows.where("id = 42"), "id", "part")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and merged.count() == 10
    folders = [f for f in os.listdir(wh.path("staging", "numbers").removeprefix("file:")) if f.startswith("part=")]
    assert len(folders) == 10
