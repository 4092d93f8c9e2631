"""Erasure of patients who have long been inactive."""

from __future__ import annotations

import datetime as dt

import pytest

from wardflow.operators.erasure import PERSONAL, inactive_patients
from wardflow.plans import stages
from wardflow.schema import SOURCES, SPECS
from wardflow.sources.tables import SourceTables
from wardflow.sources.warehouse import Warehouse

from .oracle import duckdb_result

# Registered patients by their latest date on any row.
INACTIVE_SQL = """
WITH seen AS (
    SELECT patient_id, registration_date AS date FROM patients UNION ALL
    SELECT patient_id, appointment_date FROM appointments UNION ALL
    SELECT patient_id, admission_date FROM admissions UNION ALL SELECT patient_id, discharge_date FROM admissions
)
SELECT patient_id FROM seen WHERE patient_id IN (SELECT patient_id FROM patients)
  AND patient_id NOT IN (SELECT patient_id FROM admissions WHERE discharge_date IS NULL AND patient_id IS NOT NULL)
GROUP BY patient_id HAVING max(date) < DATE '2023-01-01'
"""


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_no_data_set_keeps_an_erased_patient(spark, request, folder_name, tmp_path):
    folder = request.getfixturevalue(folder_name)
    gone = {r[0] for r in duckdb_result(folder, INACTIVE_SQL)[1]}
    sources = SourceTables(spark, folder)
    raw = {s.name: sources.table(s.name) for s in SOURCES}
    assert {r.patient_id for r in inactive_patients(raw, "2023-01-01").collect()} == gone and gone
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    full = {r.dataset: r.rows for r in stages.transform(Warehouse(spark, str(tmp_path / "full")), raw).collect()}
    found = {r.dataset: (r.rows_before, r.rows) for r in stages.erase_inactive(wh, raw).collect()}
    assert {name: n for name, (n, _) in found.items()} == full
    assert found["patients"][0] - found["patients"][1] == len(gone)
    tables = [("raw", n) for n in PERSONAL] + [("processed", n) for n in stages.PROCESSED_SETS]
    tables += [("quarantine", n) for n in stages.QUARANTINE_SETS]
    for namespace, name in tables:
        rows = wh.read(namespace, name)
        if "patient_id" in rows.columns:
            assert not gone & {r.patient_id for r in rows.select("patient_id").distinct().collect()}
    again = stages.erase_inactive(wh, stages.raw_tables(wh)).collect()
    assert all(r.rows_before == r.rows == found[r.dataset][1] for r in again)
    assert sorted(r.patients for r in wh.read("control", "erasures").collect()) == [0, len(gone)]


def test_who_counts_as_inactive(spark):
    old, new = dt.date(2020, 1, 1), dt.date(2024, 1, 1)
    # Made-up patients: 1 long gone, 2 seen since, 3 never discharged, 4 without dates, 5 billed only, 6 not registered.
    raw = {name: spark.createDataFrame([], SPECS[name].schema) for name in PERSONAL}
    raw["patients"] = spark.createDataFrame(
        [(i, None, None, None, None, None if i == 4 else old, None) for i in range(1, 6)], SPECS["patients"].schema)
    raw["appointments"] = spark.createDataFrame(
        [(1, 2, 1, new, None, None), (2, 6, 1, old, None, None), (3, None, 1, old, None, None)], SPECS["appointments"].schema)
    raw["admissions"] = spark.createDataFrame([(1, 3, None, old, None), (2, 1, None, old, old)], SPECS["admissions"].schema)
    assert sorted(r.patient_id for r in inactive_patients(raw, "2023-01-01").collect()) == [1, 5]
    assert inactive_patients(raw, "2020-01-01").count() == 0
