"""Reports over large tables ask for a number of tasks that follows the number of rows."""

from __future__ import annotations

import re

import pytest

from wardflow.operators import tasks
from wardflow.plans import care, reporting

ROWS = 1200

# Rows made up for the test; every tenth patient is unknown.
TABLES = {
    "patients": "id AS patient_id, 'A' AS name, 40.0D AS age, 'Female' AS gender, 'B' AS city, "
                "DATE'2023-01-01' AS registration_date, 'Private' AS insurance_type",
    "doctors": "id AS doctor_id, 'C' AS name, 'Oncology' AS department, 'D' AS specialization, 5 AS experience_years",
    "appointments": "id AS appointment_id, IF(id % 10 = 0, -1, id % 90) AS patient_id, id % 7 AS doctor_id, "
                    "DATE'2024-01-01' AS appointment_date, 'Completed' AS status, 'Follow-up' AS visit_type",
    "admissions": "id AS admission_id, IF(id % 10 = 0, -1, id % 90) AS patient_id, "
                  "IF(id % 2 = 0, 'Oncology', 'Neurology') AS department, "
                  "date_add(DATE'2024-01-01', CAST(id % 50 AS INT)) AS admission_date, "
                  "date_add(DATE'2024-01-03', CAST(id % 60 AS INT)) AS discharge_date",
    "billing": "id AS bill_id, id % 90 AS patient_id, IF(id % 5 = 0, NULL, id % 400) AS admission_id, "
               "10.0D AS service_charges, 4.0D AS insurance_amount, 6.0D AS total_bill",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, columns in TABLES.items():
        rows = {"patients": 100, "doctors": 7}.get(name, ROWS)
        spark.range(rows).createOrReplaceTempView("made_up_ids")
        spark.sql(f"SELECT {columns} FROM made_up_ids").write.parquet(f"{path}/{name}.parquet")
    spark.catalog.dropTempView("made_up_ids")
    return str(path)


@pytest.mark.parametrize("report", [
    care.bed_occupancy_daily,
    reporting.doctor_workload,
    reporting.admissions_by_department,
    reporting.kpi_counts,
    reporting.admissions_view,
])
def test_tasks_follow_the_rows(spark, folder, monkeypatch, capsys, report):
    whole = report(spark, folder).collect()
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    split = report(spark, folder)
    split.explain()
    assert re.search(rf"hashpartitioning\((patient|admission)_id#\d+L?, {ROWS // 50}\)", capsys.readouterr().out)
    assert sorted(map(str, split.collect())) == sorted(map(str, whole)) and whole
