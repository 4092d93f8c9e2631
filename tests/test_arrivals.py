"""Drift between deliveries, quarantined rows that settle, and bills matched as they stream in, also over restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wardflow.operators import drift
from wardflow.plans import deliveries
from wardflow.schema import ADMISSIONS, BILLING, DOCTORS, SPECS
from wardflow.sources.tables import delivery_schema
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming import jobs

from .oracle import assert_same, spark_rows

CASES = [(deliveries.delivery_drift, deliveries.DELIVERY_DRIFT_SQL),
         (deliveries.quarantine_release, deliveries.QUARANTINE_RELEASE_SQL),
         (jobs.stream_bill_matching, jobs.STREAM_BILL_MATCHING_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)
    assert_same(job(spark, folder), folder, sql)  # a second run changes nothing


def test_waiting_rows_keep_all_their_columns(spark, odd):
    found = deliveries.quarantine_release(spark, odd)
    wh = Warehouse.for_session(spark)
    for table, key, column in (("appointments", "appointment_id", "doctor_id"), ("billing", "bill_id", "patient_id")):
        left = wh.read("quarantine", f"{table}_waiting_{column}")
        assert left.columns == [*SPECS[table].columns, "quarantined_on"]
        want = found.where(f"child_table = '{table}' AND fk_column = '{column}' AND outcome = 'waiting'")
        assert {(r.record_id, r.missing_id, r.quarantined_on) for r in want.collect()} == {
            (r[key], r[column], r.quarantined_on) for r in left.collect()}


def test_a_column_that_is_no_longer_filled_is_flagged(spark):
    draw = random.Random(5)
    rows = [(i, f"Dr. {draw.random()}", draw.choice("abc"), None if day == 9 and i % 2 else "x", draw.randrange(30),
             dt.datetime(2025, 1, day, 8)) for day in range(5, 12) for i in range(400)]
    sent = spark.createDataFrame(rows, delivery_schema(DOCTORS))
    values = drift.daily_values(sent, DOCTORS)
    found = drift.delivery_drift(values).collect()
    assert len(found) == 6 * 4 and {r.rows for r in found} == {400}
    assert [(r.run_date.day, r.column_name) for r in found if r.drifted and r.distance > 0.2] == [(9, "specialization")]
    assert spark_rows(drift.delivery_drift(values, since="2025-01-10")) == sorted(
        r for r in spark_rows(drift.delivery_drift(values)) if r[0] >= "2025-01-10")
    assert drift.delivery_drift(values.limit(0)).count() == 0


def test_bills_wait_over_restarts_and_are_reported_once(spark, tmp_path):
    folder, start = str(tmp_path / "in"), dt.datetime(2025, 1, 2, 8)

    def send(spec, rows):
        schema = delivery_schema(spec)
        at = {name: i for i, name in enumerate(schema.fieldNames())}
        full = [tuple({at[k]: v for k, v in r.items()}.get(i) for i in range(len(at))) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{spec.name}_deliveries.parquet")

    def bill(n, stay, day):
        return {"bill_id": n, "admission_id": stay, "delivered_at": start + dt.timedelta(days=day)}

    def stay(n, day):
        return {"admission_id": n, "delivered_at": start + dt.timedelta(days=day)}

    spark.createDataFrame([(1, None, None, None, None)], ADMISSIONS.schema).write.parquet(f"{folder}/admissions.parquet")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))

    def outcomes():
        return {(r.bill_id, r.admission_id): r.outcome for r in jobs.match_bills_stream(
            spark, folder, wh, max_files_per_trigger=1).collect()}

    def reported():
        name = f"unmatched_bills_{jobs.stream_token(wh, folder)}"
        return sorted(r.bill_id for r in Warehouse(spark, wh.root).read("control", name).collect())

    send(BILLING, [bill(10, 1, 0), bill(11, 2, 0), bill(12, 3, 0), bill(13, None, 0), bill(12, 3, 2)])
    send(ADMISSIONS, [stay(2, 1)])
    assert outcomes() == {(10, 1): "known", (11, 2): "matched", (12, 3): "waiting"} and reported() == []
    send(BILLING, [bill(14, 4, 8)])
    assert outcomes()[12, 3] == "unmatched" and reported() == [12]
    send(ADMISSIONS, [stay(4, 15), stay(5, 30)])  # exactly seven days later
    send(BILLING, [bill(15, 6, 9)])
    assert outcomes() == {(10, 1): "known", (11, 2): "matched", (12, 3): "unmatched", (14, 4): "matched", (15, 6): "unmatched"}
    assert reported() == [12, 15] and outcomes()[14, 4] == "matched" and reported() == [12, 15]
    send(ADMISSIONS, [stay(3, 6)])  # a record that comes out of order
    assert outcomes()[12, 3] == "matched" and reported() == [12, 15]
