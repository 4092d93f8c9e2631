"""As-of details, stay survival, totals at all levels and the network of doctors, against SQL and plain computations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from wardflow.operators import asof, referrals
from wardflow.plans import analysis

from .oracle import assert_same, duckdb_result

CASES = [(analysis.billing_patient_as_of, analysis.BILLING_PATIENT_AS_OF_SQL),
         (analysis.stay_survival, analysis.STAY_SURVIVAL_SQL), (analysis.billing_cube, analysis.BILLING_CUBE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_facts_get_the_version_valid_on_their_day(spark):
    day = dt.date(2024, 1, 10)

    def at(n: int) -> dt.date:
        return day + dt.timedelta(days=n)

    versions = spark.createDataFrame([(1, at(0), "a"), (1, at(5), "b"), (2, at(0), None)], "id long, since date, city string")
    facts = spark.createDataFrame(
        [(1, at(-1)), (1, at(0)), (1, at(4)), (1, at(4)), (1, at(5)), (1, at(99)), (2, at(1)), (3, at(1)), (None, at(1)), (1, None)],
        "id long, seen date")
    found = asof.with_version_as_of(facts, "seen", versions, "id", "since").collect()
    told = {(r.id, r.seen): r.version and tuple(r.version) for r in found}
    a, b = (at(0), "a"), (at(5), "b")
    assert told == {(1, at(-1)): None, (1, at(0)): a, (1, at(4)): a, (1, at(5)): b, (1, at(99)): b, (2, at(1)): (at(0), None),
                    (3, at(1)): None, (None, at(1)): None, (1, None): None}
    assert len(found) == 10


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_referral_scores_match_a_dense_solution(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    _, rows = duckdb_result(folder, analysis.PATIENT_PASSAGES_SQL)
    place = {d: i for i, d in enumerate(sorted({r[0] for r in rows}))}
    n = len(place)
    passed = np.zeros((n, n))
    for source, target, count in rows:
        if target is not None and target != source:
            passed[place[source], place[target]] += count
    out = passed.sum(axis=1)
    step = np.where(out[:, None] > 0, passed / np.maximum(out, 1)[:, None], 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    found = analysis.doctor_referral_ranking(spark, folder).collect()
    assert {r.doctor_id for r in found} == set(place)
    for r in found:
        i = place[r.doctor_id]
        assert (r.passed_in, r.passed_out) == (passed[:, i].sum(), out[i])
        assert r.score == pytest.approx(want[i], rel=1e-3)


def test_no_visits_give_no_ranking(spark, sf001):
    none = analysis.HospitalModel(spark, sf001).raw.appointments.limit(0)
    assert referrals.doctor_referral_ranking(none).columns == ["doctor_id", "passed_in", "passed_out", "score"]
    assert referrals.doctor_referral_ranking(none).count() == 0


def test_cube_does_not_repeat_stays_per_level(spark):
    # Made-up stays: number 1 moved between departments, so it counts once in the total.
    day = dt.date(2024, 1, 10)
    fact = spark.createDataFrame([(1, 1, "A", day, 5), (1, 1, "B", day, 6), (2, 1, "A", day, None), (None, 2, None, None, 1)],
                                 "admission_id long, patient_id long, department string, admission_date date, total_bill int")
    fact = fact.withColumn("total_bill", fact.total_bill.cast("decimal(10,2)"))
    patients = spark.createDataFrame([(1, "0-17", None)], "patient_id long, age_group string, insurance_type string")
    cube = analysis.cube.billing_cube(fact, patients)
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.level, r.department): (r.stays, r.patients, int(r.total_billed)) for r in cube.collect() if r.level in ("total", "department")}
    assert found == {("total", None): (2, 2, 12), ("department", "A"): (2, 1, 5), ("department", "B"): (1, 1, 6),
                     ("department", None): (0, 1, 1)}
