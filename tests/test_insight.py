"""Approximate reports stay within their error budget; linkage, model and forecast behave."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from wardflow.plans import insight

from .oracle import duckdb_result


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_approx_distinct_patients_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {(r.department, r.month): r.est_patients
           for r in insight.approx_distinct_patients_by_department(spark, folder).collect()}
    _, rows = duckdb_result(folder, insight.EXACT_DISTINCT_PATIENTS_BY_DEPARTMENT_SQL)
    want = {(d, m): n for d, m, n in rows}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_monthly_active_patients_within_five_percent(spark, sf01):
    got = {r.month: r.est_patients for r in insight.approx_monthly_active_patients(spark, sf01).collect()}
    _, rows = duckdb_result(sf01, insight.EXACT_MONTHLY_ACTIVE_PATIENTS_SQL)
    want = dict(rows)
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_approx_stay_percentiles_rank_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    _, rows = duckdb_result(folder, insight.STAY_VALUES_SQL)
    values = defaultdict(list)
    for d, v in rows:
        values[d].append(v)
    result = insight.approx_stay_percentiles(spark, folder).collect()
    assert {r.department for r in result} == set(values)
    for r in result:
        xs = values[r.department]
        n = len(xs)
        assert r.n == n
        for p, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in xs
            assert sum(v <= x for v in xs) >= (p - 0.01) * n
            assert sum(v < x for v in xs) <= (p + 0.01) * n


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_approx_top_doctors_thresholds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    _, rows = duckdb_result(folder, insight.EXACT_DOCTOR_BOOKINGS_SQL)
    exact = {d: c for d, c, _ in rows}
    total = rows[0][2]
    got = {r.doctor_id: r.est_appointments for r in insight.approx_top_doctors(spark, folder).collect()}
    for d, c in exact.items():
        if c >= 0.01 * total:
            assert d in got
        if c < 0.009 * total:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.001 * total


def _brute_force_clusters(rows):
    """Union-find over all pairs of the given rows (fine for small test tables)."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] == b[1] and ((a[2] is not None and a[2] == b[2]) or (a[3] is not None and a[3] == b[3])):
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for pid in parent:
        members[find(pid)].append(pid)
    out = {}
    for ids in members.values():
        if len(ids) >= 2:
            for pid in ids:
                out[pid] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_record_linkage_matches_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    _, rows = duckdb_result(folder, insight.LINKED_PATIENTS_SQL)
    # Bucket by name first so the pairwise check stays small.
    by_name = defaultdict(list)
    for r in rows:
        by_name[r[1]].append(r)
    want = {}
    for group in by_name.values():
        want.update(_brute_force_clusters(group))
    got = {r.patient_id: (r.cluster_id, r.cluster_size)
           for r in insight.patient_record_linkage(spark, folder).collect()}
    assert got == want


def test_census_forecast_shape(spark, sf001):
    fc = insight.census_forecast(spark, sf001).collect()
    assert fc
    per_dept = defaultdict(int)
    for r in fc:
        per_dept[r.department] += 1
        assert r.forecast_inpatients >= 0 and not math.isnan(r.forecast_inpatients)
        assert r.low_inpatients <= r.high_inpatients
    assert set(per_dept.values()) == {28}


def test_census_forecast_matches_hand_computation(spark):
    import datetime as dt
    import random

    from wardflow.operators import forecast

    # Made-up census: two departments over ten weeks, with empty days.
    rng = random.Random(3)
    end = dt.date(2025, 1, 1)
    rows = []
    for dept in ("Cardiology", "Oncology"):
        for back in range(1, 71):
            day = end - dt.timedelta(days=back)
            if rng.random() < 0.2:
                continue
            rows.append((day, dept, rng.randrange(1, 30)))
    census = spark.createDataFrame(rows, "census_date date, department string, inpatients long")
    got = {(r.department, r.forecast_date): r for r in
           forecast.census_forecast(census, end.isoformat(), weeks=8, horizon_days=14).collect()}
    for dept in ("Cardiology", "Oncology"):
        window = {d: n for d, dep, n in rows if dep == dept and end - dt.timedelta(days=56) <= d < end}
        days = [end - dt.timedelta(days=b) for b in range(1, 57)]
        values = {d: window.get(d, 0) for d in days}
        level = (sum(values[d] for d in days[:7]) / 7) / (sum(values.values()) / 56)
        for h in range(14):
            day = end + dt.timedelta(days=h)
            same = [values[d] for d in days if d.weekday() == day.weekday()]
            row = got[(dept, day)]
            assert math.isclose(row.forecast_inpatients, sum(same) / 8 * level, rel_tol=1e-9)
            assert row.low_inpatients == min(same) and row.high_inpatients == max(same)


def test_census_backtest_compares_with_what_followed(spark):
    import datetime as dt

    from wardflow.operators import forecast

    # Made-up census: a flat 10 inpatients, then 12 during the last four weeks.
    end = dt.date(2025, 1, 1)
    rows = [(end - dt.timedelta(days=b), "Oncology", 12 if b <= 28 else 10) for b in range(1, 100)]
    census = spark.createDataFrame(rows, "census_date date, department string, inpatients long")
    r = forecast.census_forecast_backtest(census, end.isoformat()).first()
    assert (r.department, r.days) == ("Oncology", 28)
    assert math.isclose(r.mean_abs_error, 2.0) and math.isclose(r.mean_census, 12.0)
    assert math.isclose(r.relative_error, 2.0 / 12.0)
