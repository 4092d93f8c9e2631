"""Per-patient time logic on a made-up patient with many stays, checked by brute force.

The stays are invented for the test: one patient holds most rows, with same-day,
zero-length, long, open-ended and repeated stays, and versions of one admission.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from wardflow.operators import care

D0 = dt.date(2023, 1, 1)
AS_OF = dt.date(2025, 1, 1)


def _stays():
    rng = random.Random(7)
    rows = []
    for i in range(400):
        patient = 1 if i % 4 else rng.choice([2, 3])
        start = D0 + dt.timedelta(days=rng.randrange(0, 600))
        kind = rng.random()
        if kind < 0.1:
            end = None
        elif kind < 0.2:
            end = start
        elif kind < 0.3:
            end = start + dt.timedelta(days=rng.randrange(40, 200))
        else:
            end = start + dt.timedelta(days=rng.randrange(1, 10))
        dept = rng.choice(["Oncology", "Cardiology", None])
        rows.append((1000 + i, patient, dept, start, end))
    # A second version of one admission with another discharge, and an exact repeat.
    rows.append((1005, rows[5][1], rows[5][2], rows[5][3], rows[5][3] + dt.timedelta(days=3)))
    rows.append(rows[7])
    return rows


@pytest.fixture(scope="module")
def admissions(spark):
    df = spark.createDataFrame(
        _stays(), "admission_id long, patient_id long, department string, admission_date date, discharge_date date")
    return df.selectExpr("*", "datediff(discharge_date, admission_date) AS length_of_stay_days")


def _distinct(rows):
    return sorted(set(rows), key=lambda r: (r[0], r[1], str(r[2]), r[3], str(r[4])))


def test_overlaps_match_brute_force(admissions):
    stays = _distinct([(r.admission_id, r.patient_id, None, r.admission_date, r.discharge_date)
                       for r in admissions.collect()
                       if r.discharge_date is None or r.discharge_date >= r.admission_date])
    want = []
    for i, a in enumerate(stays):
        for b in stays[i + 1:]:
            if a[1] != b[1] or a[0] == b[0]:
                continue
            a_end = a[4] or dt.date.max
            b_end = b[4] or dt.date.max
            if a[3] < b_end and b[3] < a_end:
                want.append((a[1], min(a[0], b[0]), max(a[0], b[0]), max(a[3], b[3])))
    got = [tuple(r) for r in care.overlapping_stays(admissions).collect()]
    assert sorted(got) == sorted(want)


def test_readmissions_match_brute_force(admissions):
    stays = list({r for r in admissions.collect() if r.discharge_date is not None
                  and r.discharge_date >= r.admission_date})
    want = []
    for a in stays:
        best = None
        for b in stays:
            if b.patient_id == a.patient_id and b.admission_id != a.admission_id and \
                    b.discharge_date <= a.admission_date <= b.discharge_date + dt.timedelta(days=30):
                key = (b.discharge_date, b.admission_id)
                best = key if best is None or key > best else best
        if best:
            want.append((a.admission_id, a.patient_id, a.department, a.admission_date, best[1],
                         (a.admission_date - best[0]).days))
    got = [tuple(r) for r in care.readmissions(admissions).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_episodes_match_brute_force(admissions):
    stays = sorted({(r.patient_id, r.admission_date, r.admission_id, r.discharge_date, r.department)
                    for r in admissions.collect()
                    if r.discharge_date is not None and r.discharge_date >= r.admission_date},
                   key=lambda t: (t[0], t[1], t[2], t[3]))
    want, current = [], None
    for p, start, _, end, dept in stays:
        if current and current[0] == p and start <= current[2] + dt.timedelta(days=1):
            current[2] = max(current[2], end)
            current[3] += 1
            if dept:
                current[4].add(dept)
        else:
            if current:
                want.append(current)
            current = [p, start, end, 1, {dept} if dept else set()]
    want.append(current)
    want = sorted((p, s, e, n, len(d)) for p, s, e, n, d in want)
    got = sorted(tuple(r) for r in care.care_episodes(admissions).collect())
    assert got == want


def test_census_matches_brute_force(admissions):
    stays = {(r.admission_id, r.patient_id, r.department, r.admission_date, r.discharge_date)
             for r in admissions.collect()
             if r.admission_date < AS_OF and (r.discharge_date is None or r.discharge_date >= r.admission_date)}
    inpatients, patients = defaultdict(int), defaultdict(set)
    for _, p, dept, start, end in stays:
        day, stop = start, min(end or AS_OF, AS_OF)
        while day < stop:
            inpatients[(day, dept)] += 1
            patients[(day, dept)].add(p)
            day += dt.timedelta(days=1)
    want = [(d, dept, n, len(patients[(d, dept)])) for (d, dept), n in inpatients.items()]
    got = [tuple(r) for r in care.bed_occupancy(admissions, AS_OF.isoformat()).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
