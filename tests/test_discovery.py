"""Discovered keys and dependencies, against a search over all sets of columns."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from wardflow.plans import quality
from wardflow.schema import SOURCES
from wardflow.sources.tables import SourceTables


def searched(name: str, columns: list[str], rows: list[tuple]) -> set[tuple]:
    rows = list({tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows})
    keys = {}
    for size in range(1, len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            exceptions = len(rows) - len({tuple(r[i] for i in s) for r in rows})
            if 50 * exceptions <= len(rows) and not any(set(k) < set(s) for k in keys):
                keys[s] = exceptions
    found = {(name, "key", tuple(columns[i] for i in s), None, n) for s, n in keys.items()}
    for a in range(len(columns)):
        filled = [r for r in rows if r[a] is not None]
        for b in range(len(columns)):
            if a == b or (a,) in keys or not filled:
                continue
            best: dict = {}
            for (x, _), n in Counter((r[a], r[b]) for r in filled).items():
                best[x] = max(n, best.get(x, 0))
            exceptions = len(filled) - sum(best.values())
            if 50 * exceptions <= len(filled):
                found.add((name, "dependency", (columns[a],), columns[b], exceptions))
    return found


def told(df) -> set[tuple]:
    return {(r.table_name, r.kind, tuple(r.columns), r.dependent, r.exceptions) for r in df.collect()}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_findings_match_a_search_over_all_sets(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = set()
    for s in SOURCES:
        want |= searched(s.name, s.columns, [tuple(r) for r in SourceTables(spark, folder).table(s.name).collect()])
    assert told(quality.discovered_keys(spark, folder)) == want
