"""Exact duplicates against grouping in plain Python, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wardflow.llm import exact

SCHEMA = "doc_id long, text string, digest string, part string, text_digest string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: one with very many copies, some that differ at their end only, NULLs and repeated rows."""
    long = "the same beginning " * 3000
    out = [(i, "copied " * 40, None, "x", "y") for i in range(0, 3000, 2)]
    out += [(i, f"{long}{i % 7}", None, "x", "y") for i in range(1, 60, 2)]
    out += [(i, f"text {i}", None, "x", "y") for i in range(4000, 4100)]
    return [*out, (5000, None, None, None, None), (5001, "", None, None, None), (None, "text 4001", None, None, None),
            (None, "nobody's", None, None, None), (None, "nobody's", None, None, None), out[-1], out[-1],
            (5002, "Text 4001", None, None, None), (5003, "text 4001 ", None, None, None)]


@pytest.mark.parametrize("largest", [True, False])
def test_groups_match_plain_grouping(spark, rows, largest):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    found = exact.exact_duplicates(spark.createDataFrame(rows, SCHEMA), keep_largest=largest).collect()
    want = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        stays = (max if largest else min)(known) if known else None
        want += [(i, stays, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_one_row_of_each_group_is_left(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    left = exact.drop_exact_duplicates(docs, F.lower)
    assert left.columns == docs.columns
    assert sorted((r.text or "").lower() for r in left.collect()) == sorted({(r[1] or "").lower() for r in rows})
    assert exact.drop_exact_duplicates(docs.limit(0)).count() == 0
