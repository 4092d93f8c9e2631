"""Hard negatives against all pairs, on small made-up vectors with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score string"


def plain_negatives(rows, anchors, positives=5, most=3):
    """All pairs, in plain Python."""
    usable = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = set()
    for a in filter(anchors, usable):
        scored = sorted((-sum(x * y for x, y in zip(usable[a][1], v)), i, label) for i, (label, v) in usable.items() if i != a)
        for score, i, _ in [s for s in scored if s[2] == usable[a][0]][:positives]:
            near = [s for s in scored if s[2] != usable[a][0] and -50 * score <= -100 * s[0] <= -95 * score]
            found |= {(a, i, rank, j, -score, -other) for rank, (other, j, _) in enumerate(near[:most], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, with ties, repeated rows, NULLs and infinite parts."""
    draw = random.Random(5)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(4)]
    out = [(i, draw.randrange(3), [x + draw.gauss(0, 0.2) for x in draw.choice(centres)], "x", "y") for i in range(300)]
    out += [(400 + i, i % 3, centres[0], "x", "y") for i in range(20)] + [out[3], out[10]]
    return [*out, (500, None, centres[0], "x", "y"), (501, 1, None, "x", "y"), (502, 1, [None, *centres[0][1:]], "x", "y"),
            (503, 1, [math.inf, *centres[0][1:]], "x", "y"), (None, 1, centres[0], "x", "y"), (510, 7, centres[1], "x", "y"),
            (520, 1, [math.nan] * 8, "x", "y"), (530, 1, [], "x", "y"), (540, 2, centres[2][:5], "x", "y")]


def test_hard_negatives_match_all_pairs(spark, rows):
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block=64)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in found.collect()]
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(found) == len(want) > 100 and set(found) == want


def test_no_usable_rows_give_no_negatives(spark, rows):
    for some in ([], rows[-2:-1]):
        assert negatives.hard_negatives(spark.createDataFrame(some, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("most", [1, 3, 300, 10**6, 2**29])
def test_packed_products_are_exact(most):
    draw = np.random.default_rng(most)
    a, b = (draw.integers(-most, most + 1, (n, 7)) for n in (5, 12))
    assert (negatives.packed_products(a, b) == a @ b.T).all()
