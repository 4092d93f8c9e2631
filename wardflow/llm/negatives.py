"""Hard negatives for contrastive training, mined by exact integer scores.

Vectors are rounded down to integers, and a score is an inner product of
those. Several candidates share each multiplication (Kronecker packing): a
shift makes all components non-negative, the components of several candidates
are written into separate bit fields of one wide integer, and a product with
an anchor's component multiplies all fields at once. Fields are wide enough
for the whole sum, so the exact scores can be read out of them.

Anchors and candidates are cut into blocks, and every pair of blocks is one
unit of work that returns a few best candidates per anchor. A first search
finds each anchor's positives, a second one the negatives, whose limits
depend on the positives' scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

# Vectors in a block, about.
BLOCK = 2048
# Anchors whose scores are held at once.
ROWS = 256
# Doubles hold integers of so many bits exactly, and are multiplied far faster than integers.
EXACT_BITS = 53
NOTHING = np.iinfo(np.int64).min

_BLOCK = "block long, ids binary, labels binary, vectors binary, limits binary"


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, as 64-bit integers."""
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    a, c = anchors - low_a, candidates - low_c
    dims = anchors.shape[1]
    width = max(1, (dims * int(a.max(initial=0)) * int(c.max(initial=0))).bit_length())
    fields = max(1, EXACT_BITS // width)
    kind = np.float64 if width <= EXACT_BITS else object  # Python's integers have any width
    groups = -(-len(c) // fields)
    c = np.concatenate([c, np.zeros((groups * fields - len(c), dims), np.int64)]).reshape(groups, fields, dims)
    wide = sum(c[:, f].astype(kind) * (1 << width * f) for f in range(fields))
    product = a.astype(kind) @ wide.T
    if kind is np.float64:
        product = product.astype(np.int64)
    scores = np.stack([product >> width * f & (1 << width) - 1 for f in range(fields)], axis=2).reshape(len(a), -1)
    # Take back what the shifts have added.
    scores = scores[:, :len(candidates)] + low_c * anchors.astype(product.dtype).sum(axis=1)[:, None]
    return (scores + low_a * (candidates - low_c).astype(product.dtype).sum(axis=1)).astype(np.int64)


def _best(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, columns) of each row's highest scores, one place after the other; the first of equal ones comes first."""
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        top = scores.argmax(axis=1)
        rows = rows[scores[rows, top[rows]] != NOTHING]
        if not len(rows):
            return
        yield rows, top[rows]
        scores[rows, top[rows]] = NOTHING


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows sorted by block into one row per block."""
    def packed(block: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [pa.concat_arrays([r.column(i) for r in rows]) for i in range(1, 5)]
        values = [columns[0], columns[1], columns[2].flatten(), columns[3].flatten()]
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), *(pa.array([v.to_numpy(zero_copy_only=False).astype(np.int64).tobytes()], pa.binary())
                                  for v in values)], names=["block", "ids", "labels", "vectors", "limits"])

    held: list[pa.RecordBatch] = []
    block = None
    for batch in batches:
        of = batch.column(0).to_numpy()
        edges = np.r_[0, np.flatnonzero(of[1:] != of[:-1]) + 1, len(of)]
        for start, stop in zip(edges[:-1], edges[1:]):
            if stop > start:
                if held and of[start] != block:
                    yield packed(block, held)
                    held = []
                block = int(of[start])
                held.append(batch.slice(start, stop - start))
    if held:
        yield packed(block, held)


def _blocks(rows: DataFrame, count: int) -> DataFrame:
    """``count`` blocks of (id, label, vector, limits), each sorted by id."""
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(count)).alias("block"), "id", "label", "vector", "limits")
    return dealt.repartition("block").sortWithinPartitions("block", "id").mapInArrow(_pack, _BLOCK)


def _search(anchors: DataFrame, candidates: DataFrame, sizes: tuple[int, int], search) -> DataFrame:
    """Run ``search`` on every pair of an anchor block and a candidate block.

    Both blocks of a pair are sent to the pair's own key, so work is dealt
    evenly whatever the labels and vectors are.
    """
    def others(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    body = ["ids", "labels", "vectors", "limits"]
    met = anchors.select(F.col("block").alias("a"), others(sizes[1]).alias("c"), F.lit(0).alias("side"), *body).unionByName(
        candidates.select(others(sizes[0]).alias("a"), F.col("block").alias("c"), F.lit(1).alias("side"), *body))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, labels, vectors, limits = (np.frombuffer(row[name], np.int64) for name in body)
                block = row["a"], row["c"], ids, labels, vectors.reshape(len(ids), -1), limits.reshape(len(ids), -1)
                if row["side"] == 0:
                    mine = block
                elif mine is not None and mine[:2] == block[:2]:
                    for start in range(0, len(mine[2]), ROWS):
                        found = list(search(*(x[start:start + ROWS] for x in mine[2:]), *block[2:5]))
                        if found:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.concatenate(c)) for c in zip(*found)], names=["anchor", "slot", "id", "score"])

    pairs = min(sizes[0] * sizes[1], 20_000)
    return met.repartition(pairs, "a", "c").sortWithinPartitions("a", "c", "side").mapInArrow(
        run, "anchor long, slot long, id long, score long")


def _positives(most: int):
    """Each anchor's best candidates of its own label."""
    def search(ids, labels, vectors, _, other_ids, other_labels, others):
        for label in np.unique(labels):
            rows, columns = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
            if len(columns):
                scores = packed_products(vectors[rows], others[columns])
                scores[ids[rows][:, None] == other_ids[columns]] = NOTHING
                wanted = scores.copy()
                for r, c in _best(wanted, most):
                    yield ids[rows[r]], np.zeros(len(r), np.int64), other_ids[columns[c]], scores[r, c]

    return search


def _negatives(most: int, share: tuple[int, int]):
    """The best candidates of other labels within each positive's limits; slots number the positives."""
    def search(ids, labels, vectors, limits, other_ids, other_labels, others):
        scores = packed_products(vectors, others)
        allowed = np.where(labels[:, None] != other_labels, scores, NOTHING)
        for slot in range(limits.shape[1]):
            # low <= 100 * score / positive score <= high, in whole numbers
            floor = np.array([-(-share[0] * int(x) // 100) for x in limits[:, slot]], np.int64)
            ceiling = np.array([share[1] * int(x) // 100 for x in limits[:, slot]], np.int64)
            within = np.where((allowed <= ceiling[:, None]) & (allowed >= floor[:, None]), allowed, NOTHING)
            for r, c in _best(within, most):
                yield ids[r], np.full(len(r), slot, np.int64), other_ids[c], scores[r, c]

    return search


def _first(found: DataFrame, by: list[str], n: int) -> DataFrame:
    """The ``n`` rows of each group with the highest scores, numbered from 1 in ``place``; ties by smaller id."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that can be scored, components being ``floor(scale * x)``.

    Rows without id or label, without components, with a NULL or non-finite
    component, or with one so large that scores might not fit a long take no
    part. Of rows with one id, the first by label and vector counts.
    """
    limit = F.sqrt(F.lit(2.0**62) / F.greatest(F.size("embedding"), F.lit(1))) - 1
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(scale * x.cast("double")) < limit, F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fits)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    return usable.select(F.col("vec_id").cast("long").alias("id"), F.struct(
        F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row")).groupBy("id").agg(
        F.min("row").alias("row")).select("id", "row.label", "row.vector")


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95), scale: int = 256, block: int = BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the best-scored rows of other labels within a share of its score.

    ``rows`` has vec_id, label (whole numbers) and embedding; ``anchor`` says
    which rows are anchors, from ``vec_id``. An anchor's positives are the
    best-scored other rows of its label. ``share`` gives the least and the
    largest percentage of a positive's score that a negative may have. Returns anchor_id,
    positive_id, rank from 1, negative_id, positive_score and negative_score.
    Ties go to the smaller id. Vectors shorter than the longest are filled up
    with zeros. ``integer_vectors`` says which rows take no part; other columns
    are ignored.
    """
    scratch = Scratch(rows.sparkSession, "negatives")
    vectors = scratch.save(integer_vectors(rows, scale), "vectors")
    is_anchor = vectors.select("*", F.col("id").alias("vec_id")).where(anchor).drop("vec_id")
    total, dims = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    sizes = (max(1, -(-is_anchor.count() // block)), max(1, -(-total // block)))
    even = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims or 0) - F.size("vector")))
    vectors, is_anchor = (v.withColumn("vector", even) for v in (vectors, is_anchor))
    none = F.array().cast("array<long>")
    candidates = scratch.save(_blocks(vectors.withColumn("limits", none), sizes[1]), "candidates")

    searched = _search(_blocks(is_anchor.withColumn("limits", none), sizes[0]), candidates, sizes, _positives(positives))
    chosen = scratch.save(_first(searched, ["anchor"], positives).select(
        F.col("anchor"), (F.col("place") - 1).cast("long").alias("slot"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    # An anchor with fewer positives than others repeats its last limit, which is left out again below.
    scores = F.transform(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))), lambda x: x["positive_score"])
    limits = chosen.groupBy(F.col("anchor").alias("id")).agg(scores.alias("limits")).withColumn("limits", F.concat(
        "limits", F.array_repeat(F.element_at("limits", -1), positives - F.size("limits"))))
    anchors = _blocks(is_anchor.join(limits, "id"), sizes[0])
    found = _first(_search(anchors, candidates, sizes, _negatives(negatives, share)), ["anchor", "slot"], negatives)
    return found.join(chosen, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
