"""Near-duplicate documents by SimHash fingerprints.

Fingerprint: every run of ``shingle`` words, ASCII letters lower-cased, is
hashed to 64 bits; a bit of the fingerprint is set where more than half of
the hashes set it. Documents are linked when their fingerprints differ in
at most ``distance`` bits, and groups are the connected components.

Search: the 64 bits are cut into ``distance + 3`` blocks. Two fingerprints
that differ in at most ``distance`` bits agree on at least three whole
blocks, so they meet under one of the keys made of three blocks. Equal
fingerprints are merged before. A key that many fingerprints share is cut
into tiles, and each pair of tiles is compared in one task; a comparison
returns only the links that connect its fingerprints, never all close
pairs, so large groups of near copies cost comparisons but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.scratch import Scratch
from .text import free_name, in_steps, word_pieces

SEED = 42
BITS = 64
# Fingerprints of one key that are compared with each other in one step.
TILE = 2048


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 if it has no word."""
    ones, total = np.zeros(BITS, np.int64), 0
    digest = xxhash.xxh64_intdigest
    for words in word_pieces((text or "").encode("utf-8", "surrogatepass").lower(), shingle - 1):
        runs = ([b" ".join(w) for w in zip(*(words[i:] for i in range(shingle)), strict=False)]
                or ([b" ".join(words)] if words and not total else []))
        if runs:
            hashes = np.fromiter((digest(r, SEED) for r in runs), np.uint64, len(runs))
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            total += len(runs)
    return int(np.packbits(2 * ones > total).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_key, fp) of every document: a hash of its text, and the fingerprint's bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text"):
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(found.view(np.int64))],
                names=["doc_id", "text_key", "fp"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                       text.alias("text")).mapInArrow(run, "doc_id long, text_key long, fp long")


def _keys(distance: int):
    """One key per choice of three blocks: (number of the choice, the bits of its blocks)."""
    edges = [round(i * BITS / (distance + 3)) for i in range(distance + 4)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    chosen = [sum(three) for three in combinations(masks, 3)]
    signed = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in chosen]
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(signed)]))


def _spanning(fps: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs at most ``distance`` bits apart."""
    left, links = fps, []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            source, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ source) <= distance
            if near.any():
                links += [(int(source), int(x)) for x in left[near]]
                reached, left = np.concatenate([reached, left[near]]), left[~near]
    return links


def _compare(distance: int):
    """Compare the fingerprints of each group; rows come sorted by group."""
    def links(group: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(fps)])
        two = starts[sizes == 2]
        close = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= distance]
        src, dst = [fps[close]], [fps[close + 1]]
        for a, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            if found := _spanning(fps[a:a + n], distance):
                pairs = np.array(found, np.uint64)
                src.append(pairs[:, 0])
                dst.append(pairs[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (src, dst)],
                                         names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, fps = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            group = np.concatenate([group, np.stack(columns[:4], axis=1)])
            fps = np.concatenate([fps, columns[4].view(np.uint64)])
            last = int(np.argmax((group == group[-1]).all(axis=1)))  # the last group may go on in the next batch
            if last:
                yield from links(group[:last], fps[:last])
                group, fps = group[last:], fps[last:]
        if len(fps):
            yield from links(group, fps)

    return run


def fingerprint_links(prints: DataFrame, distance: int = 3, tile: int = TILE) -> DataFrame:
    """(src, dst) links between distinct fingerprints ``fp`` that connect all pairs within ``distance`` bits."""
    keyed = prints.select("fp", _keys(distance).alias("key")).select(
        F.col("key.choice").cast("long").alias("choice"), F.col("key.bits").alias("bits"), "fp")
    counts = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    tiles = F.ceil(F.col("n") / F.lit(tile)).cast("long")
    own = F.pmod(F.xxhash64("fp"), F.col("tiles"))
    paired = keyed.join(counts.withColumn("tiles", tiles), ["choice", "bits"]).withColumn("own", own).select(
        "choice", "bits", "fp", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    grouped = paired.select("choice", "bits", F.least("own", "other").alias("low"),
                            F.greatest("own", "other").alias("high"), "fp")
    order = ["choice", "bits", "low", "high"]
    return grouped.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        _compare(distance), "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked within ``distance`` bits.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, text_key (a
    hash of the text), fp, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group. NULL and empty texts have fingerprint zero and are linked
    like any other; a row without doc_id gets its group's id but never names
    one. Repeated rows are returned as often as they come. Other columns are
    ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(fingerprints(docs, shingle), "fingerprints")
    distinct = scratch.save(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(fingerprint_links(distinct, distance))
    # Every fingerprint's group, then the smallest document of each group.
    member = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    named = member.join(member.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return prints.join(named.select("fp", "component_id"), "fp").select(
        "doc_id", "text_key", "fp", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep the document with the smallest doc_id of each group; all columns stay.

    Of repeated rows with one doc_id and text, one stays. Rows with one doc_id
    and different texts are judged each by its own text. Documents without a
    doc_id cannot stand for a group; they stay, one per text.
    """
    key = free_name(docs, "text_key")
    found = near_duplicates(docs, shingle, distance)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id", F.col("text_key").alias(key))
    return docs.withColumn(key, F.xxhash64(F.col("text").cast("string"))).join(
        dropped, ["doc_id", key], "left_anti").dropDuplicates(["doc_id", key, "text"]).drop(key)
