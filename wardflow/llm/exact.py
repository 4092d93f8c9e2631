"""Exact duplicates by sorting whole contents.

Splitters drawn from a sample deal the documents into ranges by the first
bytes of their text, then its SHA-256 digest, then their id. Each range is
sorted outside memory, which puts equal texts next to each other, and
neighbours are compared in full. As the id is part of the order, a text with
very many copies spreads over several ranges; what the runs at the edges of
ranges have in common is added up at the end, two runs a range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .text import free_name

# So many first bytes of a text take part in the choice of splitters.
HEAD_BYTES = 64

_RUNS = pa.schema([("standing", pa.int64()), ("digest", pa.binary()), ("part", pa.int32()), ("copies", pa.int64()),
                   ("best", pa.int64()), ("chosen", pa.bool_()), ("edge", pa.bool_())])


def _runs(rows: list[tuple[pa.Array, pa.Array]], starts: np.ndarray, edge: bool) -> pa.RecordBatch:
    """Rows of whole runs, each with its run's size and last row; ``edge`` marks the first run."""
    standing, digest = (pa.concat_arrays(column) for column in zip(*rows))
    sizes = np.diff(np.r_[starts, len(standing)])
    last = starts + sizes - 1
    chosen, at_edge = np.zeros(len(standing), bool), np.zeros(len(standing), bool)
    chosen[last] = True
    at_edge[:sizes[0]] = edge
    part = np.full(len(standing), TaskContext.get().partitionId(), np.int32)
    return pa.RecordBatch.from_arrays(
        [standing, digest, pa.array(part), pa.array(np.repeat(sizes, sizes)), standing.take(pa.array(np.repeat(last, sizes))),
         pa.array(chosen), pa.array(at_edge)], schema=_RUNS)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted range into runs of equal texts; of a run still open only ids and digests are held."""
    held: list[tuple[pa.Array, pa.Array]] = []
    before, first = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, row = batch.column("content"), (batch.column("standing"), batch.column("digest"))
        changed = np.flatnonzero(~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        if before is None or texts[0].as_py() != before:
            changed = np.r_[0, changed]
        before = texts[-1].as_py()
        if held and len(changed):
            yield _runs([*held, tuple(c[:changed[0]] for c in row)], np.array([0]), first)
            held, first = [], False
        if len(changed) > 1:
            yield _runs([tuple(c[changed[0]:changed[-1]] for c in row)], changed[:-1] - changed[0], first)
            first = False
        held.append(tuple(c[changed[-1]:] for c in row) if len(changed) else row)
    if held:
        yield _runs(held, np.array([0]), True)


def exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text,
                     keep_largest: bool = False) -> DataFrame:
    """Group documents whose texts are equal after ``normalise``; one of each group is kept.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, keep_id (the
    group's smallest doc_id, or its largest), group_size, kept and
    text_sha256. NULL texts count as empty, and empty texts are equal to each
    other. Of repeated rows with one doc_id, one is kept. A row without doc_id
    is kept only if no row of its group has one. Other columns are ignored.
    """
    content = F.coalesce(normalise(F.col("text").cast("string")), F.lit("")).cast("binary")
    doc_id = F.col("doc_id").cast("long")
    # The row that stands last in its group is kept; NULL stands first.
    rows = docs.select((doc_id if keep_largest else F.bitwise_not(doc_id)).alias("standing"), content.alias("content"))
    order = ["head", "digest", "standing"]
    ranges = rows.select("*", F.substring("content", 1, HEAD_BYTES).alias("head"),
                         F.unhex(F.sha2("content", 256)).alias("digest")).repartitionByRange(*order)
    runs = Scratch(docs.sparkSession, "exact").save(
        ranges.sortWithinPartitions(*order).select("standing", "digest", "content").mapInArrow(
            _compare_neighbours, "standing long, digest binary, part int, copies long, best long, chosen boolean, edge boolean"),
        "runs")
    # At most two rows per range.
    joined = runs.where("edge AND chosen").groupBy("digest").agg(
        F.sum("copies").alias("all_copies"), F.max(F.struct("best", "part")).alias("last"))
    last = F.coalesce("last", F.struct("best", "part"))
    found = runs.join(F.broadcast(joined), "digest", "left").withColumn("last", last)

    def identifier(standing: Column) -> Column:
        return standing if keep_largest else F.bitwise_not(standing)

    return found.select(
        identifier(F.col("standing")).alias("doc_id"), identifier(F.col("last.best")).alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        (F.col("chosen") & (F.col("last.part") == F.col("part"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text,
                          keep_largest: bool = False) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns."""
    key = free_name(docs, "text_digest")
    kept = exact_duplicates(docs, normalise, keep_largest).where("kept").select(
        F.struct("doc_id", "text_sha256").alias("kept_row"))
    digest = F.sha2(F.coalesce(normalise(F.col("text").cast("string")), F.lit("")).cast("binary"), 256)
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col(key).alias("text_sha256"))
    return docs.withColumn(key, digest).join(kept, row.eqNullSafe(F.col("kept_row")), "left_semi").dropDuplicates(
        ["doc_id", key]).drop(key)
