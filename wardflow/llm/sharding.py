"""Contiguous shards of nearly equal size in bytes.

Documents are sorted across partitions; each partition sums its bytes, the
partition totals give every document its global byte offset, and the line
of bytes is cut at equal targets. A document belongs to the shard that
holds its middle byte, so a shard misses its target by at most half a
document at either end. Shards follow each other in the given order, which
makes one document per cut enough to place all others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .prefix import running_totals


def size_in_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, and one more for the mark that ends a document; 1 for NULL."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def byte_shards(rows: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to rows with a ``size``.

    ``rows`` should be narrow: an order, the size and what else the result
    needs. NULLs come first in the order; rows with the same order values may
    come in either order and may be cut apart. An empty table gives none.
    """
    partitions = max(shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    scratch = Scratch(rows.sparkSession, "shards")
    rows = scratch.save(rows.withColumn("one", F.lit(1).cast("long")), "sized")
    ranged = rows.repartitionByRange(partitions, *order).withColumn("block", F.spark_partition_id())
    placed = running_totals(ranged, "block", order, ["size", "one"])
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = 2 * F.col("before_size") + F.col("size")
    cut = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / (2 * total))).cast("int"))
    first = cut.groupBy("shard").agg(F.min("before_one").alias("first_row"))
    return cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("before_one") - F.col("first_row")).drop(
        "one", "block", "before_size", "before_one", "first_row")


def stored_order(docs: DataFrame) -> list[Column]:
    """The order in which the rows stand in the files they are read from, or else that of doc_id.

    Only a DataFrame that is read straight from files knows the former.
    """
    stored = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    try:
        docs.select(*stored).schema
    except AnalysisException:
        return [F.col("doc_id")]
    return stored


def shard_documents(docs: DataFrame, shards: int, order: list[Column]) -> DataFrame:
    """Add ``shard`` to whole documents without moving their texts.

    Only the order and the size are sorted; then each document is compared
    with the first one of every shard. Documents with equal order values
    share a shard. Every row and column is kept; a column named ``shard`` is
    replaced.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    names = [f"k{i}" for i in range(len(order))]
    sized = docs.select(key.alias("key"), size_in_bytes(F.col("text")).alias("size")).select("key.*", "size")
    placed = byte_shards(sized, shards, names)
    firsts = placed.groupBy("shard").agg(F.min(F.struct(*names)).alias("first")).orderBy("shard").collect()
    types = dict(sized.dtypes)
    shard = F.lit(0)
    for row in firsts:  # one row per shard
        first = F.struct(*[F.lit(row["first"][n]).cast(types[n]).alias(n) for n in names])
        shard = F.when(key >= first, F.lit(row["shard"])).otherwise(shard)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "shard"]
    return docs.select(*kept, shard.cast("int").alias("shard"))


def shard_plan(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where every document goes, in the order of doc_id, with what identifies its text."""
    text = F.col("text")
    rows = docs.select("doc_id", size_in_bytes(text).alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return byte_shards(rows, shards, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
