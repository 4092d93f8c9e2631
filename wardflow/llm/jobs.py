"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from . import curriculum, decontamination, exact, language, quality, sharding, simhash, toxicity, warc
from .text import word_count


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous shards of all documents, nearly equal in bytes."""
    return sharding.shard_plan(table(spark, folder, "documents"), 16)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(table(spark, folder, "documents"))


def curriculum_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix with weights 5, 2, 1 takes of each document, in order of its first training position."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return curriculum.plan_mix(docs, curriculum.tapering_schedule()).select(
        "doc_id", "size", "source_size", "target", "taken", "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, of which the document with the largest doc_id stays."""
    return exact.exact_duplicates(table(spark, folder, "documents"), keep_largest=True)


def _held_out(divisor: int, remainder: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor)) == remainder


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from profiles learned on three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = _held_out(4, 2)
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from labels of two thirds of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    model = toxicity.fit_toxicity(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return model.score(docs).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the checkpoint folder and list the records read back from them."""
    path = Scratch(spark, "archives").path("pages")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.archived_records(warc.read_archives(spark, path))
