"""From raw documents to training shards.

Each stage takes the documents that the one before it kept and returns
those it keeps: toxic documents go, near-duplicates are thinned out to one
per group, documents with benchmark items go, sources are mixed to their
target weights, and the result, still in training order, is cut into shards.
Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import curriculum, decontamination, sharding, simhash, toxicity
from wardflow.llm.jobs import table
from wardflow.llm.text import word_count
from wardflow.sources.scratch import Scratch

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model fitted on the labelled ones."""
    return toxicity.reject_toxic(docs, toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_leaked(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents to meet the sources' weights, and put them in training order."""
    return curriculum.mix_documents(docs, word_count(F.col("text")), curriculum.tapering_schedule())


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents, in the order they are stored in, into shards of nearly equal size."""
    return sharding.shard_documents(docs, SHARDS, sharding.stored_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns them with their shard."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{n}")
        if n:
            scratch.drop(f"stage-{n - 1}")
    return docs
