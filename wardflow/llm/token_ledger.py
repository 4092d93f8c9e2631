"""Token totals by source, language and tokenizer version, kept by signed changes.

Every batch of changes is turned into what it adds to the totals: an insert
adds a document and its tokens, a delete takes them away, a revision takes
the former count away and adds the new one. A ledger stores one small table
per batch, so totals are sums and no earlier batch is read to write one.

A batch counts once its table is complete, which Spark marks with a
``_SUCCESS`` file. A batch that broke off is written anew, a batch that was
already committed is skipped, so a job may be repeated from any point. One
writer at a time may commit a given batch id.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[int, tiktoken.Encoding] = {}


def token_count(spark: SparkSession, vocabulary: str, text: Column) -> Column:
    """Tokens of a whole text under a byte-pair vocabulary; 0 for NULL.

    ``vocabulary`` is the path of a rank file (a base64 token and its rank a
    line), which Spark reads, so it may lie in any store.
    """
    lines = [r[0] for r in spark.read.text(vocabulary).collect()]  # a vocabulary is a few MB at most
    shared = spark.sparkContext.broadcast(lines)

    def encoding() -> tiktoken.Encoding:
        key = id(shared)
        if key not in _encodings:
            ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in shared.value if x.strip())}
            _encodings[key] = tiktoken.Encoding("ledger", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return _encodings[key]

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoding().encode_ordinary
        for texts in batches:
            yield pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return count.asNondeterministic()(text)


def signed_changes(changes: DataFrame) -> DataFrame:
    """What a batch adds to the totals, by source, language and tokenizer.

    ``changes`` has kind (``insert``, ``delete`` or ``revise``), source, lang,
    tokenizer, tokens and former_tokens. Deletes name the tokens that were
    counted. Other kinds change nothing, NULL counts are 0, and NULL sources
    and languages are groups of their own. A document that moves to another
    group is a delete and an insert.
    """
    tokens, former = (F.coalesce(c, F.lit(0)).cast("long") for c in ("tokens", "former_tokens"))
    return changes.groupBy(*GROUP).agg(
        F.sum(F.when(F.col("kind") == "insert", 1).when(F.col("kind") == "delete", -1).otherwise(0)).alias("documents"),
        F.sum(F.when(F.col("kind") == "insert", tokens).when(F.col("kind") == "delete", -tokens).when(
            F.col("kind") == "revise", tokens - former).otherwise(0)).alias("tokens"))


class TokenLedger:
    """Committed batches of signed changes in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _files(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [x.getPath().toString() for x in found or []]

    def committed(self) -> dict[str, str]:
        """Folders of the complete batches by batch id."""
        folders = (f.rpartition("/")[0] for f in self._files("batch-*/_SUCCESS"))
        return {f.rpartition("/batch-")[2]: f for f in folders}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch to the totals; returns False, and reads nothing, if it was added before."""
        if not batch_id or not batch_id.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"a batch id has letters, digits, - and _ only: {batch_id!r}")
        if batch_id in self.committed():
            return False
        signed_changes(changes).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch-{batch_id}")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens over all committed batches; groups without documents go."""
        batches = list(self.committed().values())
        rows = self.spark.read.schema(SCHEMA).parquet(*batches) if batches else self.spark.createDataFrame([], SCHEMA)
        return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
            F.col("documents") != 0)
