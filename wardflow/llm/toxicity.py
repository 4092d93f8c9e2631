"""Toxicity scores from boosted trees over a few dense features.

The lexicon is learned: words, and beginnings of words,
that labelled toxic texts use far more often than others. Features of a
whole text are how often lexicon entries occur, how often close to a word
that addresses the reader, how often only after undoing letter
substitutions, and the rates of capitals, punctuation, digits and disguised
words. Gradient-boosted trees turn them into a raw score, and an isotonic
fit on rows that neither lexicon nor trees have seen makes it a
probability.

The model is fitted on at most ``FIT_ROWS`` labelled rows, drawn by a hash
of doc_id. Scoring covers every row and whole texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .text import in_steps

FIT_ROWS = 30_000
# Lexicon entries at most, the fewest toxic texts an entry must occur in, and how much likelier it must be there.
LEXICON = 2_000
LEAST_TEXTS = 5
LEAST_RATIO = 4.0
# Shortest and longest word beginning that can be an entry.
STEM = (4, 8)
# Words between an address and an insult that still count as close.
NEAR = 5
REJECT = 0.7

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
you your yours yourself u ur du dich dir dein deine deiner deinem deinen ihr euch euer
tu toi te ton ta tes vous votre vos ti tus tuyo usted ustedes vosotros
""".split())
# Characters often written for letters.
SUBSTITUTES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
                             "!": "i", "*": None, ".": None, "-": None, "_": None})

_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*._-]+[^\W\d_]+)+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_PUNCTUATION = re.compile(r"[!?]")
_SYMBOL = re.compile(r"[^\w\s.,;:'\"!?()-]")
_DIGIT = re.compile(r"[0-9]")

FEATURES = ("lexicon_rate", "lexicon_weight", "lexicon_evidence", "near_person_rate", "disguised_rate",
            "disguised_lexicon_rate", "capital_rate", "punctuation_rate", "symbol_rate", "digit_rate")


def stems(word: str) -> list[str]:
    """The lexicon forms a word can match: itself, and its beginnings of four to eight letters, marked ``+``."""
    return [word, *(word[:n] + "+" for n in range(STEM[0], min(STEM[1], len(word) - 1) + 1))]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of the forms that mark toxic texts, from rows (text, toxic) with label 0 or 1."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text"):
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update({s for w in set(_WORD.findall((text or "").lower())) for s in stems(w)})
            for toxic in seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(seen[toxic]), pa.string()), pa.array(list(seen[toxic].values()), pa.int64()),
                     pa.array([toxic] * len(seen[toxic]), pa.int32())], names=["form", "n", "toxic"])

    total = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return {}
    bad, good = (F.sum(F.when(F.col("toxic") == x, F.col("n")).otherwise(0)) for x in (1, 0))
    ratio = (F.col("bad") / total[1]) / ((F.col("good") + 1) / total[0])
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        count, "form string, n long, toxic int").groupBy("form").agg(bad.alias("bad"), good.alias("good")).where(
        F.col("bad") >= LEAST_TEXTS).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO).orderBy(
        F.desc("bad"), F.desc("ratio"), "form").limit(LEXICON).collect()
    return {r["form"]: math.log(r["ratio"]) for r in rows}


def text_features(text: str | None, lexicon: dict[str, float], starts: frozenset[str]) -> list[float]:
    """The features of one whole text, in the order of ``FEATURES``; all 0 without text.

    ``starts`` has the first letters of the lexicon's entries, as many as the shortest stem has.
    """
    text = text or ""
    lowered = text.lower()
    words = _WORD.findall(lowered)
    if not words:
        return [0.0] * len(FEATURES)

    def weight(word: str) -> float:
        return max(lexicon.get(s, 0.0) for s in stems(word)) if word[:STEM[0]] in starts else 0.0

    marked = {w: x for w in set(words) if (x := weight(w))}
    hits = [i for i, w in enumerate(words) if w in marked] if marked else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    disguised = _DISGUISED.findall(lowered)
    undone = sum(1 for w in disguised if weight(w.translate(SUBSTITUTES)))
    n, chars = len(words), len(text)
    return [len(hits) / n, sum(marked[words[i]] for i in hits) / n, sum(marked.values()), near / n,
            len(disguised) / n, undone / n, len(_CAPITALS.findall(text)) / chars,
            len(_PUNCTUATION.findall(text)) / chars, len(_SYMBOL.findall(text)) / chars,
            len(_DIGIT.findall(text)) / chars]


def features_of(text: Column, lexicon: dict[str, float]) -> Column:
    """The features of a text column as a vector."""
    starts = frozenset(form.rstrip("+")[:STEM[0]] for form in lexicon)

    @F.pandas_udf("array<double>")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicon, starts) for t in texts])

    # Not deterministic to Spark's optimizer, so that a filter on the score doesn't compute it twice.
    return array_to_vector(values.asNondeterministic()(text))


class ToxicityModel:
    """A fitted lexicon, trees and calibration; ``base`` is the score where no model could be fitted."""

    def __init__(self, lexicon: dict[str, float], trees, calibration, base: float):
        self.lexicon, self.trees, self.calibration, self.base = lexicon, trees, calibration, base

    def score(self, docs: DataFrame) -> DataFrame:
        """(row, score) for every row of ``docs``: the row as a struct, and its score from 0 to 1.

        NULL and empty texts are scored as well.
        """
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.base))
        raw = self.trees.transform(rows.withColumn("features", features_of(F.col("row.text"), self.lexicon)))
        fitted = self.calibration.transform(raw.select("row", vector_to_array("probability")[1].alias("raw")))
        return fitted.select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on documents with a label 0 or 1 (``labels``: doc_id, toxic), at most about ``rows`` of them.

    The rows are cut in three by a hash of doc_id: half for the lexicon, a
    quarter for the trees and a quarter for the calibration. Repeated labels of
    one document count once, toxic if any says so. Without both classes in
    each part the model scores every text with the share of toxic labels.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = marked.count()
    unit = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = marked.where(unit < min(1.0, rows / max(n, 1))).withColumn("toxic", F.col("toxic").cast("int"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(12))
    sample = Scratch(docs.sparkSession, "toxicity").save(
        docs.select("doc_id", "text").join(chosen, "doc_id").withColumn("part", part), "sample")
    counts = {(r[0], r[1]): r[2] for r in sample.groupBy(
        F.when(F.col("part") < 6, 0).when(F.col("part") < 9, 1).otherwise(2), "toxic").count().collect()}
    toxic = sum(v for (_, label), v in counts.items() if label)
    base = toxic / max(1, sum(counts.values()))
    if len(counts) < 6:
        return ToxicityModel({}, None, None, base)
    lexicon = learn_lexicon(sample.where(F.col("part") < 6))
    features = sample.where(F.col("part") >= 6).select(
        "part", F.col("toxic").cast("double").alias("label"), features_of(F.col("text"), lexicon).alias("features")
    ).persist()
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, maxBins=32, seed=7).fit(
        features.where(F.col("part") < 9).coalesce(4))
    raw = trees.transform(features.where(F.col("part") >= 9)).select(
        "label", vector_to_array("probability")[1].alias("raw"))
    # Many clean texts share one score; they are counted before they meet.
    counted = raw.groupBy("label", "raw").agg(F.count(F.lit(1)).cast("double").alias("rows"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score", weightCol="rows").fit(counted)
    features.unpersist()
    return ToxicityModel(lexicon, trees, calibration, base)


def reject_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = REJECT) -> DataFrame:
    """The documents scored under the threshold, with all their columns."""
    return model.score(docs).where(F.col("score") < threshold).select("row.*")
