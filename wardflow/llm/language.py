"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent n-grams (1 to 3 letters, words padded by
a blank) in order of frequency (Cavnar and Trenkle, "N-Gram-Based Text
Categorization", 1994). A text gets the language whose profile puts the
text's own most frequent n-grams least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import PIECE_BYTES, in_steps

PROFILE = 300
UNKNOWN = "und"

_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters


def grams(text: str) -> np.ndarray:
    """All n-grams of a text as integers: 21 bits a character, 1 being the blank around words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    coded = np.zeros(len(codes) + 2, np.int64)
    coded[1:-1] = np.where(letter, codes.astype(np.int64) + 2, 0)
    coded = coded[np.r_[True, (coded[1:] > 0) | (coded[:-1] > 0)]]  # one blank between words
    coded[coded == 0] = 1
    if len(coded) < 3:
        return np.empty(0, np.int64)
    two = (coded[:-1] << 21) | coded[1:]
    three = (two[:-1] << 21) | coded[2:]
    return np.concatenate([coded[coded > 1], two, three[coded[1:-1] > 1]])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text and how often each occurs; long texts are counted in pieces."""
    if len(text) <= PIECE_BYTES:
        return np.unique(grams(text), return_counts=True)
    kinds, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and text[end].isalpha():
            end += 1
        found, n = np.unique(grams(text[start:end]), return_counts=True)
        kinds, where = np.unique(np.concatenate([kinds, found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, n]), len(kinds)).astype(np.int64)
        start = end
    return kinds, counts


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, in order, from all rows with a text and a ``lang``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text"):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, group in texts.items():
                kinds, n = gram_counts("\n".join(group))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(kinds), pa.string()), pa.array(kinds),
                                                  pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    counts = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text").mapInArrow(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():  # ``size`` rows per language
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(p, np.int64) for lang, p in profiles.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is ``und`` for texts that are NULL or have no letter, and
    for all texts if there is no profile. ``score`` is 1 less the distance as
    a share of the largest possible one: 1 for the profile itself, 0 if no
    n-gram is known. Of equally close languages the first by name is taken.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.empty(0, np.int64)
    ranks = np.full((len(langs), len(known) + 1), -1, np.int64)
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        kinds, counts = gram_counts(text or "")
        if not len(kinds) or not langs:
            return UNKNOWN, 0.0
        top = kinds[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(known, top)
        at[at == len(known)] = 0
        at[known[at] != top] = len(known)
        place = ranks[:, at]
        distance = np.where(place < 0, size, np.abs(place - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(distance))
        return langs[best], 1.0 - float(distance[best]) / (size * len(top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text"):
            found = [judge(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
