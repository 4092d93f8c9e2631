"""Rule-based quality filtering with thresholds that follow the data.

Counts per document come first, then quantile sketches of its shares per
language and source. A document is kept if none of its shares lies far
above what is usual in its group. Sketches merge: those of a language are
made from those of its sources, and they can be stored and merged with the
sketches of later deliveries. The fewer documents a group has, the more
its thresholds lean on those of its language, and these on those of all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .text import WORD, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# Measures that mark poor text when they are high: the count, what it is divided by, and how much of it a text of
# usual size may have by chance. The last keeps clean texts where nearly all others have the same value, mostly 0.
MEASURES = {"symbol_share": ("n_symbols", "n_words", 2), "line_share": ("n_dup_lines", "n_lines", 2),
            "repeat_share": ("n_repeat_words", "n_words", 4 * WINDOW), "word_length": ("word_chars", "n_words", 100)}
SIZES = ("n_words", "n_lines")
# With so many documents, a group's own thresholds count as much as the wider ones; their part grows with the square.
EVEN_GROUP = 100
# A threshold lies so many interquartile ranges above the third quartile, or what may occur by chance if that is more.
REACH = 3.0


def with_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: words in runs of ``window`` words found twice or more.

    Runs are compared by 64-bit hashes. Sorting them brings equal ones
    together; texts without equal runs stop before that.
    """
    docs = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    last = F.size("hashes") - window + 1
    docs = docs.withColumn("runs", F.when(last >= 2, F.transform(
        F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("hashes", i, window))))).drop("hashes")
    docs = docs.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.col("runs")))
    docs = docs.withColumn("runs", F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    docs = docs.withColumn("same", F.zip_with(
        "runs", F.slice("runs", 2, F.size("runs")), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    docs = docs.withColumn("at", F.sort_array(F.transform(
        F.filter("runs", lambda r, k: F.get("same", k) | F.coalesce(F.get("same", k - 1), F.lit(False))),
        lambda r: r["i"])))
    covered = F.zip_with("at", F.slice("at", 2, F.size("at")),
                         lambda a, b: F.least(F.lit(window), F.coalesce(b - a, F.lit(window))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("runs", "same", "at")


def document_counts(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, beside doc_id, lang and source; all are 0 for NULL and empty texts."""
    docs = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", words_of(F.col("text"))).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)))
    return with_repeated_words(docs.select(
        "doc_id", "lang", "source", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")))


def _measures() -> dict[str, Column]:
    return {name: F.coalesce(F.try_divide(part, whole), F.lit(0.0)) for name, (part, whole, _) in MEASURES.items()}


def measure_sketches(counts: DataFrame) -> DataFrame:
    """Quantile sketches of measures and sizes for every language and source, with the number of documents.

    The sketches of several deliveries merge with ``kll_merge_agg_double``.
    """
    return counts.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[
        F.kll_sketch_agg_double(m).alias(name) for name, m in _measures().items()], *[
        F.kll_sketch_agg_double(F.col(size).cast("double")).alias(size) for size in SIZES])


def _thresholds() -> Column:
    def high(name: str) -> Column:
        _, whole, chance = MEASURES[name]
        quartile = F.kll_sketch_get_quantile_double(name, F.array(F.lit(0.25), F.lit(0.75)))
        size = F.greatest(F.lit(1.0), F.kll_sketch_get_quantile_double(whole, F.lit(0.25)))
        return quartile[1] + F.greatest(REACH * (quartile[1] - quartile[0]), chance / size)

    return F.struct(*[high(m).alias(m) for m in MEASURES])


def _leaning(n: str, own: Column, wider: Column) -> Column:
    """Thresholds of a group of ``n`` documents between its own and the wider ones, without a jump at any size."""
    part = 1 / (1 + F.pow(EVEN_GROUP / F.col(n), F.lit(2.0)))
    return F.struct(*[(part * own[m] + (1 - part) * wider[m]).alias(m) for m in MEASURES])


def group_thresholds(sketches: DataFrame) -> DataFrame:
    """The highest usual value of each measure per language and source.

    Small groups lean on the thresholds of their language, and small languages
    on those of all documents.
    """
    def merged(*by: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("n").alias("n"), *[
            F.kll_merge_agg_double(m).alias(m) for m in (*MEASURES, *SIZES)])

    own = sketches.select("lang", "source", "n", _thresholds().alias("own"))
    language = merged("lang").select(
        F.col("lang").alias("of_lang"), F.col("n").alias("n_lang"), _thresholds().alias("language"))
    everything = merged().select(_thresholds().alias("everything"))
    wider = _leaning("n_lang", F.col("language"), F.col("everything"))
    return own.join(language, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(everything)).select(
        "lang", "source", _leaning("n", F.col("own"), wider).alias("high"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts of under 20 words or with over 30% repeated
    words; ``kept`` is true for the others that stay at or below every
    threshold of their language and source. NULL languages and sources form
    groups of their own.
    """
    counts = Scratch(docs.sparkSession, "quality").save(document_counts(docs), "counts")
    usual = group_thresholds(measure_sketches(counts)).select(
        F.struct("lang", "source").alias("group"), "high")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    fits = reduce(Column.__and__, [m <= F.col("high")[name] for name, m in _measures().items()])
    return counts.join(usual, F.struct("lang", "source").eqNullSafe(F.col("group"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & fits).alias("kept"))
