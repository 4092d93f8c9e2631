"""Find documents that hold benchmark items, paraphrased ones included.

Latent semantic retrieval and a search for exact copies propose, exact checks decide:

1. Document frequencies of the benchmark's words over all documents give
   the TF-IDF weights.
2. A randomised SVD (Halko, Martinsson and Tropp, 2011) of the benchmark's
   TF-IDF passages, computed where the passages lie, gives one latent space
   of fixed rank, however many passages there are.
3. Every passage of every document is compared with the items' passages by
   cosine in that space, where texts are close that share much of their
   meaning-bearing words, in any order.
4. Wherever an item's rarest word occurs, the words around it are compared
   with the item, so that no exact copy depends on a cosine.
5. Candidates stay if the longest common subsequence with the item covers
   enough of it, or, for paraphrases, less of it together with the answer.

All that is sent to the executors grows with the benchmark, not with the
documents. Documents are read whole and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

# Passages are so many words long and start at every half of that.
PASSAGE = 64
# Directions of the latent space.
RANK = 96
# Cosine from which an item is checked word by word. Unrelated passages have cosines of 0.1 or so.
CANDIDATE = 0.35
# Share of the item's words, in order, that makes a leak; and the one that does so if the answer is there too.
COPIED = 0.75
PARAPHRASED = 0.5
# Without an answer column, an item's last words stand for its answer.
ANSWER_WORDS = 5
# Fewer words in order occur by chance, so that they make a leak only as an exact copy of a whole item.
LEAST_WORDS = 8

_BLANKS = bytes(32 if chr(i) in "\t\n\r\x0b\x0c!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))
LEAK = "array<struct<item_id: bigint, similarity: double, overlap: double, answer_found: boolean>>"


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_BLANKS).split()


def common_words_in_order(masks: dict[bytes, int], length: int, words: list[bytes]) -> int:
    """Length of the longest common subsequence, the item given by the bit positions of its words."""
    full = free = (1 << length) - 1
    for word in words:
        if mask := masks.get(word):
            used = free & mask
            free = ((free + used) | (free - used)) & full
    return length - free.bit_count()


def document_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Number of documents with each word of the vocabulary (numbered from 1); entry 0 counts all documents."""
    size = len(vocabulary) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        known = vocabulary.keys()
        for batch in batches:
            total[0] += batch.num_rows
            for text in batch.column("text"):
                found = known & set(plain_words(text.as_py()))
                total[[vocabulary[w] for w in found]] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    out = np.zeros(size, np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(
            F.sum("n").alias("n")).collect():  # one row per word of the benchmark
        out[row["word"]] = row["n"]
    return out


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int = RANK, seed: int = 11) -> np.ndarray:
    """Right singular vectors (words x rank) of the passages' TF-IDF matrix, by randomised subspace iteration.

    ``passages`` has one array of word numbers per row. Each step multiplies
    the matrix and its transpose with a thin one where the rows lie and adds
    up the partitions' results.
    """
    size = len(weights)

    def times(thin: np.ndarray, project: bool) -> np.ndarray:
        def part(rows) -> Iterator[np.ndarray]:
            total = np.zeros((thin.shape[1] if project else size, thin.shape[1]))
            for row in rows:
                words, n = np.unique(np.array(row[0], np.int64), return_counts=True)
                values = n * weights[words]
                values = values / (np.linalg.norm(values) or 1.0)
                image = values @ thin[words]
                if project:
                    total += np.outer(image, image)
                else:
                    total[words] += np.outer(values, image)
            yield total

        return passages.rdd.mapPartitions(part).treeReduce(np.add)

    wide = min(size, rank + 10)
    basis = np.random.default_rng(seed).standard_normal((size, wide))
    for _ in range(2):
        basis, _ = np.linalg.qr(times(basis, project=False))
    values, vectors = np.linalg.eigh(times(basis, project=True))
    kept = [i for i in np.argsort(-values)[:rank] if values[i] > 1e-9 * values.max()]
    return basis @ vectors[:, kept]


def numbered_passages(benchmark: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per passage of the benchmark's texts: the numbers of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[vocabulary[w] for w in passage] for text in batch.column("text").to_pylist()
                     for passage in passages_of(plain_words(text))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], names=["words"])

    return benchmark.select("text").mapInArrow(run, "words array<long>")


def passages_of(words: list) -> list[list]:
    """An item's passages; the last one may be up to half a passage longer than it would be in a document."""
    return [words[i:i + PASSAGE] for i in range(0, max(1, len(words) - PASSAGE // 2), PASSAGE)] if len(words) else []


class LeakFinder:
    """The searchable benchmark: its words' latent vectors, its passages, and the items' words."""

    def __init__(self, items: list[tuple[int, list[bytes], list[bytes]]], vocabulary: dict[bytes, int],
                 weights: np.ndarray, space: np.ndarray):
        self.vocabulary = vocabulary
        # A word's weighted latent vector, and last its squared weight, which adds up to a passage's squared length.
        self.vectors = np.hstack([space * weights[:, None], weights[:, None] ** 2]).astype(np.float32)
        self.items, self.owners, queries = [], [], []
        # Per word: the items whose rarest word it is, with its place.
        self.rarest: dict[int, list[tuple[list[bytes], int, int]]] = {}
        for at, (item_id, words, answer) in enumerate(items):
            masks: dict[bytes, int] = {}
            for i, word in enumerate(words):
                masks[word] = masks.get(word, 0) | 1 << i
            self.items.append((item_id, masks, len(words), b" %b " % b" ".join(answer) if answer else b""))
            ids = np.array([vocabulary[w] for w in words], np.int64)
            place = int(np.argmax(weights[ids]))
            self.rarest.setdefault(int(ids[place]), []).append((words, place, at))
            for passage in passages_of(ids):
                self.owners.append(at)
                queries.append(self.vectors[passage].sum(axis=0))
        self.usual = float(np.mean([self.vectors[vocabulary[w], -1] for _, words, _ in items for w in words])) if items else 0.0
        # An item alone has a cosine of 1 with itself, however little of it the space keeps.
        sums = np.array(queries).reshape(len(queries), self.vectors.shape[1])
        kept = np.maximum((sums[:, :-1] ** 2).sum(axis=1), 1e-9)
        self.queries = (sums[:, :-1] * (np.sqrt(sums[:, -1]) / kept)[:, None]).T
        self.is_rarest = np.zeros(len(weights), bool)
        self.is_rarest[list(self.rarest)] = True

    @staticmethod
    def _directions(sums: np.ndarray) -> np.ndarray:
        """Latent vectors over the length of the whole TF-IDF vectors, so that what the space leaves out counts."""
        return sums[:, :-1] / np.sqrt(np.maximum(sums[:, -1:], 1e-9))

    def _copies(self, words: list[bytes], ids: np.ndarray) -> set[tuple[int, int]]:
        """Where exact copies of items start, with the item."""
        found = set()
        for at in np.flatnonzero(self.is_rarest[ids]).tolist():
            for item, place, number in self.rarest[int(ids[at])]:
                start = at - place
                if start >= 0 and words[start:start + len(item)] == item:
                    found.add((start, number))
        return found

    def _cosines(self, ids: np.ndarray) -> np.ndarray:
        """Cosine of every passage of a text with every passage of the benchmark."""
        half = PASSAGE // 2
        known = np.flatnonzero(ids)
        blocks = np.zeros((len(ids) // half + 2, self.vectors.shape[1]), np.float32)
        block, first = np.unique(known // half, return_index=True)
        blocks[block] = np.add.reduceat(self.vectors[ids[known]], first, axis=0)
        # Words that no item has add to a passage's length like the items' own do on average.
        blocks[:, -1] += self.usual * np.bincount(np.flatnonzero(ids == 0) // half, minlength=len(blocks))
        return self._directions(blocks[:-1] + blocks[1:]) @ self.queries

    def leaks(self, text: str | None) -> list[dict]:
        """The items that a whole text holds, each with the values of its best passage."""
        words = plain_words(text)
        if not words or not self.items:
            return []
        half = PASSAGE // 2
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        if not ids.any():
            return []
        best: dict[int, dict] = {}
        cosines = self._cosines(ids)
        for passage, query in np.argwhere(cosines >= CANDIDATE):
            item_id, masks, length, answer = self.items[self.owners[query]]
            around = words[max(0, passage * half - length):passage * half + PASSAGE + length]
            present = 0  # no subsequence is longer than the item's words that occur at all
            for word in masks.keys() & set(around):
                present |= masks[word]
            least = max(LEAST_WORDS, PARAPHRASED * length)
            if present.bit_count() < least:
                continue
            common = common_words_in_order(masks, length, around)
            if common < least or common / length <= best.get(item_id, {"overlap": 0})["overlap"]:
                continue
            answered = bool(answer) and answer in b" %b " % b" ".join(around)
            if common >= COPIED * length or answered:
                best[item_id] = {"item_id": item_id, "similarity": min(1.0, float(cosines[passage, query])),
                                 "overlap": common / length, "answer_found": answered}
        for start, number in self._copies(words, ids):
            item_id, _, length, answer = self.items[number]
            of_item = [q for q, owner in enumerate(self.owners) if owner == number]
            best[item_id] = {"item_id": item_id, "similarity": min(1.0, float(cosines[start // half, of_item].max())),
                             "overlap": 1.0, "answer_found": answer in b" %b " % b" ".join(words[start:start + length + PASSAGE])}
        return list(best.values())


def prepare(docs: DataFrame, benchmark: DataFrame) -> LeakFinder:
    """Weigh the benchmark's words over all documents and fit the latent spaces.

    ``benchmark`` has item_id, text and, if known, answer. Items without an
    id or without words are not searched for. A leak that is no exact copy
    needs ``LEAST_WORDS`` words of the item in order; an item of one word is
    found wherever that word occurs. The benchmark's texts are held in memory.
    """
    answers = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = []
    for row in benchmark.where(F.col("item_id").isNotNull()).select(
            F.col("item_id").cast("long"), "text", answers.cast("string")).distinct().orderBy("item_id", "text").collect():
        words = plain_words(row[1])
        if words:
            items.append((row[0], words, plain_words(row[2]) or words[-ANSWER_WORDS:]))
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, words, _ in items for w in words}), 1)}
    if not items:
        return LeakFinder([], {}, np.zeros(1), np.zeros((1, 1)))
    counts = document_frequencies(docs, vocabulary)
    weights = np.log((1 + counts[0]) / (1 + counts)) + 0.1
    weights[0] = 0.0
    passages = Scratch(docs.sparkSession, "leaks").save(numbered_passages(
        benchmark.where(F.col("item_id").isNotNull()), vocabulary), "passages")
    return LeakFinder(items, vocabulary, weights, latent_space(passages, weights))


def find_leaks(docs: DataFrame, finder: LeakFinder) -> DataFrame:
    """(row, leaks) for every row of ``docs``: the row as a struct, and the benchmark items its text holds."""
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    @F.pandas_udf(LEAK)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.leaks(t) for t in texts])

    # Not deterministic to Spark's optimizer, so that a filter on the leaks doesn't search twice.
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn(
        "leaks", leaks.asNondeterministic()(F.col("row.text")))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, similarity, overlap, answer_found."""
    found = find_leaks(docs, prepare(docs, benchmark))
    return found.select(F.col("row.doc_id").alias("doc_id"), F.inline("leaks"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return find_leaks(docs, prepare(docs, benchmark)).where(F.size("leaks") == 0).select("row.*")
