"""Words of whole texts, for the operators of this package.

A word is a run of characters other than the six ASCII white-space
characters, so words are the same whether a text is read as characters or
as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Long texts are taken apart in pieces of about so many bytes, to bound memory.
PIECE_BYTES = 1 << 20


def free_name(df: DataFrame, name: str) -> str:
    """The name for a helper column, with underscores before it while the DataFrame has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def words_of(text: Column) -> Column:
    """The text's words as an array; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    """Number of words of a whole text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_steps(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``limit`` bytes in a column, or one row."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, n in enumerate(sizes):
            if total + n > limit and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if len(sizes) > start:
            yield batch.slice(start)


def word_pieces(text: bytes, overlap: int, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The text's words in order, in lists of bounded length.

    Each list after the first starts with the last ``overlap`` words of the
    one before, so that every run of ``overlap + 1`` words lies whole in
    exactly one list. At least one list is returned.
    """
    if len(text) <= size:
        yield text.split()
        return
    tail: list[bytes] = []
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = tail + text[start:end].split()
        start = end
        if len(words) > overlap or start >= len(text):
            yield words
            tail = words[len(words) - overlap:] if overlap else []
        else:
            tail = words
