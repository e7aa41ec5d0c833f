"""Column expressions over the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a run of other characters than ASCII white space.
WORD = r"[^ \t-\r]+"


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key() -> Column:
    """64-bit key of a document by ``doc_id`` and ``text``; never null, and equal for copies of a row."""
    return F.xxhash64("doc_id", "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def windows(items: Column, size: int, combine: Callable[[list[Column]], Column]) -> Column:
    """``combine`` of the items at each window of an array; null if that is shorter."""

    def found(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values) - size)
        return F.when(F.size(values) >= size, F.transform(starts, lambda i: combine([F.get(values, i + k) for k in range(size)])))

    return let(items, found)


def hashed_windows(words: Column, size: int) -> Column:
    """64-bit hashes of the windows of an array of words; null if that is shorter."""
    return windows(F.transform(words, lambda w: F.xxhash64(w)), size, lambda codes: F.xxhash64(*codes))
