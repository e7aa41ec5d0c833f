"""Remove passages of 20 words that occur earlier in the corpus, by level-wise doubling.

The search starts at windows of five words. Only windows that repeat at that length are extended,
to ten words and then to twenty, and only what still repeats there is removed. Of the five-word
windows inside a twenty-word one it is enough to follow the one with the smallest hash: if the
long window repeats, so does that one.
"""

from __future__ import annotations

import hashlib
from itertools import compress, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.llm.repeats import kept_tokens, repeated_windows

WINDOW_WORDS = 20
FIRST_LEVEL_WORDS = 5


def _word_codes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), np.uint64, len(words))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(row, text, repeats)``: the 20-word windows of each text that start earlier in the corpus."""
    return repeated_windows(docs, _word_codes, WINDOW_WORDS, FIRST_LEVEL_WORDS)


def _digest(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, repeats):
        words = (text or "").encode("utf-8", "replace").split()
        kept = words if found is None else list(compress(words, kept_tokens(len(words), found, WINDOW_WORDS)))
        rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])


def repeated_passage_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of what is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    digest = F.pandas_udf(_digest, "n_words long, n_removed long, kept_sha256 string")
    found = repeated_passages(docs.select("doc_id", "text"))
    return found.select("row.doc_id", digest("text", "repeats").alias("d")).select("doc_id", "d.*")
