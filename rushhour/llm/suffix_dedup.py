"""Remove later copies of long byte strings, keeping the first occurrence of each."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.llm.repeats import kept_tokens, repeated_windows

MATCH_BYTES = 100
ANCHOR_BYTES = 32

_CODES = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)


def _byte_codes(text: str) -> np.ndarray:
    return _CODES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]


def repeated_bytes(docs: DataFrame, match_bytes: int = MATCH_BYTES) -> DataFrame:
    """``(row, text, repeats)``: the byte strings of each text that start earlier in the corpus."""
    return repeated_windows(docs, _byte_codes, match_bytes, min(ANCHOR_BYTES, match_bytes // 3))


def _digest(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, repeats):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        kept = kept_tokens(len(data), found, MATCH_BYTES)
        spans = np.count_nonzero(~kept & np.r_[True, kept[:-1]]) if len(data) else 0
        rows.append((len(data), len(data) - np.count_nonzero(kept), spans, hashlib.sha256(data[kept].tobytes()).hexdigest()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_byte_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and a digest of what is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = repeated_bytes(docs.select("doc_id", "text"))
    digest = F.pandas_udf(_digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return found.select("row.doc_id", digest("text", "repeats").alias("d")).select("doc_id", "d.*")


def _cut(texts: pd.Series, repeats: pd.Series) -> pd.Series:
    def cut(text, found):
        if found is None:
            return text
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        kept = kept_tokens(len(data), found, MATCH_BYTES)
        # A character goes if any of its bytes does, so that what is left is valid text.
        first = np.flatnonzero((data & 0xC0) != 0x80)
        kept = np.repeat(np.logical_and.reduceat(kept, first), np.diff(np.r_[first, len(data)]))
        return data[kept].tobytes().decode()

    return pd.Series([cut(t, r) for t, r in zip(texts, repeats)], dtype=object)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with later copies of long strings cut out of ``text``.

    A document of which nothing but white space is left goes; one that had no text before stays.
    ``n_chars``, where present, follows the text.
    """
    # Spark would cut a deterministic column twice, once for the filter below and once for the result.
    cut = F.pandas_udf(_cut, "string").asNondeterministic()
    found = repeated_bytes(docs).select("row", "text", "repeats", cut("text", "repeats").alias("cut"))
    found = found.where("repeats is null or trim(cut) != ''")
    columns = {"text": F.col("cut"), "n_chars": F.when(F.col("repeats").isNull(), F.col("row.n_chars")).otherwise(F.length("cut")).cast("long")} if "n_chars" in docs.columns else {"text": F.col("cut")}
    return found.select(*[columns.get(n, F.col("row")[n]).alias(n) for n in docs.columns])
