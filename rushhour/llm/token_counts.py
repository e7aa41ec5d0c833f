"""Count a text's tokens without encoding it: a table of pre-token lengths, then worker caches.

A byte-level BPE tokenizer encodes each pre-token alone, so a text has as many tokens as its
pre-tokens together. The vocabulary holds the strings that are frequent in any text; their
lengths are broadcast as one small table. Other pre-tokens are encoded once by each worker,
which keeps their lengths for later texts. No pre-token is ever shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKEN_LIMIT = 512
CACHED_PIECES = 500_000
CACHED_LENGTH = 64

# The split pattern of byte-level BPE.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


class PieceLengths(dict):
    """Tokens of each pre-token: the frequent ones, and a bounded number of others as they come."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: str) -> int:
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) >= len(self.frequent) + CACHED_PIECES:
            self.clear()
            self.update(self.frequent)
        if len(piece) <= CACHED_LENGTH:
            self[piece] = count
        return count


def load_tokenizer(definition: str) -> Tokenizer:
    """A byte-level BPE tokenizer from its JSON text, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the vocabulary entries that are one pre-token each."""
    tokenizer = load_tokenizer(definition)
    special = {t["content"] for t in json.loads(definition)["added_tokens"]}
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    whole = [t for t in texts if t not in special and "�" not in t and PIECES.findall(t) == [t]]
    return {t: len(e.ids) for t, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


def text_counter(definition: str, frequent: dict[str, int]) -> Callable[[str | None], int]:
    """Function that counts a text's tokens; null has none."""
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    lengths = PieceLengths(load_tokenizer(definition), frequent)

    def count(text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in special):  # these split a text in the tokenizer's own way
            return len(lengths.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(lengths.__getitem__, PIECES.findall(text)))

    return count


_counters: dict[str, Callable[[str | None], int]] = {}


def token_count(spark: SparkSession, text: str | Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text column under a byte-level BPE tokenizer (``tokenizers`` JSON file)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    name = hashlib.sha256(definition.encode()).hexdigest()
    table = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if name not in _counters:  # kept by the worker for its later tasks
            _counters[name] = text_counter(*table.value)
        for texts in batches:
            yield pd.Series([_counters[name](t) for t in texts], dtype="int64")

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it passes :data:`TOKEN_LIMIT`.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_count(spark, "text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
