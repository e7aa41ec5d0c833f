"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

Distinct fingerprints are dealt into buckets whose members agree on a block of bits; two
fingerprints within the distance agree on at least one block, so they meet in some bucket.
Inside a task the bucket members are sorted by Gray rank and indexed as a tree: a node holds the
bits that all of its members share, and a pair of nodes whose shared bits already differ too
often is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.llm.text_columns import document_key
from rushhour.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_ROWS = 50_000
FANOUT = 8
PAIRS_AT_ONCE = 1 << 18
_KEY = "document key"

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_OFFSETS = np.arange(8, dtype=np.int64) * 256


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are runs of other characters than ASCII white space, A-Z lower-cased; a text shorter
    than a shingle counts as one shingle. A bit is set if over half of the shingle hashes set it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    cells = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _OFFSETS).ravel(), minlength=2048)
    ones = np.einsum("ij,jk->ik", cells.reshape(8, 256), _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def simhash_column(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Signed 64-bit fingerprint column."""
    return F.pandas_udf(
        lambda texts: pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64"), "long"
    )(text)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray-code order."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(bucket: np.ndarray, prints: np.ndarray):
    """Tree over fingerprints sorted by (bucket, Gray rank): per level (ones, zeros, first child)."""
    levels = [(prints, ~prints, None)]
    while True:
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        if len(starts) == len(bucket):
            return levels
        size = np.diff(np.r_[starts, len(bucket)])
        place = np.arange(len(bucket)) - np.repeat(starts, size)
        first = np.flatnonzero(place % FANOUT == 0)
        ones, zeros, _ = levels[-1]
        levels.append((np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first), np.r_[first, len(bucket)]))
        bucket = bucket[first]


def linked_pairs(bucket: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of one bucket within ``distance`` bits, in bounded batches."""
    levels = _levels(bucket, prints)
    top = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, top[i : i + PAIRS_AT_ONCE], top[i : i + PAIRS_AT_ONCE]) for i in range(0, len(top), PAIRS_AT_ONCE)]
    while stack:
        level, a, b = stack.pop()
        ones, zeros, children = levels[level]
        apart = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
        a, b = a[apart <= distance], b[apart <= distance]
        if level == 0:
            yield a[a != b], b[a != b]
            continue
        wide_a, wide_b = children[a + 1] - children[a], children[b + 1] - children[b]
        for i in range(0, len(a), PAIRS_AT_ONCE // FANOUT**2):
            part = slice(i, i + PAIRS_AT_ONCE // FANOUT**2)
            count = (wide_a * wide_b)[part]
            pair = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            left = children[a[part]][pair] + place // wide_b[part][pair]
            right = children[b[part]][pair] + place % wide_b[part][pair]
            keep = left <= right
            stack.append((level - 1, left[keep], right[keep]))


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each pair; a label is the component's smallest index."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _bucket_links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Per task: each fingerprint with a fingerprint of its component, at most one link for each row."""
    rows = pd.concat([pd.DataFrame({"mask": [], "bits": [], "print": []}, dtype="int64"), *batches])
    mask, bits, prints = (rows[c].to_numpy("int64").view(np.uint64) for c in ("mask", "bits", "print"))
    if not len(prints):
        return
    order = np.lexsort((gray_rank(prints), bits, mask))
    mask, bits, prints = mask[order], bits[order], prints[order]
    new = np.r_[True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])]
    labels = np.arange(len(prints))
    for a, b in linked_pairs(np.cumsum(new), prints, distance):
        labels = _join_labels(labels, a, b)
    linked = labels != np.arange(len(prints))
    yield pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[labels[linked]].view(np.int64)})


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` equal shares of its free bits added."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[len(free) * p // parts : len(free) * (p + 1) // parts]) for p in range(parts)]


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints (column ``print``) within ``distance`` bits.

    A bucket above ``bucket_rows`` is dealt again by its free bits, which loses no pair: those
    bits differ in at most ``distance`` places too. At most one link for each bucket row is returned.
    """
    masks, waiting, done = [0], prints.select(F.lit(0).cast("long").alias("mask"), "print"), []
    while masks:
        deal = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(s)) for s in _split_mask(m, distance + 1)]))])
        dealt = waiting.select(F.explode(deal[F.col("mask")]).alias("mask"), "print").withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))
        masks = [s for m in masks for s in _split_mask(m, distance + 1)]
        sizes = dealt.groupBy("mask", "bits").count().where(F.col("count") > bucket_rows).drop("count").checkpoint()
        if len(masks) > 256 or sizes.isEmpty():
            done.append(dealt)
            break
        done.append(dealt.join(sizes, ["mask", "bits"], "left_anti"))
        waiting = dealt.join(sizes, ["mask", "bits"], "left_semi").select("mask", "print")
    buckets = done[0]
    for more in done[1:]:
        buckets = buckets.unionByName(more)
    return buckets.repartition("mask", "bits").mapInPandas(lambda rows: _bucket_links(rows, distance), "a long, b long")


def _first_of_groups(prints: DataFrame, order: Column, distance: int, bucket_rows: int) -> DataFrame:
    """``(print, first)``: the smallest ``order`` in the group of each fingerprint."""
    nodes = prints.groupBy("print").agg(F.min(order).alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(nodes, distance, bucket_rows))
    labelled = nodes.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("first"))
    return labelled.drop("first").join(smallest, "root").select("print", "first")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """One row ``(doc_id, print, component_id)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``distance``
    differing bits. Null and wordless texts have fingerprint 0 and link like any other.
    """
    prints = docs.select("doc_id", simhash_column("text", shingle_words).alias("print")).checkpoint()
    members = _first_of_groups(prints, F.col("doc_id"), distance, bucket_rows).withColumnRenamed("first", "component_id")
    return prints.join(members, "print").select("doc_id", "print", "component_id")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest ``doc_id``, null last.

    Of rows that repeat both id and text one stays.
    """
    prints = docs.select("doc_id", document_key().alias("key"), simhash_column("text").alias("print")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = _first_of_groups(prints, order, MAX_DISTANCE, BUCKET_ROWS).select("first.key").distinct()
    copies = prints.groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("repeated"))
    first = first.join(copies, "key", "left").checkpoint()
    rows = docs.withColumn(_KEY, document_key())

    def chosen(keys: DataFrame) -> DataFrame:
        return rows.join(keys, rows[_KEY] == keys["key"], "left_semi")

    kept = chosen(first.where("repeated is null"))
    repeated = first.where("repeated")
    # Only texts that were given more than once are shuffled.
    if not repeated.isEmpty():
        kept = kept.unionByName(chosen(repeated).dropDuplicates([_KEY]))
    return kept.drop(_KEY)
