"""Find benchmark items inside documents: size-partitioned MinHash search, then an exact check.

Items are partitioned by their number of shingles, and each partition has its own sketch width.
An item's sketch holds its smallest shingle hashes. The width is chosen so that a document that
contains the required share of the item must hold at least one hash of the sketch, however long
the document is; so the search misses nothing, and the exact check removes what it found by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.llm.text_columns import document_key, hashed_windows, let, windows

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BROADCAST_ROWS = 1_000_000


def words(text: str | Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"))


def _shingles(text_words: Column, size: int) -> Column:
    return windows(text_words, size, lambda w: F.concat_ws(" ", *w))


def _of_item(item_words: Column, found: Callable[[Column, int], Column]) -> Column:
    """``found`` for each shingle of an item; an item of fewer words than a shingle is one as a whole."""
    whole = [F.when(F.size(item_words) == n, found(item_words, n)) for n in range(1, SHINGLE_WORDS)]
    return F.array_distinct(F.coalesce(found(item_words, SHINGLE_WORDS), *whole))


def _of_document(text: str | Column, found: Callable[[Column, int], Column], sizes: list[int]) -> Column:
    """``found`` for each run of words of the given ``sizes`` in a document."""
    return let(words(text), lambda w: F.flatten(F.filter(F.array(*[found(w, n) for n in sizes]), lambda a: a.isNotNull())))


def _sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """``(item_id, hash)``: the sketch of every item, as wide as its size partition needs."""
    hashed = items.select("item_id", F.array_sort(_of_item(F.col("words"), hashed_windows)).alias("hashes"))
    largest = F.pow(2, F.ceil(F.log2(F.size("hashes") + 1)))
    width = F.floor(largest * (1 - min_containment) + 1e-9).cast("int") + 1
    return hashed.select("item_id", F.explode(F.slice("hashes", F.lit(1), width)).alias("hash"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each item of which a document holds the given share.

    Containment is the share of the item's distinct five-word shingles that the document has; an item
    of fewer words is one shingle. Items and documents without a word, or with null text or id, are in
    no pair; repeated rows give one pair. The sketches are broadcast only after a count proves them small.
    """
    items = benchmark.where("item_id is not null").select("item_id", words("text").alias("words")).where(F.size("words") > 0).distinct()
    sizes = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()) or [SHINGLE_WORDS]
    sketches = _sketches(items, min_containment).groupBy("hash").agg(F.collect_set("item_id").alias("item_ids")).checkpoint()
    if sketches.count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    hashes = texts.select("doc_id", F.explode(_of_document("text", hashed_windows, sizes)).alias("hash"))
    found = hashes.join(sketches, "hash").select("doc_id", F.explode("item_ids").alias("item_id")).distinct()
    wanted = found.join(items.select("item_id", _of_item(F.col("words"), _shingles).alias("asked")), "item_id")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "asked")).alias("items")).checkpoint()

    # A document keeps only shingles that one of its items has, before there is a row for each item.
    there = F.array_intersect(F.flatten("items.asked"), _of_document("text", _shingles, sizes))
    pairs = texts.join(wanted, "doc_id").select("doc_id", there.alias("there"), "items").select("doc_id", "there", F.inline("items"))
    share = F.size(F.array_intersect("asked", "there")) / F.size("asked")
    return pairs.groupBy("doc_id", "item_id").agg(F.max(share).alias("containment")).where(F.col("containment") >= min_containment)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share found."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item, whether they have an id or not.

    An item of fewer than five words removes nothing, as phrases that short stand in clean text too.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet").where(F.size(words("text")) >= SHINGLE_WORDS)
    leaks = find_leaks(docs.select(document_key().alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, document_key() == leaks["leaked"], "left_anti")
