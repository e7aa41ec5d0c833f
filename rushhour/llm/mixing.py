"""Mix sources to target weights with exact quotas, dealt to shards by a splitting tree.

Every document has a place in a fixed random order of its source, and a block is a stretch of
that order. A source's quota of words becomes whole passes over its blocks plus a first part of
one more pass, cut to the word. The drawn blocks are then split recursively: each node of a
binary tree sends a random half of its blocks left, so the number of blocks that each source
has in a half is a multivariate hypergeometric draw, and the leaves are the output shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rushhour.llm.text_columns import word_count

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARD_BITS = 6
BLOCK_BITS = 8
SHARD_BYTES = 64 << 20
SEED = 17


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``(source, source_size, target)`` from the size of each source.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size by
    them. A target stops at ``max_repeats`` times its source; the excess is shared again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", weight[(F.row_number().over(order) - 1) % len(weights)])
    rows = rows.withColumn("cap", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    # A source is full if its cap is below the level at which all that are not yet full would stand.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("weight") * F.col("level"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * final).alias("target"))


def _deal_to_shards(draws: DataFrame, shard_bits: int) -> DataFrame:
    """Add ``shard`` to drawn blocks by halving every node of a binary tree at random."""
    draws = draws.withColumn("shard", F.lit(0))
    for depth in range(shard_bits):
        node = Window.partitionBy("shard")
        at = F.row_number().over(node.orderBy(F.xxhash64(F.lit(SEED + depth), "source", "block", "pass"), "source", "block", "pass"))
        draws = draws.withColumn("right", 2 * at > F.count("*").over(node) + (F.col("shard") + depth) % 2)
        draws = draws.select("source", "block", "pass", (F.col("shard") * 2 + F.col("right").cast("int")).alias("shard"))
    return draws


def plan_mix(
    sized: DataFrame,
    weights: tuple[int, ...] = SOURCE_WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shard_bits: int = SHARD_BITS,
    block_bits: int = BLOCK_BITS,
    document: str = "doc_id",
) -> DataFrame:
    """What the mix draws from each row of ``sized`` (``doc_id``, ``source``, ``size``, any others).

    Returns the input columns with ``mix``, a struct of ``source_size``, ``target`` and ``draws``:
    an array of ``(shard, place, words)``, one entry for each time the document is drawn, ``words``
    below ``size`` where the quota ends inside it. A source's drawn words equal its target to the
    word; rows that repeat a ``document`` share its place and may miss it by a word each. A null
    ``size`` counts as 0, and empty documents are never drawn. Only sizes and blocks are
    aggregated, and the documents themselves are not shuffled beyond the joins with those tables.
    """
    size = F.coalesce(F.col("size"), F.lit(0))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(document)), 1)
    block = F.shiftright(key, 63 - block_bits).cast("int")
    slim = sized.select("source", block.alias("block"), key.alias("key"), size.alias("size"))
    blocks = slim.groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.round(F.col("target")) / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    ).checkpoint()

    def same_source(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    in_order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    quotas = blocks.join(targets, same_source(blocks, targets)).select(
        blocks["*"], "passes", (F.col("rest") - F.coalesce(F.sum("words").over(in_order.partitionBy(blocks["source"])), F.lit(0))).alias("left")
    )
    # The block in which the last pass ends, and the document of it that is cut.
    ends = quotas.where("left > 0 and left < words").select("source", "block", "left")
    inside = slim.join(ends, same_source(slim, ends) & (slim["block"] == ends["block"])).select(slim["source"], "key", "size", "left")
    inside = inside.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
    upto = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("left", F.col("left") - F.coalesce(F.sum("size").over(upto), F.lit(0)))
    cut = inside.where("left > 0 and left <= size").select("source", F.col("key").alias("last_key"), (F.col("left") / F.col("size")).alias("share"))

    times = quotas.select("source", "block", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("pass"), "passes", "left", "words")
    drawn = times.where("words > 0 and (pass < passes or left > 0)").select("source", "block", "pass")
    dealt = _deal_to_shards(drawn, shard_bits).groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("dealt"))
    table = dealt.join(targets, same_source(dealt, targets)).select(dealt["*"], "passes")
    table = table.join(cut, same_source(table, cut), "left").select(table["*"], "last_key", "share")
    plan = F.struct("passes", "last_key", "share", "dealt")
    table = table.select(F.struct(F.col("source").alias("s"), F.col("block").alias("b")).alias("block_id"), plan.alias("plan"))
    totals = targets.select(F.struct(F.col("source").alias("s")).alias("source_id"), F.struct("source_size", "target").alias("total"))

    rows = sized.select(F.struct(*sized.columns).alias("row"), F.struct(F.col("source").alias("s")).alias("id_s"), F.struct(F.col("source").alias("s"), block.alias("b")).alias("id_b"), key.alias("key"), size.alias("size"))
    rows = rows.join(totals, rows["id_s"].eqNullSafe(totals["source_id"]), "left").join(table, rows["id_b"].eqNullSafe(table["block_id"]), "left")

    def words(draw: Column) -> Column:
        last = F.when(F.col("plan.last_key").isNull() | (F.col("key") < F.col("plan.last_key")), F.col("size"))
        last = last.when(F.col("key") == F.col("plan.last_key"), F.round(F.col("size") * F.col("plan.share")).cast("long")).otherwise(0)
        return F.when(draw["pass"] < F.col("plan.passes"), F.col("size")).otherwise(last)

    draws = F.transform("plan.dealt", lambda d: F.struct(d["shard"].alias("shard"), F.xxhash64("key", d["pass"]).alias("place"), words(d).alias("words")))
    draws = F.coalesce(F.filter(draws, lambda d: d["words"] > 0), F.array().cast("array<struct<shard:int,place:bigint,words:bigint>>"))
    return rows.select("row.*", F.struct("total.source_size", "total.target", draws.alias("draws")).alias("mix"))


def _document() -> Column:
    """What tells documents apart: the id, or a hash of the text where there is none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("document")


def mix_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all documents takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select("doc_id", _document(), "source", word_count("text").alias("size")).checkpoint()
    taken = F.aggregate("mix.draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return plan_mix(sized, document="document").select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix itself: ``docs`` with one row for each draw, ``shard`` and random ``place`` in it.

    Texts stay whole: the document in which a quota ends is written if that comes nearer to the
    target than leaving it out. Rows of a shard lie together, in the order of ``place``. Shards hold about
    :data:`SHARD_BYTES` of text each, so their number grows with the documents. Columns of ``docs`` named
    ``shard`` or ``place`` give way to these.
    """
    names = [n for n in docs.columns if n not in ("shard", "place")]
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(0, math.ceil(math.log2(max(total, 1) / SHARD_BYTES)))
    wide = docs.select(_document(), "source", word_count("text").alias("size"), F.struct(*names).alias("doc"))
    plan = plan_mix(wide, shard_bits=shard_bits, block_bits=max(BLOCK_BITS, shard_bits + 4), document="document")
    drawn = plan.select("doc", "size", F.explode("mix.draws").alias("draw")).where("2 * draw.words >= size")
    kept = [F.col("doc")[n].alias(n) for n in names]
    return drawn.select(*kept, "draw.shard", "draw.place").repartition("shard").sortWithinPartitions("shard", "place")
