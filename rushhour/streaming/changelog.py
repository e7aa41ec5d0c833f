"""Tables updated by micro-batches, stored as changelogs.

Each micro-batch writes its rows into its own ``_batch=<id>`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it. No table is ever read and rewritten in the
same job.

The log of a keyed table (``upsert_batch``) has two sides that take turns. A
side starts with the latest row of every key on the other one and then takes
the changes of the next batches; what it held before is no longer needed. So
the log grows with the number of keys, not of batches, and a batch replayed
after a failure finds all that it reads unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.sources.sinks import overwrite_table

BATCH, SIDE = "_batch", "_side"
BATCHES_PER_SIDE = 50


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's changed rows idempotently under ``_batch=<batch_id>``."""
    (
        batch.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    cols = [c for c in log.columns if c not in (BATCH, SIDE, *keys)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def upsert_batch(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], batches_per_side: int = BATCHES_PER_SIDE) -> None:
    """Store one micro-batch's changed rows, at most one for each of ``keys``, in the log at ``path``.

    Batches are numbered from 0 without gaps, as a stream numbers them. Every ``batches_per_side``
    of them the other side of the log takes over; read the table between two runs of the stream, or
    publish it, as a job that is reading then may miss the files replaced.
    """
    turn, place = divmod(int(batch_id), batches_per_side)
    side = f"{path}/{SIDE}={turn % 2}"
    if place:
        return write_batch(batch, batch_id, side)
    rows = batch.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
    if turn:
        before = batch.sparkSession.read.schema(rows.schema).parquet(f"{path}/{SIDE}={1 - turn % 2}")
        rows = rows.unionByName(_latest(before, keys).withColumn(BATCH, F.lit(int(batch_id) - 1).cast("bigint")))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BATCH).parquet(side)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: per key (NULL keys included), the row of the latest batch.

    One partial aggregation per key; the hot keys collapse before the shuffle.
    """
    return _latest(spark.read.parquet(path), keys)


def publish_latest(spark: SparkSession, path: str, keys: Sequence[str], out: str) -> DataFrame:
    """Store the current table at ``out``, one row per key, for readers that know nothing of batches.

    Run it after a scheduled run of the stream; it replaces the table published before.
    """
    overwrite_table(read_latest(spark, path, keys), out)
    return spark.read.parquet(out)


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Every row ever written, without the batch column (for append-only outputs)."""
    return spark.read.parquet(path).drop(BATCH)
