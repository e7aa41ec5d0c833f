"""Merge the small files that incremental runs leave in a partitioned layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.sources.sinks import overwrite_table
from rushhour.sources.tables import path_exists

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20
COPYING, DONE = "copying", "done"


def data_files(spark: SparkSession, table: str, by: str = "year_partition") -> DataFrame:
    """``(folder, n_files, n_bytes, state)`` for each partition folder of a stored table; ``state`` changes with its files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(table)
    folder = F.regexp_extract("path", rf"/({by}=[^/]*)/[^/]*$", 1)
    return files.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"), F.sum(F.xxhash64("path", "length").cast("decimal(38,0)")).cast("string").alias("state")
    )


def _copy(spark: SparkSession, source: str, target: str, n_files: int) -> None:
    """Replace ``target`` by the rows of ``source`` in ``n_files`` files; ``RuntimeError`` if any row is missing."""
    overwrite_table(spark.read.parquet(source).coalesce(n_files), target)
    before, after = spark.read.parquet(source).count(), spark.read.parquet(target).count()
    if before != after:
        raise RuntimeError(f"{source} has {before} rows, its copy {target} has {after}")


def compact_partitions(spark: SparkSession, table: str, work: str, target_bytes: int = TARGET_BYTES, by: str = "year_partition") -> DataFrame:
    """Rewrite each partition of ``table`` into as few files of about ``target_bytes`` as it needs.

    Returns ``(year_partition, n_rows, files_before, files_after)``. A partition is first copied to
    ``work``, and replaced only when the copy has all its rows. A run that was stopped while replacing
    goes on from the copy, so give the same ``work`` again, and let nothing else write to the table until
    then. Partitions whose files are as an earlier run left them are not rewritten.
    """
    rows = []
    stopped = {r["folder"]: r for r in _notes(spark, work) if r["phase"] == COPYING}
    found = {r["folder"]: r for r in data_files(spark, table, by).collect()}  # one row for each partition
    settled = {(r["folder"], r["state"]) for r in _notes(spark, work) if r["phase"] == DONE}
    for folder in sorted(found.keys() | stopped.keys()):
        stored, copied = f"{table}/{folder}", f"{work}/copies/{folder}"
        if folder in stopped:
            n_files, needed = stopped[folder]["n_files"], stopped[folder]["needed"]
        else:
            n_files = found[folder]["n_files"]
            needed = min(n_files, -(-found[folder]["n_bytes"] // target_bytes))
        if folder in stopped or needed < n_files and (folder, found[folder]["state"]) not in settled:
            if folder not in stopped:
                _copy(spark, stored, copied, needed)
                _note(spark, work, folder, COPYING, n_files, needed, "")
            _copy(spark, copied, stored, needed)
            now = data_files(spark, table, by).where(F.col("folder") == folder).first()
            _note(spark, work, folder, DONE, now["n_files"], needed, now["state"])
            log.info("%s: %d files merged into %d", folder, n_files, now["n_files"])
        after = data_files(spark, table, by).where(F.col("folder") == folder).first()["n_files"]
        value = folder.split("=", 1)[1]
        rows.append((None if value.startswith("__HIVE") else int(value), spark.read.parquet(stored).count(), n_files, after))
    return spark.createDataFrame(rows, f"{by} int, n_rows bigint, files_before bigint, files_after bigint")


def _note(spark: SparkSession, work: str, folder: str, phase: str, n_files: int, needed: int, state: str) -> None:
    row = spark.createDataFrame([(folder, phase, n_files, needed, state)], "folder string, phase string, n_files int, needed int, state string")
    overwrite_table(row.coalesce(1), f"{work}/notes/{folder.replace('=', '-')}")


def _notes(spark: SparkSession, work: str) -> list:
    """What is noted of each partition, one row each; notes that were not finished do not count."""
    if not path_exists(spark, f"{work}/notes"):
        return []
    notes = spark.read.schema("folder string, phase string, n_files int, needed int, state string").option("recursiveFileLookup", "true")
    return notes.parquet(f"{work}/notes").collect()
