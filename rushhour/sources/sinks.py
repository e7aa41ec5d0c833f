"""Parquet sinks for the layers.

Pipelines replace their layer by default, so a rerun never adds rows; append
stays available for incremental loads.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Partitions that one task keeps open at once; a task with more of them sorts its other rows first.
OPEN_PARTITIONS = 16
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks with few partitions write them side by side instead of sorting all rows first."""
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, max(OPEN_PARTITIONS, int(before)))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str = "year_partition",
    mode: str = "overwrite",
    compression: str = "snappy",
) -> None:
    """Parquet with one folder per value of ``by``.

    The ``rebalance`` hint lets adaptive execution split a large year into
    many similar-sized files instead of sending it to one task, as a hash
    repartition on a handful of years would.
    """
    with _unsorted_writes(df.sparkSession):
        df.hint("rebalance", by).write.mode(mode).option("compression", compression).partitionBy(by).parquet(path)


def write_years(df: DataFrame, path: str, by: str = "year_partition", mode: str = "overwrite", compression: str = "snappy") -> None:
    """Parquet with one folder per year, each task writing the rows it has read.

    A layer has few years, so rows are neither shuffled nor sorted for it: a task
    writes one file for each year among its rows.
    """
    with _unsorted_writes(df.sparkSession):
        df.write.mode(mode).option("compression", compression).partitionBy(by).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, by: str = "year_partition", compression: str = "snappy"
) -> None:
    """Replace only the partitions of ``by`` that ``df`` has rows for.

    Each task writes the rows it has read. Rows read from a table that is stored by ``by``
    are together already, so they are not shuffled again.
    """
    with _unsorted_writes(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", compression)
            .partitionBy(by)
            .parquet(path)
        )


def append_run(df: DataFrame, path: str, run: str, compression: str = "snappy") -> None:
    """Add the rows of one run to the table at ``path`` and leave its other files alone.

    ``run`` is a partition folder such as ``run_month=2024-06-01``. It holds ``_SUCCESS`` once it is
    complete; writing a run again replaces what a stopped attempt left.
    """
    overwrite_table(df, f"{path}/{run}", compression)


def overwrite_table(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Unpartitioned Parquet, replacing whatever the target held."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
