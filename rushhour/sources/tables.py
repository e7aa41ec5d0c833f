"""Parquet tables, the input folder and the working folder of a job."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table; ``key=value`` folders come back as partition columns."""
    return spark.read.parquet(path)


def read_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.parquet`` file under ``root``, with no partition columns added.

    Raises ``FileNotFoundError`` when the tree holds no Parquet file.
    """
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no Parquet files under {root}")
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        return reader.parquet(root)
    except Exception as exc:
        raise FileNotFoundError(f"no Parquet files under {root}") from exc


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported URI)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder for layers and state under the cluster's shared checkpoint folder.

    The base is ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    it must be shared storage every executor can reach. ``fresh`` appends a
    unique run id so concurrent runs never collide.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and state")
    segs = [base.rstrip("/"), "rushhour", *parts]
    if fresh:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of a job's output for one folder of tables: each run replaces what the one before left.

    Read a result before running the job again, and run it once at a time.
    """
    return work_dir(spark, job, hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16], fresh=False)


@dataclass(frozen=True)
class Inputs:
    """The stored input tables of one landing area, one Parquet file or folder each.

    ``snapshot_rows`` holds every data line of every snapshot CSV with its
    ``file_path`` and ``file_modified``; ``snapshot_files`` lists all landed
    files; ``locpoints_2024`` and ``locpoints_2025`` are the two location
    catalogs as exported.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def snapshot_rows(self) -> DataFrame:
        return self.table("snapshot_rows")

    def snapshot_files(self) -> DataFrame:
        return self.table("snapshot_files")

    def catalogs(self) -> list[DataFrame]:
        """The catalogs in priority order: the older export wins."""
        return [self.table("locpoints_2024"), self.table("locpoints_2025")]


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and continue from the stored copy.

    Cuts the lineage before iterative or repeated use (model fits, several
    statistics over one table), so a lost executor recomputes from storage
    rather than from the raw lines.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
