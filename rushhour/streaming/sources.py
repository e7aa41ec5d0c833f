"""Streaming readers of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rushhour.sources.files import CSV_GLOB, CSV_OPTIONS, SNAPSHOT_FIELDS, SNAPSHOT_SCHEMA, _strip_root

# Spark skips files older than this against the newest one; late files must never be skipped.
# The names of all files read so far are kept in the checkpoint for as long.
KEEP_FILES = "36500d"

# Shape of stored snapshot lines: the file they came from plus the five fields.
SNAPSHOT_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("file_modified", T.TimestampType())]
    + list(SNAPSHOT_SCHEMA.fields)
)


def snapshot_stream(
    spark: SparkSession,
    landing: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Snapshot lines of files landing under ``landing``, oldest file first.

    ``fmt="csv"`` reads the feed's CSV files (schema declared up front, all
    text) and takes ``file_path``/``file_modified`` from the file metadata;
    ``fmt="parquet"`` reads drops already shaped like stored snapshot lines.
    A file is always processed whole within one micro-batch.
    """
    reader = spark.readStream.option("latestFirst", "false").option("maxFileAge", KEEP_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        df = (
            reader.schema(SNAPSHOT_SCHEMA)
            .options(**CSV_OPTIONS)
            .option("pathGlobFilter", CSV_GLOB)
            .option("recursiveFileLookup", "true")
            .csv(landing)
        )
        return df.select(
            _strip_root(F.col("_metadata.file_path"), landing).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("file_modified"),
            *SNAPSHOT_FIELDS,
        )
    if fmt == "parquet":
        return reader.schema(SNAPSHOT_ROWS_SCHEMA).parquet(landing)
    raise ValueError(f"unknown landing format {fmt!r}")
