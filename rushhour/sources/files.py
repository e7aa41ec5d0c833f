"""Raw landing files: snapshot CSVs, catalog CSVs and plain file listings.

The feed drops one CSV per zone and instant. Readers return the same shape as
the stored ``snapshot_rows`` table -- ``file_path`` (relative to the landing
root), ``file_modified`` and the five CSV fields as text -- so every later
operator works on either.
"""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rushhour.functions.stamps import file_name
from rushhour.sources.listing import FolderListing

# The five fields of a snapshot CSV line, in file order.
SNAPSHOT_FIELDS = [
    "id",
    "predominant_color",
    "exponential_color_weighting",
    "linear_color_weighting",
    "diffuse_logic_traffic",
]

SNAPSHOT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SNAPSHOT_FIELDS])

# Options of the feed's CSV dialect: header line, every field as text, UTF-8,
# comma separated, '"' as quote and escape, quoted multi-line fields,
# surrounding spaces trimmed, malformed lines kept (missing fields NULL).
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
    "maxColumns": "50",
}

CSV_GLOB = "*.[cC][sS][vV]"


def _strip_root(uri: Column, root: str) -> Column:
    """Decoded path of ``uri`` relative to ``root``: everything up to the root's path goes."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^.*?" + re.escape(root_path) + "/", "")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    recursive: bool = True,
    multiline: bool = True,
    enforce_schema: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """Scan CSV files in the feed's dialect, every column as text.

    With no ``schema`` the header names the columns. Files of one scan are
    matched by position; ``enforce_schema=False`` makes a reordered or renamed
    header raise instead. ``multiline=False`` lets Spark split large files.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    reader = reader.option("recursiveFileLookup", str(recursive).lower())
    reader = reader.option("enforceSchema", str(enforce_schema).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def with_source_file(df: DataFrame, name: str = "_source_file") -> DataFrame:
    """Add each row's file URI, taken from the scan's hidden metadata column."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def read_snapshot_csv(spark: SparkSession, root: str, multiline: bool = True) -> DataFrame:
    """All snapshot CSV files (any case of ``.csv``) under ``root``, recursively.

    Returns ``file_path`` relative to ``root``, ``file_modified`` and the five
    fields as text: the shape of the stored ``snapshot_rows`` table.
    """
    df = read_csv(spark, root, schema=SNAPSHOT_SCHEMA, multiline=multiline, glob=CSV_GLOB)
    return df.select(
        _strip_root(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        *SNAPSHOT_FIELDS,
    )


def snapshot_csv_paths(spark: SparkSession, root: str) -> DataFrame:
    """``file_path`` of every file that ``read_snapshot_csv`` reads, without reading its content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", CSV_GLOB).load(root)
    return files.select(_strip_root(F.col("_metadata.file_path"), root).alias("file_path"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """A location catalog CSV, header names kept, every column as text."""
    return read_csv(spark, path, recursive=False)


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` with its landing time and size, content unread, empty files included.

    Returns ``file_path`` (relative to ``root``), ``file_modified`` and
    ``size_bytes``: the shape of the stored ``snapshot_files`` table. ``glob``
    is matched with the file's name. The folders are walked in tasks.
    """
    spark.dataSource.register(FolderListing)
    files = spark.read.format(FolderListing.name()).load(root)
    return files.where(file_name("file_path").rlike(fnmatch.translate(glob).replace("\\Z", "\\z"))) if glob else files


def lines_per_file(lines: DataFrame, root: str) -> DataFrame:
    """``(file_path, n_lines)`` of a CSV scan below ``root``, for the files that hold lines."""
    per_file = with_source_file(lines.select()).groupBy("_source_file").agg(F.count("*").alias("n_lines"))
    return per_file.select(_strip_root(F.col("_source_file"), root).alias("file_path"), "n_lines")
