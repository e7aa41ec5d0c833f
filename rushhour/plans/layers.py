"""The medallion layers: bronze, silver, gold and clusters, as DataFrame builders.

``build_*`` functions are lazy transformations; the ``*_job`` functions in
``rushhour.plans.jobs`` write them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rushhour.functions.parsing import to_int
from rushhour.functions.stamps import DEFAULT_TZ, derived_once, format_iso, parse_stamp, partition_year, with_stamp
from rushhour.operators.columns import (
    DEFAULT_METRIC,
    TARGET_HOURS,
    ensure_timestamp,
    feature_columns,
    filter_hours,
    hour_column,
    require_columns,
    with_metric,
)
from rushhour.operators.file_times import with_file_times
from rushhour.operators.locations import attach_locations, consolidate_catalogs
from rushhour.operators.profiles import hour_profile, typed_readings, with_local_hour
from rushhour.sources.files import SNAPSHOT_FIELDS

MEASURES = SNAPSHOT_FIELDS[1:]

BRONZE_COLUMNS = ["id", *MEASURES, "Coordx", "Coordy", "datatime", "year_partition"]
SILVER_COLUMNS = [*BRONZE_COLUMNS, "datatime_ts", "datatime_iso"]
GOLD_KEYS = ["id", "Coordx", "Coordy"]


def snapshot_lines(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Snapshot lines with the parsed INT id, the measures as text and the stamp text."""
    typed = rows.select(*keep, to_int("id").alias("id"), *MEASURES, F.col("file_path").alias("_file_path"))
    return with_stamp(typed, "_file_path", "datatime", keep=[*[F.col(c) for c in typed.columns[: len(keep)]], "id", *MEASURES])


def build_bronze(rows: DataFrame, catalogs: Sequence[DataFrame], keep: Sequence[str] = (), files: DataFrame | None = None) -> DataFrame:
    """One bronze row per snapshot line, repeats and resent files included.

    Columns: the parsed id, the four measures unchanged as text, the id's
    consolidated coordinates (NULL for unknown or NULL ids), the stamp text
    and ``year_partition``, the UTC year of a valid stamp. ``files`` as in ``with_file_times``.
    """
    year = partition_year("_ts").alias("year_partition")
    lines = with_file_times(rows, files=files).select(*keep, to_int("id").alias("id"), *MEASURES, F.col("_stamp").alias("datatime"), year)
    return attach_locations(lines, consolidate_catalogs(catalogs)).select(*keep, *BRONZE_COLUMNS)


def build_silver(bronze: DataFrame) -> DataFrame:
    """Bronze plus ``datatime_ts`` (UTC wall clock, NULL if invalid) and ISO text.

    Every bronze row is kept; ``year_partition`` is recomputed from the
    timestamp, which is where bronze took it from.
    """
    cols = [c for c in bronze.columns if c not in ("datatime_ts", "datatime_iso", "year_partition")]
    timed = bronze.select(*cols, derived_once(parse_stamp("datatime")).alias("datatime_ts"))
    return timed.select(
        *cols,
        partition_year("datatime_ts").alias("year_partition"),
        "datatime_ts",
        format_iso("datatime_ts").alias("datatime_iso"),
    )


def build_gold(silver: DataFrame, metric: str = DEFAULT_METRIC, tz: str = DEFAULT_TZ, hours: Sequence[int] = TARGET_HOURS) -> DataFrame:
    """Hour-of-day profile per location from the silver layer.

    Lines at the target local hours are averaged per id and hour in one
    aggregation; a location with no line at any target hour disappears.
    Coordinates are constant per id after the catalog join, so they are
    carried with ``min`` instead of a second join.
    """
    require_columns(silver, [metric], "metric column")
    df = with_metric(with_local_hour(ensure_timestamp(silver), "datatime_ts", tz), metric)
    kept = filter_hours(df, hours)
    return kept.groupBy("id").agg(
        F.min("Coordx").alias("Coordx"),
        F.min("Coordy").alias("Coordy"),
        *[F.avg(F.when(F.col("hour_mx") == h, F.col("traffic_value"))).alias(hour_column(h)) for h in hours],
    )


def gold_profile(rows: DataFrame, catalogs: Sequence[DataFrame], metric: str = DEFAULT_METRIC, tz: str = DEFAULT_TZ, hours: Sequence[int] = TARGET_HOURS) -> DataFrame:
    """The gold profile straight from snapshot lines, without storing layers.

    Lines are reduced to one row per location first; only then are
    coordinates attached, so the catalog join sees one row per location and
    the hot locations never reach it.
    """
    readings = typed_readings(rows, metric, tz)
    prof = hour_profile(readings, keys=["id"], hours=hours)
    locs = consolidate_catalogs(catalogs)
    return attach_locations(prof, locs).select(*GOLD_KEYS, *feature_columns(hours))
