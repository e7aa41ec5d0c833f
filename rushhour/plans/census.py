"""Census queries over the landed files and lines.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.functions.parsing import to_int
from rushhour.operators import census as ops
from rushhour.operators.locations import catalog_presence, consolidate_catalogs, normalize_catalogs
from rushhour.operators.quality import sample_files as sample_files_op
from rushhour.plans.sql_common import LOCATIONS, READINGS, with_ctes
from rushhour.sources.tables import Inputs

# Per-file facts in DuckDB: name, stamp as the census reads it (name only).
_LISTED = r"""
listed AS (
  SELECT file_path, size_bytes, file_modified,
         regexp_extract(file_path, '[^/]*$', 0) AS file_name,
         NULLIF(regexp_extract(regexp_extract(file_path, '[^/]*$', 0), '([0-9]{14})', 1), '') AS stamp
  FROM snapshot_files
  WHERE lower(regexp_extract(file_path, '[^/]*$', 0)) LIKE '%.csv'
)"""

_PER_FILE = r"""
per_file AS (
  SELECT file_path, max(file_modified) AS file_modified, count(*) AS n_lines,
         any_value(stamp_) AS stamp, any_value(ts_) AS ts, any_value(hour_mx_) AS local_hour
  FROM local_readings GROUP BY file_path
)"""


def _hours(spark: SparkSession) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))


def list_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files (any case of ``.csv``) in the landing listing, with name stamp and size."""
    files = Inputs(spark, tables_dir).snapshot_files()
    return ops.listed_csv_files(files).select("file_path", "file_name", "stamp", "size_bytes")


LIST_SNAPSHOT_FILES_SQL = with_ctes(_LISTED) + """
SELECT file_path, file_name, stamp, size_bytes FROM listed
"""


def files_per_stamp_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped CSV files per UTC stamp hour, with the smallest name as example."""
    return ops.files_per_stamp_hour(Inputs(spark, tables_dir).snapshot_files())


FILES_PER_STAMP_HOUR_SQL = with_ctes(_LISTED) + """
SELECT TRY_CAST(substr(stamp, 9, 2) AS INTEGER) AS hour, count(*) AS n_files, min(file_name) AS example_file
FROM listed WHERE stamp IS NOT NULL GROUP BY 1
"""


def rows_per_stamp_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped CSV files and their data lines per UTC stamp hour."""
    inp = Inputs(spark, tables_dir)
    return ops.rows_per_stamp_hour(inp.snapshot_files(), inp.snapshot_rows()).select("hour", "n_files", "n_rows")


_ROWS_PER_HOUR = r"""
lines_per_file AS (SELECT file_path, count(*) AS n FROM snapshot_rows GROUP BY file_path),
per_hour AS (
  SELECT TRY_CAST(substr(stamp, 9, 2) AS INTEGER) AS hour, count(*) AS n_files,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, min(file_name) AS example_file
  FROM listed LEFT JOIN lines_per_file USING (file_path)
  WHERE stamp IS NOT NULL GROUP BY 1
)"""

ROWS_PER_STAMP_HOUR_SQL = with_ctes(_LISTED, _ROWS_PER_HOUR) + """
SELECT hour, n_files, n_rows FROM per_hour
"""


def raw_census_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 24 UTC stamp hours: stamped CSV files, their lines, an example and presence."""
    inp = Inputs(spark, tables_dir)
    per = ops.rows_per_stamp_hour(inp.snapshot_files(), inp.snapshot_rows())
    return _hours(spark).join(per, "hour", "left").select(
        "hour",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "example_file",
        F.coalesce(F.col("n_files") > 0, F.lit(False)).alias("present"),
    )


RAW_CENSUS_SQL = with_ctes(_LISTED, _ROWS_PER_HOUR) + """
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(p.n_files, 0) AS n_files, coalesce(p.n_rows, 0) AS n_rows,
       p.example_file, coalesce(p.n_files, 0) > 0 AS present
FROM range(24) h(hour) LEFT JOIN per_hour p ON h.hour = p.hour
"""


def sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of at most 50 CSV files (seed 42), numbered by pick."""
    return sample_files_op(Inputs(spark, tables_dir).snapshot_files(), 50, 42)


SAMPLE_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('42' || file_path), file_path) AS INTEGER) AS pick, file_path
FROM snapshot_files WHERE lower(regexp_extract(file_path, '[^/]*$', 0)) LIKE '%.csv'
ORDER BY md5('42' || file_path), file_path LIMIT 50
"""


def empty_and_foreign_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that contribute no data line, by kind."""
    inp = Inputs(spark, tables_dir)
    return ops.empty_and_foreign_files(inp.snapshot_files(), inp.snapshot_rows())


EMPTY_AND_FOREIGN_FILES_SQL = """
SELECT file_path,
       CASE WHEN lower(regexp_extract(file_path, '[^/]*$', 0)) LIKE '%.csv' AND size_bytes = 0 THEN 'empty'
            WHEN lower(regexp_extract(file_path, '[^/]*$', 0)) LIKE '%.csv' AND size_bytes > 0 THEN 'header_only'
            ELSE 'other' END AS kind,
       size_bytes, file_modified
FROM snapshot_files WHERE file_path NOT IN (SELECT DISTINCT file_path FROM snapshot_rows)
"""


def stamp_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose stamp is missing or invalid, with the lines they would lose."""
    return ops.stamp_anomalies(Inputs(spark, tables_dir).snapshot_rows())


STAMP_ANOMALIES_SQL = with_ctes(READINGS, _PER_FILE) + """
SELECT file_path, stamp, CASE WHEN stamp = '' THEN 'no_stamp' ELSE 'invalid' END AS reason, n_lines
FROM per_file WHERE ts IS NULL
"""


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed more than a day after their stamp time."""
    return ops.late_files(Inputs(spark, tables_dir).snapshot_rows())


LATE_FILES_SQL = with_ctes(READINGS, _PER_FILE) + """
SELECT file_path, ts, file_modified,
       (epoch_us(file_modified) - epoch_us(ts)) / 3600000000.0 AS delay_hours, n_lines
FROM per_file
WHERE ts IS NOT NULL AND (epoch_us(file_modified) - epoch_us(ts)) / 3600000000.0 > 24
"""


def duplicate_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding exactly repeated data lines."""
    return ops.duplicate_lines_per_file(Inputs(spark, tables_dir).snapshot_rows())


DUPLICATE_LINES_PER_FILE_SQL = """
WITH g AS (
  SELECT file_path, count(*) AS c FROM snapshot_rows
  GROUP BY file_path, id, predominant_color, exponential_color_weighting, linear_color_weighting, diffuse_logic_traffic
)
SELECT file_path, CAST(sum(c) AS BIGINT) AS n_lines, count(*) AS n_distinct_lines,
       CAST(sum(c) AS BIGINT) - count(*) AS n_repeated
FROM g GROUP BY file_path HAVING sum(c) > count(*)
"""


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once and whether the deliveries carry the same lines."""
    return ops.resent_files(Inputs(spark, tables_dir).snapshot_rows())


RESENT_FILES_SQL = r"""
WITH d AS (
  SELECT file_path, regexp_replace(file_path, '_resend(\.[^./]*)$', '\1') AS logical_path,
         max(file_modified) AS m
  FROM snapshot_rows GROUP BY file_path
), lg AS (
  SELECT logical_path, count(*) AS n_deliveries, min(m) AS first_modified, max(m) AS last_modified
  FROM d GROUP BY logical_path HAVING count(*) >= 2
), per_delivery AS (
  SELECT d.logical_path, r.file_path, r.id, r.predominant_color, r.exponential_color_weighting,
         r.linear_color_weighting, r.diffuse_logic_traffic, count(*) AS c
  FROM snapshot_rows r JOIN d USING (file_path) JOIN lg USING (logical_path)
  GROUP BY ALL
), per_line AS (
  SELECT logical_path, count(*) AS holders, min(c) AS lo, max(c) AS hi
  FROM per_delivery
  GROUP BY logical_path, id, predominant_color, exponential_color_weighting, linear_color_weighting, diffuse_logic_traffic
)
SELECT lg.logical_path, lg.n_deliveries, lg.first_modified, lg.last_modified,
       bool_and(pl.holders = lg.n_deliveries AND pl.lo = pl.hi) AS same_lines
FROM lg JOIN per_line pl USING (logical_path)
GROUP BY ALL
"""


def files_per_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, late and resent files per landing zone and stamp month."""
    return ops.files_per_zone_month(Inputs(spark, tables_dir).snapshot_rows())


FILES_PER_ZONE_MONTH_SQL = with_ctes(READINGS, _PER_FILE) + r"""
SELECT NULLIF(regexp_extract(file_path, 'landing/([^/]*)', 1), '') AS zone,
       CAST(date_trunc('month', ts) AS DATE) AS month,
       count(*) AS n_files, CAST(sum(n_lines) AS BIGINT) AS n_lines,
       count(*) FILTER (WHERE (epoch_us(file_modified) - epoch_us(ts)) / 3600000000.0 > 24) AS n_late,
       count(*) FILTER (WHERE regexp_matches(regexp_extract(file_path, '[^/]*$', 0), '_resend\.[^./]*$')) AS n_resent
FROM per_file GROUP BY 1, 2
"""


def feed_folder_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files filed under a feed folder whose year differs from their stamp year."""
    return ops.feed_folder_year_mismatch(Inputs(spark, tables_dir).snapshot_rows())


FEED_FOLDER_YEAR_MISMATCH_SQL = with_ctes(READINGS, _PER_FILE) + """
SELECT file_path, TRY_CAST(NULLIF(regexp_extract(lower(file_path), 'feed([0-9]{4})', 1), '') AS INTEGER) AS folder_year,
       CAST(year(ts) AS INTEGER) AS stamp_year, n_lines
FROM per_file
WHERE TRY_CAST(NULLIF(regexp_extract(lower(file_path), 'feed([0-9]{4})', 1), '') AS INTEGER) <> year(ts)
"""


def snapshot_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's stamp decoded: UTC time, ISO text, year, UTC stamp hour, local time and hour."""
    return ops.snapshot_stamps(Inputs(spark, tables_dir).snapshot_rows())


SNAPSHOT_STAMPS_SQL = with_ctes(READINGS) + """
SELECT DISTINCT file_path, stamp_ AS stamp, ts_ AS ts, strftime(ts_, '%Y-%m-%dT%H:%M:%S') AS iso,
       CAST(year(ts_) AS INTEGER) AS year_partition,
       TRY_CAST(NULLIF(substr(stamp_, 9, 2), '') AS INTEGER) AS stamp_hour,
       local_ts_ AS local_ts, hour_mx_ AS local_hour
FROM local_readings
"""


def hour_coverage_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every local hour 0-23 with its lines and files and whether it is covered."""
    return ops.hour_coverage(Inputs(spark, tables_dir).snapshot_rows(), hours_df=_hours(spark))


HOUR_COVERAGE_LOCAL_SQL = with_ctes(READINGS, _PER_FILE) + """
, per AS (SELECT local_hour AS hour, sum(n_lines) AS n_lines, count(*) AS n_files FROM per_file
          WHERE local_hour IS NOT NULL GROUP BY 1)
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(coalesce(p.n_lines, 0) AS BIGINT) AS n_lines,
       coalesce(p.n_files, 0) AS n_files, coalesce(p.n_lines, 0) > 0 AS present
FROM range(24) h(hour) LEFT JOIN per p ON h.hour = p.hour
"""


def unmatched_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ids that snapshot lines report but neither catalog lists, with lines and files.

    Lines are first reduced to one row per id; only then are catalog ids
    subtracted, so the hot locations never reach the anti-join.
    """
    inp = Inputs(spark, tables_dir)
    rows = inp.snapshot_rows().select(to_int("id").alias("id"), "file_path").where(F.col("id").isNotNull())
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_path").alias("n_files"))
    listed = normalize_catalogs(inp.catalogs()).select("id").where(F.col("id").isNotNull())
    return per_id.join(listed, "id", "left_anti")


UNMATCHED_LOCATIONS_SQL = with_ctes(READINGS, LOCATIONS) + """
SELECT id_int_ AS id, count(*) AS n_lines, count(DISTINCT file_path) AS n_files
FROM local_readings
WHERE id_int_ IS NOT NULL AND id_int_ NOT IN (SELECT id FROM cat_rows WHERE id IS NOT NULL)
GROUP BY 1
"""


def locations_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued locations that no snapshot line reports, with coordinates and catalog presence."""
    inp = Inputs(spark, tables_dir)
    read_ids = inp.snapshot_rows().select(to_int("id").alias("id")).where(F.col("id").isNotNull()).distinct()
    locs = consolidate_catalogs(inp.catalogs()).join(read_ids, "id", "left_anti")
    presence = catalog_presence(inp.catalogs(), [2024, 2025])
    return locs.join(presence, "id", "left").select("id", "Coordx", "Coordy", "in_2024", "in_2025")


LOCATIONS_WITHOUT_READINGS_SQL = with_ctes(READINGS, LOCATIONS) + """
SELECT l.id, l.Coordx, l.Coordy,
       l.id IN (SELECT id FROM cat_rows WHERE source = 2024 AND id IS NOT NULL) AS in_2024,
       l.id IN (SELECT id FROM cat_rows WHERE source = 2025 AND id IS NOT NULL) AS in_2025
FROM locations l
WHERE l.id NOT IN (SELECT id_int_ FROM local_readings WHERE id_int_ IS NOT NULL)
"""


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations whose two catalogs disagree on a coordinate, with the largest difference."""
    inp = Inputs(spark, tables_dir)
    norm = normalize_catalogs(inp.catalogs(), [2024, 2025]).where(F.col("id").isNotNull())
    per = norm.groupBy("source", "id").agg(F.min("Coordx").alias("lon"), F.min("Coordy").alias("lat"))
    a = per.where(F.col("source") == 2024).select("id", F.col("lon").alias("lon_2024"), F.col("lat").alias("lat_2024"))
    b = per.where(F.col("source") == 2025).select("id", F.col("lon").alias("lon_2025"), F.col("lat").alias("lat_2025"))
    dx = F.abs(F.col("lon_2024") - F.col("lon_2025"))
    dy = F.abs(F.col("lat_2024") - F.col("lat_2025"))
    both = a.join(b, "id")
    return both.where((dx > 0) | (dy > 0)).select(
        "id", "lon_2024", "lat_2024", "lon_2025", "lat_2025", F.greatest(dx, dy).alias("max_abs_diff")
    )


CATALOG_CONFLICTS_SQL = with_ctes(LOCATIONS) + """
, per AS (SELECT source, id, min(Coordx) AS lon, min(Coordy) AS lat FROM cat_rows WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT a.id, a.lon AS lon_2024, a.lat AS lat_2024, b.lon AS lon_2025, b.lat AS lat_2025,
       greatest(abs(a.lon - b.lon), abs(a.lat - b.lat)) AS max_abs_diff
FROM per a JOIN per b ON a.id = b.id AND a.source = 2024 AND b.source = 2025
WHERE abs(a.lon - b.lon) > 0 OR abs(a.lat - b.lat) > 0
"""


def zone_outage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed outages: runs of hours in which a zone's usual snapshot file is missing."""
    return ops.zone_outages(Inputs(spark, tables_dir).snapshot_files())


ZONE_OUTAGE_WINDOWS_SQL = r"""
WITH stamps AS (
  SELECT regexp_extract(file_path, 'landing/([^/]*)', 1) AS zone,
         CASE WHEN regexp_extract(regexp_extract(file_path, '[^/]*$', 0), '([0-9]{14})', 1) <> ''
              THEN regexp_extract(regexp_extract(file_path, '[^/]*$', 0), '([0-9]{14})', 1)
              ELSE regexp_extract(file_path, '([0-9]{14})', 1) END AS stamp
  FROM snapshot_files WHERE lower(file_path) LIKE '%.csv'
),
filled AS (
  SELECT DISTINCT zone, date_trunc('hour', TRY_STRPTIME(stamp, '%Y%m%d%H%M%S')) AS slot FROM stamps
  WHERE zone <> '' AND TRY_CAST(substr(stamp, 13, 2) AS INTEGER) < 60 AND TRY_STRPTIME(stamp, '%Y%m%d%H%M%S') IS NOT NULL
),
cadence AS (SELECT zone, hour(slot) AS h, count(*) AS n FROM filled GROUP BY ALL),
expected AS (SELECT zone, h FROM cadence QUALIFY 2 * n >= max(n) OVER (PARTITION BY zone)),
hours AS (SELECT zone, unnest(generate_series(min(slot), max(slot), INTERVAL 1 HOUR)) AS slot FROM filled GROUP BY zone),
slots AS (
  SELECT s.zone, s.slot, f.slot IS NOT NULL AS sent,
         count(f.slot) OVER (PARTITION BY s.zone ORDER BY s.slot) AS run
  FROM hours s JOIN expected e ON s.zone = e.zone AND hour(s.slot) = e.h
  LEFT JOIN filled f ON f.zone = s.zone AND f.slot = s.slot
)
SELECT zone, min(slot) AS window_start, max(slot) AS window_end, count(*) AS n_missed
FROM slots WHERE NOT sent GROUP BY zone, run
"""
