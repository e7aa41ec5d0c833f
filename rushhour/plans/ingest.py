"""Ingest queries: raw lines, catalogs, the bronze and silver layers and their checks.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.functions.parsing import to_int
from rushhour.functions.paths import logical_path
from rushhour.functions.stamps import parse_stamp
from rushhour.operators.locations import attach_locations as attach_op
from rushhour.operators.locations import consolidate_catalogs, normalize_catalogs as normalize_op
from rushhour.operators.quality import duplicate_profile as duplicate_op
from rushhour.operators.quality import log_quality, log_reconciled, null_profile as null_op
from rushhour.operators.quality import quality_report as quality_op
from rushhour.operators.quality import reconcile_counts as reconcile_op
from rushhour.operators.quality import sample_rows
from rushhour.plans.jobs import write_bronze, write_readings, write_silver
from rushhour.plans.layers import BRONZE_COLUMNS, SILVER_COLUMNS, build_bronze, build_silver, snapshot_lines
from rushhour.plans.sql_common import LOCATIONS, READINGS, with_ctes
from rushhour.sources.files import SNAPSHOT_FIELDS
from rushhour.sources.sinks import overwrite_partitions, overwrite_table, write_partitioned
from rushhour.sources.tables import Inputs, job_dir, work_dir

log = logging.getLogger(__name__)

MEASURES = SNAPSHOT_FIELDS[1:]
STAMP_DAY = "stamp_day"


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines with their file, parsed INT id, measures as text and stamp text."""
    return snapshot_lines(Inputs(spark, tables_dir).snapshot_rows(), keep=["file_path"])


READ_SNAPSHOTS_SQL = with_ctes(READINGS) + """
SELECT file_path, id_int_ AS id, predominant_color, exponential_color_weighting,
       linear_color_weighting, diffuse_logic_traffic, stamp_ AS datatime
FROM local_readings
"""


def parse_reading_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct id text parses to an INT id, with the lines carrying it."""
    rows = Inputs(spark, tables_dir).snapshot_rows()
    counts = rows.groupBy(F.col("id").alias("id_text")).agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.select("id_text", to_int("id_text").alias("id"), "n_lines")


PARSE_READING_IDS_SQL = with_ctes(READINGS) + """
SELECT id AS id_text, any_value(id_int_) AS id, count(*) AS n_lines
FROM local_readings GROUP BY id
"""


def normalize_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both catalogs' rows in one typed shape ``(source, id, Coordx, Coordy)``."""
    return normalize_op(Inputs(spark, tables_dir).catalogs(), sources=[2024, 2025])


NORMALIZE_CATALOGS_SQL = with_ctes(LOCATIONS) + """
SELECT source, id, Coordx, Coordy FROM cat_rows
"""


def consolidate_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One coordinate pair per catalogued id, 2024 catalog first per coordinate."""
    return consolidate_catalogs(Inputs(spark, tables_dir).catalogs())


CONSOLIDATE_LOCATIONS_SQL = with_ctes(LOCATIONS) + """
SELECT id, Coordx, Coordy FROM locations
"""


def attach_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot line with its parsed id and consolidated coordinates."""
    inp = Inputs(spark, tables_dir)
    lines = inp.snapshot_rows().select("file_path", to_int("id").alias("id"))
    joined = attach_op(lines, consolidate_catalogs(inp.catalogs()))
    return joined.select("file_path", "id", "Coordx", "Coordy")


ATTACH_LOCATIONS_SQL = with_ctes(READINGS, LOCATIONS) + """
SELECT r.file_path, r.id_int_ AS id, l.Coordx, l.Coordy
FROM local_readings r LEFT JOIN locations l ON r.id_int_ = l.id
"""


def bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bronze layer: one row per snapshot line, partitioned by stamp year.

    Written under the session's checkpoint folder, replacing earlier output,
    with a NULL and duplicate profile that only warns.
    """
    inp = Inputs(spark, tables_dir)
    out = job_dir(spark, "bronze_job", tables_dir) + "/bronze"
    return write_bronze(spark, inp.snapshot_rows(), inp.catalogs(), out).select(*BRONZE_COLUMNS)


BRONZE_SQL = with_ctes(READINGS, LOCATIONS) + """
SELECT r.id_int_ AS id, r.predominant_color, r.exponential_color_weighting,
       r.linear_color_weighting, r.diffuse_logic_traffic, l.Coordx, l.Coordy,
       r.stamp_ AS datatime, CAST(year(r.ts_) AS INTEGER) AS year_partition
FROM local_readings r LEFT JOIN locations l ON r.id_int_ = l.id
"""


def silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver layer: bronze plus UTC timestamp and ISO text, every row kept."""
    inp = Inputs(spark, tables_dir)
    base = job_dir(spark, "silver_job", tables_dir)
    write_bronze(spark, inp.snapshot_rows(), inp.catalogs(), f"{base}/bronze")
    return write_silver(spark, f"{base}/bronze", f"{base}/silver").select(*SILVER_COLUMNS)


SILVER_SQL = with_ctes(READINGS, LOCATIONS) + """
SELECT r.id_int_ AS id, r.predominant_color, r.exponential_color_weighting,
       r.linear_color_weighting, r.diffuse_logic_traffic, l.Coordx, l.Coordy,
       r.stamp_ AS datatime, CAST(year(r.ts_) AS INTEGER) AS year_partition,
       r.ts_ AS datatime_ts, strftime(r.ts_, '%Y-%m-%dT%H:%M:%S') AS datatime_iso
FROM local_readings r LEFT JOIN locations l ON r.id_int_ = l.id
"""


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return build_bronze(inp.snapshot_rows(), inp.catalogs())


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and percentage of every bronze column, in table order."""
    return null_op(_bronze(spark, tables_dir))


NULL_PROFILE_SQL = with_ctes(READINGS, LOCATIONS) + """
, bronze AS (
  SELECT r.id_int_ AS id, r.predominant_color, r.exponential_color_weighting,
         r.linear_color_weighting, r.diffuse_logic_traffic, l.Coordx, l.Coordy,
         r.stamp_ AS datatime, CAST(year(r.ts_) AS INTEGER) AS year_partition
  FROM local_readings r LEFT JOIN locations l ON r.id_int_ = l.id
), counts AS (
  SELECT count(*) AS n, [count(*) - count(id), count(*) - count(predominant_color),
         count(*) - count(exponential_color_weighting), count(*) - count(linear_color_weighting),
         count(*) - count(diffuse_logic_traffic), count(*) - count(Coordx), count(*) - count(Coordy),
         count(*) - count(datatime), count(*) - count(year_partition)] AS nn
  FROM bronze
)
SELECT CAST(p AS INTEGER) AS position,
       ['id', 'predominant_color', 'exponential_color_weighting', 'linear_color_weighting',
        'diffuse_logic_traffic', 'Coordx', 'Coordy', 'datatime', 'year_partition'][p] AS column_name,
       CAST(nn[p] AS BIGINT) AS n_null,
       CASE WHEN n > 0 THEN nn[p] * 100.0 / n ELSE 0.0 END AS pct_null,
       nn[p] > 0 AS has_null
FROM counts, range(1, 10) t(p)
"""


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that are exact copies of another row, none removed."""
    return duplicate_op(_bronze(spark, tables_dir))


_BRONZE_CTE = """
bronze AS (
  SELECT r.id_int_ AS id, r.predominant_color, r.exponential_color_weighting,
         r.linear_color_weighting, r.diffuse_logic_traffic, l.Coordx, l.Coordy,
         r.stamp_ AS datatime, CAST(year(r.ts_) AS INTEGER) AS year_partition
  FROM local_readings r LEFT JOIN locations l ON r.id_int_ = l.id
)"""

DUPLICATE_PROFILE_SQL = with_ctes(READINGS, LOCATIONS, _BRONZE_CTE) + """
, d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM bronze)),
  t AS (SELECT count(*) AS n_rows FROM bronze)
SELECT n_rows, n_distinct, n_rows - n_distinct AS n_duplicate,
       CASE WHEN n_rows > 0 THEN (n_rows - n_distinct) * 100.0 / n_rows ELSE 0.0 END AS pct_duplicate
FROM t, d
"""


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze validation over all rows: columns holding NULLs and duplicate rows."""
    report = quality_op(_bronze(spark, tables_dir))
    row = report.first()
    log_quality(row)
    return spark.createDataFrame([row], report.schema)


QUALITY_REPORT_SQL = with_ctes(READINGS, LOCATIONS, _BRONZE_CTE) + """
, d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM bronze)),
  t AS (SELECT count(*) AS n_rows,
        (count(*) > count(id))::INT + (count(*) > count(predominant_color))::INT
        + (count(*) > count(exponential_color_weighting))::INT + (count(*) > count(linear_color_weighting))::INT
        + (count(*) > count(diffuse_logic_traffic))::INT + (count(*) > count(Coordx))::INT
        + (count(*) > count(Coordy))::INT + (count(*) > count(datatime))::INT
        + (count(*) > count(year_partition))::INT AS columns_with_nulls
        FROM bronze)
SELECT CAST(columns_with_nulls AS INTEGER) AS columns_with_nulls, n_rows - n_distinct AS duplicate_rows FROM t, d
"""


def quality_report_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze validation on a seeded 1 % Bernoulli row sample (seed 42).

    Cheap but partition-dependent; ``sample_rows_keyed`` gives a repeatable
    alternative. Copies are rarely sampled together, so duplicates are
    undercounted.
    """
    return quality_op(sample_rows(_bronze(spark, tables_dir), 0.01, 42))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the stored bronze and silver layers, whether they match, and NULL timestamps.

    Logs a warning if the counts differ or stamps failed to parse.
    """
    inp = Inputs(spark, tables_dir)
    base = work_dir(spark, "reconcile_counts")
    bronze = write_bronze(spark, inp.snapshot_rows(), inp.catalogs(), f"{base}/bronze", profile_duplicates=False)
    report = reconcile_op(bronze, write_silver(spark, f"{base}/bronze", f"{base}/silver", reconcile=False))
    row = report.first()
    log_reconciled(row)
    return spark.createDataFrame([row], report.schema)


RECONCILE_COUNTS_SQL = with_ctes(READINGS) + """
SELECT count(*) AS rows_before, count(*) AS rows_after, true AS counts_match,
       count(*) - count(ts_) AS null_timestamps
FROM local_readings
"""


def reading_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshot lines that no profile can use, with the reasons, so a broken export is traced.

    The usable readings are stored beside them as a typed table.
    """
    base = work_dir(spark, "reading_quarantine_job")
    return write_readings(spark, Inputs(spark, tables_dir).snapshot_rows(), f"{base}/readings", f"{base}/quarantine")


READING_QUARANTINE_JOB_SQL = with_ctes(READINGS) + """
SELECT file_path, id, linear_color_weighting,
       list_filter([CASE WHEN id_int_ IS NULL THEN 'bad_id' END, CASE WHEN ts_ IS NULL THEN 'bad_stamp' END,
                    CASE WHEN v_ IS NULL THEN 'bad_value' END], lambda x: x IS NOT NULL) AS reasons
FROM readings WHERE id_int_ IS NULL OR ts_ IS NULL OR v_ IS NULL
"""


def sample_rows_keyed(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """A repeatable 1 % sample of snapshot lines; identical lines are kept together."""
    rows = Inputs(spark, tables_dir).snapshot_rows()
    return sample_rows(rows, fraction, key=["file_path", *SNAPSHOT_FIELDS])


SAMPLE_ROWS_KEYED_SQL = """
SELECT file_path, file_modified, id, predominant_color, exponential_color_weighting,
       linear_color_weighting, diffuse_logic_traffic
FROM snapshot_rows
WHERE CAST(('0x' || substr(md5(concat_ws('|', coalesce(file_path, ''), coalesce(id, ''),
      coalesce(predominant_color, ''), coalesce(exponential_color_weighting, ''),
      coalesce(linear_color_weighting, ''), coalesce(diffuse_logic_traffic, ''))), 1, 8)) AS UBIGINT)
      / 4294967296.0 < 0.01
"""


def write_year_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze written as Parquet by stamp year; rows per partition read back from storage."""
    out = work_dir(spark, "write_year_partitioned") + "/bronze"
    write_partitioned(_bronze(spark, tables_dir), out)
    stored = spark.read.parquet(out)
    return stored.groupBy("year_partition").agg(F.count(F.lit(1)).alias("n_rows"))


WRITE_YEAR_PARTITIONED_SQL = with_ctes(READINGS) + """
SELECT CAST(year(ts_) AS INTEGER) AS year_partition, count(*) AS n_rows
FROM local_readings GROUP BY 1
"""


def restate_silver_year(spark: SparkSession, rows: DataFrame, catalogs, silver_path: str, year: int) -> DataFrame:
    """Rebuild one stamp year of a stored silver table from raw lines.

    Only partition ``year_partition=<year>`` is replaced, by an empty one if
    no line of the year is left; the other years' files are not touched.
    Lines are selected by stamp year wherever their file sits.
    """
    silver = build_silver(build_bronze(rows, catalogs))
    restated = silver.where(F.col("year_partition") == year).drop("year_partition")
    overwrite_table(restated.hint("rebalance"), f"{silver_path}/year_partition={year}")
    return spark.read.schema(silver.schema).parquet(silver_path).where(F.col("year_partition") == year)


def silver_year_backfill(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Silver rows of one stamp year (2025), restated from the raw lines.

    A silver layer is first built for all years; the restatement then
    replaces only that year's partition of it.
    """
    inp = Inputs(spark, tables_dir)
    base = work_dir(spark, "silver_year_backfill")
    write_bronze(spark, inp.snapshot_rows(), inp.catalogs(), f"{base}/bronze", profile_duplicates=False)
    write_silver(spark, f"{base}/bronze", f"{base}/silver")
    return restate_silver_year(spark, inp.snapshot_rows(), inp.catalogs(), f"{base}/silver", year).select(*SILVER_COLUMNS)


SILVER_YEAR_BACKFILL_SQL = f"SELECT * FROM ({SILVER_SQL}) WHERE year_partition = 2025"


def merge_resends(rows: DataFrame) -> DataFrame:
    """Keep, per logical file, only the lines of its latest delivery.

    A logical file is a path with ``_resend`` before the extension removed;
    the latest delivery has the greatest ``file_modified`` (ties: greater
    path). The choice is made on a per-file table, then applied with a
    semi-join, so lines never shuffle by logical file. Idempotent.
    """
    files = rows.groupBy("file_path").agg(F.max("file_modified").alias("_mod"))
    latest = files.groupBy(logical_path("file_path").alias("_logical")).agg(
        F.max(F.struct("_mod", "file_path"))["file_path"].alias("file_path")
    )
    return rows.join(latest.select("file_path"), "file_path", "left_semi")


def apply_resends(spark: SparkSession, table_path: str, by: str = STAMP_DAY) -> int:
    """Replace earlier deliveries' lines in a stored table partitioned by ``by``.

    All deliveries of a logical file have one stamp, so the latest one stands in the same
    partition. Only partitions that hold a superseded delivery are read whole and rewritten, each
    at the end of the job, when all its new files are complete; every other partition keeps its
    files. Returns the number of partitions rewritten; 0 when nothing was resent.
    """
    stored = spark.read.parquet(table_path)
    files = stored.where("file_path is not null").groupBy(by, "file_path").agg(F.max("file_modified").alias("file_modified"))
    stale = files.join(merge_resends(files), "file_path", "left_anti").select(by, "file_path").checkpoint()
    days = [r[0] for r in stale.select(by).distinct().collect()]  # at most one for each partition
    if days:
        resent = F.col(by).isin([d for d in days if d is not None])
        part = stored.where(resent | F.col(by).isNull() if None in days else resent)
        overwrite_partitions(part.join(stale.select("file_path"), "file_path", "left_anti").select(stored.columns), table_path, by=by)
    return len(days)


def bronze_merge_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze lines with file path after re-deliveries replaced earlier deliveries.

    Bronze is stored by stamp day with each line's file; then the days holding a
    superseded delivery are rewritten in place and the others left alone. Lines
    without a file belong to no delivery and are left out.
    """
    inp = Inputs(spark, tables_dir)
    path = f"{job_dir(spark, 'bronze_merge_resends', tables_dir)}/bronze"
    bronze = build_bronze(inp.snapshot_rows().where("file_path is not null"), inp.catalogs(), keep=["file_path", "file_modified"])
    write_partitioned(bronze.withColumn(STAMP_DAY, F.to_date(parse_stamp("datatime"))), path, by=STAMP_DAY)
    apply_resends(spark, path)
    return spark.read.parquet(path).select("file_path", *BRONZE_COLUMNS)


BRONZE_MERGE_RESENDS_SQL = with_ctes(READINGS, LOCATIONS) + """
, files AS (SELECT file_path, max(file_modified) AS m FROM snapshot_rows GROUP BY file_path),
  latest AS (
    SELECT arg_max(file_path, (m, file_path)) AS file_path
    FROM files GROUP BY regexp_replace(file_path, '_resend(\\.[^./]*)$', '\\1')
  )
SELECT r.file_path, r.id_int_ AS id, r.predominant_color, r.exponential_color_weighting,
       r.linear_color_weighting, r.diffuse_logic_traffic, l.Coordx, l.Coordy,
       r.stamp_ AS datatime, CAST(year(r.ts_) AS INTEGER) AS year_partition
FROM local_readings r LEFT JOIN locations l ON r.id_int_ = l.id
WHERE r.file_path IN (SELECT file_path FROM latest)
"""
