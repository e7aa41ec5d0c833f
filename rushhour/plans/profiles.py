"""Queries on hour-of-day congestion profiles.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rushhour.operators.columns import TARGET_HOURS, feature_columns, filter_hours, hour_column
from rushhour.operators.locations import attach_locations, consolidate_catalogs
from rushhour.operators.profiles import hourly_mean as hourly_mean_op
from rushhour.operators.profiles import backtest, typed_readings
from rushhour.plans.jobs import write_bronze, write_gold, write_silver
from rushhour.plans.layers import GOLD_KEYS, gold_profile as gold_profile_op
from rushhour.plans.sql_common import LOCATIONS, READINGS, TARGET_HOURS_SQL, with_ctes
from rushhour.sources.tables import Inputs, job_dir

GOLD_COLUMNS = [*GOLD_KEYS, *feature_columns()]


def gold_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's mean congestion at the nine target local hours, one wide row per id.

    Computed straight from the snapshot lines (no stored layers): lines are
    reduced to one row per id before coordinates are attached.
    """
    inp = Inputs(spark, tables_dir)
    return gold_profile_op(inp.snapshot_rows(), inp.catalogs())


_HOUR_AVGS = ",\n".join(f"    avg(v_) FILTER (WHERE hour_mx_ = {h}) AS traffic_{h:02d}" for h in TARGET_HOURS)
_HOUR_COLS = ", ".join(f"p.traffic_{h:02d}" for h in TARGET_HOURS)

# Gold profile in DuckDB SQL over the stored input tables.
GOLD_PROFILE_SQL = with_ctes(READINGS, LOCATIONS) + f"""
, prof AS (
  SELECT id_int_ AS id,
{_HOUR_AVGS}
  FROM local_readings WHERE hour_mx_ IN {TARGET_HOURS_SQL}
  GROUP BY id_int_
)
SELECT p.id, l.Coordx, l.Coordy, {_HOUR_COLS}
FROM prof p LEFT JOIN locations l ON p.id = l.id
"""


def gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored gold layer, built the way the jobs run: bronze, then silver, then gold.

    Each layer is written under the session's checkpoint folder and the next
    one reads it back; the result is the stored gold table.
    """
    inp = Inputs(spark, tables_dir)
    base = job_dir(spark, "gold_job", tables_dir)
    write_bronze(spark, inp.snapshot_rows(), inp.catalogs(), f"{base}/bronze")
    write_silver(spark, f"{base}/bronze", f"{base}/silver")
    return write_gold(spark, f"{base}/silver", f"{base}/gold").select(*GOLD_COLUMNS)


def _readings(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return typed_readings(Inputs(spark, tables_dir).snapshot_rows(), keep=keep)


def local_hour_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings at the nine target local hours, with consolidated coordinates.

    One row per kept line. The catalog join runs on every kept line, so the
    catalog side is broadcast only behind a size check; beyond it, adaptive
    execution splits the hot locations' partitions.
    """
    inp = Inputs(spark, tables_dir)
    kept = filter_hours(typed_readings(inp.snapshot_rows()))
    joined = attach_locations(kept, consolidate_catalogs(inp.catalogs()))
    return joined.select("id", "ts", "local_ts", "hour_mx", "traffic_value", "Coordx", "Coordy")


LOCAL_HOUR_READINGS_SQL = with_ctes(READINGS, LOCATIONS) + f"""
SELECT r.id_int_ AS id, r.ts_ AS ts, r.local_ts_ AS local_ts, r.hour_mx_ AS hour_mx, r.v_ AS traffic_value,
       l.Coordx, l.Coordy
FROM local_readings r LEFT JOIN locations l ON r.id_int_ = l.id
WHERE r.hour_mx_ IN {TARGET_HOURS_SQL}
"""


def distinct_local_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local hours present before and after the target-hour filter, with line counts.

    Lines are counted per file first; the hour of each file is then derived
    once per file.
    """
    from rushhour.operators.census import per_file
    from rushhour.functions.stamps import to_local

    f = per_file(Inputs(spark, tables_dir).snapshot_rows()).select("n_lines", F.hour(to_local("ts")).alias("hour_mx"))
    counts = f.groupBy("hour_mx").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))
    before = counts.select(F.lit("before").alias("stage"), "hour_mx", "n_lines")
    after = filter_hours(counts).select(F.lit("after").alias("stage"), "hour_mx", "n_lines")
    return before.unionByName(after)


DISTINCT_LOCAL_HOURS_SQL = with_ctes(READINGS) + f"""
SELECT 'before' AS stage, hour_mx_ AS hour_mx, count(*) AS n_lines FROM local_readings GROUP BY hour_mx_
UNION ALL
SELECT 'after', hour_mx_, count(*) FROM local_readings WHERE hour_mx_ IN {TARGET_HOURS_SQL} GROUP BY hour_mx_
"""


def _hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    long = hourly_mean_op(typed_readings(inp.snapshot_rows()))
    return attach_locations(long, consolidate_catalogs(inp.catalogs())).select(
        "id", "hour_mx", "traffic_mean", "n_values", "Coordx", "Coordy"
    )


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean congestion per location and target local hour, long form, with coordinates."""
    return _hourly_mean(spark, tables_dir)


HOURLY_MEAN_SQL = with_ctes(READINGS, LOCATIONS) + f"""
, m AS (SELECT id_int_ AS id, hour_mx_ AS hour_mx, avg(v_) AS traffic_mean, count(v_) AS n_values
        FROM local_readings WHERE hour_mx_ IN {TARGET_HOURS_SQL} GROUP BY 1, 2)
SELECT m.id, m.hour_mx, m.traffic_mean, m.n_values, l.Coordx, l.Coordy
FROM m LEFT JOIN locations l ON m.id = l.id
"""


def reading_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and target hour: lines, usable values, zeros, local dates and files."""
    r = filter_hours(_readings(spark, tables_dir, keep=["file_path"]))
    return r.groupBy("id", "hour_mx").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("traffic_value").alias("n_values"),
        F.count_if(F.col("traffic_value") == 0).alias("n_zero"),
        F.count_distinct(F.to_date("local_ts")).alias("n_dates"),
        F.count_distinct("file_path").alias("n_files"),
    )


READING_SUPPORT_SQL = with_ctes(READINGS) + f"""
SELECT id_int_ AS id, hour_mx_ AS hour_mx, count(*) AS n_lines, count(v_) AS n_values,
       count(*) FILTER (WHERE v_ = 0) AS n_zero, count(DISTINCT CAST(local_ts_ AS DATE)) AS n_dates,
       count(DISTINCT file_path) AS n_files
FROM local_readings WHERE hour_mx_ IN {TARGET_HOURS_SQL} GROUP BY 1, 2
"""


def zero_share_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of usable readings that are exactly zero at each local hour."""
    r = _readings(spark, tables_dir).where(F.col("ts").isNotNull())
    per = r.groupBy("hour_mx").agg(
        F.count("traffic_value").alias("n_values"), F.count_if(F.col("traffic_value") == 0).alias("n_zero")
    )
    return per.withColumn(
        "zero_share", F.when(F.col("n_values") > 0, F.col("n_zero") / F.col("n_values"))
    )


ZERO_SHARE_PER_HOUR_SQL = with_ctes(READINGS) + """
SELECT hour_mx_ AS hour_mx, count(v_) AS n_values, count(*) FILTER (WHERE v_ = 0) AS n_zero,
       CASE WHEN count(v_) > 0 THEN (count(*) FILTER (WHERE v_ = 0)) / count(v_) END AS zero_share
FROM local_readings WHERE ts_ IS NOT NULL GROUP BY 1
"""


def color_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the predominant colour (trimmed, lower case) at each local hour."""
    r = _readings(spark, tables_dir, keep=[F.lower(F.trim("predominant_color")).alias("color")])
    per = r.where(F.col("ts").isNotNull()).groupBy("hour_mx", "color").agg(F.count(F.lit(1)).alias("n_lines"))
    w = Window.partitionBy("hour_mx")
    return per.withColumn("share", F.col("n_lines") / F.sum("n_lines").over(w))


COLOR_SHARE_BY_HOUR_SQL = with_ctes(READINGS) + """
, c AS (SELECT hour_mx_ AS hour_mx, lower(trim(predominant_color)) AS color, count(*) AS n_lines
        FROM local_readings WHERE ts_ IS NOT NULL GROUP BY 1, 2)
SELECT hour_mx, color, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY hour_mx) AS share FROM c
"""


def peak_hour_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target local hour at which each location's profile peaks, ties to the earlier hour."""
    gold = gold_profile(spark, tables_dir)
    cands = [F.when(F.col(hour_column(h)).isNotNull(), F.struct(F.col(hour_column(h)).alias("v"), F.lit(-h).alias("neg_h"))) for h in TARGET_HOURS]
    best = F.greatest(*cands)
    n = None
    for h in TARGET_HOURS:
        term = F.col(hour_column(h)).isNotNull().cast("int")
        n = term if n is None else n + term
    return gold.select(
        "id",
        (-best["neg_h"]).cast("int").alias("peak_hour"),
        best["v"].alias("peak_mean"),
        n.cast("int").alias("n_hours"),
    )


PEAK_HOUR_PER_LOCATION_SQL = f"""
WITH gold AS ({GOLD_PROFILE_SQL}),
long AS (
  SELECT id, h, v FROM gold, LATERAL (VALUES {", ".join(f"({h}, traffic_{h:02d})" for h in TARGET_HOURS)}) t(h, v)
)
SELECT g.id,
       CAST((SELECT arg_max(h, (v, -h)) FROM long WHERE long.id IS NOT DISTINCT FROM g.id AND v IS NOT NULL) AS INTEGER) AS peak_hour,
       (SELECT max(v) FROM long WHERE long.id IS NOT DISTINCT FROM g.id) AS peak_mean,
       CAST((SELECT count(v) FROM long WHERE long.id IS NOT DISTINCT FROM g.id) AS INTEGER) AS n_hours
FROM gold g
"""


def top_congested_locations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten most congested locations at each target local hour (ties by smaller id)."""
    m = _hourly_mean(spark, tables_dir).where(F.col("id").isNotNull() & F.col("traffic_mean").isNotNull())
    w = Window.partitionBy("hour_mx").orderBy(F.col("traffic_mean").desc(), F.col("id"))
    ranked = m.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("hour_mx", "rank", "id", "traffic_mean", "Coordx", "Coordy")


TOP_CONGESTED_LOCATIONS_SQL = f"""
WITH m AS ({HOURLY_MEAN_SQL})
SELECT hour_mx, CAST(rank AS INTEGER) AS rank, id, traffic_mean, Coordx, Coordy FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_mx ORDER BY traffic_mean DESC, id) AS rank
  FROM m WHERE id IS NOT NULL AND traffic_mean IS NOT NULL
) WHERE rank <= 10
"""


def profile_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day profile per location separately for each UTC stamp year."""
    inp = Inputs(spark, tables_dir)
    r = typed_readings(inp.snapshot_rows()).withColumn("year_partition", F.year("ts"))
    from rushhour.operators.profiles import hour_profile

    prof = hour_profile(r, keys=["year_partition", "id"])
    return attach_locations(prof, consolidate_catalogs(inp.catalogs())).select(
        "year_partition", *GOLD_KEYS, *feature_columns()
    )


def profile_weekday_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day profile per location, apart for weekdays and weekends of the local calendar.

    Commuting peaks differ between the two, so one profile for both blurs the patterns.
    """
    from rushhour.operators.profiles import hour_profile

    inp = Inputs(spark, tables_dir)
    day_type = F.when(F.weekday("local_ts") >= 5, "weekend").otherwise("weekday")
    timed = typed_readings(inp.snapshot_rows()).where(F.col("ts").isNotNull()).withColumn("day_type", day_type)
    prof = hour_profile(timed, keys=["day_type", "id"])
    return attach_locations(prof, consolidate_catalogs(inp.catalogs())).select("day_type", *GOLD_KEYS, *feature_columns())


_YEAR_AVGS = ",\n".join(f"    avg(v_) FILTER (WHERE hour_mx_ = {h}) AS traffic_{h:02d}" for h in TARGET_HOURS)

PROFILE_WEEKDAY_WEEKEND_SQL = with_ctes(READINGS, LOCATIONS) + f"""
, prof AS (
  SELECT CASE WHEN isodow(local_ts_) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, id_int_ AS id,
{_YEAR_AVGS}
  FROM local_readings WHERE hour_mx_ IN {TARGET_HOURS_SQL}
  GROUP BY 1, 2
)
SELECT p.day_type, p.id, l.Coordx, l.Coordy, {_HOUR_COLS}
FROM prof p LEFT JOIN locations l ON p.id = l.id
"""

PROFILE_BY_YEAR_SQL = with_ctes(READINGS, LOCATIONS) + f"""
, prof AS (
  SELECT CAST(year(ts_) AS INTEGER) AS year_partition, id_int_ AS id,
{_YEAR_AVGS}
  FROM local_readings WHERE hour_mx_ IN {TARGET_HOURS_SQL}
  GROUP BY 1, 2
)
SELECT p.year_partition, p.id, l.Coordx, l.Coordy, {_HOUR_COLS}
FROM prof p LEFT JOIN locations l ON p.id = l.id
"""


def profile_drift_between_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each location's mean at each target hour from 2024 to 2025."""
    r = filter_hours(_readings(spark, tables_dir))
    r = r.withColumn("year", F.year("ts")).where(F.col("year").isin(2024, 2025))
    # Lines without an id are dropped by counting, as a plain filter would parse every id twice.
    per = r.groupBy("id", "hour_mx").agg(
        F.count("id").alias("n_known"),
        F.avg(F.when(F.col("year") == 2024, F.col("traffic_value"))).alias("mean_2024"),
        F.avg(F.when(F.col("year") == 2025, F.col("traffic_value"))).alias("mean_2025"),
    )
    both = per.where((F.col("n_known") > 0) & F.col("mean_2024").isNotNull() & F.col("mean_2025").isNotNull())
    return both.drop("n_known").withColumn("diff", F.col("mean_2025") - F.col("mean_2024"))


PROFILE_DRIFT_BETWEEN_YEARS_SQL = with_ctes(READINGS) + f"""
SELECT * FROM (
  SELECT id_int_ AS id, hour_mx_ AS hour_mx,
         avg(v_) FILTER (WHERE year(ts_) = 2024) AS mean_2024,
         avg(v_) FILTER (WHERE year(ts_) = 2025) AS mean_2025,
         avg(v_) FILTER (WHERE year(ts_) = 2025) - avg(v_) FILTER (WHERE year(ts_) = 2024) AS diff
  FROM local_readings WHERE hour_mx_ IN {TARGET_HOURS_SQL} AND id_int_ IS NOT NULL GROUP BY 1, 2
) WHERE mean_2024 IS NOT NULL AND mean_2025 IS NOT NULL
"""


def profile_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how far readings lie from their location's earlier profile, and from a common curve.

    Shows whether a profile per location is worth having: it should err less than one curve for all.
    """
    usable = _readings(spark, tables_dir).where(F.col("id").isNotNull() & F.col("traffic_value").isNotNull())
    return backtest(usable.select("id", "hour_mx", F.to_date(F.trunc("local_ts", "month")).alias("month"), "traffic_value"))


PROFILE_BACKTEST_SQL = with_ctes(READINGS) + f"""
, r AS (SELECT id_int_ AS id, hour_mx_ AS hour_mx, CAST(date_trunc('month', local_ts_) AS DATE) AS month, v_ AS v
        FROM local_readings WHERE id_int_ IS NOT NULL AND v_ IS NOT NULL AND hour_mx_ IN {TARGET_HOURS_SQL}),
  p AS (SELECT r.*, (SELECT avg(e.v) FROM r e WHERE e.id = r.id AND e.hour_mx = r.hour_mx AND e.month < r.month) AS own,
               (SELECT avg(e.v) FROM r e WHERE e.hour_mx = r.hour_mx AND e.month < r.month) AS common
        FROM r)
SELECT month, hour_mx, count(own) AS n_predicted, count(*) - count(own) AS n_new, avg(abs(v - own)) AS mae,
       avg(abs(v - common)) FILTER (WHERE own IS NOT NULL) AS common_mae
FROM p GROUP BY month, hour_mx
"""


def preview_hourly_means(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten hourly means in id and hour order (NULLs first), numbered."""
    m = _hourly_mean(spark, tables_dir)
    top = m.orderBy(F.col("id").asc_nulls_first(), F.col("hour_mx").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("id").asc_nulls_first(), F.col("hour_mx").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("pos"), "id", "hour_mx", "traffic_mean", "Coordx", "Coordy"
    )


PREVIEW_HOURLY_MEANS_SQL = f"""
WITH m AS ({HOURLY_MEAN_SQL})
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, hour_mx NULLS FIRST) AS INTEGER) AS pos,
       id, hour_mx, traffic_mean, Coordx, Coordy
FROM m ORDER BY id NULLS FIRST, hour_mx NULLS FIRST LIMIT 10
"""


def approx_distinct_locations_per_hour(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct locations reporting at each local hour, from HLL sketches.

    Each task builds a small mergeable sketch per hour and only the sketches
    are shuffled, so the pass costs the same whatever the number of
    locations; at small counts the sketch keeps exact coupons.
    """
    r = _readings(spark, tables_dir).where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return r.groupBy("hour_mx").agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("n_locations"))


# Exact distinct locations per local hour, the target of the sketch estimate.
DISTINCT_LOCATIONS_PER_HOUR_EXACT_SQL = with_ctes(READINGS) + """
SELECT hour_mx_ AS hour_mx, count(DISTINCT id_int_) AS n_locations
FROM local_readings WHERE id_int_ IS NOT NULL AND ts_ IS NOT NULL GROUP BY 1
"""


def approx_metric_quantiles_per_hour(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the metric at each target hour.

    ``percentile_approx`` keeps a bounded quantile summary per task (rank
    error about 1/accuracy) and returns values that occur in the data. It passes over NULLs, so no
    filter has to parse the values a second time.
    """
    r = filter_hours(_readings(spark, tables_dir))
    q = F.percentile_approx("traffic_value", [0.5, 0.9, 0.99], accuracy)
    per = r.groupBy("hour_mx").agg(F.count("traffic_value").alias("n_values"), q.alias("_q")).where(F.col("n_values") > 0)
    return per.select("hour_mx", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_hot_locations(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Location ids holding at least ``min_share`` of the lines with a parsed id.

    Counts are taken with partial aggregation (one row per id and task before
    the shuffle), so they are exact at the cost of one cheap pass; the
    share's denominator is the number of such lines, one number.
    """
    from rushhour.functions.parsing import to_int

    ids = Inputs(spark, tables_dir).snapshot_rows().select(to_int("id").alias("id")).where(F.col("id").isNotNull())
    per = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n_lines"))
    total = per.withColumn("_n", F.lit(ids.count()))
    return total.where(F.col("n_lines") >= F.lit(min_share) * F.col("_n")).select(
        "id", "n_lines", (F.col("n_lines") / F.col("_n")).alias("share")
    )


APPROX_HOT_LOCATIONS_SQL = with_ctes(READINGS) + """
, per AS (SELECT id_int_ AS id, count(*) AS n_lines FROM local_readings WHERE id_int_ IS NOT NULL GROUP BY 1),
  tot AS (SELECT sum(n_lines) AS n FROM per)
SELECT id, n_lines, n_lines / n AS share FROM per, tot WHERE n_lines >= 0.01 * n
"""


def approx_hourly_profile_sampled(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Gold-shaped profiles estimated from a keyed 1 % sample of lines.

    The sample is keyed on the whole line (file and fields), so it is
    repeatable and independent of partitioning; the catalog join runs on the
    per-location result only. ``n_sampled`` is the number of sampled lines
    behind each row.
    """
    from rushhour.operators.quality import sample_rows
    from rushhour.sources.files import SNAPSHOT_FIELDS

    inp = Inputs(spark, tables_dir)
    sampled = sample_rows(inp.snapshot_rows(), fraction, key=["file_path", *SNAPSHOT_FIELDS])
    r = filter_hours(typed_readings(sampled))
    prof = r.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        *[F.avg(F.when(F.col("hour_mx") == h, F.col("traffic_value"))).alias(hour_column(h)) for h in TARGET_HOURS],
    )
    return attach_locations(prof, consolidate_catalogs(inp.catalogs())).select(*GOLD_COLUMNS, "n_sampled")
