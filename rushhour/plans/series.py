"""Jobs on dated series: two-hourly values, level shifts, moving quantiles and the history of the gold profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.operators.columns import DEFAULT_METRIC, TARGET_HOURS, feature_columns, filter_hours, hour_column
from rushhour.operators.locations import attach_locations, consolidate_catalogs, union_strict
from rushhour.operators.profiles import typed_readings
from rushhour.operators.series import daily_summaries, hourly_slots, level_shifts, rolling_quantiles
from rushhour.plans.layers import GOLD_KEYS
from rushhour.plans.sql_common import READINGS, TARGET_HOURS_SQL, with_ctes
from rushhour.sources.sinks import append_run
from rushhour.sources.tables import Inputs, materialize, path_exists, work_dir


def two_hour_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's congestion at hours 7, 9, ..., 23 of each date it reports on.

    Where no snapshot fell into an hour, the last reading before its end stands in.
    """
    readings = typed_readings(Inputs(spark, tables_dir).snapshot_rows())
    return materialize(spark, hourly_slots(readings), "two_hour_series")


TWO_HOUR_SERIES_JOB_SQL = with_ctes(READINGS) + f"""
, instants AS (SELECT id_int_ AS id, local_ts_ AS t, avg(v_) AS v FROM local_readings
               WHERE id_int_ IS NOT NULL AND local_ts_ IS NOT NULL AND v_ IS NOT NULL GROUP BY 1, 2),
slots AS (SELECT DISTINCT id, date_trunc('day', t) + to_hours(h) AS slot_start FROM instants, (SELECT unnest({list(TARGET_HOURS)}) AS h)),
found AS (SELECT s.id, s.slot_start, max(t) AS t FROM slots s LEFT JOIN instants i ON i.id = s.id AND i.t < s.slot_start + INTERVAL 1 HOUR GROUP BY 1, 2)
SELECT f.id, f.slot_start, f.t AS reading_ts, i.v AS traffic_value, f.t < f.slot_start AS carried
FROM found f LEFT JOIN instants i ON i.id = f.id AND i.t = f.t
"""


def level_shift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each location's usual congestion changed for good, and by how much."""
    return level_shifts(filter_hours(typed_readings(Inputs(spark, tables_dir).snapshot_rows())))


LEVEL_SHIFT_JOB_SQL = with_ctes(READINGS) + f"""
, r AS (SELECT id_int_ AS id, CAST(local_ts_ AS DATE) AS d, v_ - avg(v_) OVER (PARTITION BY id_int_, hour_mx_) AS excess
        FROM local_readings WHERE id_int_ IS NOT NULL AND v_ IS NOT NULL AND hour_mx_ IN {TARGET_HOURS_SQL}),
days AS (SELECT id, d, avg(excess) AS v FROM r GROUP BY 1, 2),
spread AS (SELECT id, sum((v - m) * (v - m)) AS total FROM (SELECT id, v, avg(v) OVER (PARTITION BY id) AS m FROM days) GROUP BY 1),
splits AS (SELECT b.id, b.d, count(*) FILTER (WHERE a.d < b.d) AS n1, count(*) FILTER (WHERE a.d >= b.d) AS n2,
                  avg(a.v) FILTER (WHERE a.d >= b.d) - avg(a.v) FILTER (WHERE a.d < b.d) AS shift
           FROM days b JOIN days a ON a.id = b.id GROUP BY 1, 2),
scored AS (SELECT *, n1 * n2 / (n1 + n2) * shift * shift AS score FROM splits WHERE n1 >= 14 AND n2 >= 14),
best AS (SELECT id, max(score) AS top FROM scored GROUP BY 1),
chosen AS (SELECT s.id, min(s.d) AS d FROM scored s JOIN best b ON b.id = s.id AND s.score >= b.top - 1e-9 GROUP BY 1)
SELECT s.id, s.d AS shift_date, s.n1 AS n_before, s.n2 AS n_after, CASE WHEN s.score < 1e-9 THEN 0.0 ELSE s.shift END AS shift,
       CASE WHEN s.score < 1e-9 THEN 0.0 ELSE s.score / t.total END AS explained
FROM chosen c JOIN scored s ON s.id = c.id AND s.d = c.d JOIN spread t ON t.id = c.id
"""


def rolling_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the network's congestion per hour of day over the last 28 dates."""
    readings = filter_hours(typed_readings(Inputs(spark, tables_dir).snapshot_rows()))
    return rolling_quantiles(materialize(spark, daily_summaries(readings), "daily_summaries"))


def landing_month() -> Column:
    """First day of the UTC month in which a line landed."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("file_modified") / 86_400_000_000).cast("int")), "month")


def landing_months(rows: DataFrame) -> list[dt.date]:
    """First days of the UTC months in which lines landed, in order."""
    return [r[0] for r in rows.select(landing_month().alias("month")).where("month is not null").distinct().orderBy("month").collect()]


def append_gold_runs(
    spark: SparkSession,
    rows: DataFrame,
    catalogs: Sequence[DataFrame],
    out: str,
    metric: str = DEFAULT_METRIC,
    hours: Sequence[int] = TARGET_HOURS,
) -> DataFrame:
    """Append one run of gold profiles for each month of landed lines that the table at ``out`` lacks.

    A run holds the locations with new lines at ``hours``. The lines of all missing months are read once and
    summed up by month; sums and counts stored with earlier runs give the means over everything landed so
    far. Runs already stored are skipped, and a run that was stopped half-way is done again. Returns the whole table.
    """
    sums = [f"{kind}_{h:02d}" for h in hours for kind in ("sum", "n")]
    locations = consolidate_catalogs(catalogs)
    months = landing_months(rows)
    missing = [month for month in months if not path_exists(spark, f"{out}/run_month={month}/_SUCCESS")]
    if missing:
        start = dt.datetime(missing[0].year, missing[0].month, 1, tzinfo=dt.timezone.utc)
        landed = rows.where((F.col("file_modified") >= F.lit(start)) & landing_month().isin(missing))
        at = {h: F.when(F.col("hour_mx") == h, F.col("traffic_value")) for h in hours}
        values = [f(at[h]).alias(f"{kind}_{h:02d}") for h in hours for kind, f in (("sum", F.sum), ("n", F.count))]
        readings = filter_hours(typed_readings(landed, metric, keep=[landing_month().alias("month")]), hours)
        monthly = materialize(spark, readings.groupBy("month", "id").agg(*values), "monthly_sums")
    earlier: list[str] = []
    for month in months:
        run = f"run_month={month}"
        if month in missing:
            new = monthly.where(F.col("month") == month).drop("month").withColumn("_new", F.lit(True))
            if earlier:
                stored = spark.read.option("basePath", out).parquet(*earlier)
                latest = stored.groupBy("id").agg(F.max_by(F.struct(*sums), "run_month").alias("_s")).select("id", "_s.*", F.lit(False).alias("_new"))
                new = union_strict(new, latest).groupBy("id").agg(*[F.sum(c).alias(c) for c in sums], F.bool_or("_new").alias("_new")).where("_new")
            means = [F.try_divide(f"sum_{h:02d}", f"n_{h:02d}").alias(hour_column(h)) for h in hours]
            append_run(attach_locations(new, locations).select(*GOLD_KEYS, *means, *sums), out, run)
        earlier.append(f"{out}/{run}")
    columns = ["run_month", *GOLD_KEYS, *feature_columns(hours)]
    if not earlier:
        kinds = {"run_month": "date", "id": "int"}
        return spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns))
    return spark.read.option("basePath", out).parquet(*earlier).select(*columns)


def gold_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold profiles as they stood after each month of landed lines; an id's latest row is its current profile."""
    inp = Inputs(spark, tables_dir)
    return append_gold_runs(spark, inp.snapshot_rows(), inp.catalogs(), work_dir(spark, "gold_history"))
