"""Hour-of-day congestion profiles.

A reading is one snapshot line: a location id, the snapshot's UTC time and a
congestion value. The profile of a location is the mean value at each target
local hour over all dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rushhour.functions.parsing import to_double, to_int
from rushhour.functions.stamps import DEFAULT_TZ, hour_of_day, to_local
from rushhour.operators.columns import DEFAULT_METRIC, TARGET_HOURS, hour_column, rename_hour_columns, require_columns
from rushhour.operators.file_times import with_file_times
from rushhour.operators.locations import broadcast_if_small
from rushhour.sources.tables import materialize


def typed_readings(rows: DataFrame, metric: str = DEFAULT_METRIC, tz: str = DEFAULT_TZ, keep: Sequence[str] = ()) -> DataFrame:
    """Snapshot lines as ``(id, ts, local_ts, hour_mx, traffic_value)`` plus ``keep``.

    ``id`` is the parsed INT id, ``ts`` the stamp of the line's file (name
    first, then path) as UTC wall clock, ``local_ts``/``hour_mx`` the local
    clock and hour, ``traffic_value`` the measure as a finite DOUBLE.

    The times are read once per file where the rows allow it, see ``with_file_times``.
    """
    require_columns(rows, [metric, "file_path", "id"], "column")
    return with_file_times(rows, tz).select(
        *keep,
        to_int("id").alias("id"),
        F.col("_ts").alias("ts"),
        F.col("_local_ts").alias("local_ts"),
        F.col("_hour").alias("hour_mx"),
        to_double(metric).alias("traffic_value"),
    )


def with_local_hour(df: DataFrame, ts: str = "datatime_ts", tz: str = DEFAULT_TZ) -> DataFrame:
    """Add ``hour_mx``, the local hour of a UTC wall-clock timestamp."""
    return df.withColumn("hour_mx", hour_of_day(to_local(ts, tz)))


def hourly_mean(readings: DataFrame, keys: Sequence[str] = ("id",), hours: Sequence[int] = TARGET_HOURS, hour: str = "hour_mx", value: str = "traffic_value") -> DataFrame:
    """Unweighted mean per key and listed hour over all dates, in long form.

    NULL values are skipped, zeros count; ``n_values`` is the number of
    values averaged. All hours of a key are aggregated in one row and unfolded
    afterwards, so the hour is computed once per line, and a hot location
    costs one row per task, not one per line.
    """

    def at(h: int) -> Column:
        seen = F.col(hour) == h
        mean, n_values = F.avg(F.when(seen, F.col(value))), F.count(F.when(seen, F.col(value)))
        return F.struct(F.lit(h).alias("hour_mx"), mean.alias("traffic_mean"), n_values.alias("n_values"), F.count_if(seen).alias("_lines"))

    wide = readings.groupBy(*keys).agg(F.array(*[at(h) for h in hours]).alias("_hours"))
    return wide.select(*keys, F.inline("_hours")).where(F.col("_lines") > 0).drop("_lines")


def hour_profile(readings: DataFrame, keys: Sequence[str] = ("id",), hours: Sequence[int] = TARGET_HOURS, hour: str = "hour_mx", value: str = "traffic_value") -> DataFrame:
    """One wide row per key: the mean value at each listed hour, NULL if unseen.

    Conditional averages give the pivot in one aggregation and one shuffle,
    with no discovery job for the pivot values. Keys with no line at a
    listed hour are dropped after the aggregation, so the hour is computed
    once per line and never re-derived in a pushed-down filter.
    """
    at = F.col(hour).isin(list(hours))
    agg = readings.groupBy(*keys).agg(
        F.count_if(at).alias("_kept"),
        *[F.avg(F.when(F.col(hour) == h, F.col(value))).alias(hour_column(h)) for h in hours],
    )
    return agg.where(F.col("_kept") > 0).drop("_kept")


def pivot_hours(long: DataFrame, hours: Sequence[int] = TARGET_HOURS, keys: Sequence[str] = ("id", "Coordx", "Coordy")) -> DataFrame:
    """Long ``(keys, hour_mx, traffic_mean)`` to one row per key and a column per hour.

    An unseen hour is NULL and NULL keys form a group. The hour list is
    explicit, so Spark needs no job to discover the pivot values.
    """
    wide = long.groupBy(*keys).pivot("hour_mx", list(hours)).agg(F.first("traffic_mean"))
    return rename_hour_columns(wide, hours)


def backtest(readings: DataFrame, hours: Sequence[int] = TARGET_HOURS) -> DataFrame:
    """How well earlier months predict each month's readings at each of ``hours``.

    ``readings`` has ``id``, ``hour_mx``, ``month`` and ``traffic_value``, none NULL. A reading is
    predicted by the mean of its location at that hour in all earlier months; ``common_mae`` is the
    error that one curve for all locations makes on the same readings. Readings without earlier ones
    of their location and hour are counted in ``n_new``. Equal readings are counted once and weighed,
    so a hot location shrinks before the joins.
    """
    spark = readings.sparkSession
    # The hours are chosen by counting, as a plain filter would derive the hour once more for every line.
    chosen = F.count_if(F.col("hour_mx").isin(list(hours)))
    values = readings.groupBy("id", "hour_mx", "month", "traffic_value").agg(chosen.alias("n"))
    values = materialize(spark, values.where(F.col("n") > 0), "backtest_values")

    def predictions(keys: list[str], name: str) -> DataFrame:
        months = values.groupBy(*keys, "month").agg(F.sum(F.col("traffic_value") * F.col("n")).alias("total"), F.sum("n").alias("n"))
        earlier = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        mean = F.sum("total").over(earlier) / F.sum("n").over(earlier)
        return broadcast_if_small(materialize(spark, months.select(*keys, "month", mean.alias(name)), name))

    judged = values.join(predictions(["id", "hour_mx"], "own"), ["id", "hour_mx", "month"]).join(predictions(["hour_mx"], "common"), ["hour_mx", "month"])
    known = F.when(F.col("own").isNotNull(), F.col("n"))

    def error(prediction: str) -> Column:
        return F.try_divide(F.sum(F.abs(F.col("traffic_value") - F.col(prediction)) * known), F.sum(known))

    return judged.groupBy("month", "hour_mx").agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("n_predicted"),
        (F.sum("n") - F.coalesce(F.sum(known), F.lit(0))).alias("n_new"),
        error("own").alias("mae"),
        error("common").alias("common_mae"),
    )
