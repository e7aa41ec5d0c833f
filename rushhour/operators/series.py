"""Dated series of locations: last known readings, level shifts and quantiles over moving windows.

Lines are reduced to one row per location and instant, or per date and hour, before anything is
sorted, so a location that reports in every file costs no more than its distinct times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rushhour.operators.columns import TARGET_HOURS
from rushhour.operators.locations import union_strict
from rushhour.sources.tables import materialize

# Sketch size: windows of up to some thousand readings are answered exactly, others within 0.2% of the rank.
SKETCH_K = 2048
MIN_DAYS = 14


def last_before(moments: DataFrame, readings: DataFrame, key: str = "id", at: str = "at", value: str = "value") -> DataFrame:
    """``moments`` (``key``, ``at`` and more) with the last ``value`` of the key before each, NULL if there is none.

    ``readings`` has ``key``, ``at`` and ``value``, at most one for each key and time; both times are
    ``TIMESTAMP_NTZ``. Readings and moments are merged in time order and the last value is carried
    along, month by month: a month starts with the last value of the months before it, so that not
    even a location with a third of all rows is sorted in one task.
    """
    month = F.trunc(F.to_date(at), "month")
    extra = [c for c in moments.columns if c not in (key, at)]
    rows = union_strict(
        moments.select(key, at, F.struct(*extra).alias("_moment"), F.lit(None).cast(readings.schema[value].dataType).alias("_value")),
        readings.select(key, at, F.lit(None).cast(moments.select(F.struct(*extra).alias("s")).schema["s"].dataType).alias("_moment"), F.col(value).alias("_value")),
    ).withColumn("_month", month)
    latest = rows.groupBy(key, "_month").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(at))).alias("_value"))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(key, "_month", F.last("_value", ignorenulls=True).over(earlier).alias("_value")).where(F.col("_value").isNotNull())
    carried = carried.select(key, F.lit(None).cast("timestamp_ntz").alias(at), F.lit(None).cast(rows.schema["_moment"].dataType).alias("_moment"), "_value", "_month")
    # At one time a moment comes before a reading, as only earlier readings count.
    order = Window.partitionBy(key, "_month").orderBy(F.col(at).asc_nulls_first(), F.col("_moment").isNull())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = union_strict(rows, carried).withColumn(value, F.last("_value", ignorenulls=True).over(running))
    return found.where(F.col("_moment").isNotNull()).select(key, at, *[F.col("_moment")[c].alias(c) for c in extra], value)


def hourly_slots(readings: DataFrame, hours: Sequence[int] = TARGET_HOURS) -> DataFrame:
    """Each location at each of ``hours`` on every local date it has a reading, with the last reading by the hour's end.

    ``readings`` has ``id``, ``local_ts`` and ``traffic_value``. Lines of one location and time give their
    mean. ``carried`` tells that the reading is from before the slot.
    """
    # Lines without an id or a value go after they are counted, as a filter on them would parse each text twice.
    instants = readings.where("local_ts is not null").groupBy("id", "local_ts").agg(F.avg("traffic_value").alias("traffic_value"), F.count("id").alias("n"))
    instants = materialize(readings.sparkSession, instants.where("n > 0 and traffic_value is not null").drop("n"), "instants")
    dates = instants.select("id", F.to_date("local_ts").cast("timestamp_ntz").alias("day")).distinct()
    start = F.col("day") + F.make_dt_interval(F.lit(0), F.col("hour"))
    slots = dates.withColumn("hour", F.explode(F.array(*[F.lit(h) for h in hours]))).select("id", start.alias("slot_start"))
    slots = slots.withColumn("at", F.col("slot_start") + F.make_dt_interval(F.lit(0), F.lit(1)))
    reading = F.struct(F.col("local_ts").alias("reading_ts"), "traffic_value")
    found = last_before(slots, instants.select("id", F.col("local_ts").alias("at"), reading.alias("value")))
    found = found.select("id", "slot_start", "value.reading_ts", "value.traffic_value")
    return found.withColumn("carried", F.col("reading_ts") < F.col("slot_start"))


def level_shifts(readings: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """The date that best splits each location's days into a lower and a higher level.

    ``readings`` has ``id``, ``local_ts``, ``hour_mx`` and ``traffic_value``. A day's value is its mean
    distance from the location's usual level at the same hours, so missing hours shift nothing. Both
    sides of a split have at least ``min_days`` days; ``explained`` is the share of the days' variance
    that the split explains. Among equally good dates the earliest wins.
    """
    known = readings.where("id is not null and local_ts is not null and traffic_value is not null")
    hours = known.groupBy("id", F.to_date("local_ts").alias("day"), "hour_mx").agg(F.sum("traffic_value").alias("total"), F.count("*").alias("n"))
    usual = Window.partitionBy("id", "hour_mx")
    excess = F.col("total") - F.col("n") * F.sum("total").over(usual) / F.sum("n").over(usual)
    days = hours.withColumn("excess", excess).groupBy("id", "day").agg((F.sum("excess") / F.sum("n")).alias("value"))

    location = Window.partitionBy("id")
    before = location.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    since = location.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    splits = days.select(
        "id",
        F.col("day").alias("shift_date"),
        F.count("*").over(before).alias("n_before"),
        F.count("*").over(since).alias("n_after"),
        (F.avg("value").over(since) - F.avg("value").over(before)).alias("shift"),
        (F.var_pop("value").over(location) * F.count("*").over(location)).alias("spread"),
    ).where((F.col("n_before") >= min_days) & (F.col("n_after") >= min_days))
    gain = F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")) * F.col("shift") ** 2
    splits = splits.withColumn("gain", gain).withColumn("best", F.max("gain").over(location))
    chosen = splits.where("gain >= best - 1e-9").groupBy("id").agg(F.min_by(F.struct(*splits.columns[1:]), "shift_date").alias("split")).select("id", "split.*")
    real = F.col("gain") >= 1e-9
    return chosen.select(
        "id", "shift_date", "n_before", "n_after",
        F.when(real, F.col("shift")).otherwise(0.0).alias("shift"),
        F.when(real, F.least(F.col("gain") / F.col("spread"), F.lit(1.0))).otherwise(0.0).alias("explained"),
    )


def daily_summaries(readings: DataFrame) -> DataFrame:
    """``(local_date, hour_mx, n_values, sketch)``: a mergeable quantile sketch of each date and hour.

    A late file changes the summaries of its own dates alone.
    """
    known = readings.where("local_ts is not null and traffic_value is not null")
    return known.groupBy(F.to_date("local_ts").alias("local_date"), "hour_mx").agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_double("traffic_value", F.lit(SKETCH_K)).alias("sketch")
    )


def rolling_quantiles(summaries: DataFrame, days: int = 28, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles per hour of day over the ``days`` dates that end with each summarised date, from summaries alone."""
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.select("local_date", "hour_mx", "n_values", "sketch", later.alias("later"))
    windows = spread.groupBy(F.date_add("local_date", F.col("later")).alias("local_date"), "hour_mx").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"), F.bool_or(F.col("later") == 0).alias("present")
    )
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"p{round(q * 100)}") for q in quantiles]
    return windows.where("present").select("local_date", "hour_mx", "n_values", *values)
