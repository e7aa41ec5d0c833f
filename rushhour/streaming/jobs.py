"""Streaming jobs: bronze ingest, running profiles, windows, census, alerts and monitoring.

Each ``start_*`` function starts a query from a stream of snapshot lines and
returns it; callers pick the trigger (``availableNow`` for scheduled
incremental runs, a processing-time trigger for a resident job). Results
survive stops: the checkpoint records which files were read and the state
of every aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rushhour.functions.stamps import DEFAULT_TZ, extract_stamp, name_stamp, parse_stamp, stamp_hour
from rushhour.operators.census import hours_between, utc_instant
from rushhour.operators.columns import DEFAULT_METRIC, TARGET_HOURS, filter_hours, hour_column
from rushhour.operators.locations import attach_locations, consolidate_catalogs
from rushhour.operators.profiles import typed_readings
from rushhour.plans.layers import build_bronze
from rushhour.sources.files import SNAPSHOT_FIELDS
from rushhour.streaming.changelog import upsert_batch, write_batch


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_bronze_ingest(
    lines: DataFrame,
    catalogs: Sequence[DataFrame],
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append bronze rows of newly landed files to ``out``, partitioned by stamp year.

    The file sink commits each micro-batch in its metadata log together with
    the checkpoint, so every line is written exactly once across restarts;
    readers of ``out`` see only committed files. Catalogs are static and
    consolidated once per start.
    """
    bronze = build_bronze(lines, catalogs)
    writer = (
        bronze.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year_partition")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(out)


def start_hourly_profile(
    lines: DataFrame,
    catalogs: Sequence[DataFrame],
    out: str,
    checkpoint: str,
    metric: str = DEFAULT_METRIC,
    tz: str = DEFAULT_TZ,
    hours: Sequence[int] = TARGET_HOURS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Running mean per (id, target local hour); each batch emits the rows it changed.

    The running sum and count live in the state store; changed rows get
    their coordinates and are written to the changelog at ``out``.
    """
    readings = filter_hours(typed_readings(lines, metric, tz), hours)
    agg = readings.groupBy("id", "hour_mx").agg(
        F.avg("traffic_value").alias("traffic_mean"), F.count("traffic_value").alias("n_values")
    )
    locs = consolidate_catalogs(catalogs)

    def emit(batch: DataFrame, batch_id: int) -> None:
        rows = attach_locations(batch, locs).select("id", "hour_mx", "traffic_mean", "n_values", "Coordx", "Coordy")
        upsert_batch(rows, batch_id, out, ["id", "hour_mx"])

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, available_now, interval).start()


def start_gold_refresh(
    lines: DataFrame,
    catalogs: Sequence[DataFrame],
    out: str,
    checkpoint: str,
    metric: str = DEFAULT_METRIC,
    tz: str = DEFAULT_TZ,
    hours: Sequence[int] = TARGET_HOURS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the wide gold profile current: changed locations are upserted each batch."""
    readings = filter_hours(typed_readings(lines, metric, tz), hours)
    agg = readings.groupBy("id").agg(
        *[F.avg(F.when(F.col("hour_mx") == h, F.col("traffic_value"))).alias(hour_column(h)) for h in hours]
    )
    locs = consolidate_catalogs(catalogs)
    cols = [hour_column(h) for h in hours]

    def emit(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(attach_locations(batch, locs).select("id", "Coordx", "Coordy", *cols), batch_id, out, ["id"])

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, available_now, interval).start()


def start_congestion_windows(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    metric: str = DEFAULT_METRIC,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Record per micro-batch what its lines add to each location's hourly windows.

    Counts and sums add up, so a file updates its windows however late it lands, no state is kept
    and no watermark drops a line. Read the windows with ``congestion_windows``.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        r = typed_readings(batch, metric, keep=[F.lower(F.trim("predominant_color")).alias("_color")])
        into_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("ts"), F.second("ts"))
        parts = r.where(F.col("id").isNotNull() & F.col("ts").isNotNull()).groupBy("id", (F.col("ts") - into_hour).alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("_color").isin("red", "red_wine")).alias("n_red"),
            F.sum("traffic_value").alias("sum_value"),
            F.count("traffic_value").alias("n_values"),
        )
        write_batch(parts, batch_id, out)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, available_now, interval).start()


def congestion_windows(parts: DataFrame) -> DataFrame:
    """Hourly windows per location from the recorded parts: lines, red share and mean value."""
    total = parts.groupBy("id", "window_start").agg(*[F.sum(c).alias(c) for c in ("n_lines", "n_red", "sum_value", "n_values")])
    return total.select(
        "id",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_lines",
        "n_red",
        (F.col("n_red") / F.col("n_lines")).alias("red_share"),
        F.try_divide("sum_value", "n_values").alias("mean_value"),
    )


def _file_facts(batch: DataFrame) -> DataFrame:
    """Per landed file of a micro-batch: lines, landing time and stamp facts."""
    files = batch.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("n_lines")
    )
    ts = parse_stamp(extract_stamp("file_path"))
    return files.select(
        "file_path",
        "file_modified",
        "n_lines",
        stamp_hour(name_stamp("file_path")).alias("hour"),
        ts.alias("ts"),
    ).withColumn("delay_hours", hours_between(F.col("file_modified"), utc_instant("ts")))


def start_file_census(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Record, per landed file, its line count and UTC stamp hour (name stamp only).

    A file is processed whole within one micro-batch, so per-batch file
    facts need no state; the census per hour is read with ``file_census``.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(_file_facts(batch).select("file_path", "hour", "n_lines"), batch_id, out)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, available_now, interval).start()


def file_census(files: DataFrame) -> DataFrame:
    """Stamped files and their lines per UTC stamp hour from recorded file facts."""
    return files.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.count_distinct("file_path").alias("n_files"), F.sum("n_lines").cast("bigint").alias("n_lines")
    )


def start_late_file_alerts(
    lines: DataFrame, out: str, checkpoint: str, max_delay_hours: float = 24.0, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Record files landing more than ``max_delay_hours`` after their stamp.

    Read the alerts with ``late_file_alerts``, which gives one for each file. Records of a micro-batch are written idempotently with its batch id, so a
    replay after a restart never alerts twice.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        late = _file_facts(batch).where(F.col("delay_hours") > max_delay_hours)
        write_batch(late.select("file_path", "ts", "file_modified", "delay_hours", "n_lines"), batch_id, out)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, available_now, interval).start()


def late_file_alerts(records: DataFrame) -> DataFrame:
    """One alert per late file, also where its lines came in several micro-batches."""
    return records.groupBy("file_path").agg(
        F.first("ts").alias("ts"), F.max("file_modified").alias("file_modified"), F.max("delay_hours").alias("delay_hours"), F.sum("n_lines").alias("n_lines")
    )


def start_quality_monitor(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Per micro-batch: lines, files, NULLs per field and exactly repeated lines.

    One row per batch and field, so a broken export (a field suddenly NULL,
    a burst of repeats) shows up within one batch.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        cols = ["file_path", *SNAPSHOT_FIELDS]
        groups = batch.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        one = groups.agg(
            F.sum("_n").cast("bigint").alias("n_lines"),
            (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
            F.count_distinct("file_path").alias("n_files"),
            *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(f"_null{i}") for i, c in enumerate(SNAPSHOT_FIELDS)],
        )
        per_field = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("n_null")) for i, c in enumerate(SNAPSHOT_FIELDS)]
        )
        rows = one.select("n_lines", "n_files", "n_repeated", F.inline(per_field)).withColumn(
            "pct_null", F.when(F.col("n_lines") > 0, F.col("n_null") * 100.0 / F.col("n_lines")).otherwise(F.lit(0.0))
        )
        write_batch(rows, batch_id, out)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    return _trigger(writer, available_now, interval).start()
