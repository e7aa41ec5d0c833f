"""Census of landed files: stamps, hours, lateness, repeats and re-deliveries.

Questions about files are answered on a per-file table built first from the
lines (one partial aggregation on ``file_path``); stamp decoding and other
per-file work then runs once per file instead of once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rushhour.functions.paths import feed_folder_year, is_csv_name, is_resend_name, logical_path, zone_of
from rushhour.functions.stamps import DEFAULT_TZ, extract_stamp, file_name, name_stamp, parse_stamp, stamp_hour, to_local
from rushhour.sources.files import SNAPSHOT_FIELDS


def utc_instant(ts: Column | str) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` as an absolute ``TIMESTAMP`` instant."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ltz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t), F.lit("UTC"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (both instants)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)


def per_file(rows: DataFrame) -> DataFrame:
    """One row per file: ``file_path``, ``file_modified``, ``n_lines`` and stamp facts.

    Adds ``stamp`` (name first, then path, else ``''``), ``ts`` (UTC wall
    clock, NULL if invalid) and ``ts_instant``.
    """
    files = rows.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("n_lines")
    )
    stamp = extract_stamp("file_path")
    ts = parse_stamp(stamp)
    return files.select("file_path", "file_modified", "n_lines", stamp.alias("stamp"), ts.alias("ts")).withColumn(
        "ts_instant", utc_instant("ts")
    )


def listed_csv_files(files: DataFrame) -> DataFrame:
    """CSV entries of a file listing with ``file_name`` and name ``stamp`` (NULL if none)."""
    return files.where(is_csv_name("file_path")).select(
        "file_path",
        file_name("file_path").alias("file_name"),
        name_stamp("file_path").alias("stamp"),
        *[c for c in ("size_bytes", "file_modified") if c in files.columns],
    )


def files_per_stamp_hour(files: DataFrame) -> DataFrame:
    """Stamped CSV files per UTC stamp hour with the smallest file name as example."""
    stamped = listed_csv_files(files).where(F.col("stamp").isNotNull())
    return stamped.groupBy(stamp_hour("stamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_files"), F.min("file_name").alias("example_file")
    )


def lines_per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))


def rows_per_stamp_hour(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Stamped CSV files and their data lines per UTC stamp hour.

    Header-only and empty files count as files with 0 lines; lines of files
    that are not listed, or not stamped, are not counted.
    """
    stamped = listed_csv_files(files).where(F.col("stamp").isNotNull()).select(
        "file_path", "file_name", stamp_hour("stamp").alias("hour")
    )
    joined = stamped.join(lines_per_file(rows), "file_path", "left")
    return joined.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.min("file_name").alias("example_file"),
    )


def stamp_anomalies(rows: DataFrame) -> DataFrame:
    """Files whose stamp gives no time: ``no_stamp`` or ``invalid``, with their lines."""
    f = per_file(rows).where(F.col("ts").isNull())
    return f.select(
        "file_path",
        "stamp",
        F.when(F.col("stamp") == "", "no_stamp").otherwise("invalid").alias("reason"),
        "n_lines",
    )


def late_files(rows: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``max_delay_hours`` after their valid stamp."""
    f = per_file(rows).withColumn("delay_hours", hours_between(F.col("file_modified"), F.col("ts_instant")))
    return f.where(F.col("delay_hours") > max_delay_hours).select(
        "file_path", "ts", "file_modified", "delay_hours", "n_lines"
    )


def duplicate_lines_per_file(rows: DataFrame) -> DataFrame:
    """Files holding exactly repeated lines (five fields, NULL equal to NULL).

    Lines are dealt by file before they are compared. Few lines repeat, so comparing them first where
    they are read would keep nearly every line of a large input split in memory.
    """
    dealt = rows.select("file_path", *SNAPSHOT_FIELDS).repartition("file_path")
    groups = dealt.groupBy("file_path", *SNAPSHOT_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per = groups.groupBy("file_path").agg(
        F.sum("_n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct_lines")
    )
    return per.where(F.col("n_lines") > F.col("n_distinct_lines")).withColumn(
        "n_repeated", F.col("n_lines") - F.col("n_distinct_lines")
    )


def resent_files(rows: DataFrame) -> DataFrame:
    """Logical files delivered more than once and whether all deliveries hold the same lines.

    Deliveries are compared exactly as multisets: per logical file and
    distinct line, every delivery must hold it, the same number of times.
    Only lines of resent logical files are compared; no pair of deliveries
    is ever formed.
    """
    deliveries = rows.groupBy("file_path").agg(F.max("file_modified").alias("_mod")).withColumn(
        "logical_path", logical_path("file_path")
    )
    logical = deliveries.groupBy("logical_path").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("_mod").alias("first_modified"),
        F.max("_mod").alias("last_modified"),
    ).where(F.col("n_deliveries") >= 2)
    resent_paths = deliveries.join(logical.select("logical_path"), "logical_path", "left_semi").select(
        "file_path", "logical_path"
    )
    lines = rows.join(resent_paths, "file_path").groupBy("logical_path", "file_path", *SNAPSHOT_FIELDS).agg(
        F.count(F.lit(1)).alias("_c")
    )
    per_line = lines.groupBy("logical_path", *SNAPSHOT_FIELDS).agg(
        F.count(F.lit(1)).alias("_holders"), F.min("_c").alias("_lo"), F.max("_c").alias("_hi")
    )
    checked = per_line.join(logical.select("logical_path", "n_deliveries"), "logical_path").groupBy("logical_path").agg(
        F.bool_and((F.col("_holders") == F.col("n_deliveries")) & (F.col("_lo") == F.col("_hi"))).alias("same_lines")
    )
    return logical.join(checked, "logical_path", "left").select(
        "logical_path",
        "n_deliveries",
        "first_modified",
        "last_modified",
        F.coalesce("same_lines", F.lit(True)).alias("same_lines"),
    )


def empty_and_foreign_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Listed files with no data line: ``empty`` CSV, ``header_only`` CSV or ``other``."""
    silent = files.join(rows.select("file_path").distinct(), "file_path", "left_anti")
    csv = is_csv_name("file_path")
    kind = (
        F.when(csv & (F.col("size_bytes") == 0), "empty").when(csv & (F.col("size_bytes") > 0), "header_only").otherwise("other")
    )
    return silent.select("file_path", kind.alias("kind"), "size_bytes", "file_modified")


def files_per_zone_month(rows: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Files, lines, late and resent files per landing zone and UTC stamp month."""
    f = per_file(rows).select(
        zone_of("file_path").alias("zone"),
        F.trunc(F.to_date("ts"), "month").alias("month"),
        "n_lines",
        (hours_between(F.col("file_modified"), F.col("ts_instant")) > max_delay_hours).alias("_late"),
        is_resend_name("file_path").alias("_resent"),
    )
    return f.groupBy("zone", "month").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count_if(F.col("_late")).alias("n_late"),
        F.count_if(F.col("_resent")).alias("n_resent"),
    )


def feed_folder_year_mismatch(rows: DataFrame) -> DataFrame:
    """Files whose feed folder year and valid stamp year are both known and differ."""
    f = per_file(rows).select(
        "file_path", feed_folder_year("file_path").alias("folder_year"), F.year("ts").alias("stamp_year"), "n_lines"
    )
    return f.where(F.col("folder_year") != F.col("stamp_year"))


def snapshot_stamps(rows: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per file: stamp, UTC time, ISO text, partition year, UTC stamp hour, local time and hour."""
    from rushhour.functions.stamps import format_iso

    files = rows.select("file_path").distinct()
    stamp = extract_stamp("file_path")
    ts = parse_stamp(stamp)
    local = to_local(ts, tz)
    return files.select(
        "file_path",
        stamp.alias("stamp"),
        ts.alias("ts"),
        format_iso(ts).alias("iso"),
        F.year(ts).alias("year_partition"),
        stamp_hour(stamp).alias("stamp_hour"),
        local.alias("local_ts"),
        F.hour(local).alias("local_hour"),
    )


def hour_coverage(rows: DataFrame, tz: str = DEFAULT_TZ, hours_df: DataFrame | None = None) -> DataFrame:
    """Lines and files per local hour 0-23, with every hour present as a row."""
    f = per_file(rows).select("n_lines", F.hour(to_local("ts", tz)).alias("hour")).where(F.col("hour").isNotNull())
    per = f.groupBy("hour").agg(F.sum("n_lines").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_files"))
    return hours_df.join(per, "hour", "left").select(
        "hour",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce(F.col("n_lines") > 0, F.lit(False)).alias("present"),
    )


def zone_outages(files: DataFrame) -> DataFrame:
    """Hours in which a zone should have sent a file but sent none, as maximal runs.

    A zone is expected in the hours of day that it fills on at least half as
    many dates as its busiest one. Only filled hours are sorted: what is
    missing between two of them follows from the calendar, so a long silence
    costs no more than a short one.
    """
    ts = parse_stamp(extract_stamp("file_path"))
    stamped = files.where(is_csv_name("file_path")).select(zone_of("file_path").alias("zone"), ts.alias("ts"))
    # Hours are numbered from 1970-01-01 00:00 UTC.
    slot = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("ts")
    filled = stamped.where("zone is not null and ts is not null").select("zone", slot.alias("slot")).distinct()

    hours = filled.groupBy("zone", F.pmod("slot", F.lit(24)).alias("hour")).agg(F.count(F.lit(1)).alias("n_dates"))
    zones = hours.groupBy("zone").agg(F.max("n_dates").alias("most"), F.collect_list(F.struct("hour", "n_dates")).alias("hours"))
    expected = F.transform(F.filter("hours", lambda h: h["n_dates"] * 2 >= F.col("most")), lambda h: h["hour"])
    ends = filled.groupBy("zone").agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    zones = zones.select("zone", expected.alias("expected")).join(ends, "zone")

    divides = F.array_contains("expected", F.pmod("slot", F.lit(24))) | F.col("slot").isin(F.col("first"), F.col("last"))
    following = F.lead("slot").over(Window.partitionBy("zone").orderBy("slot"))
    gaps = filled.join(zones, "zone").where(divides).select(
        "zone", "expected", (F.col("slot") + 1).alias("a"), (following - 1).alias("b")
    ).where("a <= b")
    missed = gaps.select(
        "zone",
        F.array_min(F.transform("expected", lambda h: F.col("a") + F.pmod(h - F.col("a"), F.lit(24)))).alias("start"),
        F.array_max(F.transform("expected", lambda h: F.col("b") - F.pmod(F.col("b") - h, F.lit(24)))).alias("end"),
        F.aggregate(
            "expected", F.lit(0).cast("long"),
            lambda n, h: n + F.floor((F.col("b") - h) / 24) - F.floor((F.col("a") - 1 - h) / 24),
        ).alias("n_missed"),
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    at = lambda hour: epoch + F.make_dt_interval(F.lit(0), F.col(hour))
    return missed.where("n_missed > 0").select("zone", at("start").alias("window_start"), at("end").alias("window_end"), "n_missed")
