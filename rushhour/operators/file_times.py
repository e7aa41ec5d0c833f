"""Times of snapshot lines, which all lines of a file share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rushhour.functions.stamps import DEFAULT_TZ, derived_once, hour_of_day, parse_stamp, to_local, with_stamp

# A path with its times in a broadcast hash table, with room for long paths.
BYTES_PER_FILE = 512
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _timed(df: DataFrame, tz: str) -> DataFrame:
    """The derivations as separate projections, so that filters on the times parse no stamp again."""
    stamped = with_stamp(df)
    parsed = stamped.select(*stamped.columns, derived_once(parse_stamp("_stamp")).alias("_ts"))
    return parsed.withColumn("_local_ts", to_local("_ts", tz)).withColumn("_hour", hour_of_day("_local_ts"))


def with_file_times(
    rows: DataFrame, tz: str = DEFAULT_TZ, files: DataFrame | None = None, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Add the stamp text of ``file_path``, its UTC and local wall clock and the local hour.

    The columns are ``_stamp``, ``_ts``, ``_local_ts`` and ``_hour``. A file has many lines, so its
    path is read once and the times are joined to the lines. Streams, and tables with more files than
    fit a broadcast, read the path of every line instead. ``files`` can give each ``file_path`` once
    where finding the paths among the rows would be slow.
    """
    if rows.isStreaming:
        return _timed(rows, tz)
    files = rows.select("file_path").distinct() if files is None else files
    if files.count() * BYTES_PER_FILE > max_broadcast_bytes:
        return _timed(rows, tz)
    return rows.join(F.broadcast(_timed(files, tz)), "file_path", "left")
