"""Traffic jams of each location, kept up to date as snapshot files land in any order.

State is kept for each location and period of four weeks: every instant with its lines, how many of them
are red, and the highest value. A late file thus changes the periods it belongs to and nothing else, and a
location that reports in every file never grows one large state. Each change writes the period's jams to a
changelog; jams that go on over a period's end are put together when the log is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rushhour.operators.columns import DEFAULT_METRIC
from rushhour.operators.profiles import typed_readings
from rushhour.streaming.changelog import read_latest, upsert_batch
from rushhour.streaming.jobs import _trigger

RED = ("red", "red_wine")
MAX_GAP_SECONDS = 2 * 3600
PERIOD_DAYS = 28
PERIOD_KEYS = ["id", "period"]

STATE = "second array<bigint>, n array<bigint>, n_red array<bigint>, value array<double>"
JAM = "first: bigint, last: bigint, n_instants: bigint, peak: double, peak_second: bigint, from_start: boolean, to_end: boolean"


class Instants(NamedTuple):
    """Lines, red lines and highest value (NaN if none) at each ``second``."""

    second: np.ndarray
    n: np.ndarray
    n_red: np.ndarray
    value: np.ndarray


def merge_instants(parts: Instants) -> Instants:
    """One entry for each ``second``, in order."""
    second, place = np.unique(parts.second, return_inverse=True)
    n, n_red, value = np.zeros(len(second), np.int64), np.zeros(len(second), np.int64), np.full(len(second), np.nan)
    np.add.at(n, place, parts.n)
    np.add.at(n_red, place, parts.n_red)
    np.fmax.at(value, place, parts.value)
    return Instants(second, n, n_red, value)


def find_jams(instants: Instants, max_gap: int = MAX_GAP_SECONDS) -> list[dict]:
    """Runs of instants that are mostly red, each at most ``max_gap`` seconds after the one before.

    ``instants`` is sorted. ``from_start`` and ``to_end`` tell whether a run holds the first or last instant.
    """
    second, value = instants.second, instants.value
    jammed = 2 * instants.n_red > instants.n
    goes_on = np.r_[False, jammed[1:] & jammed[:-1] & (np.diff(second) <= max_gap)]
    starts = np.flatnonzero(jammed & ~goes_on)
    ends = np.flatnonzero(jammed & ~np.r_[goes_on[1:], False]) + 1
    jams = []
    for a, b in zip(starts, ends):
        known = value[a:b][~np.isnan(value[a:b])]
        peak = float(known.max()) if len(known) else None
        at = None if peak is None else int(second[a:b][value[a:b] == peak][0])
        jams.append({
            "first": int(second[a]), "last": int(second[b - 1]), "n_instants": int(b - a), "peak": peak, "peak_second": at,
            "from_start": bool(a == 0), "to_end": bool(b == len(second)),
        })
    return jams


def _track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    instants = Instants(*map(np.asarray, state.get)) if state.exists else Instants(*[np.zeros(0, np.int64)] * 3, np.zeros(0))
    for lines in batches:
        second = lines["second"].to_numpy()
        new = Instants(second, np.ones(len(second), np.int64), lines["red"].to_numpy(np.int64), lines["traffic_value"].to_numpy(np.float64))
        instants = merge_instants(Instants(*map(np.concatenate, zip(instants, new))))
    state.update(tuple(column.tolist() for column in instants))
    yield pd.DataFrame({"id": [key[0]], "period": [key[1]], "jams": [find_jams(instants)]})


def start_congestion_episodes(
    lines: DataFrame, out: str, checkpoint: str, metric: str = DEFAULT_METRIC, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Record the jams of every location and period that new lines change; read them with ``congestion_episodes``.

    Lines without a location or a valid stamp are left out. State never expires, so a file may land
    however late.
    """
    readings = typed_readings(lines, metric, keep=[F.coalesce(F.lower(F.trim("predominant_color")).isin(*RED), F.lit(False)).alias("red")])
    # Days since 1970-01-01, and seconds of the wall clock since then.
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    second = day.cast("long") * 86400 + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    timed = readings.where("id is not null and ts is not null").select(
        "id", F.floor(day / PERIOD_DAYS).cast("int").alias("period"), second.alias("second"), "red", "traffic_value"
    )
    jams = timed.groupBy("id", "period").applyInPandasWithState(
        _track, f"id int, period int, jams array<struct<{JAM}>>", STATE, "update", GroupStateTimeout.NoTimeout
    )
    writer = jams.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(lambda batch, batch_id: upsert_batch(batch, batch_id, out, PERIOD_KEYS)), available_now, interval).start()


def congestion_episodes(spark: SparkSession, path: str, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Each location's jams by the recorded periods: first and last time, instants, highest value and when it was first reached."""
    parts = read_latest(spark, path, PERIOD_KEYS).select("id", F.inline("jams"))
    order = Window.partitionBy("id").orderBy("first")
    goes_on = F.col("from_start") & F.lag("to_end").over(order) & (F.col("first") - F.lag("last").over(order) <= max_gap)
    parts = parts.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("episode", F.sum("new").over(order))
    peak = F.when(F.col("peak").isNotNull(), F.struct((-F.col("peak")).alias("low"), F.col("peak_second").alias("second")))
    episodes = parts.groupBy("id", "episode").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_instants").alias("n_instants"), F.min(peak).alias("peak")
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    at = lambda second: epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second.cast("decimal(18,6)"))
    return episodes.select(
        "id", at(F.col("first")).alias("start_ts"), at(F.col("last")).alias("end_ts"), "n_instants",
        (-F.col("peak.low")).alias("peak_value"), at(F.col("peak.second")).alias("peak_ts"),
    )
