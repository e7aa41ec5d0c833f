import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rushhour.operators.series import daily_summaries, last_before, level_shifts, rolling_quantiles
from rushhour.operators.profiles import typed_readings
from rushhour.plans import series
from rushhour.plans.layers import gold_profile
from rushhour.plans.sql_common import READINGS, TARGET_HOURS_SQL, with_ctes
from rushhour.sources.tables import Inputs
from tests.oracle import assert_same_rows, duck_rows, normalized


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ["two_hour_series_job", "level_shift_job"])
def test_series_match_check_sql(spark, data_root, folder, job):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(series, job)(spark, d), d, getattr(series, f"{job.upper()}_SQL"), places=7)


def test_last_value_is_carried_over_months_and_never_from_later(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)
    readings = spark.createDataFrame([(1, at(0), 10.0), (1, at(0, 5), 11.0), (1, at(70), 12.0), (2, at(3), 20.0)], "id int, at timestamp_ntz, value double")
    moments = [(1, at(0), "same time"), (1, at(0, 6), "next"), (1, at(31), "new month"), (1, at(65), "month without readings"), (1, at(400), "long after"), (2, at(1), "before the first"), (3, at(5), "unknown")]
    got = last_before(spark.createDataFrame(moments, "id int, at timestamp_ntz, name string"), readings)
    assert {r.name: r.value for r in got.collect()} == {
        "same time": None, "next": 11.0, "new month": 11.0, "month without readings": 11.0, "long after": 12.0, "before the first": None, "unknown": None,
    }


def _daily(spark, values):
    start = dt.datetime(2024, 1, 1, 7)
    rows = [(1, start + dt.timedelta(days=i), 7, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id int, local_ts timestamp_ntz, hour_mx int, traffic_value double")


def test_shift_dates(spark):
    (found,) = level_shifts(_daily(spark, [0.2] * 30 + [0.7] * 20)).collect()
    assert (found.shift_date, found.n_before, found.n_after) == (dt.date(2024, 1, 31), 30, 20)
    assert found.shift == pytest.approx(0.5) and found.explained == pytest.approx(1.0)
    (flat,) = level_shifts(_daily(spark, [0.4] * 40)).collect()
    assert (flat.shift_date, flat.shift, flat.explained) == (dt.date(2024, 1, 15), 0.0, 0.0)
    assert level_shifts(_daily(spark, [0.1] * 27)).count() == 0


def test_window_quantiles_are_within_their_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    lines = duck_rows(d, with_ctes(READINGS) + f" SELECT CAST(local_ts_ AS DATE), hour_mx_, v_ FROM local_readings WHERE v_ IS NOT NULL AND hour_mx_ IN {TARGET_HOURS_SQL}")
    by_slot = {}
    for day, hour, value in lines:
        by_slot.setdefault((day, hour), []).append(value)
    got = series.rolling_quantiles_job(spark, d).collect()
    assert {(r.local_date, r.hour_mx) for r in got} == set(by_slot)
    for r in got:
        window = sorted(v for back in range(28) for v in by_slot.get((r.local_date - dt.timedelta(days=back), r.hour_mx), []))
        assert r.n_values == len(window) and r.p50 <= r.p90 <= r.p99
        slack = max(1, 0.01 * len(window))
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = window.index(value) + 1, len(window) - window[::-1].index(value)
            assert first - slack <= math.ceil(q * len(window)) <= last + slack


def test_summaries_of_other_dates_stay(spark):
    readings = _daily(spark, range(40))
    late = readings.where(F.dayofmonth("local_ts") == 3)
    before, after = ({(r.local_date, r.p50) for r in rolling_quantiles(daily_summaries(x)).collect()} for x in (readings, readings.unionByName(late)))
    assert all(dt.date(2024, 1, 3) <= day < dt.date(2024, 3, 2) for day, _ in before ^ after)


def test_gold_history_holds_every_past_state(spark, data_root, scratch):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    rows, out = inp.snapshot_rows(), f"{scratch}/history"
    months = series.landing_months(rows)
    table = series.append_gold_runs(spark, rows, inp.catalogs(), out)
    stored = table.collect()
    files = set(table.inputFiles())
    again = series.append_gold_runs(spark, rows, inp.catalogs(), out)
    assert set(again.inputFiles()) == files and {r.run_month for r in stored} <= {*months}
    for month in (months[len(months) // 2], months[-1]):
        latest = {}
        for r in sorted(stored, key=lambda r: r.run_month):
            if r.run_month <= month:
                latest[r.id] = tuple(r)[1:]
        end = (dt.datetime(month.year, month.month, 1) + dt.timedelta(days=32)).replace(day=1)
        landed = rows.where(F.col("file_modified") < F.lit(end.replace(tzinfo=dt.timezone.utc)))
        expected = gold_profile(landed, inp.catalogs()).collect()
        assert normalized(latest.values()) == normalized(map(tuple, expected))


def test_missing_months_are_read_together(spark, data_root, scratch, monkeypatch):
    inp, reads = Inputs(spark, f"{data_root}/sf0.001"), []
    monkeypatch.setattr(series, "typed_readings", lambda *a, **k: reads.append(1) or typed_readings(*a, **k))
    history = series.append_gold_runs(spark, inp.snapshot_rows(), inp.catalogs(), f"{scratch}/gold")
    assert history.select("run_month").distinct().count() > 1 and len(reads) == 1
