"""Ids and values are parsed once per line: no filter parses them again."""

from rushhour.operators import series
from rushhour.operators.profiles import typed_readings
from rushhour.operators.quality import judged_readings
from rushhour.plans import profiles


def _rows(spark):
    path = "landing/traffic_snapshot_20250114191502.csv"
    lines = [(path, "1.0", "Red", "0.5"), (path, "n/a", "red", "0.7"), (path, "2.0", "green", "-")]
    return spark.createDataFrame(lines, "file_path string, id string, predominant_color string, linear_color_weighting string")


def _parsing_filters(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line and "[eE]" in line]


def _seen(monkeypatch, module):
    """The tables that ``module`` stores on its way."""
    stored = []
    monkeypatch.setattr(module, "materialize", lambda spark, df, name: stored.append(df) or df)
    return stored


def test_drift_between_years(spark, monkeypatch):
    monkeypatch.setattr(profiles, "_readings", lambda *_: typed_readings(_rows(spark)))
    assert not _parsing_filters(profiles.profile_drift_between_years(spark, ""))


def test_two_hour_series(spark, monkeypatch):
    stored = _seen(monkeypatch, series)
    series.hourly_slots(typed_readings(_rows(spark)))
    assert not _parsing_filters(stored[0])
    assert [r.id for r in stored[0].collect()] == [1]


def test_quarantine(spark):
    bad = judged_readings(_rows(spark)).where("size(reasons) > 0")
    assert not _parsing_filters(bad)
    assert sorted(r.id_text for r in bad.collect()) == ["2.0", "n/a"]


def test_approximate_quantiles(spark, monkeypatch):
    monkeypatch.setattr(profiles, "_readings", lambda *_: typed_readings(_rows(spark)))
    quantiles = profiles.approx_metric_quantiles_per_hour(spark, "")
    assert not _parsing_filters(quantiles)
    assert [(r.n_values, r.p50) for r in quantiles.collect()] == [(2, 0.5)]
