"""Outage windows and cluster changes on small hand-made tables."""

from datetime import datetime

from rushhour.operators.census import zone_outages
from rushhour.operators.reports import membership_changes


def test_missing_expected_hours_form_windows(spark):
    # Made-up listing: zone a sends at 06 and 18 daily, misses three in a row, and once sends at 12.
    sent = ["2024010106", "2024010118", "2024010206", "2024010212", "2024010406", "2024010418", "2024010506", "2024010518"]
    paths = [f"landing/a/feed2024/historico/x_{s}0500.csv" for s in sent]
    paths += [paths[0].replace(".csv", "_resend.CSV"), "landing/a/x_20240103060000.txt", "other/x_20240103060000.csv"]
    paths += ["landing/b/x_20240101000000.csv", "landing/b/x_20241301000000.csv", None]
    got = zone_outages(spark.createDataFrame([(p,) for p in paths], "file_path string")).collect()
    assert [tuple(r) for r in got] == [("a", datetime(2024, 1, 2, 18), datetime(2024, 1, 3, 18), 3)]


def test_changes_follow_ranks_not_numbers(spark):
    before = spark.createDataFrame([(1, 0, 9.0), (2, 1, 5.0), (3, 1, 5.0), (None, 0, 9.0)], "id int, cluster_id int, x double")
    after = spark.createDataFrame([(1, 1, 9.0), (2, 0, 5.0), (4, 0, 5.0), (None, 0, 4.0)], "id int, cluster_id int, x double")
    got = {r["id"]: (r["label_before"], r["label_after"], r["changed"]) for r in membership_changes(before, after, ["x"]).collect()}
    assert got == {
        1: ("rank 1", "rank 1", False), 2: ("rank 2", "rank 2", False), 3: ("rank 2", None, None),
        4: (None, "rank 2", None), None: ("rank 1", "rank 2", True),
    }
    same = membership_changes(before, before, ["x"])
    assert same.count() == 4 and same.where("changed").isEmpty()
