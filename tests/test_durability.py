"""Runs that stop, files that land late, and reports that follow the data."""

import datetime as dt
import logging
import os

from rushhour.operators.quality import log_reconciled, reconcile_counts
from rushhour.operators.reports import ranked_map_points
from rushhour.plans import clusters, ingest, profiles, runner
from rushhour.sources.files import read_snapshot_csv
from rushhour.sources.sinks import write_partitioned
from rushhour.streaming import jobs
from rushhour.streaming.changelog import read_all
from rushhour.streaming.sources import SNAPSHOT_ROWS_SCHEMA, snapshot_stream
from tests.oracle import assert_same_rows


def test_late_and_future_files_update_their_windows(spark, scratch):
    def line(stamp, color="red"):
        return (f"landing/z/f/historico/traffic_snapshot_{stamp}.csv", dt.datetime(2024, 11, 3), "7.0", color, "0.5", "0.5", "B")

    drops = [[line("20991231235959")], [line("20241103050001"), line("20241103060001")], [line("20241103055959", "green")]]
    for n, rows in enumerate(drops):
        spark.createDataFrame(rows, SNAPSHOT_ROWS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{n}")
        if n == 2:  # made up: this file looks ten days older than those already read
            for name in os.listdir(f"{scratch}/in/2"):
                os.utime(f"{scratch}/in/2/{name}", (1_500_000_000, 1_500_000_000))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        try:
            jobs.start_congestion_windows(snapshot_stream(spark, f"{scratch}/in/*", fmt="parquet"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
            got = {r["window_start"]: (r["n_lines"], r["n_red"]) for r in jobs.congestion_windows(read_all(spark, f"{scratch}/out")).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {dt.datetime(2024, 11, 3, 5): (2, 1), dt.datetime(2024, 11, 3, 6): (1, 1), dt.datetime(2099, 12, 31, 23): (1, 1)}


def test_a_stopped_run_resumes_unless_its_input_changed(spark, data_root, scratch, monkeypatch):
    for table in ("snapshot_rows", "locpoints_2024", "locpoints_2025"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        rows.limit(2000).write.parquet(f"{scratch}/{table}.parquet")
    run, started = runner.run_layers, []

    def watched(*args, **options):
        started.append((args[3], runner.completed_stages(spark, args[3], options["run"])))
        return run(*args, **options, stop_after="silver" if len(started) in (1, 3) else None)

    monkeypatch.setattr(runner, "run_layers", watched)
    counts = [{r.stage: r.n_rows for r in runner.run_all_layers(spark, scratch).collect()} for _ in range(3)]
    rows.limit(0).write.mode("append").parquet(f"{scratch}/locpoints_2024.parquet")
    counts.append({r.stage: r.n_rows for r in runner.run_all_layers(spark, scratch).collect()})
    assert [done for _, done in started] == [[], ["bronze", "silver"], [], []] and len({base for base, _ in started}) == 1
    assert counts[1] == counts[3] and counts[0] == counts[2] == {"bronze": 2000, "silver": 2000}
    assert spark.read.parquet(f"{started[0][0]}/bronze").count() == 2000


def test_jobs_replace_their_earlier_output(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (ingest.bronze_job, clusters.cluster_job):
        first, second = (job(spark, d).inputFiles() for _ in range(2))
        assert {os.path.dirname(f) for f in first} == {os.path.dirname(f) for f in second} and not {*first} & {*second}
        assert not any(os.path.exists(f.removeprefix("file://")) for f in first)


def test_a_lost_row_is_reported(spark, caplog):
    rows = spark.createDataFrame([(1, None), (2, None)], "id int, datatime_ts timestamp_ntz")
    report = reconcile_counts(rows, rows.limit(1)).first()
    with caplog.at_level(logging.WARNING):
        log_reconciled(report)
    assert not report["counts_match"] and "kept 1 of 2" in caplog.text and "1 silver rows have no valid timestamp" in caplog.text


def test_busiest_cluster_is_always_high(spark):
    rows = [(i, 1.0, 2.0, c, v) for i, (c, v) in enumerate([(0, 0.1), (1, 0.2), (2, 0.9), (3, 0.5)])] + [(9, None, 2.0, 2, 0.9)]
    points = ranked_map_points(spark.createDataFrame(rows, "id int, Coordx double, Coordy double, cluster_id int, traffic_07 double"), ["traffic_07"])
    assert {r["cluster_id"]: (r["legend"], r["color"]) for r in points.collect()} == {
        2: ("high", "#d62728"), 3: ("medium/high", "#ff7f0e"), 1: ("medium/low", "#1f77b4"), 0: ("very low", "#2ca02c")
    }


def test_csv_paths_with_spaces_are_decoded(spark, scratch):
    folder = f"{scratch}/my feed+x/landing/z"
    os.makedirs(folder)
    with open(f"{folder}/traffic snapshot_20240601000000.csv", "w") as file:
        file.write("id,predominant_color,exponential_color_weighting,linear_color_weighting,diffuse_logic_traffic\n1.0,red,0.1,0.2,B\n")
    assert read_snapshot_csv(spark, f"{scratch}/my feed+x").first()["file_path"] == "landing/z/traffic snapshot_20240601000000.csv"


def test_weekday_and_weekend_profiles(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert_same_rows(profiles.profile_weekday_weekend(spark, d), d, profiles.PROFILE_WEEKDAY_WEEKEND_SQL)


def test_resends_rewrite_only_their_days(spark, scratch):
    def line(name, day, landed):
        return (f"landing/z/f/historico/{name}", dt.datetime(2024, 6, landed), 1, day)

    first, other, unstamped = "a_20240601000000", "a_20240602000000", "plain"
    one, two = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    rows = [line(f"{first}.csv", one, 3), line(f"{first}.csv", one, 3), line(f"{first}_resend.csv", one, 4), line("b_20240601010000.csv", one, 3)]
    rows += [line(f"{other}.csv", two, 3), line(f"{unstamped}_resend.csv", None, 3), line(f"{unstamped}.csv", None, 5)]
    write_partitioned(spark.createDataFrame(rows, "file_path string, file_modified timestamp, id int, stamp_day date"), scratch, by="stamp_day")

    def files():
        return {f for f in spark.read.parquet(scratch).inputFiles() if "stamp_day=2024-06-02" in f}

    before = files()
    assert ingest.apply_resends(spark, scratch) == 2 and files() == before
    left = sorted(r["file_path"].rsplit("/", 1)[1] for r in spark.read.parquet(scratch).collect())
    assert left == [f"{first}_resend.csv", f"{other}.csv", "b_20240601010000.csv", f"{unstamped}.csv"]
    assert ingest.apply_resends(spark, scratch) == 0
