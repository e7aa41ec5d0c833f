import os
import time

from rushhour.streaming import jobs
from rushhour.streaming.changelog import publish_latest, read_all, read_latest, upsert_batch, write_batch
from rushhour.streaming.sources import snapshot_stream

HEADER = "id,predominant_color,exponential_color_weighting,linear_color_weighting,diffuse_logic_traffic\n"


def _land(root, name, lines, mtime):
    path = f"{root}/zone1/feed2024/historico/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(HEADER + "".join(lines))
    os.utime(path, (mtime, mtime))


def _catalogs(spark):
    a = spark.createDataFrame([(1, "-103.0", "20.0")], "id long, Coordx string, Coordy string")
    b = spark.createDataFrame([(2, -104.0, 21.0)], "location_id long, Longitud double, Latitud double")
    return [a, b]


def test_bronze_stream_ingests_each_file_once_across_restarts(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ck"
    now = time.time()
    _land(landing, "traffic_snapshot_20240601130000.csv", ["1.0,green,0.1,0.2,B\n", "1.0,green,0.1,0.2,B\n"], now - 300)
    for _ in range(2):
        jobs.start_bronze_ingest(snapshot_stream(spark, landing), _catalogs(spark), out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    _land(landing, "traffic_snapshot_20250601130000.csv", ["2.0,red,0.5,0.6,A\n", "n/a,red,0.5,0.6,A\n"], now - 100)
    jobs.start_bronze_ingest(snapshot_stream(spark, landing), _catalogs(spark), out, ck).awaitTermination()
    rows = sorted((r.id or 0, r.year_partition, r.Coordx) for r in spark.read.parquet(out).collect())
    assert rows == [(0, 2025, None), (1, 2024, -103.0), (1, 2024, -103.0), (2, 2025, -104.0)]


def test_running_profile_updates_in_place(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/profile", f"{scratch}/ck"
    now = time.time()
    # 19:00 UTC is 13:00 in Mexico City, a target hour.
    _land(landing, "traffic_snapshot_20240601190000.csv", ["1.0,green,0,0.2,B\n"], now - 300)
    jobs.start_hourly_profile(snapshot_stream(spark, landing), _catalogs(spark), out, ck).awaitTermination()
    _land(landing, "traffic_snapshot_20240602190000.csv", ["1.0,green,0,0.4,B\n", "1.0,green,0,x,B\n"], now - 100)
    jobs.start_hourly_profile(snapshot_stream(spark, landing), _catalogs(spark), out, ck).awaitTermination()
    rows = [tuple(r) for r in read_latest(spark, out, ["id", "hour_mx"]).select("id", "hour_mx", "traffic_mean", "n_values").collect()]
    assert len(rows) == 1 and rows[0][:2] == (1, 13) and abs(rows[0][2] - 0.3) < 1e-12 and rows[0][3] == 2


def test_late_file_alerts_once(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/alerts", f"{scratch}/ck"
    # landed years after its stamp: late
    _land(landing, "traffic_snapshot_20240601190000.csv", ["1.0,green,0,0.2,B\n"], time.time() - 50)
    for _ in range(2):
        jobs.start_late_file_alerts(snapshot_stream(spark, landing), out, ck).awaitTermination()
    assert read_all(spark, out).count() == 1


def test_published_table_has_the_latest_row_per_key(spark, scratch):
    for batch, rows in enumerate([[(1, 0.1), (None, 0.2)], [(1, 0.3), (2, 0.4)]]):
        write_batch(spark.createDataFrame(rows, "id int, mean double"), batch, f"{scratch}/log")
        table = publish_latest(spark, f"{scratch}/log", ["id"], f"{scratch}/current")
    assert table.columns == ["id", "mean"]
    assert {tuple(r) for r in table.collect()} == {(1, 0.3), (2, 0.4), (None, 0.2)}


def test_log_grows_with_keys_not_batches(spark, scratch):
    log, want = f"{scratch}/log", {}
    for batch in range(14):
        rows = [(k, batch if k else None) for k in (None, batch % 4, 0, 10 + batch // 6)] if batch != 6 else []
        for _ in range(2 if batch % 3 == 0 else 1):  # every third batch is replayed, as after a failure
            upsert_batch(spark.createDataFrame(rows, "id int, value int").distinct(), batch, log, ["id"], batches_per_side=3)
        want |= dict(rows)
        assert {r["id"]: r["value"] for r in read_latest(spark, log, ["id"]).collect()} == want
    assert read_latest(spark, log, ["id"]).columns == ["id", "value"]
    assert spark.read.parquet(log).select("_batch").distinct().count() <= 8
