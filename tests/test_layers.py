from pyspark.sql import functions as F

from rushhour.operators.columns import TARGET_HOURS, preview
from rushhour.operators.file_times import with_file_times
from rushhour.operators.profiles import hour_profile, hourly_mean, pivot_hours, typed_readings
from rushhour.operators.quality import row_counts
from rushhour.plans.layers import build_bronze, build_gold, build_silver
from rushhour.plans.runner import completed_stages, run_layers
from rushhour.sources.sinks import OPEN_FILES_SETTING, write_years
from rushhour.sources.tables import Inputs


def _rows(spark):
    # Made-up snapshot lines: 19:00 and 20:00 UTC are 13:00 and 14:00 in Mexico City.
    data = [
        ("landing/z/feed2024/historico/s_20240601190000.csv", "1.0", "0.25"),
        ("landing/z/feed2024/historico/s_20240602190000.csv", "1.0", "0.75"),
        ("landing/z/feed2024/historico/s_20240602190000.csv", "1.0", "x"),
        ("landing/z/feed2024/historico/s_20240601200000.csv", "1.0", "1.0"),
        ("landing/z/feed2024/historico/s_20240601070000.csv", "2.0", "0.5"),
        ("landing/z/feed2024/historico/s_20241301190000.csv", "1.0", "0.9"),
    ]
    return spark.createDataFrame(
        [(p, None, i, "green", "0", v, "B") for p, i, v in data],
        "file_path string, file_modified timestamp, id string, predominant_color string, "
        "exponential_color_weighting string, linear_color_weighting string, diffuse_logic_traffic string",
    )


def _cats(spark):
    a = spark.createDataFrame([(1, "-103.0", "20.0")], "id long, Coordx string, Coordy string")
    b = spark.createDataFrame([(2, -104.0, 21.0)], "location_id long, Longitud double, Latitud double")
    return [a, b]


def test_gold_keeps_target_hours_only(spark):
    silver = build_silver(build_bronze(_rows(spark), _cats(spark)))
    gold = build_gold(silver).collect()
    assert len(gold) == 1
    g = gold[0]
    assert (g.id, g.Coordx, g.traffic_13) == (1, -103.0, 0.5)
    assert all(g[f"traffic_{h:02d}"] is None for h in TARGET_HOURS if h != 13)


def test_long_then_pivot_equals_fused_profile(spark):
    r = typed_readings(_rows(spark))
    long = hourly_mean(r).withColumn("Coordx", F.lit(None).cast("double")).withColumn("Coordy", F.lit(None).cast("double"))
    wide = pivot_hours(long).drop("Coordx", "Coordy")
    fused = hour_profile(r)
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, fused.select(*wide.columns).collect()))


def test_row_counts_and_preview(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "k int")
    assert {r.stage: r.n_rows for r in row_counts({"a": df, "b": df.where("k > 1")}).collect()} == {"a": 4, "b": 2}
    assert [r.k for r in preview(df, 3, ["k"]).collect()] == [None, 1, 2]


def test_run_layers_resumes_and_never_grows(spark, data_root, scratch):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    base = f"{scratch}/layers"
    first = run_layers(spark, inp.snapshot_rows(), inp.catalogs(), base, stop_after="silver")
    assert completed_stages(spark, base) == ["bronze", "silver"]
    assert first.count() == 2
    again = {r.stage: r.n_rows for r in run_layers(spark, inp.snapshot_rows(), inp.catalogs(), base).collect()}
    n = inp.snapshot_rows().count()
    assert again["bronze"] == again["silver"] == n and again["clusters"] == again["gold"]
    rerun = {r.stage: r.n_rows for r in run_layers(spark, inp.snapshot_rows(), inp.catalogs(), base).collect()}
    assert rerun == again
    assert spark.read.parquet(f"{base}/bronze").count() == n


def test_a_filter_on_the_year_does_not_extract_stamps_again(spark, capsys):
    build_silver(build_bronze(_rows(spark), _cats(spark))).where("year_partition = 2024").explain()
    # Once in the file's name and once in the whole path, for names without a stamp.
    assert capsys.readouterr().out.count("regexp_extract(") == 2


def test_filters_on_times_do_not_parse_stamps_again(spark, capsys):
    typed_readings(_rows(spark)).where("ts is not null and hour_mx = 13").explain()
    assert capsys.readouterr().out.count("RLIKE(_stamp") == 1


def test_times_are_read_once_per_file(spark, capsys):
    rows = _rows(spark).union(_rows(spark).limit(1).withColumn("file_path", F.lit(None).cast("string")))
    by_file, by_line = with_file_times(rows), with_file_times(rows, max_broadcast_bytes=0)
    assert sorted(map(str, by_file.select(by_line.columns).collect())) == sorted(map(str, by_line.collect()))
    capsys.readouterr()
    typed_readings(rows).explain()
    assert "BroadcastHashJoin [file_path" in capsys.readouterr().out


def test_years_are_written_without_a_shuffle(spark, scratch):
    rows = spark.range(40).repartition(4).selectExpr("id", "cast(2024 + id % 2 as int) as year_partition")
    setting = spark.conf.get(OPEN_FILES_SETTING)
    write_years(rows, f"{scratch}/years")
    stored = spark.read.parquet(f"{scratch}/years")
    assert sorted(map(tuple, stored.collect())) == [(i, 2024 + i % 2) for i in range(40)]
    assert len(stored.inputFiles()) == 8
    assert spark.conf.get(OPEN_FILES_SETTING) == setting
