import os

import pytest
from rushhour.sources import list_files, read_csv, read_parquet_tree, read_snapshot_csv
from rushhour.sources.sinks import append_run, overwrite_partitions, overwrite_table, write_partitioned

HEADER = "id,predominant_color,exponential_color_weighting,linear_color_weighting,diffuse_logic_traffic\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_snapshot_csv_dialect(spark, scratch):
    root = f"{scratch}/landing"
    _write(
        f"{root}/zone1/feed2024/historico/traffic_snapshot_20240101070000.csv",
        HEADER
        + '581.0,"green, mostly","0.1","0.2",B\n'
        + '582.0,"say ""red""",0.3,0.4,MB\n'
        + '583.0,"two\nlines",0.5,0.6,A\n'
        + "  584.0  ,orange ,0.7,0.8,MA\n"
        + "585.0,green\n",
    )
    _write(f"{root}/zone1/Feed2025/historico/rerun_1/traffic_snapshot_20250101070000.CSV", HEADER + "9.0,red,1,1,A\n")
    _write(f"{root}/zone1/feed2024/historico/notes_001.txt", "not a snapshot\n")
    _write(f"{root}/zone1/feed2024/historico/traffic_snapshot_20240101080000.csv", HEADER)
    df = read_snapshot_csv(spark, root)
    rows = {r.id: r for r in df.collect()}
    assert set(rows) == {"581.0", "582.0", "583.0", "584.0", "585.0", "9.0"}
    assert rows["581.0"].predominant_color == "green, mostly"
    assert rows["582.0"].predominant_color == 'say "red"'
    assert rows["583.0"].predominant_color == "two\nlines"
    assert rows["584.0"].predominant_color == "orange"
    assert rows["585.0"].linear_color_weighting is None
    assert rows["9.0"].file_path == "zone1/Feed2025/historico/rerun_1/traffic_snapshot_20250101070000.CSV"
    assert rows["581.0"].file_modified is not None


def test_reordered_header_is_read_by_position_or_rejected(spark, scratch):
    root = f"{scratch}/cat"
    _write(f"{root}/a.csv", "id,Coordx,Coordy\n1,-103,20\n")
    _write(f"{root}/b.csv", "id,Coordy,Coordx\n2,21,-104\n")
    df = read_csv(spark, root)
    assert {r.id: r.Coordx for r in df.collect()} == {"1": "-103", "2": "21"}
    with pytest.raises(Exception):
        read_csv(spark, root, enforce_schema=False).collect()


def test_listing_holds_every_file(spark, scratch):
    root = f"{scratch}/tráfico 2024 + %41"
    sizes = {"z/a_20240101070000.csv": len(HEADER), "z/n.txt": 1, "z/deep/er/empty.CSV": 0, "top.csv": 0, "_SUCCESS": 0}
    for path, size in sizes.items():
        _write(f"{root}/{path}", (HEADER if size > 1 else "x")[:size])
    os.makedirs(f"{root}/no files")
    for uri in (root, f"file:{root}", f"file://{root}/"):
        got = list_files(spark, uri).collect()
        assert {r.file_path: r.size_bytes for r in got} == sizes and all(r.file_modified for r in got)
    assert {r.file_path for r in list_files(spark, root, "*.[cC][sS][vV]").collect()} == {p for p in sizes if p.lower().endswith("csv")}


def test_overwrite_and_runs_never_double_rows(spark, scratch):
    df = spark.createDataFrame([(1, 2024), (2, 2025), (3, None)], "k int, year_partition int")
    out = f"{scratch}/t"
    write_partitioned(df, out)
    write_partitioned(df, out)
    assert spark.read.parquet(out).count() == 3
    write_partitioned(df, out, mode="append")
    assert spark.read.parquet(out).count() == 6
    plain = f"{scratch}/p"
    overwrite_table(df, plain)
    overwrite_table(df, plain)
    assert spark.read.parquet(plain).count() == 3
    for run in (1, 2, 2):
        append_run(df, f"{scratch}/runs", f"run={run}")
    assert sorted(r.run for r in spark.read.parquet(f"{scratch}/runs").collect()) == [1, 1, 1, 2, 2, 2]


def test_partition_overwrite_touches_one_year(spark, scratch):
    df = spark.createDataFrame([(1, 2024), (2, 2025)], "k int, year_partition int")
    out = f"{scratch}/t"
    write_partitioned(df, out)
    overwrite_partitions(spark.createDataFrame([(7, 2025), (8, 2025)], "k int, year_partition int"), out)
    got = sorted((r.k, r.year_partition) for r in spark.read.parquet(out).collect())
    assert got == [(1, 2024), (7, 2025), (8, 2025)]


def test_parquet_tree_requires_files(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_parquet_tree(spark, f"{scratch}/missing")
    df = spark.createDataFrame([(1,)], "k int")
    df.write.parquet(f"{scratch}/tree/x=1")
    assert read_parquet_tree(spark, f"{scratch}/tree").columns == ["k"]


def test_replaced_partitions_are_not_shuffled(spark, scratch):
    rows = spark.range(40).repartition(4).selectExpr("id", "cast(2024 + id % 2 as int) as year_partition")
    overwrite_partitions(rows, f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t")
    assert stored.count() == 40 and len(stored.inputFiles()) == 8
