import pytest
from pyspark.sql import functions as F

from rushhour.plans import compaction
from rushhour.plans.compaction import compact_partitions


def _store(spark, path):
    rows = spark.range(300).select("id", F.when(F.col("id") % 3 > 0, 2023 + F.col("id") % 3).cast("int").alias("year_partition"))
    rows.unionAll(rows.limit(10)).repartition(6).write.partitionBy("year_partition").parquet(path)
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)


def test_files_are_merged_once_and_rows_stay(spark, scratch):
    table, work = f"{scratch}/bronze", f"{scratch}/work"
    stored = _store(spark, table)
    got = {r.year_partition: tuple(r)[1:] for r in compact_partitions(spark, table, work).collect()}
    assert got.keys() == {2024, 2025, None} and sum(n for n, *_ in got.values()) == 310
    assert all(before == 6 and after == 1 for _, before, after in got.values())
    assert sorted(map(tuple, spark.read.parquet(table).collect()), key=str) == stored
    files = spark.read.parquet(table).inputFiles()
    assert all(r.files_before == r.files_after == 1 for r in compact_partitions(spark, table, work).collect())
    assert set(spark.read.parquet(table).inputFiles()) == set(files)


def test_files_stay_near_the_target_size(spark, scratch):
    _store(spark, f"{scratch}/bronze")
    size = compaction.data_files(spark, f"{scratch}/bronze").where("folder like '%2024'").first()["n_bytes"]
    rows = compact_partitions(spark, f"{scratch}/bronze", f"{scratch}/work", target_bytes=size // 3 + 1).collect()
    assert {r.year_partition: r.files_after for r in rows}[2024] == 3
    again = compact_partitions(spark, f"{scratch}/bronze", f"{scratch}/work", target_bytes=size // 3 + 1).collect()
    assert all(r.files_before == r.files_after for r in again)


def test_a_run_stopped_anywhere_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    write, calls = compaction.overwrite_table, []

    def breaking(df, path, *args):
        calls.append(path)
        if len(calls) == stop:
            if "/bronze/" in path:  # the old files are gone, the new ones incomplete
                write(df.limit(5), path)
            raise OSError("stopped")
        write(df, path, *args)

    for stop in (1, 2, 3, 4):
        table, work = f"{scratch}/{stop}/bronze", f"{scratch}/{stop}/work"
        stored = _store(spark, table)
        calls.clear()
        monkeypatch.setattr(compaction, "overwrite_table", breaking)
        with pytest.raises(OSError, match="stopped"):
            compact_partitions(spark, table, work)
        monkeypatch.setattr(compaction, "overwrite_table", write)
        assert all(r.files_after == 1 for r in compact_partitions(spark, table, work).collect())
        assert sorted(map(tuple, spark.read.parquet(table).collect()), key=str) == stored
