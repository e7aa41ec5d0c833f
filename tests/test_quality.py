from rushhour.operators.census import duplicate_lines_per_file
from rushhour.operators.quality import duplicate_profile, keyed_fraction, null_profile, quality_report, reconcile_counts, sample_files, sample_rows
from rushhour.sources.files import SNAPSHOT_FIELDS


def test_null_and_duplicate_profiles(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "")], "k int, s string")
    prof = {r.column_name: (r.n_null, r.pct_null, r.has_null) for r in null_profile(df).collect()}
    assert prof == {"k": (0, 0.0, False), "s": (2, 50.0, True)}
    dup = duplicate_profile(df).first()
    assert (dup.n_rows, dup.n_distinct, dup.n_duplicate, dup.pct_duplicate) == (4, 3, 1, 25.0)
    q = quality_report(df).first()
    assert (q.columns_with_nulls, q.duplicate_rows) == (1, 1)


def test_empty_table_reports_zero(spark):
    df = spark.createDataFrame([], "k int, s string")
    q = quality_report(df).first()
    assert (q.columns_with_nulls, q.duplicate_rows) == (0, 0)
    assert all(r.pct_null == 0.0 for r in null_profile(df).collect())
    assert duplicate_profile(df).first().pct_duplicate == 0.0


def test_reconcile_counts_reports_bad_stamps(spark):
    before = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    after = spark.createDataFrame([(1, None), (2, 1), (3, 2)], "k int, datatime_ts int")
    r = reconcile_counts(before, after).first()
    assert tuple(r) == (3, 3, True, 1)


def test_keyed_sample_keeps_copies_together_and_ignores_partitioning(spark):
    rows = [(f"f{i % 13}", str(i % 101)) for i in range(5000)]
    df = spark.createDataFrame(rows, "file_path string, id string")
    a = sorted(map(tuple, sample_rows(df.repartition(1), 0.1, key=df.columns).collect()))
    b = sorted(map(tuple, sample_rows(df.repartition(9), 0.1, key=df.columns).collect()))
    assert a == b
    kept = set(a)
    for r in rows:
        assert (r in kept) == (tuple(r) in kept)
    counts = {}
    for r in rows:
        counts[r] = counts.get(r, 0) + 1
    assert sum(counts[r] for r in kept) == len(a)


def test_keyed_fraction_matches_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([("a", None), ("b", "c")], "x string, y string")
    got = [r[0] for r in df.select(keyed_fraction(["x", "y"])).collect()]
    want = [int(hashlib.md5(t.encode()).hexdigest()[:8], 16) / 2**32 for t in ["a|", "b|c"]]
    assert got == want


def test_sample_files_is_capped_and_ordered(spark):
    files = spark.createDataFrame([(f"d/f{i}.CSV" if i % 3 else f"d/f{i}.txt",) for i in range(200)], "file_path string")
    picks = sample_files(files, n=50, seed=42).collect()
    assert [p.pick for p in picks] == list(range(1, 51))
    assert all(p.file_path.lower().endswith(".csv") for p in picks)


def test_determined_columns_do_not_change_the_report(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (1, "a", 5.0), (1, "b", 5.0), (2, "a", None), (None, None, None)], "id int, s string, x double")
    assert tuple(quality_report(df, ["x"]).first()) == tuple(quality_report(df).first()) == (3, 1)
    assert tuple(quality_report(df.where("id = 1"), ["x"]).first()) == (0, 1)
    assert tuple(quality_report(df.limit(0), ["x"]).first()) == (0, 0)


def test_repeated_lines_are_compared_after_one_shuffle_by_file(spark, capsys):
    fields = ["5.0", "green", "0", "0.5", None]
    rows = spark.createDataFrame([("a", *fields), ("a", *fields), ("a", "6.0", *fields[1:]), ("b", *fields)], ", ".join(f"{c} string" for c in ["file_path", *SNAPSHOT_FIELDS]))
    found = duplicate_lines_per_file(rows)
    assert list(map(tuple, found.collect())) == [("a", 3, 2, 1)]
    duplicate_lines_per_file(rows).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(") == 1


def test_duplicates_are_counted_without_shuffling_text(spark, capsys):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("a", "")], "x string, y string")
    assert tuple(quality_report(df).first()) == (2, 1)
    quality_report(df).explain()
    assert "hashpartitioning(x" not in capsys.readouterr().out
