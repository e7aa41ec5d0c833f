import pytest

from rushhour.llm import mixing
from rushhour.llm.mixing import mix_digest, mix_documents, plan_mix, source_targets


def _plain_targets(sizes, weights=(5, 2, 1), repeats=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(repeats * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        target = {s: repeats * sizes[s] if s in full else rest * w / free for s, w in weight.items()}
        over = {s for s in sizes if s not in full and target[s] >= repeats * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 0, "Z": 7000, None: 40}, {"a": 9}, {"a": 0, None: 0}, {"é": 30, "z": 30, "y": 30, "x": 3}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(_plain_targets(sizes))


def test_quotas_are_met_to_the_word(spark, data_root):
    rows = mix_digest(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 1000 and rows == mix_digest(spark, f"{data_root}/sf0.01").collect()
    sources = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sources.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in sources.items())


def test_shards_hold_disjoint_even_parts(spark):
    docs = spark.range(20000).selectExpr("id doc_id", "concat('s', id % 3) source", "10L size")
    drawn = plan_mix(docs, shard_bits=3).selectExpr("doc_id", "source", "inline(mix.draws)").cache()
    words = {(r["shard"], r["source"]): r["w"] for r in drawn.groupBy("shard", "source").agg({"words": "sum"}).toDF("shard", "source", "w").collect()}
    assert len(words) == 24
    for shard in range(8):
        assert sum(w for (s, _), w in words.items() if s == shard) == pytest.approx(25000, rel=0.2)
    assert drawn.groupBy("doc_id", "place").count().where("count > 1").isEmpty()


def test_odd_rows(spark):
    rows = [(1, "a b", "s", 1), (1, "a b", "s", 2), (2, None, None, 3), (None, "c " * 9000, None, 4), (3, " ", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_documents(spark, docs, "")
    assert got.columns == [*docs.columns, "shard", "place"]
    assert {r["size"] for r in got.collect()} == {1, 2, 4}
    assert mix_documents(spark, docs.limit(0), "").count() == 0


def test_texts_stay_whole_and_rows_without_id_are_drawn_one_by_one(spark):
    rows = [(None, f"w{i}\n" + "some  words " * 20, "b") for i in range(400)] + [(i, f"v{i}\n" + "more  words " * 20, "a") for i in range(400)]
    got = mix_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert {r["text"] for r in got} <= {text for _, text, _ in rows}
    # Weights of 5 and 2 over 800 texts of one size.
    assert abs(sum(r["source"] == "b" for r in got) - 800 * 2 / 7) <= 1 and abs(len(got) - 800) <= 1


def test_number_of_shards_follows_the_size(spark, monkeypatch):
    rows = [(i, f"w{i} " + "words " * 20, "a", "x", 0) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, place int")
    for size, shards in ((1 << 40, 1), (70_000, 4), (9_000, 32)):
        monkeypatch.setattr(mixing, "SHARD_BYTES", size)
        got = mix_documents(spark, docs, "")
        assert got.columns == ["doc_id", "text", "source", "shard", "place"]
        counts = [r["count"] for r in got.groupBy("shard").count().collect()]
        assert len(counts) == shards and sum(counts) == 2000 and max(counts) < 3 * 2000 / shards
