import random

from rushhour.llm.decontamination import drop_contaminated, find_leaks


def _words(text):
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()


def _shingles(words, size):
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_pairs_equal_brute_force(spark):
    draw = random.Random(2)
    word = lambda: "w%d" % draw.randrange(400)
    items = [[word() for _ in range(n)] for n in [1, 2, 4, 4, 5, 6, 9, 12, 20, 33, 60, 60]]
    docs = []
    for i in range(300):
        text = [word() for _ in range(draw.choice([3, 40, 2000]))]
        for item in draw.sample(items, 2):
            part = list(item)
            for _ in range(draw.choice([0, 0, 1, 1, 2])):
                part[draw.randrange(len(part))] = word()
            at = draw.randrange(len(text))
            text[at:at] = part[: draw.choice([len(part), len(part), len(part) * 9 // 10])]
        docs.append((i, ", ".join(text).upper()))
    items = [(i, " ".join(x)) for i, x in enumerate(items)]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = set()
    for d, text in docs:
        for i, item in items:
            size = min(5, len(_words(item)))
            asked = _shingles(_words(item), size)
            if len(asked & _shingles(_words(text), size)) >= 0.8 * len(asked):
                want.add((d, i))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want and len(want) > 100


def test_odd_rows(spark, tmp_path):
    item = "one two three four five six seven"
    spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "z"), (None, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"x {item} y", 1), (1, f"x {item} y", 2), (2, None, 3), (3, "", 4), (4, item[:10], 5), (None, item, 6), (5, "z " * 30000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r["item_id"] for r in kept.collect()} == {3, 4, 5, 7}
    assert drop_contaminated(spark, docs.limit(0), str(tmp_path)).count() == 0
    leaks = find_leaks(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet"))
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks.collect()) == [(1, 1), (5, 4)]
