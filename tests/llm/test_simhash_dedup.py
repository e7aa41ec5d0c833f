import random

import xxhash

from rushhour.llm.simhash_dedup import fingerprint_links, keep_one_of_each_group, near_duplicate_groups, simhash
from rushhour.operators.components import connected_components


def _plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints, distance):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (2**64 - 1)).bit_count() <= distance:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(prints))]


def test_fingerprint_equals_plain_version():
    for text in ["", "One", "a B", "Ä ß Straße x y", "x y z", "a b c a b c a b c", "w " * 900 + "ÀB c\x0bd"]:
        assert simhash(text) % 2**64 == _plain_simhash(text)
    assert simhash(None) == 0


def _check_links(spark, bucket_rows):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(150)]
    for _ in range(450):  # chains and dense groups of near fingerprints
        x = draw.choice(prints[:20] + prints[-5:])
        for b in draw.sample(range(64), draw.randint(1, 4)):
            x ^= 1 << b
        prints.append(x)
    prints = sorted({p - 2**64 if p >> 63 else p for p in prints})
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), 3, bucket_rows)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert [roots.get(p, p) for p in prints] == [prints[i] for i in _plain_components(prints, 3)]


def test_groups_equal_brute_force(spark):
    _check_links(spark, 50_000)


def test_large_buckets_are_split_without_loss(spark):
    _check_links(spark, 20)


def test_odd_rows(spark):
    rows = [(5, "a b c d e", 1), (2, "A b c d e", 2), (7, None, 3), (9, "", 4), (9, " \n", 5), (None, "q r s t", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (2, 2), (5, 2), (7, 7), (9, 7), (9, 7)]
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 7, None}
    assert keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    rows = [(None, texts[0])] * 5 + [(4, texts[1])] * 3 + [(None, texts[1]), (6, texts[1]), (None, texts[2]), (8, texts[2]), (9, "alone here")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(4), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, texts[0]), (4, texts[1]), (8, texts[2]), (9, "alone here")], key=str)


def test_long_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (3, 3)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {i: 0 for i in range(61)} | {99: 99, 100: 99}
