import math
import random
import re
from collections import Counter

import pytest

from rushhour.llm import lexical_search
from rushhour.llm.lexical_search import benchmark_search, search_documents, text_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _plain_search(docs, items, top):
    """Scores of every document for every item."""
    counted = [(i, Counter(_terms(text))) for i, text in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, n_all = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    wanted = {}
    for item, text in {*items}:
        wanted.setdefault(item, []).extend(_terms(text))
    rows = []
    for item, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms}
        scores = []
        for i, c, n in counted:
            m = 100 - 25 + 25 * n * n_docs // n_all
            scores.append((sum(weight[t] * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms), i))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1] is None, s[1] or 0))[:top]
        rows += [(item, rank, i, score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows, key=str)


def _frames(spark, docs, items):
    return (
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int"),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int"),
    )


def _check(spark, docs, items, top=5, partitions=3):
    frames = _frames(spark, docs, items)
    got = search_documents(frames[0].repartition(partitions), frames[1], top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == _plain_search(docs, items, top)


def test_terms():
    for text in ["", "Ab-9é_ñ", "ÀB cD\x00x\x7fy", "漢字。a　b", "\xa0 \x85z`{|}~"]:
        assert [t.decode() for t in text_terms(text)] == _terms(text)
    assert text_terms(None) == []


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_equal_a_full_scan(spark, seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    common = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(draw.choices(words, common, k=draw.randint(1, 40)))) for i in range(900)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(300)]  # three large groups of copies
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(25)] + [(90, "absent"), (91, docs[0][1])]
    draw.shuffle(docs)
    _check(spark, docs, items)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "...!"), (None, "apple pie"), (None, "apple pie"), (4, "Apple pie"), (4, "apple PIE"), (5, "pie " * 20000), (6, "other words here")]
    items = [(1, "apple"), (1, "apple"), (1, "pie tart"), (2, None), (3, ""), (None, "pie pie words"), (5, "nothing")]
    _check(spark, docs, items, top=20)
    _check(spark, docs, [], top=20)
    _check(spark, [], items, top=20)


def test_queries_are_answered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 4)
    docs = [(i, f"a{i % 7} b{i % 5} c{i % 3}") for i in range(60)]
    _check(spark, docs, [(i, f"a{i} b{i} c{i}") for i in range(6)], top=4)


def test_benchmark_items(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    expected = _plain_search([(r["doc_id"], r["text"]) for r in docs], [(r["item_id"], r["text"]) for r in items], 20)
    assert sorted(map(tuple, benchmark_search(spark, tables).collect()), key=str) == expected
