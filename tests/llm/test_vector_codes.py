import hashlib
import math
import random

import numpy as np
import pytest

from rushhour.llm import vector_codes
from rushhour.llm.vector_codes import compress_vectors, nearest_entries, reassign, vector_code_digest

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, whole int"


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by scanning every entry for every part in every round."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]

    def assign():
        def nearest(part, book):
            return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

        return [[nearest(part, book) for part, book in zip(cut(v), books)] for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                members = [cut(v)[p] for (_, v), f in zip(kept, found) if f[p][1] == k]
                if members:
                    books[p][k] = [sum(column) // len(members) for column in zip(*members)]
    return [(i, [k for _, k in f], sum(d for d, _ in f)) for (i, _), f in zip(kept, assign())], books


def _rows(draw, n, size, spread):
    rows = [(i, [draw.randint(-spread, spread) / 256 + draw.choice([0.0, 0.001]) for _ in range(size)], draw.choice([None, 1, 2]), "x", 0) for i in range(n)]
    rows += [(n, None, 1, "x", 0), (n + 1, [0.5] * (size - 1) + [None], 1, "x", 0), (n + 2, [float("nan")] * size, 1, "x", 0)]
    rows += [(n + 3, [float("-inf")] * size, 2, "x", 0), (n + 4, [], 2, "x", 0), (None, [0.25] * size, None, "x", 0), rows[0], rows[0]]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("spread", [3, 60])
def test_codes_equal_a_full_scan(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_codes, "BATCH_ROWS", 50)
    rows = _rows(random.Random(spread), 300, 8, spread)
    coded, book = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=12, rounds=3)
    expected, books = _plain(rows, 4, 12, 3)
    assert book.tolist() == books
    got = [(r["vec_id"], r["codes"], r["error"]) for r in coded.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_only_moved_entries_are_compared():
    draw = np.random.default_rng(2)
    parts = draw.integers(-4, 5, (400, 2))
    before = draw.integers(-4, 5, (10, 2))
    codes, distances = nearest_entries(parts, before)
    for moved in ([], [3], [0, 9], range(10)):
        book = before.copy()
        book[list(moved)] = draw.integers(-4, 5, (len(moved), 2))
        found, near = codes.copy(), distances.copy()
        reassign(parts, found, near, before, book)
        expected = nearest_entries(parts, book)
        assert (found == expected[0]).all() and (near == expected[1]).all()


def test_digest_of_a_table(spark, tmp_path):
    rows = _rows(random.Random(7), 90, 32, 40)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, books = _plain(rows, 16, 64, 2)
    labels = {r[0]: r[2] for r in rows}
    of_label = {}
    for i, _, error in expected:
        of_label[labels[i]] = of_label.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = [(i, "".join(f"{k:02x}" for k in codes), error, of_label[labels[i]], digest) for i, codes, error in expected]
    assert sorted(map(tuple, vector_code_digest(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)


def test_empty_and_uneven_tables(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_code_digest(spark, str(tmp_path)).count() == 0
    uneven = spark.createDataFrame([(1, [0.5] * 16, 1), (2, [0.5] * 32, 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(ValueError, match="16 to 32 components"):
        compress_vectors(uneven)
