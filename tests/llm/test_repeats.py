import hashlib
import random

import numpy as np
import pytest

from rushhour.llm import repeats
from rushhour.llm.substring_dedup import repeated_passage_digest
from rushhour.llm.suffix_dedup import remove_repeated_text, repeated_byte_digest


def _plain(docs, length, tokens, join):
    """Kept tokens of each text by a table of all windows; ``docs`` in the order of their ids."""
    seen, out = set(), {}
    for doc_id, text in docs:
        t = tokens(text or "")
        keep = [True] * len(t)
        for i in range(len(t) - length + 1):
            window = join(t[i : i + length])
            if window in seen:
                keep[i : i + length] = [False] * length
            seen.add(window)
        spans = sum(not k and (i == 0 or keep[i - 1]) for i, k in enumerate(keep))
        out[doc_id] = (len(t), len(t) - sum(keep), spans, hashlib.sha256(join([x for x, k in zip(t, keep) if k])).hexdigest())
    return out


def _corpus():
    """Made-up texts that share passages, copies of passages with edits, and periodic stretches."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 7)))
    passages = [[word() for _ in range(draw.randint(15, 120))] for _ in range(12)]
    for i in range(160):
        words = []
        for _ in range(draw.randint(0, 6)):
            part = list(draw.choice(passages)) if draw.random() < 0.6 else [word() for _ in range(draw.randint(1, 60))]
            if draw.random() < 0.4:
                part[draw.randrange(len(part))] = word()
            if draw.random() < 0.1:
                part = part[:2] * draw.randint(1, 90)
            words += part[draw.randint(0, 3) :]
        yield i * 3 - 50, draw.choice([" ", "\n", "  "]).join(words)
    yield 900, None
    yield 901, "x" * 5000
    yield 902, "x" * 300


@pytest.mark.parametrize("small", [False, True])
def test_removed_bytes_and_words_equal_brute_force(spark, tmp_path, monkeypatch, small):
    if small:  # many chunks and pieces
        monkeypatch.setattr(repeats, "CHUNK_TOKENS", 500)
        monkeypatch.setattr(repeats, "PIECE_TOKENS", 150)
    docs = list(_corpus())
    spark.createDataFrame(docs, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    want = _plain(docs, 100, lambda t: [bytes([b]) for b in t.encode()], b"".join)
    assert {r["doc_id"]: tuple(r)[1:] for r in repeated_byte_digest(spark, str(tmp_path)).collect()} == want
    want = _plain(docs, 20, lambda t: t.encode().split(), b" ".join)
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passage_digest(spark, str(tmp_path)).collect()}
    assert got == {k: (n, gone, sha) for k, (n, gone, _, sha) in want.items()}


def test_odd_rows(spark):
    draw = random.Random(1)
    text, accents = ("".join(draw.choices(letters, k=n)) for letters, n in (("abcdefgh", 150), ("éèàçôñüö", 80)))
    rows = [(1, "é" + text, 1, 151), (2, text, 2, 150), (3, "q" + text + accents, 3, 231), (4, None, 4, None), (5, "", 5, 0), (6, accents, 6, 80), (None, text, 7, 150), (2, "other", 8, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats int, n_chars long")
    kept = remove_repeated_text(spark, docs, "")
    assert kept.columns == docs.columns
    got = {r["repeats"]: (r["text"], r["n_chars"]) for r in kept.collect()}
    assert got == {1: ("é" + text, 151), 3: ("q" + accents, 81), 4: (None, None), 5: ("", 0), 8: ("other", 5)}
    assert remove_repeated_text(spark, docs.limit(0), "").count() == 0
    assert remove_repeated_text(spark, docs.drop("n_chars"), "").count() == 5


@pytest.mark.parametrize("parts", [1, 4])
def test_rows_given_twice_keep_their_text(spark, tmp_path, parts):
    draw = random.Random(4)
    twice, unnamed = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(2))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (2, twice)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(parts).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(r["text"] for r in remove_repeated_text(spark, docs, "").collect()) == sorted([twice, twice, unnamed, unnamed])
    assert sorted(r["n_removed"] for r in repeated_passage_digest(spark, str(tmp_path)).collect()) == [0, 0, 0, 0, 60]


def test_many_rows_without_id_stay_apart(spark):
    draw = random.Random(6)
    shared = "".join(draw.choices("abcdefgh", k=150))
    own = ["".join(draw.choices("ijklmnop", k=draw.randint(20, 400))) for _ in range(3000)]
    docs = spark.createDataFrame([(1, shared, -1)] + [(None, shared + text, i) for i, text in enumerate(own)], "doc_id long, text string, n int")
    got = {r["n"]: r["text"] for r in remove_repeated_text(spark, docs, "").collect()}
    assert got.pop(-1) == shared and len(got) == 3000
    # A few first letters repeat together with the end of the shared text.
    assert all(own[n].endswith(text) and len(own[n]) - len(text) < 16 for n, text in got.items())


def test_single_windows_without_an_equal_one_leave_no_rows():
    draw = np.random.default_rng(5)
    shared = draw.integers(0, 1 << 64, 60, np.uint64)
    texts = [np.r_[draw.integers(0, 1 << 64, 40, np.uint64), shared, draw.integers(0, 1 << 64, 40, np.uint64)] for _ in range(50)]
    texts.append(texts[0][10:115])
    windows = repeats._scan(((doc, 0, tokens) for doc, tokens in enumerate(texts)), 100, 32, True)
    # Every window holds the shared stretch, but only the last text repeats whole ones.
    settled = list(repeats._settle_single(windows))
    assert {(d, s, n) for rows in settled for d, s, n in zip(rows["doc"], rows["start"], rows["windows"])} == {(50, 0, 6)}
    assert sum(map(len, settled)) == 1


def test_texts_are_cut_once(spark, capsys):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    remove_repeated_text(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
