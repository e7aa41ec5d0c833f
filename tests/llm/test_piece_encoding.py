import hashlib
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rushhour.llm import piece_encoding
from rushhour.llm.piece_encoding import PieceCodec, merge_pairs, word_pattern


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceCodec(file.read())


def _plain_merge(word, ranks):
    parts = list(word)
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return parts
        at = min(pairs)[1]
        parts[at : at + 2] = ["".join(parts[at : at + 2])]


def test_agenda_takes_the_best_pair_first_and_the_leftmost_of_equals():
    draw = random.Random(1)
    ranks = {"".join(draw.choices("ab▁", k=n)): draw.randint(0, 9) for n in (2, 2, 2, 2, 3, 3, 3, 4, 4, 5, 6) for _ in range(6)}
    words = ["".join(draw.choices("ab▁", k=draw.randint(0, 14))) for _ in range(2000)]
    assert [merge_pairs(w, ranks) for w in words] == [_plain_merge(w, ranks) for w in words]


def test_ids_and_texts_equal_the_library(codec, monkeypatch):
    monkeypatch.setattr(piece_encoding, "BULK_CHARACTERS", 5000)
    monkeypatch.setattr(piece_encoding, "CACHED_WORDS", 3000)
    draw = random.Random(3)
    odd = list("___²._is_ \t\n\r\x00▁éß漢字🙂　 abcthe.,<>0x﻿́'s")
    texts = ["".join(draw.choices(odd, k=draw.randint(0, 50))) for _ in range(5000)]
    texts += ["<s></s><0x41>", "x" * 5000, " " * 300, "▁" * 20, "word " * 3000, "get_name()._is_valid²."]
    coded = piece_encoding._encode_batch(codec, pa.array([*texts, None]))
    assert not any(coded.field("corrected").to_pylist())
    assert coded.field("ids").to_pylist() == [*codec.library.encode(texts), []]
    assert coded.field("decoded").to_pylist() == [*codec.library.decode(codec.library.encode(texts)), ""]


def test_any_ids_decode_like_the_library(codec):
    draw = random.Random(4)
    size = codec.library.get_piece_size()
    lists = [[draw.randrange(size if draw.random() < 0.6 else 262) for _ in range(draw.randint(0, 12))] for _ in range(5000)]
    assert [codec.decode(ids) for ids in lists] == codec.library.decode(lists)


def test_text_stays_whole_where_a_piece_spans_words():
    assert word_pattern(["a", "a▁b"]).findall(" a b\nc") == [" a b\nc"]
    assert word_pattern(["ab", "b."]).findall(" ab.c d") == [" ab.c", " d"]


def test_the_library_corrects_what_the_agenda_gets_wrong(codec, monkeypatch):
    monkeypatch.setattr(codec, "encode", lambda texts: [b"\0\0\0\0" for _ in texts])
    coded = piece_encoding._encode_batch(codec, pa.array(["some text"]))
    assert coded.to_pylist() == [{"ids": codec.library.encode("some text"), "decoded": "some text", "corrected": True}]


def test_document_digest(spark, tmp_path, codec):
    texts = [None, "", "Grüße, world", "Grüße, world", "long " * 30000]
    rows = [(i or None, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in piece_encoding.document_piece_digest(spark, str(tmp_path)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for i, text in enumerate(texts):
        ids = codec.library.encode(text or "")
        assert got[i or None] == (len(ids), sha(",".join(map(str, ids))), sha(codec.library.decode(ids) if ids else ""), False)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert piece_encoding.document_piece_digest(spark, f"{tmp_path}/none").count() == 0
