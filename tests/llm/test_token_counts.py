import os
import random
import sys

from rushhour.llm import token_counts


def _definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_tokenizer(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_PIECES", 500)
    definition = _definition()
    count, tokenizer = token_counts.text_counter(definition, token_counts.frequent_lengths(definition)), token_counts.load_tokenizer(definition)
    draw = random.Random(4)
    odd = list(" \t\n\r\x0b\x0c\x1c\x1d\x85\xa0 　'sdtmlrve.,!?1٣½éßñ漢字🙂́​")
    texts = ["".join(draw.choices(odd, k=draw.randint(1, 60))) for _ in range(4000)]
    texts += ["".join(draw.choices("abc the'll <|endoftext|>", k=40)) + "<|endoftext|>" * draw.randint(0, 2) for _ in range(200)]
    texts += [" ".join(map(chr, range(a, a + 64))) for a in range(1, 0x3000, 64)] + ["x" * 50000, "ab" * 9 + " " * 500]
    wrong = [t for t in texts if count(t) != len(tokenizer.encode(t, add_special_tokens=False).ids)]
    assert not wrong and count(None) == count("") == 0


def test_document_counts(spark, tmp_path):
    rows = [(1, "Hello world", 1), (1, "Hello world", 2), (None, None, 3), (2, "", 4), (3, "é " * 600, 5)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r)[1:] for r in token_counts.document_token_counts(spark, str(tmp_path)).collect())
    assert got[:4] == [(0, 0, False), (0, 0, False), (11, 2, False), (11, 2, False)] and got[4][0] == 1800 and got[4][2]
