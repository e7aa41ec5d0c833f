import random

import pytest

from rushhour.llm.language_id import fit_language_model, held_out, keep_identified, language_column, predict_languages

# Made-up words with the letter habits of four languages.
SYLLABLES = {
    "en": ["the", "ing", "wh", "th", "ow", "ly"], "de": ["sch", "ung", "ein", "ich", "ö", "keit"],
    "fr": ["eau", "ou", "que", "é", "oi", "eux"], "es": ["ción", "ñ", "ado", "os", "ar", "ll"],
}


def _rows(n, seed):
    draw = random.Random(seed)
    for i in range(n):
        lang = draw.choice(list(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(30)]
        yield i, " ".join(words), lang


def test_unseen_texts_get_their_language(spark):
    docs = spark.createDataFrame(list(_rows(400, 1)), "doc_id long, text string, lang string")
    model = fit_language_model(docs.where(~held_out()))
    assert {"germanic", "romance"} == set(model.families)
    got = docs.where(held_out()).select("lang", language_column(model, "text").alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in got) >= 0.97 * len(got)
    assert all(0 <= r["p"]["score"] <= 1 for r in got)


def test_held_out_accuracy_on_the_tables(spark, data_root):
    d = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang")
    got = predict_languages(spark, d).where("held_out").join(truth, "doc_id").selectExpr("avg(int(lang_pred = lang)) a").first()
    assert got["a"] > 0.93


def test_odd_rows(spark):
    rows = [(1, None, "en", 1), (2, "", None, 2), (3, "12 34 !!", "en", 3), (4, "the thing", "en", 4), (4, "the thing", "en", 5), (None, "the" * 50000, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found int")
    kept = keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["found"], r["lang"]) for r in kept.collect()) == [(4, "en"), (5, "en"), (6, "en")]


def test_without_labels_every_text_with_a_letter_stays(spark):
    docs = spark.createDataFrame([(1, "some plain text", None), (2, "été", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, keep_identified(spark, docs, "").collect())) == [(1, "some plain text", None), (2, "été", None)]


@pytest.mark.parametrize("langs", [[], ["en"]])
def test_few_labels(spark, langs):
    docs = spark.createDataFrame([(i, "the thing", x) for i, x in enumerate(langs)], "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    other = spark.createDataFrame([("whale",)], "text string").select(language_column(model, "text").alias("p"))
    assert other.first()["p"]["lang"] == (langs[0] if langs else "und")


def test_languages_are_predicted_once(spark, capsys):
    docs = spark.createDataFrame([(1, "the thing", "en")], "doc_id long, text string, lang string")
    keep_identified(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
