import re
from collections import Counter

from pyspark.sql import functions as F

from rushhour.llm.quality_rules import ENDS, clean_lines, ends_like_a_sentence, quality_digest

TEXTS = [
    None, "", "   \n\t", "One two three.", "a b c d e f g h i j k l.\nHome | News | About | Login\na b c d e f g h i j k l.",
    "the cat sat on the mat " * 8, "x y z w v u t. " + "a b c d e f g " * 2 + "end of it all for now.",
    "Home | News | Sport | Weather | Travel | Music | Film | Books | Art | Games | Food | Shop",
    "WOW!! buy!! now!! cheap!! best!! price!! ever!! seen!! here!! today!! only!! go!!",
    "#a *b $c %d &e |f <g> h i j k l.\r\n\r\nÀ ß 漢字 one two three four five six seven eight.", "word " * 3 + "w" * 70000 + ".",
    " ".join(f"w{i}" for i in range(30000)) + ".",
]


def _plain(text):
    words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    found = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if found[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed


def test_statistics_equal_plain_version(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in quality_digest(spark, str(tmp_path)).collect()}
    assert {i: tuple(got[i])[1:7] for i in got} == {i: _plain(t) for i, t in enumerate(TEXTS)}
    assert {i for i in got if got[i]["kept"]} == {9, 11}


def test_failing_lines_go(spark):
    text = "A fine sentence of some length.\nHome | News | Login\n\nno end\nAll rights reserved.\nAnother one follows."
    docs = spark.createDataFrame([(text, 1), (None, 2)], "text string, lines int")
    got = {r["row"]["lines"]: r for r in clean_lines(docs).collect()}
    assert got[1]["cleaned"] == "A fine sentence of some length.\nAnother one follows."
    assert (got[2]["cleaned"], got[2]["lost_share"]) == ("", 1.0)
    assert clean_lines(docs.limit(0)).count() == 0


def test_prose_of_any_script_stays(spark):
    texts = [
        "Readers who want to know more can subscribe to the journal, which appears four times a year and costs little.",
        "They put the catalog in order.", "She changed the design in time.", "यह एक वाक्य है।", "یہ ایک جملہ ہے۔", "هل هذا سؤال؟", "นี่คือประโยค",
    ]
    docs = spark.createDataFrame([(t,) for t in [*texts, "Subscribe or log in.", "no end"]], "text string")
    assert {r["row"]["text"] for r in clean_lines(docs).collect() if r["cleaned"]} == set(texts)


def test_good_documents_stay(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = quality_digest(spark, d).join(spark.read.parquet(f"{d}/labels.parquet"), "doc_id").where("not base_failed")
    kept = {r["quality"]: r["k"] for r in rows.groupBy("quality").agg({"kept": "count_if"}).toDF("quality", "k").collect()}
    total = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    assert kept[1] >= 0.99 * total[1] and kept[0] <= 0.1 * total[0]


def test_sentence_ends_equal_a_search_of_the_whole_line(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(t,) for t in ["", " ", "a.\x0b\r", "a. b", "a.\x85", "a.\u2028", "…", "।  ", "a.\xa0", "🙂", ".🙂"]], "line string")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).unionByName(odd)
    assert lines.where(ends_like_a_sentence(F.col("line")) != F.col("line").rlike(ENDS + r"\s*$")).isEmpty()
