"""Clean documents line by line, then reject those that lose too much of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.llm.text_columns import WORD, hashed_windows, let

MAX_LOST_SHARE = 0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
# Sentence marks of scripts other than Latin, Greek and Cyrillic, from Armenian to full-width forms.
_MARKS = (
    r"\u0589\u061B\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u0DF4\u0F0D-\u0F12\u104A\u104B\u1362\u1366-\u1368"
    r"\u166E\u1735\u1736\u17D4-\u17D6\u1803\u1809\u1944\u1945\u1AA8-\u1AAB\u1B5A\u1B5B\u1B5E\u1B5F\u1C3B\u1C3C\u1C7E\u1C7F\u203C\u203D\u2047-\u2049"
    r"\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB\uFF01\uFF0E\uFF1A\uFF1B\uFF1F\uFF61"
)
# Marks that a sentence or a quotation may end with. Thai and Lao sentences end without one.
ENDS = rf"[.!?…:;\"'”’»)\]」』】》〉）{_MARKS}\p{{IsThai}}\p{{IsLao}}]"
WHITE_SPACE = " \t\n\x0B\f\r\x85\u2028\u2029"
# Separators of menus and symbols strewn among words.
NOISE = r"[#*$%&|<>»›•·]|[!?]{2,}"
# Phrases of page furniture.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|privacy policy|cookie policy|terms of (use|service)|click here|read more"
    r"|sign (in|up)\b|log ?in\b|subscribe|enable javascript|skip to (main )?content|back to top|lorem ipsum)"
)
# A line fails if such phrases hold more than one in so many of its words.
BOILERPLATE_WORDS = 5


def ends_like_a_sentence(line: Column) -> Column:
    """True if the last character other than white space is a mark that a sentence or a quotation may end with."""
    return F.right(F.rtrim(line, F.lit(WHITE_SPACE)), F.lit(1)).rlike(ENDS)


def line_passes(line: Column) -> Column:
    """True if a line ends like a sentence, is no menu or symbol noise, and is not largely boilerplate."""
    noisy = F.regexp_count(line, F.lit(NOISE)) * 4 > F.regexp_count(line, F.lit(WORD))
    phrases = F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " ")
    furniture = F.regexp_count(phrases, F.lit(WORD)) * BOILERPLATE_WORDS > F.regexp_count(line, F.lit(WORD))
    return ends_like_a_sentence(line) & ~noisy & ~(line.rlike(BOILERPLATE) & furniture)


def clean_lines(docs: DataFrame) -> DataFrame:
    """``(row, cleaned, lost_share)``: each row of ``docs``, its text without failing lines, and their share.

    The share counts characters of lines that hold a word. A null or wordless text gives an empty
    text and a share of 1.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    rows = rows.withColumn("lines", F.filter("lines", lambda line: line.rlike(WORD)))
    kept = rows.select("row", F.array_join("lines", "\n").alias("full"), F.array_join(F.filter("lines", line_passes), "\n").alias("cleaned"))
    share = F.when(F.length("full") > 0, 1 - F.length("cleaned") / F.length("full")).otherwise(1.0)
    return kept.select("row", "cleaned", share.alias("lost_share"))


def repeated_word_count(words: Column) -> Column:
    """Words inside windows that occur more than once in ``words``, each counted once."""

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, k: F.least(F.coalesce(F.get(starts, k + 1) - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    def repeated_starts(ordered: Column) -> Column:
        def twice(item: Column, at: Column) -> Column:
            before, after = (F.coalesce(F.get(ordered, at + step)["hash"] == item["hash"], F.lit(False)) for step in (-1, 1))
            return before | after

        return F.array_sort(F.transform(F.filter(ordered, twice), lambda item: item["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
        # Most texts repeat nothing, which costs no sort.
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(ordered, repeated_starts), covered))

    return F.coalesce(let(hashed_windows(words, REPEAT_WINDOW), count), F.lit(0)).cast("long")


def quality_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the rules keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("row.text", "\n", -1), lambda line: line.rlike(WORD))

    def facts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_word_count(words).alias("n_repeat_words"),
        )

    rows = clean_lines(docs).select(
        "row.doc_id",
        let(F.regexp_extract_all("row.text", F.lit(f"({WORD})")), facts).alias("facts"),
        (F.length("row.text") - F.length(F.translate("row.text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        "lost_share",
    )
    rows = rows.select("doc_id", "facts.n_words", "facts.word_chars", "n_symbols", "n_dup_lines", "facts.n_repeat_words", "lost_share")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST_SHARE)).drop("lost_share")
