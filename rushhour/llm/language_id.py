"""Language identification in two steps: the language family, then the language within it.

Both steps vote among one-versus-one linear support vector machines over hashed byte trigrams
of the whole text. Families come from :data:`FAMILIES`; a language outside it is a family of
its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ISO 639-1 codes by language family or branch.
FAMILIES = {
    "germanic": ["en", "de", "nl", "da", "sv", "no", "nb", "nn", "is", "af", "lb", "fy", "yi"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "celtic": ["ga", "gd", "cy", "br"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "ky", "uz", "tk"],
    "indo-aryan": ["hi", "ur", "bn", "pa", "gu", "mr", "ne", "si"],
    "dravidian": ["ta", "te", "kn", "ml"],
    "semitic": ["ar", "he", "mt", "am"],
    "malayic": ["id", "ms"],
}
UNDETERMINED = "und"
DIMENSIONS = 4096
SAMPLE_ROWS = 2000

_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """Families with their languages, and the weights of each pairwise machine.

    ``machines`` maps a pair of names to ``(weights, bias)``; a positive margin votes for the
    first name. Pairs are two families, or two languages of one family.
    """

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], tuple[np.ndarray, float]]


def trigram_features(text: str) -> np.ndarray:
    """Unit-length vector: square roots of the shares of hashed byte trigrams in ``text``."""
    data = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D))
    counts = np.bincount((grams ^ (grams >> np.uint32(15))) % DIMENSIONS, minlength=DIMENSIONS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _fit_machine(rows: np.ndarray, sign: np.ndarray, steps: int = 200, penalty: float = 1e-3):
    """Linear machine with squared hinge loss, fitted by accelerated gradient descent."""
    weight = np.where(sign > 0, 0.5 / max((sign > 0).sum(), 1), 0.5 / max((sign < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(rows.shape[1], np.float32)
    bias = bias_ahead = 0.0
    rate = 1 / (2 * 2 + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead + bias_ahead)) * sign * weight
        new_w = ahead + rate * (2 * (slack @ rows) - penalty * ahead)
        new_bias = bias_ahead + rate * 2 * float(slack.sum())
        pull = step / (step + 3)
        ahead, bias_ahead = new_w + pull * (new_w - w), new_bias + pull * (new_bias - bias)
        w, bias = new_w, new_bias
    return w, bias


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``).

    The machines see a sample of about ``sample_rows`` rows, shared evenly by the languages and
    chosen by a hash of ``doc_id``; whole texts are used. Rows without text or language are
    skipped, and a table without labels gives a model that knows no language.
    """
    rows = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, {})
    shares = {lang: min(1.0, sample_rows / len(counts) / n) for lang, n in counts.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    features = F.pandas_udf(lambda texts: texts.map(lambda t: trigram_features(t).tobytes()), "binary")
    sample = (
        rows.where((draw < share) & F.col("text").isNotNull())
        .select("doc_id", "lang", features("text").alias("features"))
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    if sample.empty:
        return LanguageModel({}, {})
    matrix = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, DIMENSIONS)
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    lang = sample["lang"].to_numpy()
    family = np.array([family_of.get(x, x) for x in lang], object)
    families = {f: sorted(set(lang[family == f])) for f in sorted(set(family))}
    machines = {}
    for labels, groups in [(family, [list(families)]), (lang, families.values())]:
        for a, b in (pair for group in groups for pair in combinations(group, 2)):
            chosen = (labels == a) | (labels == b)
            machines[a, b] = _fit_machine(matrix[chosen], np.where(labels[chosen] == a, 1, -1).astype(np.float32))
    return LanguageModel(families, machines)


def _elect(model: LanguageModel, names: list[str], features: np.ndarray) -> tuple[str, float]:
    """The name that wins most pairwise votes (then the largest summed margin), and its confidence."""
    if len(names) == 1:
        return names[0], 1.0
    votes = {name: [0, 0.0, np.inf] for name in names}
    for a, b in combinations(names, 2):
        weights, bias = model.machines[a, b]
        margin = float(features @ weights) + bias
        for name, m in ((a, margin), (b, -margin)):
            votes[name] = [votes[name][0] + (m > 0), votes[name][1] + m, min(votes[name][2], m)]
    best = max(names, key=lambda name: votes[name][:2])
    return best, float(1 / (1 + np.exp(-4 * votes[best][2])))


def predict_text(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """Language and score of one text; ``und`` and 0 for null, letterless text or an empty model."""
    if text is None or not model.families or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    features = trigram_features(text)
    family, sure = _elect(model, list(model.families), features)
    lang, surer = _elect(model, model.families[family], features)
    return lang, min(sure, surer)


def language_column(model: LanguageModel, text: str | Column) -> Column:
    """Struct column ``(lang, score)`` predicted from ``text`` alone."""

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict_text(model, t) for t in texts], columns=["lang", "score"])

    # Spark would predict a deterministic column once more for every filter on it.
    return F.pandas_udf(predict, "lang string, score double").asNondeterministic()(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that never trains the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on those not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language_column(model, "text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` whose language can be determined, with a missing ``lang`` filled in.

    Null and letterless texts go. If no document has a ``lang`` to learn from, every text with a letter
    stays as it is.
    """
    model = fit_language_model(docs.where(~held_out()))
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("doc"), language_column(model, "text")["lang"].alias("found"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"lang": F.coalesce("doc.lang", "found")}
    return found.where(F.col("found") != UNDETERMINED).select(*[value.alias(c) for c, value in columns.items()])
