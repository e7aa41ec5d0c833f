"""Prepare a training corpus from raw documents in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps. :func:`run` writes every
stage as Parquet under the session's checkpoint folder before the next one reads it, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rushhour.llm.decontamination import drop_contaminated
from rushhour.llm.language_id import keep_identified
from rushhour.llm.mixing import mix_documents
from rushhour.llm.simhash_dedup import keep_one_of_each_group
from rushhour.llm.suffix_dedup import remove_repeated_text
from rushhour.sources.tables import work_dir

STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated text removal", remove_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` table in ``tables_dir``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
