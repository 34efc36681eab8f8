"""Preparation of a training corpus, stage by stage.

Toxic documents go, then exact copies and near copies; personal data is
replaced; the rest is packed into training sequences. Each stage is written to
the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydroclim.llm.exact_dedup import drop_copies
from hydroclim.llm.near_duplicates import keep_one_of_each_group
from hydroclim.llm.packing import WORD_FILE, pack_documents
from hydroclim.llm.pair_merging import tokenizer_file
from hydroclim.llm.pii import redact_documents
from hydroclim.llm.storage import read_documents, stored
from hydroclim.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents scored as toxic; the labels of the folder train the scores."""
    return drop_toxic(docs, spark.read.parquet(f"{base}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return keep_one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place each document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_FILE))


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``; the result places every piece of every document that stays."""
    docs = read_documents(spark, base)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, base)
