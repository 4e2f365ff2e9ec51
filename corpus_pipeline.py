"""Prepares a document table for training: filter, deduplicate, redact and pack.

Every stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns packed sequences. Each stage's result is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm import near_duplicates, packing, personal_data, quality_classifier, quality_rules
from hedonic.session import cut_lineage


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones takes for good."""
    model = quality_classifier.train_on_rest(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality_classifier.score(F.col("text"), model) >= quality_classifier.THRESHOLD)


def sound_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    return quality_rules.keep_passing(docs, "v2")


def distinct_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by marks."""
    return personal_data.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("quality rules", sound_text),
    ("near duplicates", distinct_text),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
