"""From crawled documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before it
kept, and returns documents with the same columns; the last one returns the
training sequences, with their token ids and the documents they hold. Every
stage's result is written and read again, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gitloom.llm import language_id, mixing, near_dedup, packing, quality_rules
from gitloom.llm.shared import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.good_documents(docs, quality_rules.trusted_weights(spark, sf_dir, docs))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages."""
    return language_id.in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their shares."""
    return mixing.drawn_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.training_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good),
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
