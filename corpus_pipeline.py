"""A corpus pipeline: from raw documents to deduplicated, mixed and tokenised training text.

``run`` applies the stages in order.  Each takes all documents that the one before
kept, as a table read from Parquet files; all but the last return the columns of the
table documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vidpulse.llm import exact_dedup, mixing, near_dedup, toxicity, word_bpe
from vidpulse.llm.tables import read_table, staged


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not toxic, by what the table labels says of some of them."""
    return toxicity.drop_toxic(docs, toxicity.labelled_documents(spark, base_dir, docs))


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs, stored=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each component of near duplicates."""
    return near_dedup.drop_near_copies(docs, stored=True)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs, stored=True)


def tokenised(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return word_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
