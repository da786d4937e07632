"""Stored tables are numbered where they are, without a copy; texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from vidpulse.llm import repeated_text, tables
from vidpulse.session import shared_dir


@pytest.fixture
def base_dir(spark, work_dir):
    """A folder whose documents lie in three files, with one row that comes twice."""
    rng = random.Random(3)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(800)) for _ in range(60)]
    rows = [(number, text, "en", "web") for number, text in enumerate(texts)] + [(0, texts[0], "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.repartition(3).write.parquet(f"{work_dir}/documents.parquet")
    return work_dir


def test_numbers_tell_rows_apart_and_stay(spark, base_dir):
    docs = tables.read_table(spark, base_dir, "documents", "doc_id", "text")
    rows, row = tables.numbered(docs, "test-numbers", stored=True)
    assert rows.columns == ["doc_id", "text", row]
    first = rows.select(row, "doc_id").collect()
    assert len({number for number, _ in first}) == len(first) == 61
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert sorted(rows.select(row, "doc_id").collect()) == sorted(first)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def stored_bytes(folder):
    return sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names)


@pytest.mark.parametrize(
    "job, rows",
    [
        (corpus_pipeline.without_copies, 60),
        (corpus_pipeline.without_near_copies, 60),
        (corpus_pipeline.mixed_sources, 61),
        (lambda spark, docs, base_dir: repeated_text.document_repeats(spark, base_dir), 61),
    ],
    ids=["exact copies", "near copies", "mix", "repeated text"],
)
def test_jobs_store_less_than_their_input(spark, base_dir, job, rows):
    folder = shared_dir(spark).removeprefix("file://")
    before = stored_bytes(folder)
    found = job(spark, tables.read_table(spark, base_dir, "documents"), base_dir)
    assert found.count() == rows
    assert stored_bytes(folder) - before < 0.5 * stored_bytes(f"{base_dir}/documents.parquet")
