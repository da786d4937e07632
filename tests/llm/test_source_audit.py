"""Divergence between sources against plain SQL, with few and with many blocks of sources."""

import pytest

from vidpulse.llm import source_audit

SCHEMA = "text string, lang string, source string"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_documents_match_sql(spark, data_dir, same_as_sql, folder):
    path = f"{data_dir}/{folder}"
    found = source_audit.document_source_divergence(spark, path)
    assert same_as_sql(found, source_audit.SOURCE_DIVERGENCE_SQL, documents=f"{path}/documents.parquet") > 0


def test_blocks_and_odd_rows_match_sql(spark, same_as_sql, work_dir, monkeypatch):
    monkeypatch.setattr(source_audit, "SOURCES_PER_BLOCK", 2)
    monkeypatch.setattr(source_audit, "TERMS_PER_BLOCK", 3)
    monkeypatch.setattr(source_audit, "TERMS_HELD", 5)
    rows = [(f"Über {'ab'[n % 2]} c{'xyzuv'[n % 5]} É 12 {'w' * (n % 7)}", "en" if n % 9 else None, f"s{n % 6}") for n in range(150)]
    rows += [(None, "en", "silent"), ("", "en", None), ("once", "rare", "a"), (None, "rare", "b"), ("z" * 5000, "en", "s1")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work_dir}/docs")
    found = source_audit.source_divergence(spark.read.parquet(f"{work_dir}/docs"))
    assert same_as_sql(found, source_audit.SOURCE_DIVERGENCE_SQL, documents=f"{work_dir}/docs/*.parquet") > 50
    assert found.where("lang = 'rare' AND value = 0 AND rank = 1").count() == 2


def test_empty_table(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()
