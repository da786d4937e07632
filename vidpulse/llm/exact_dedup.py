"""Exact duplicates by content-defined chunk recipes, in DataFrame functions only.

A text is cut into chunks where its own content says so: at the first sentence
mark after ``MIN_CHUNK`` characters, or at ``MAX_CHUNK`` at the latest.  Every
chunk gets its SHA-256 digest as identifier, and a document becomes its recipe,
the ordered list of identifiers.  Two documents are equal exactly when their
recipes are, so only recipes and not texts move between executors.

Texts are compared without white space (space and U+0009 to U+000D).  A null
text counts as empty, and all empty texts are equal.  An empty table gives an
empty result; rows repeated in full are copies of each other like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import numbered, read_table, staged

MIN_CHUNK, MAX_CHUNK = 512, 8192
CHUNK_PATTERN = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?]|.{{1,{MAX_CHUNK}}}"


def without_white_space(text: Column) -> Column:
    """The text with every white-space character deleted; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def content_chunks(normal: Column) -> Column:
    """The text as an array of content-defined chunks that join up to it again."""
    return F.regexp_extract_all(normal, F.lit(CHUNK_PATTERN), F.lit(0))


def chunk_identifier(chunk: Column) -> Column:
    """A chunk's identifier: its SHA-256 digest as 32 bytes, so equal identifiers mean equal chunks."""
    return F.unhex(F.sha2(chunk.cast("binary"), 256))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """One row per document with the group of equal texts it is in.

    Columns: doc_id, keep_id, group_size, kept, text_sha256, and row_number
    (``row`` if the table has one already, else assigned here).  Of a group the
    row with the most characters in its original text stays, then the one with
    the smallest doc_id (null last), then one of the rows that are still tied.
    """
    normal = F.col("normal")
    narrow = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row_number"),
        F.coalesce(F.length(F.col(text)), F.lit(0)).alias("n_chars"),
        without_white_space(F.col(text)).alias("normal"),
    ).select(
        "doc_id",
        "row_number",
        "n_chars",
        F.sha2(normal.cast("binary"), 256).alias("text_sha256"),
        F.transform(content_chunks(normal), chunk_identifier).alias("recipe"),
    )
    recipes = staged(narrow, "chunk-recipes")
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_number"))
    # Every task first reduces its rows to one per recipe, so a large group moves as a few rows.
    groups = recipes.groupBy("recipe").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    # Stored groups let the join below split the rows of a large group over several tasks.
    copied = staged(groups.where("group_size > 1"), "copy-groups")
    return recipes.join(copied, "recipe", "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row_number") == F.col("best.row_number"), F.lit(True)).alias("kept"),
        "text_sha256",
        "row_number",
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stored: bool = False) -> DataFrame:
    """``docs`` with one row left of every group of equal texts; columns stay as they are.

    Files as they were read (``stored``) are not copied first.
    """
    rows, row = numbered(docs, "dedup-input", stored)
    groups = copy_groups(rows, doc_id, text, row)
    dropped = groups.where(~F.col("kept")).select(F.col("row_number").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of exact copies among all documents, with the one that stays."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    return copy_groups(docs).drop("row_number")
