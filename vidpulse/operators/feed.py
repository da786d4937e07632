"""Cutting a paged, newest-first visitor feed at the checkpoint of the previous pass.

A feed pass reads pages of up to ``per_page`` records.  Records are taken in
page then array order until, not including, the first record whose
visitor_key equals the checkpoint (the key of the first record taken by the
account's previous pass); a page holding fewer than ``per_page`` records ends
the feed.

The checkpoint looks sequential, but it is not: when a pass's first page is
not empty, its first record either is taken (and becomes the next checkpoint)
or equals the current checkpoint (which then stays, and is that same key).
So the checkpoint after a pass is the first key of its first page, or the
checkpoint before it when that page is empty, and the checkpoint before a
pass is the last such key among the account's earlier passes.  That is a
windowed "last non-null" over one summary row per pass, not a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pass_heads(pages: DataFrame) -> DataFrame:
    """One row per pass, from its lowest page: fetch_id, account_id, fetched_at, first_page and head.

    ``head`` holds the key (k) of that page's first record, and is null if the page is empty.
    """
    first = F.when(F.size("visitors") > 0, F.struct(F.get("visitors", F.lit(0))["visitor_key"].alias("k")))
    return newest_heads(pages.select("fetch_id", "account_id", "fetched_at", F.col("page").alias("first_page"), first.alias("head")))


def newest_heads(heads: DataFrame) -> DataFrame:
    """Heads of the same passes, found in parts, put together."""
    return heads.groupBy("fetch_id").agg(
        F.min("account_id").alias("account_id"),
        F.min("fetched_at").alias("fetched_at"),
        F.min("first_page").alias("first_page"),
        F.min_by("head", "first_page").alias("head"),
    )


def with_checkpoints(heads: DataFrame) -> DataFrame:
    """``heads`` with the checkpoint of their account before and after each pass."""
    order = Window.partitionBy("account_id").orderBy("fetched_at", "fetch_id")
    before = F.last("head", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.last("head", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return heads.select(
        "*", before.getField("k").alias("checkpoint_before"), after.getField("k").alias("checkpoint_after")
    )


def cut_pages(pages: DataFrame, passes: DataFrame) -> DataFrame:
    """The records that each pass takes: fetch_id, page, pos, account_id, record.

    ``passes`` has fetch_id and checkpoint_before.  The cut is looked for in each
    page's own array, so only records that are taken become rows.  Copies of a page
    (same fetch_id and page) are read once.
    """
    once = pages.dropDuplicates(["fetch_id", "page"]).join(passes.select("fetch_id", "checkpoint_before"), "fetch_id")
    keys = F.transform("visitors", lambda visitor: visitor["visitor_key"])
    place = F.array_position(keys, F.col("checkpoint_before"))
    limits = once.groupBy("fetch_id").agg(
        F.min(F.when(place > 0, F.struct("page", (place - 1).cast("int").alias("records")))).alias("cut"),
        F.min(F.when(F.size("visitors") < F.col("per_page"), F.col("page"))).alias("last_page"),
    )
    read = once.join(limits, "fetch_id").where("page <= least(coalesce(cut.page, page), coalesce(last_page, page))")
    taken = F.when(F.col("page") == F.col("cut.page"), F.slice("visitors", F.lit(1), F.col("cut.records"))).otherwise(F.col("visitors"))
    return read.select("fetch_id", "page", "account_id", F.posexplode(taken).alias("pos", "record")).select(
        "fetch_id", "page", "pos", "account_id", "record"
    )


def taken_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(taken, passes): the records that each pass takes, and the passes with their checkpoints."""
    passes = with_checkpoints(pass_heads(pages))
    return cut_pages(pages, passes), passes
