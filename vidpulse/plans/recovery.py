"""Visitors that surface in the feed below its checkpoint, landed after all.

An ingest pass stops at the visitor that headed the pass before, and at a short page.
A visitor that the feed first shows further down is never taken.  Recovery lands
such visitors from the pages that ingest stores, apart from its own landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.plans.ingest import FEED_LANDING, PAGE_LOG, committed_feed, ingest_feed_run, pass_index
from vidpulse.session import new_work_dir, use_utc
from vidpulse.sources.bronze import committed_batch, land, read_landed
from vidpulse.sources.sinks import read_or_empty
from vidpulse.sources.tables import read_table

ENTITY_RECOVERED = "visitors_recovered"
VISITOR = ["account_id", "visitor_key"]


def recover_visitors(spark: SparkSession, bronze_dir: str, state_dir: str) -> DataFrame:
    """Land every visitor that the stored feed pages show and no pass took; returns who landed how.

    A visitor lands once, with its first record in the last pass that shows it.
    Checkpoints stay as they are, so later ingest takes the same records as without
    recovery; if it then takes a recovered visitor, the visitor counts as ingested.
    A second run lands nothing.  Columns: account_id, visitor_key, landed_by ('ingest' or
    'recovery') and fetch_id, the first pass that took it or the one it was recovered from.
    """
    use_utc(spark)
    done = committed_batch(spark, f"{state_dir}/passes")
    taken = committed_feed(spark, bronze_dir, state_dir).where("visitor_key IS NOT NULL").groupBy(*VISITOR).agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("first")
    )
    if done is not None:
        recovered = read_landed(spark, bronze_dir, FEED_LANDING, ENTITY_RECOVERED)
        passes = pass_index(spark, state_dir).select("fetch_id", F.col("fetched_at").alias("began_at"))
        pages = read_or_empty(spark, f"{state_dir}/pages", f"{PAGE_LOG}, batch_id bigint").where(F.col("batch_id") <= done)
        shown = pages.select("fetch_id", "account_id", "page", F.posexplode("visitors").alias("pos", "record"))
        shown = shown.withColumn("visitor_key", F.col("record.visitor_key")).where("visitor_key IS NOT NULL")
        missed = shown.join(taken, VISITOR, "left_anti").join(recovered, VISITOR, "left_anti").join(passes, "fetch_id")
        place = F.struct("began_at", "fetch_id", (-F.col("page")).alias("page"), (-F.col("pos")).alias("pos"))
        last = missed.groupBy(*VISITOR).agg(F.max_by(F.struct("fetch_id", "page", "pos", "record"), place).alias("last"))
        rows = last.select("last.fetch_id", "last.page", "last.pos", "account_id", "last.record.*")
        land(rows.withColumns({"entity": F.lit(ENTITY_RECOVERED), "batch_id": F.lit(done).cast("bigint")}), bronze_dir)
    recovered = read_landed(spark, bronze_dir, FEED_LANDING, ENTITY_RECOVERED).join(taken, VISITOR, "left_anti")
    return taken.select(*VISITOR, F.lit("ingest").alias("landed_by"), F.col("first.fetch_id").alias("fetch_id")).unionByName(
        recovered.select(*VISITOR, F.lit("recovery").alias("landed_by"), "fetch_id")
    )


def recover_missed_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest all feed pages, then land the visitors that ingest passed over."""
    use_utc(spark)
    work = new_work_dir(spark, "recover-visitors")
    ingest_feed_run(spark, read_table(spark, base_dir, "feed_pages"), f"{work}/bronze", f"{work}/state", 1)
    return recover_visitors(spark, f"{work}/bronze", f"{work}/state")
