"""The scheduled ingest run: polls and feed pages read as streams, landing changes and new records.

Each source is a file stream whose micro-batches go through the same
resumable run functions as batch ingest (``vidpulse.plans.ingest``), with
the micro-batch id as the run id.  Landing and state are written per batch
id, and a batch id whose state is already committed is skipped, so a
restarted stream that replays its last micro-batch lands nothing twice.
Polls and the pages of a feed pass may arrive in any order and in different runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.plans.ingest import (
    committed_snapshots,
    ingest_feed_run,
    ingest_snapshots_run,
    pass_index,
)
from vidpulse.schemas import ENTITY_CURVES, ENTITY_STATS, ENTITY_VISITORS, FEED_PAGES, POLLS
from vidpulse.streaming.common import read_stream, start, wait_all


def run_ingest(
    spark: SparkSession,
    stats_landing: str,
    curves_landing: str,
    feed_landing: str,
    bronze_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process everything landed so far on the three sources, carrying state between runs.

    The three streams run side by side; each keeps its own checkpoint and
    state, so one failing does not disturb what the others committed.
    """
    queries = []
    for entity, landing in ((ENTITY_STATS, stats_landing), (ENTITY_CURVES, curves_landing)):
        polls = read_stream(spark, landing, POLLS, max_files_per_trigger)

        def handle(batch: DataFrame, batch_id: int, entity=entity) -> None:
            ingest_snapshots_run(spark, batch, entity, bronze_dir, f"{state_dir}/{entity}", batch_id)

        queries.append(start(polls, handle, f"{checkpoint_dir}/{entity}", output_mode="append"))

    pages = read_stream(spark, feed_landing, FEED_PAGES, max_files_per_trigger)

    def handle_feed(batch: DataFrame, batch_id: int) -> None:
        ingest_feed_run(spark, batch, bronze_dir, f"{state_dir}/{ENTITY_VISITORS}", batch_id)

    queries.append(start(pages, handle_feed, f"{checkpoint_dir}/{ENTITY_VISITORS}", output_mode="append"))
    wait_all(queries)


def landed_counts(spark: SparkSession, bronze_dir: str, state_dir: str) -> DataFrame:
    """entity, landed: committed rows landed per entity."""
    parts = []
    for entity in (ENTITY_STATS, ENTITY_CURVES):
        rows = committed_snapshots(spark, bronze_dir, f"{state_dir}/{entity}", entity)
        parts.append(rows.agg(F.count(F.lit(1)).alias("landed")).select(F.lit(entity).alias("entity"), "landed"))
    passes = pass_index(spark, f"{state_dir}/{ENTITY_VISITORS}")
    landed = F.coalesce(F.sum("new_records"), F.lit(0)).alias("landed")
    parts.append(passes.agg(landed).select(F.lit(ENTITY_VISITORS).alias("entity"), "landed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
