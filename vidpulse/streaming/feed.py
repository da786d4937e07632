"""Streaming visitor-feed ingest: pages are cut at the checkpoint of the pass before, however they arrive.

Each micro-batch is one run of ``vidpulse.plans.ingest.ingest_feed_run``, with the
micro-batch id as the run id.  Pages of one pass may lie in different micro-batches,
and accounts may interleave; a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.plans.ingest import ingest_feed_run
from vidpulse.schemas import FEED_PAGES
from vidpulse.streaming.common import read_stream, run_until_done


def run_feed_stream(
    spark: SparkSession, landing_dir: str, bronze_dir: str, state_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process all feed pages landed so far; ``vidpulse.plans.ingest.committed_feed`` reads the result."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_feed_run(spark, batch, bronze_dir, state_dir, batch_id)

    pages = read_stream(spark, landing_dir, FEED_PAGES, max_files_per_trigger)
    run_until_done(pages, handle, checkpoint_dir, output_mode="append")
