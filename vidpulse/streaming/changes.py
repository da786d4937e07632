"""Streaming change detection on polls that may arrive out of time order.

Polls arrive in arrival (poll id) order, but whether a poll is a change is
decided in polled_at order.  A late poll can therefore turn a kept poll into
an unchanged one, or the reverse.  The stream keeps a log of its decisions;
each micro-batch decides on its own polls and on the polls that follow them
in time (see ``vidpulse.plans.ingest.poll_decisions``), however late they
are, and appends what is new or changed under its batch id.  The result takes
each poll's latest decision.

A micro-batch that is repeated after a crash finds its polls in the log if
they were written, and adds nothing.  Every micro-batch reads the log, which
holds one row per usable poll once it has been compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.plans.ingest import SNAPSHOT_STATE, poll_decisions, usable_polls
from vidpulse.schemas import POLLS
from vidpulse.streaming.common import compact, read_batches, read_stream, run_until_done, write_batch


def latest_decisions(log: DataFrame) -> DataFrame:
    """Each poll's latest decision (batch_id kept)."""
    newest = log.groupBy("poll_id", "media_id", "polled_at", "digest").agg(
        F.max_by(F.struct("payload", "kept", "batch_id"), F.struct("batch_id", "kept")).alias("newest")
    )
    return newest.select("poll_id", "media_id", "polled_at", "digest", "newest.*")


def read_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kept polls after everything processed: poll_id, media_id, snapshot_ts, payload."""
    latest = latest_decisions(read_batches(spark, f"{table_dir}/decisions", SNAPSHOT_STATE))
    return latest.where("kept").select("poll_id", "media_id", F.col("polled_at").alias("snapshot_ts"), "payload")


def compact_decisions(spark: SparkSession, table_dir: str) -> None:
    """Compact the decision log written by ``run_change_stream``; run it between stream runs."""
    compact(spark, f"{table_dir}/decisions", SNAPSHOT_STATE, latest_decisions)


def run_change_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process all polls landed so far, appending decisions under each micro-batch id."""
    polls = read_stream(spark, landing_dir, POLLS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = read_batches(spark, f"{table_dir}/decisions", SNAPSHOT_STATE)
        usable = usable_polls(batch).persist()
        try:
            write_batch(poll_decisions(usable, log).drop("before"), f"{table_dir}/decisions", batch_id)
        finally:
            usable.unpersist()

    run_until_done(polls, handle, checkpoint_dir, output_mode="append")
