"""Current visitors, their gold audience rows and the platform distribution, kept from a record stream.

The preferred record per visitor is a streaming aggregation, the greatest of
one struct per record with the ranking fields first: the state store holds
one such struct per visitor, and each micro-batch emits the visitors that
received records.  Every emitted row is appended to
a batch-partitioned log; the current table takes, per visitor, the best row
of the log, and among identical rows the earliest, so ingested_at is when the
row last changed.  Audience rows are derived from it when read, so recency is
right for visitors without new records too.  Exact repeats and late records with older activity leave
the current row as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators.latest import latest_per_key
from vidpulse.plans import gold, silver
from vidpulse.schemas import FACT_VISITORS_COLUMNS, VISITOR_ROWS
from vidpulse.session import as_of_date
from vidpulse.streaming.common import compact, read_batches, read_stream, run_until_done, write_batch

LOG_SCHEMA = (
    "visitor_key string, created_at timestamp, last_active_at timestamp, last_event_key string, "
    "load_count bigint, play_count bigint, identifying_event_key string, name string, email string, "
    "org_name string, org_title string, browser string, browser_version string, platform string, "
    "mobile boolean, landed_at timestamp, batch_key string, ingested_at timestamp"
)
DELTA_SCHEMA = "platform string, delta bigint"


def preferred_records(records: DataFrame) -> DataFrame:
    """Streaming aggregation: the preferred flat record per visitor (silver ranking).

    The state holds one struct per visitor, ranking fields first, so the
    greatest struct is the preferred record.
    """
    flat = silver.flatten_visitors(records)
    order = silver.visitor_preference(flat)
    return flat.groupBy("visitor_key").agg(F.max(F.struct(*order)).alias("_best")).select(
        "visitor_key", "_best.*"
    )


def current_from_log(log: DataFrame) -> DataFrame:
    """Current row per visitor from the log (batch_id kept): best by the silver ranking,
    earliest write on a tie."""
    ranked = log.withColumn("_earliest", -F.col("batch_id"))
    order = silver.visitor_preference(ranked.drop("ingested_at", "batch_id", "_earliest")) + ["_earliest"]
    return latest_per_key(ranked, ["visitor_key"], order).drop("_earliest")


def read_current_visitors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored silver visitor table (fact_visitors columns)."""
    log = read_batches(spark, f"{table_dir}/log", LOG_SCHEMA)
    return current_from_log(log).select(*FACT_VISITORS_COLUMNS)


def read_audience(spark: SparkSession, table_dir: str, as_of=None) -> DataFrame:
    """The gold audience table (fact_audience_insights columns) of the stored visitors, as of a date."""
    return gold.audience_insights(read_current_visitors(spark, table_dir), as_of_date(spark, as_of))


def compact_visitor_tables(spark: SparkSession, table_dir: str) -> None:
    """Compact the visitor and platform-count logs written by ``run_visitor_stream``.

    Run it between stream runs, so that every batch it covers is committed.
    """
    compact(spark, f"{table_dir}/log", LOG_SCHEMA, current_from_log)
    compact(
        spark, f"{table_dir}/platform_deltas", DELTA_SCHEMA,
        lambda rows: rows.groupBy("platform").agg(F.sum("delta").alias("delta"), F.max("batch_id").alias("batch_id")),
    )


def read_platform_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running platform distribution: platform, count, share, from the summed count changes."""
    deltas = read_batches(spark, f"{table_dir}/platform_deltas", DELTA_SCHEMA)
    counts = deltas.groupBy("platform").agg(F.sum("delta").alias("count")).where(F.col("count") > 0)
    total = counts.select(F.sum("count")).scalar()
    return counts.withColumn("share", F.col("count") / total).orderBy(F.col("count").desc(), "platform")


def visitor_stream_handler(spark: SparkSession, table_dir: str):
    """foreachBatch handler: log emitted rows and platform count changes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        emitted = batch.withColumn("ingested_at", F.current_timestamp()).select(*LOG_SCHEMA_COLUMNS)
        emitted = emitted.persist()
        try:
            log_dir = f"{table_dir}/log"
            # Every emission is the visitor's best row so far, so its previous
            # platform is that of its latest earlier emission; only three
            # columns of the log are read.
            previous = (
                read_batches(spark, log_dir, LOG_SCHEMA)
                .where(F.col("batch_id") < batch_id)
                .select("visitor_key", "platform", "batch_id")
                .join(emitted.select("visitor_key"), "visitor_key", "left_semi")
                .groupBy("visitor_key")
                .agg(F.max_by("platform", "batch_id").alias("platform"))
            )
            gained = emitted.where(F.col("platform").isNotNull()).select("visitor_key", "platform", F.lit(1).alias("d"))
            lost = previous.where(F.col("platform").isNotNull()).select("visitor_key", "platform", F.lit(-1).alias("d"))
            deltas = gained.unionByName(lost).groupBy("platform").agg(F.sum("d").cast("bigint").alias("delta"))
            write_batch(deltas, f"{table_dir}/platform_deltas", batch_id)
            write_batch(emitted, log_dir, batch_id)
        finally:
            emitted.unpersist()

    return handle


LOG_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in LOG_SCHEMA.split(",")]


def run_visitor_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> None:
    """Process all visitor records landed so far into the stored visitor and platform tables."""
    records = read_stream(spark, landing_dir, VISITOR_ROWS, max_files_per_trigger)
    run_until_done(
        preferred_records(records), visitor_stream_handler(spark, table_dir), checkpoint_dir,
        state_partitions=state_partitions,
    )
