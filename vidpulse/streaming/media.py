"""Gold media KPIs kept current from statistics and curve objects landing as streams.

Both object streams are parsed and validated row by row; a curve is reduced
on its row to its four measures, so no arrays are kept in state.  One
streaming aggregation per media keeps the newest valid statistics snapshot
and the newest valid curve (each by stamp, ties by object key), so late
objects with older stamps never displace newer ones and it does not matter
which stream delivered last.  Every micro-batch emits the media it touched
with both sides, and the KPI rows computed from them are appended under the
batch id; the stored table takes each media's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.tiers import hours_class, play_rate_class
from vidpulse.operators.curves import inline_curve_totals
from vidpulse.operators.latest import latest_per_key
from vidpulse.plans import silver
from vidpulse.plans.refresh import QUARANTINE_SCHEMA
from vidpulse.schemas import CURVE_MEASURES, ENTITY_CURVES, ENTITY_STATS, FACT_MEDIA_PERFORMANCE_COLUMNS, OBJECTS, STAT_FIELDS
from vidpulse.streaming.common import compact, read_batches, read_stream, start, wait_all, write_batch

PERFORMANCE_SCHEMA = (
    "media_id string, load_count bigint, play_count bigint, play_rate double, hours_watched double, "
    "engagement double, visitors bigint, snapshot_ts timestamp, engagement_points bigint, "
    "total_engagement_count bigint, total_rewatch_count bigint, avg_engagement_per_second double, "
    "play_rate_class string, hours_class string"
)


def newest_sides(stat_objects: DataFrame, curve_objects: DataFrame) -> DataFrame:
    """Per media: the newest valid statistics row and the newest valid curve's measures.

    Works on batch and streaming inputs alike; a single aggregation keeps
    both sides, each ranked only among rows of its own kind.
    """
    stats = silver.valid_objects(stat_objects, ENTITY_STATS).select(
        "media_id", F.struct("snapshot_ts", "object_key").alias("_order"),
        F.struct(*silver.stat_values(F.col("obj")), "snapshot_ts").alias("_stats"),
    )
    curves = silver.curve_snapshots(curve_objects).select(
        "media_id", F.struct("snapshot_ts", "object_key").alias("_order"),
        F.struct(inline_curve_totals(F.col("engagement_data"), F.col("rewatch_data")).alias("m")).alias("_curve"),
    )
    both = stats.unionByName(curves, allowMissingColumns=True)
    is_stats = F.col("_stats").isNotNull()
    return both.groupBy("media_id").agg(
        F.max_by(F.col("_stats"), F.when(is_stats, F.col("_order"))).alias("_stats"),
        F.max_by(F.col("_curve"), F.when(~is_stats, F.col("_order"))).alias("_curve"),
    )


def performance_rows(sides: DataFrame) -> DataFrame:
    """KPI rows for media with a statistics side; the curve side may be missing."""
    with_stats = sides.where(F.col("_stats").isNotNull())
    m = F.col("_curve.m")
    return with_stats.select(
        "media_id",
        *[F.col(f"_stats.{c}").alias(c) for c in STAT_FIELDS],
        F.col("_stats.snapshot_ts").alias("snapshot_ts"),
        *[m.getField(c).alias(c) for c in CURVE_MEASURES],
        play_rate_class(F.col("_stats.play_rate")).alias("play_rate_class"),
        hours_class(F.col("_stats.hours_watched")).alias("hours_class"),
    ).select(*FACT_MEDIA_PERFORMANCE_COLUMNS)


def _latest_rows(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["media_id"], ["batch_id"])


def read_media_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored gold media table: each media's row from the latest batch that wrote it."""
    rows = read_batches(spark, f"{table_dir}/performance", PERFORMANCE_SCHEMA)
    return _latest_rows(rows).drop("batch_id")


def read_set_aside(spark: SparkSession, table_dir: str) -> DataFrame:
    """Objects that the stream could not use: entity, object_key, landed_at and reason."""
    return read_batches(spark, f"{table_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def compact_media_table(spark: SparkSession, table_dir: str) -> None:
    """Compact the media KPI log written by ``run_media_stream``; run it between stream runs."""
    compact(spark, f"{table_dir}/performance", PERFORMANCE_SCHEMA, _latest_rows)


def run_media_stream(
    spark: SparkSession, stats_landing: str, curves_landing: str, table_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> None:
    """Process every statistics and curve object landed so far into the stored gold media table.

    Objects that cannot be used are set aside by a second stream over the same
    landings (see ``read_set_aside``).
    """
    stats = read_stream(spark, stats_landing, OBJECTS, max_files_per_trigger)
    curves = read_stream(spark, curves_landing, OBJECTS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(performance_rows(batch), f"{table_dir}/performance", batch_id)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{table_dir}/quarantine", batch_id)

    unusable = silver.quarantined(stats, ENTITY_STATS).unionByName(silver.quarantined(curves, ENTITY_CURVES))
    wait_all([
        start(newest_sides(stats, curves), handle, checkpoint_dir, state_partitions=state_partitions),
        start(unusable, set_aside, f"{checkpoint_dir}-quarantine", "append"),
    ])
