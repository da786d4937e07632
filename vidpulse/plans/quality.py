"""Data-quality reports: counter regressions, set-aside objects and how regularly media are polled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.json_values import parse_object
from vidpulse.operators.changes import with_previous
from vidpulse.plans import silver
from vidpulse.schemas import ENTITY_CURVES, ENTITY_STATS
from vidpulse.session import use_utc
from vidpulse.sources.tables import read_table

# Counters of a statistics snapshot that should never go down over time.
MONOTONE_COUNTERS = ("load_count", "play_count", "visitors")


def regressions(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose counter is lower than on the media's previous snapshot, one row per counter.

    Columns: object_key, media_id, snapshot_ts, metric, previous, current, dropped_by.
    """
    prev = with_previous(
        snapshots, "media_id", ["snapshot_ts", "object_key"], list(MONOTONE_COUNTERS),
        F.date_trunc("day", F.col("snapshot_ts")),
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(f"prev_{c}").alias("previous"), F.col(c).alias("current"))
        for c in MONOTONE_COUNTERS
    ])
    rows = prev.select("object_key", "media_id", "snapshot_ts", F.inline(pairs))
    return rows.where(F.col("current") < F.col("previous")).withColumn(
        "dropped_by", F.col("previous") - F.col("current")
    )


def media_counter_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics snapshots whose load, play or visitor counter went down since the previous one."""
    use_utc(spark)
    return regressions(silver.stat_snapshots(read_table(spark, base_dir, "stat_files")))


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set-aside media objects per entity, reason and UTC landing month."""
    use_utc(spark)
    stats = silver.quarantined(read_table(spark, base_dir, "stat_files"), ENTITY_STATS)
    curves = silver.quarantined(read_table(spark, base_dir, "curve_files"), ENTITY_CURVES)
    month = F.to_date(F.date_trunc("month", F.col("landed_at")))
    return stats.unionByName(curves).groupBy("entity", "reason", month.alias("landed_month")).agg(
        F.count(F.lit(1)).alias("objects")
    )


def poll_cadence(polls: DataFrame, endpoint: str) -> DataFrame:
    """Per media of one endpoint: usable poll times, their median gap, and the current and longest silence in hours.

    Repeated deliveries count once, and the order of arrival doesn't matter.  The current
    silence lasts until the endpoint's last poll of any media.  Gaps of a busy media are
    found day by day, and only their frequencies meet in one place.
    """
    usable = (F.col("http_status") == 200) & parse_object(F.col("payload")).isNotNull()
    times = polls.where(usable).select("media_id", "polled_at").distinct()
    followed = with_previous(times, "media_id", ["polled_at"], ["polled_at"], F.date_trunc("day", F.col("polled_at")))
    gap = F.unix_micros("polled_at") - F.unix_micros("prev_polled_at")
    gaps = followed.select("media_id", "polled_at", "prev_polled_at", gap.alias("gap")).groupBy("media_id", "gap").agg(
        F.count("*").alias("times"), F.min("prev_polled_at").alias("began_at"), F.max("polled_at").alias("last_polled_at")
    )
    found = gaps.groupBy("media_id").agg(
        F.sum("times").alias("poll_times"), F.max("last_polled_at").alias("last_polled_at"),
        F.percentile("gap", F.lit(0.5), F.col("times")).alias("median"),
        F.max(F.when(F.col("gap").isNotNull(), F.struct("gap", (-F.unix_micros("began_at")).alias("back")))).alias("longest"),
    )
    last_poll = polls.select(F.unix_micros(F.max("polled_at"))).scalar()
    silence = last_poll - F.unix_micros("last_polled_at")
    gap_is_longest = F.coalesce(F.col("longest.gap") >= silence, F.lit(False))
    hours = lambda micros: micros / F.lit(3_600_000_000)
    return polls.select("media_id").distinct().join(found, "media_id", "left").select(
        F.lit(endpoint).alias("endpoint"), "media_id", F.coalesce("poll_times", F.lit(0)).alias("poll_times"), "last_polled_at",
        hours(F.col("median")).alias("median_gap_hours"), hours(silence).alias("current_silence_hours"),
        hours(F.greatest("longest.gap", silence)).alias("longest_silence_hours"),
        F.when(gap_is_longest, F.timestamp_micros(-F.col("longest.back"))).otherwise(F.col("last_polled_at")).alias("longest_silence_from"),
    )


def media_poll_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How regularly each media is polled at both endpoints, to spot media that stopped being polled."""
    use_utc(spark)
    stats = poll_cadence(read_table(spark, base_dir, "stat_polls"), "stats")
    return stats.unionByName(poll_cadence(read_table(spark, base_dir, "curve_polls"), "engagement"))
