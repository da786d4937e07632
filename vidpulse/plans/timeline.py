"""Media over time: snapshot gains, daily values, daily KPIs and late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.functions.json_values import parse_object
from vidpulse.functions.names import snapshot_name_parts
from vidpulse.functions.tiers import hours_class, play_rate_class
from vidpulse.functions.times import wall_clock_to_utc
from vidpulse.operators.changes import with_previous
from vidpulse.operators.curves import inline_curve_totals
from vidpulse.operators.latest import latest_per_key
from vidpulse.plans import silver
from vidpulse.schemas import CURVE_MEASURES, ENTITY_CURVES, ENTITY_STATS
from vidpulse.session import use_utc
from vidpulse.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def stat_timeline(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with plays, loads and hours gained since the media's previous snapshot."""
    prev = with_previous(
        snapshots, "media_id", ["snapshot_ts", "object_key"],
        ["play_count", "load_count", "hours_watched"],
        F.date_trunc("day", F.col("snapshot_ts")),
    )
    return prev.select(
        "object_key", "media_id", "snapshot_ts", "play_count",
        (F.col("play_count") - F.col("prev_play_count")).alias("plays_gained"),
        (F.col("load_count") - F.col("prev_load_count")).alias("loads_gained"),
        (F.col("hours_watched") - F.col("prev_hours_watched")).alias("hours_gained"),
    )


def weekly_gains(timeline: DataFrame) -> DataFrame:
    """Per media and week (Monday start, by snapshot date): snapshots, and plays, loads and watch
    hours gained within the week, summing the gains between consecutive snapshots."""
    week = F.to_date(F.date_trunc("week", F.col("snapshot_ts")))
    return timeline.groupBy("media_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("plays_gained").alias("plays_gained"),
        F.sum("loads_gained").alias("loads_gained"),
        F.sum("hours_gained").alias("hours_gained"),
    )


def media_weekly_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly growth of each media's plays, loads and watch hours."""
    use_utc(spark)
    return weekly_gains(stat_timeline(silver.stat_snapshots(read_table(spark, base_dir, "stat_files"))))


def media_stat_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid statistics snapshot with plays, loads and hours gained since the media's previous one."""
    use_utc(spark)
    return stat_timeline(silver.stat_snapshots(read_table(spark, base_dir, "stat_files")))


def usable_polls(polls: DataFrame) -> DataFrame:
    """Polls that succeeded (HTTP 200) and returned a JSON object, with the parsed ``obj``."""
    return polls.where(F.col("http_status") == 200).withColumn(
        "obj", parse_object(F.col("payload"))
    ).where(F.col("obj").isNotNull())


def daily_latest_polls(polls: DataFrame) -> DataFrame:
    """Per media and UTC day, the values of the day's last usable poll."""
    usable = usable_polls(polls).select(
        "media_id", "poll_id", "polled_at",
        F.to_date("polled_at").alias("day"),
        *silver.stat_values(F.col("obj")),
    )
    last = latest_per_key(usable, ["media_id", "day"], ["polled_at", "poll_id"])
    return last.select("media_id", "day", "polled_at", "load_count", "play_count", "hours_watched")


def media_daily_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per media and UTC day, the values of the day's last successful statistics poll."""
    use_utc(spark)
    return daily_latest_polls(read_table(spark, base_dir, "stat_polls"))


def curve_object_totals(curve_objects: DataFrame) -> DataFrame:
    """Every valid curve object with its totals; objects without positions carry null totals."""
    measures = inline_curve_totals(F.col("engagement_data"), F.col("rewatch_data"))
    snaps = silver.curve_snapshots(curve_objects).select("object_key", "media_id", "snapshot_ts", measures.alias("_m"))
    return snaps.select(
        "object_key", "media_id", "snapshot_ts", *[F.col(f"_m.{c}").alias(c) for c in CURVE_MEASURES]
    )


def daily_performance(stat_objects: DataFrame, curve_objects: DataFrame) -> DataFrame:
    """Media KPIs as they stood at the end of each day (an as-of join on the day).

    Each media gets one row per day from its first snapshot date to the last
    snapshot date of all media.  Values come from the newest valid snapshot
    dated on or before the day, and curve totals from the newest valid curve
    dated on or before it.  Both sides are first reduced to one row per media
    and day, then carried forward with a per-media window over days, so the
    window holds at most one row per calendar day whatever the data volume.
    """
    snaps = silver.stat_snapshots(stat_objects).withColumn("day", F.to_date("snapshot_ts"))
    daily_stat = latest_per_key(
        snaps.select("media_id", "day", "snapshot_ts", "object_key", "play_count", "play_rate", "hours_watched"),
        ["media_id", "day"], ["snapshot_ts", "object_key"],
    ).select("media_id", "day", F.struct("snapshot_ts", "play_count", "play_rate", "hours_watched").alias("_stat"))

    curves = curve_object_totals(curve_objects).withColumn("day", F.to_date("snapshot_ts"))
    daily_curve = latest_per_key(
        curves.select("media_id", "day", "snapshot_ts", "object_key", "engagement_points", "total_engagement_count"),
        ["media_id", "day"], ["snapshot_ts", "object_key"],
    ).select("media_id", "day", F.struct("engagement_points", "total_engagement_count").alias("_curve"))

    # The grid and its last day come from the per-(media, day) rows, so the
    # statistics objects are read and parsed once.
    last_day = daily_stat.select(F.max("day")).scalar()
    grid = (
        daily_stat.groupBy("media_id").agg(F.min("day").alias("_first"))
        .select("media_id", "_first", F.explode(F.sequence(F.col("_first"), last_day)).alias("day"))
    )
    curve_media = daily_curve.join(grid.select("media_id", "_first").distinct(), "media_id", "left_semi")
    timeline = (
        grid.join(daily_stat, ["media_id", "day"], "left")
        .join(curve_media, ["media_id", "day"], "full_outer")
    )
    carry = Window.partitionBy("media_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = timeline.select(
        "media_id", "day", "_first",
        F.last("_stat", ignorenulls=True).over(carry).alias("_stat"),
        F.last("_curve", ignorenulls=True).over(carry).alias("_curve"),
    ).where(F.col("_first").isNotNull())
    return filled.select(
        "media_id", "day",
        F.col("_stat.snapshot_ts").alias("snapshot_ts"),
        F.col("_stat.play_count").alias("play_count"),
        F.col("_stat.play_rate").alias("play_rate"),
        F.col("_stat.hours_watched").alias("hours_watched"),
        play_rate_class(F.col("_stat.play_rate")).alias("play_rate_class"),
        hours_class(F.col("_stat.hours_watched")).alias("hours_class"),
        F.col("_curve.engagement_points").alias("engagement_points"),
        F.col("_curve.total_engagement_count").alias("total_engagement_count"),
    )


def daily_media_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media KPIs as they stood at the end of each day, from the newest snapshot and curve by then."""
    use_utc(spark)
    return daily_performance(read_table(spark, base_dir, "stat_files"), read_table(spark, base_dir, "curve_files"))


def late_objects(objects: DataFrame, entity: str, min_delay_hours: float = 24.0) -> DataFrame:
    """Objects that landed more than ``min_delay_hours`` after the Los Angeles stamp in their name."""
    name_ok, media_id, snapshot_ts = snapshot_name_parts(F.col("object_key"), entity)
    meta = objects.select(
        "object_key", "landed_at",
        name_ok.alias("name_ok"), media_id.alias("media_id"), snapshot_ts.alias("snapshot_ts"),
    )
    stamped = meta.where("name_ok").withColumn("stamped_at", wall_clock_to_utc(F.col("snapshot_ts")))
    delay = (F.unix_micros("landed_at") - F.unix_micros("stamped_at")) / HOUR_MICROS
    return stamped.withColumn("delay_hours", delay).where(F.col("delay_hours") > min_delay_hours).select(
        F.lit(entity).alias("entity"), "object_key", "media_id", "stamped_at", "landed_at", "delay_hours"
    )


def late_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media objects that landed more than a day after the Los Angeles time stamped in their name."""
    use_utc(spark)
    stats = late_objects(read_table(spark, base_dir, "stat_files"), ENTITY_STATS)
    curves = late_objects(read_table(spark, base_dir, "curve_files"), ENTITY_CURVES)
    return stats.unionByName(curves)
