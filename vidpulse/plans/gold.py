"""Silver to gold: media KPIs with tiers, and audience recency, frequency and segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.tiers import hours_class, play_rate_class, visitor_segment
from vidpulse.operators.curves import curve_totals, inline_curve_totals
from vidpulse.plans import silver
from vidpulse.schemas import CURVE_MEASURES, FACT_AUDIENCE_COLUMNS, FACT_MEDIA_PERFORMANCE_COLUMNS
from vidpulse.session import as_of_date, new_work_dir, use_utc
from vidpulse.sources.sinks import overwrite_parquet
from vidpulse.sources.tables import read_table


def media_performance(fact_media: DataFrame, fact_media_engagement: DataFrame) -> DataFrame:
    """Gold media KPIs: each current statistics row with its current curve's totals and tiers.

    Curves are totalled per media before the join, so the join sees one row
    per media on each side.  A media without curve rows keeps four nulls
    (not zeros); curves of media without statistics are dropped.  Statistics
    and curves are chosen independently, and snapshot_ts and engagement come
    from the statistics side.
    """
    return with_curve_totals(fact_media, curve_totals(fact_media_engagement, ["media_id"]))


def media_performance_from_curves(fact_media: DataFrame, newest_curves: DataFrame) -> DataFrame:
    """The same KPIs from each media's newest curve as arrays (engagement_data, rewatch_data).

    The totals are computed on each curve's row, so the positions are never
    exploded into rows and shuffled; a newest curve without positions gives
    four nulls, as a media without curve rows does.
    """
    measures = inline_curve_totals(F.col("engagement_data"), F.col("rewatch_data"))
    totals = newest_curves.select("media_id", measures.alias("_m")).select(
        "media_id", *[F.col(f"_m.{c}").alias(c) for c in CURVE_MEASURES]
    )
    return with_curve_totals(fact_media, totals)


def with_curve_totals(fact_media: DataFrame, totals: DataFrame) -> DataFrame:
    """Left-join one row of curve measures per media and add the play-rate and hours tiers."""
    joined = fact_media.join(totals, "media_id", "left")
    return joined.select(
        *[c for c in FACT_MEDIA_PERFORMANCE_COLUMNS if c not in ("play_rate_class", "hours_class")],
        play_rate_class(F.col("play_rate")).alias("play_rate_class"),
        hours_class(F.col("hours_watched")).alias("hours_class"),
    )


def audience_insights(fact_visitors: DataFrame, as_of: Column) -> DataFrame:
    """Gold audience: each visitor with recency_days, frequency and visitor_segment.

    recency_days counts calendar days from the UTC date of last_active_at to
    ``as_of`` (negative for later dates, null with no activity time);
    frequency is load_count + play_count, null when either is null.
    """
    recency = F.datediff(as_of, F.to_date("last_active_at")).cast("int")
    frequency = F.col("load_count") + F.col("play_count")
    return (
        fact_visitors.withColumn("recency_days", recency)
        .withColumn("frequency", frequency)
        .withColumn("visitor_segment", visitor_segment(F.col("frequency")))
        .select(*FACT_AUDIENCE_COLUMNS)
    )


def performance_from_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_media_performance computed straight from the raw object tables (not stored)."""
    stats = silver.fact_media(read_table(spark, base_dir, "stat_files"))
    return with_curve_totals(stats, silver.newest_curve_totals(read_table(spark, base_dir, "curve_files")))


def audience_from_raw(spark: SparkSession, base_dir: str, as_of=None, ingested_at=None) -> DataFrame:
    """fact_audience_insights computed straight from the raw visitor records (not stored)."""
    visitors = silver.fact_visitors(read_table(spark, base_dir, "visitor_records"), ingested_at)
    return audience_insights(visitors, as_of_date(spark, as_of))


def build_fact_media_performance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold fact_media_performance from the raw objects, stored as Parquet."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    return overwrite_parquet(performance_from_raw(spark, base_dir), f"{out_dir}/gold/fact_media_performance")


def build_fact_audience_insights(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None, ingested_at=None
) -> DataFrame:
    """Gold fact_audience_insights from the raw visitor records, stored as Parquet."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    table = audience_from_raw(spark, base_dir, as_of, ingested_at)
    return overwrite_parquet(table, f"{out_dir}/gold/fact_audience_insights")
