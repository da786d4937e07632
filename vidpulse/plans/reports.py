"""Reports over the gold tables: media comparison and classes, audience distributions.

Each report is a lazy DataFrame over the gold rows; the caller decides what
to collect or render.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.tiers import engagement_class, rf_segment
from vidpulse.operators.distribution import value_counts, with_share
from vidpulse.operators.topk import numbered
from vidpulse.plans import gold, silver
from vidpulse.session import use_utc
from vidpulse.sources.tables import read_table


# ---------------------------------------------------------------- media reports (DataFrame in, DataFrame out)

def summarize_media(performance: DataFrame) -> DataFrame:
    """Per non-null media_id: total plays and watch hours (0 when all null), mean play rate,
    and watch hours per play (null when there are no plays)."""
    per_media = performance.where(F.col("media_id").isNotNull()).groupBy("media_id").agg(
        F.coalesce(F.sum("play_count"), F.lit(0).cast("bigint")).alias("total_plays"),
        F.coalesce(F.sum("hours_watched"), F.lit(0.0)).alias("total_watch_time"),
        F.avg("play_rate").alias("avg_play_rate"),
    )
    per_play = F.when(F.col("total_plays") != 0, F.col("total_watch_time") / F.col("total_plays"))
    return per_media.withColumn("avg_watch_time_per_play", per_play).orderBy("media_id")


def classify_media(performance: DataFrame) -> DataFrame:
    """Each media's plays, play rate and watch hours with its engagement class."""
    return performance.select(
        "media_id", "play_count", "play_rate", "hours_watched",
        engagement_class(F.col("play_count"), F.col("play_rate")).alias("engagement_class"),
    )


def retention_points(curve_objects: DataFrame) -> DataFrame:
    """Per media's current curve: the count at the first position, the number of positions, and
    the first position where the count falls below half of the first one (null when it never does).

    Works on the curve's array in place, without exploding it.
    """
    newest = silver.newest_curves(curve_objects).where(F.size("engagement_data") > 0)
    counts = F.col("engagement_data")
    start = F.get(counts, 0)
    below = F.filter(
        F.transform(counts, lambda x, i: F.when(x < start / 2, i)), lambda i: i.isNotNull()
    )
    return newest.select(
        "media_id", "snapshot_ts",
        start.alias("start_count"),
        F.size(counts).cast("bigint").alias("positions"),
        F.get(below, 0).cast("int").alias("half_point_idx"),
    )


# ---------------------------------------------------------------- audience reports

def rf_segments(audience: DataFrame) -> DataFrame:
    """Each visitor's recency, frequency and recency-frequency segment."""
    return audience.select(
        "visitor_key", "recency_days", "frequency",
        rf_segment(F.col("recency_days"), F.col("frequency")).alias("rf_segment"),
    )


def top_by_frequency(audience: DataFrame, k: int = 10) -> DataFrame:
    """The k visitors with the highest frequency (nulls last, ties by key), ranked 1..k."""
    order = [F.col("frequency").desc_nulls_last(), F.col("visitor_key").asc()]
    columns = ["visitor_key", "frequency", "recency_days"]
    top = audience.select(*columns).orderBy(*order).limit(k)
    key = [F.col("frequency").isNull(), -F.col("frequency"), F.col("visitor_key")]
    return numbered(top, key, columns)


def first_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows with the smallest key, in key order (a preview, not a sample)."""
    return df.orderBy(F.col(key).asc()).limit(n)


# ---------------------------------------------------------------- queries

def media_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total plays, watch hours, mean play rate and hours per play for each media."""
    use_utc(spark)
    return summarize_media(gold.performance_from_raw(spark, base_dir))


def curve_retention_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop-off of each media's current engagement curve: where it falls below half its start."""
    use_utc(spark)
    return retention_points(read_table(spark, base_dir, "curve_files"))


def media_engagement_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each media's plays, play rate and watch hours with a three-level engagement class."""
    use_utc(spark)
    return classify_media(gold.performance_from_raw(spark, base_dir))


def play_rate_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of media in each play-rate tier of the gold media table."""
    use_utc(spark)
    return value_counts(gold.performance_from_raw(spark, base_dir), "play_rate_class", "media")


def hours_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of media in each watch-hours tier of the gold media table."""
    use_utc(spark)
    return value_counts(gold.performance_from_raw(spark, base_dir), "hours_class", "media")


def visitor_segment_distribution(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Number of visitors in each frequency segment of the gold audience table."""
    use_utc(spark)
    return value_counts(gold.audience_from_raw(spark, base_dir, as_of), "visitor_segment", "visitors")


def _current_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.fact_visitors(read_table(spark, base_dir, "visitor_records"))


def platform_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of current visitors by exact platform value, largest first; null platforms left out."""
    use_utc(spark)
    return with_share(value_counts(_current_visitors(spark, base_dir), "platform"), "count")


def browser_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of current visitors by exact browser value, largest first; null browsers left out."""
    use_utc(spark)
    return with_share(value_counts(_current_visitors(spark, base_dir), "browser"), "count")


def visitor_rf_segments(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Recency-frequency segment (Active, Infrequent or Dormant) of every current visitor."""
    use_utc(spark)
    return rf_segments(gold.audience_from_raw(spark, base_dir, as_of))


def rf_segment_distribution(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Number of current visitors in each recency-frequency segment."""
    use_utc(spark)
    return value_counts(visitor_rf_segments(spark, base_dir, as_of), "rf_segment", "count")


def top_visitors_by_frequency(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The ten current visitors with the highest frequency, ranked, with their recency."""
    use_utc(spark)
    return top_by_frequency(gold.audience_from_raw(spark, base_dir, as_of), 10)


def rf_preview(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The first hundred visitors by key with their recency-frequency segment."""
    use_utc(spark)
    return first_by_key(visitor_rf_segments(spark, base_dir, as_of), "visitor_key", 100)


def segment_by_platform(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Current visitors by platform and frequency segment; a null platform is its own group."""
    use_utc(spark)
    audience = gold.audience_from_raw(spark, base_dir, as_of)
    return audience.groupBy("platform", "visitor_segment").agg(F.count(F.lit(1)).alias("visitors"))


def mobile_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of current visitors on mobile, on desktop and of unknown device type."""
    use_utc(spark)
    counts = value_counts(_current_visitors(spark, base_dir), "mobile", "visitors", keep_nulls=True)
    return with_share(counts, "visitors")


def org_audience_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per named organisation: visitors, those with an e-mail, and their combined frequency."""
    use_utc(spark)
    audience = gold.audience_from_raw(spark, base_dir, as_of)
    return audience.where(F.col("org_name").isNotNull()).groupBy("org_name").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count("email").alias("with_email"),
        F.sum("frequency").alias("total_frequency"),
    )


def new_visitors_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current visitors per week (Monday start) of their first-seen date."""
    use_utc(spark)
    visitors = _current_visitors(spark, base_dir).where(F.col("created_at").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("created_at")))
    return visitors.groupBy(week.alias("week_start")).agg(F.count(F.lit(1)).alias("new_visitors"))
