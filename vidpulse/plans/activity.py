"""Audience activity over every landed visitor record, not just the current ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.names import declared_batch_size
from vidpulse.functions.times import parse_iso_utc
from vidpulse.plans import gold, silver
from vidpulse.session import use_utc
from vidpulse.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketches: 1%, so a
# 5% error bound sits five standard deviations out.
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "visitor_records")


def daily_active_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visitors active on each UTC day, from every landed record.

    The distinct count is planned as a two-level aggregate (day, visitor)
    then day, so a visitor with a huge number of records is collapsed on the
    map side before the shuffle.
    """
    use_utc(spark)
    active = _records(spark, base_dir).select(
        "visitor_key", F.to_date(parse_iso_utc(F.col("last_active_at"))).alias("day")
    ).where(F.col("day").isNotNull())
    return active.groupBy("day").agg(F.count_distinct("visitor_key").alias("active_visitors"))


def approx_daily_active_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active visitors from a HyperLogLog++ sketch: exact days, counts within a few percent."""
    use_utc(spark)
    active = _records(spark, base_dir).select(
        "visitor_key", F.to_date(parse_iso_utc(F.col("last_active_at"))).alias("day")
    ).where(F.col("day").isNotNull())
    return active.groupBy("day").agg(
        F.approx_count_distinct("visitor_key", SKETCH_RSD).alias("active_visitors")
    )


def approx_distinct_visitors_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct visitors seen on each exact platform value across all records."""
    use_utc(spark)
    rows = _records(spark, base_dir).select(
        F.col("user_agent_details.platform").alias("platform"), "visitor_key"
    ).where(F.col("platform").isNotNull())
    return rows.groupBy("platform").agg(
        F.approx_count_distinct("visitor_key", SKETCH_RSD).alias("visitors")
    )


def approx_frequency_quantiles(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of frequency in the gold audience table."""
    use_utc(spark)
    audience = gold.audience_from_raw(spark, base_dir, as_of)
    q = F.percentile_approx("frequency", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return audience.where(F.col("frequency").isNotNull()).agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def visitor_record_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors landed more than once: records, distinct versions, batches, first and last landing.

    Versions are told apart by a digest of all their values, and versions and batches are
    counted by an aggregate each, so that a task holds neither whole records nor copies of rows.
    """
    use_utc(spark)
    records = _records(spark, base_dir)
    version = F.unhex(F.sha2(F.to_json(F.struct(*[c for c in records.columns if c not in ("batch_key", "landed_at")])), 256))
    versions = records.groupBy("visitor_key", version.alias("version")).agg(
        F.count(F.lit(1)).alias("records"), F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at")
    )
    per_visitor = versions.groupBy("visitor_key").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_at").alias("first_landed_at"),
        F.max("last_at").alias("last_landed_at"),
    )
    batches = records.groupBy("visitor_key").agg(F.count_distinct("batch_key").alias("batches"))
    repeated = per_visitor.where(F.col("records") > 1).withColumnRenamed("visitor_key", "key")
    return repeated.join(batches, F.col("key").eqNullSafe(F.col("visitor_key"))).select(
        "visitor_key", "records", "versions", "batches", "first_landed_at", "last_landed_at"
    )


def visitor_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed batch: records, distinct visitors, declared size and newest creation time."""
    use_utc(spark)
    records = _records(spark, base_dir)
    return records.groupBy("batch_key").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("visitor_key").alias("distinct_visitors"),
        F.max(parse_iso_utc(F.col("created_at"))).alias("last_created_at"),
    ).select(
        "batch_key", "landed_at", "records", "distinct_visitors",
        declared_batch_size(F.col("batch_key")).alias("declared_records"),
        "last_created_at",
    )


def current_visitor_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """fact_visitors computed from the raw records (not stored)."""
    use_utc(spark)
    return silver.fact_visitors(_records(spark, base_dir))
