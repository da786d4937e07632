"""How well videos hold their audience, and how long the visitors of a month stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.operators.curves import explode_curve
from vidpulse.operators.medians import exact_medians
from vidpulse.plans import silver
from vidpulse.session import new_work_dir, use_utc
from vidpulse.sources.sinks import overwrite_parquet
from vidpulse.sources.tables import read_table


def retention_by_tenth(curves: DataFrame) -> DataFrame:
    """Per media and tenth of its length (0 to 9): retention and rewatch_rate.

    ``curves`` has one curve a media, as arrays.  Retention is the tenth's mean count
    over that of the first position; media where that is missing or not above 0 are
    left out.  The rewatch rate compares sums over positions that have both counts.
    """
    started = curves.withColumns({"start": F.get("engagement_data", F.lit(0)), "length": F.size("engagement_data")}).where("start > 0")
    positions = explode_curve(started, ["media_id", "start", "length"])
    tenth = F.expr("int(10L * engagement_idx div length)")
    views = F.sum(F.when(F.col("rewatch_count").isNotNull(), F.col("engagement_count")))
    replays = F.sum(F.when(F.col("engagement_count").isNotNull(), F.col("rewatch_count")))
    return positions.groupBy("media_id", "start", tenth.alias("tenth")).agg(
        F.avg("engagement_count").alias("mean"), F.when(views != 0, replays / F.nullif(views, F.lit(0))).alias("rewatch_rate")
    ).select("media_id", "tenth", (F.col("mean") / F.col("start")).alias("retention"), "rewatch_rate")


def media_retention_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each media's retention and rewatch rate by tenth of its length, beside the medians over all media."""
    use_utc(spark)
    tenths = retention_by_tenth(silver.newest_curves(read_table(spark, base_dir, "curve_files")))
    tenths = overwrite_parquet(tenths, f"{new_work_dir(spark, 'retention')}/tenths")
    found = tenths
    for name in ("retention", "rewatch_rate"):
        found = found.join(exact_medians(tenths, ["tenth"], name, f"typical_{name}"), "tenth", "left")
    return found.select("media_id", "tenth", "retention", "rewatch_rate", "typical_retention", "typical_rewatch_rate")


def cohort_retention(records: DataFrame) -> DataFrame:
    """Per month in which visitors were first seen, and each later month: how many of them were active.

    The first month is that of the visitor's current record; activity comes from all its
    records.  Each visitor is reduced to its current record and its months of activity
    in one aggregate, so that neither repeats nor busy visitors make a task large.
    """
    month = lambda time: F.trunc(time, "month")
    flat = silver.flatten_visitors(records)
    visitors = flat.groupBy("visitor_key").agg(
        F.max(F.struct(*silver.visitor_preference(flat))).alias("current"), F.collect_set(month(F.col("last_active_at"))).alias("months")
    ).select(month(F.col("current.created_at")).alias("cohort_month"), "months").where("cohort_month IS NOT NULL")
    later = F.filter("months", lambda active: active >= F.col("cohort_month"))
    # The null stands for the visitor itself, active or not.
    seen = visitors.select("cohort_month", F.explode(F.concat(later, F.array(F.lit(None).cast("date")))).alias("active_month"))
    counts = seen.groupBy("cohort_month", "active_month").agg(F.count("*").alias("active_visitors"))
    size = F.max(F.when(F.col("active_month").isNull(), F.col("active_visitors"))).over(Window.partitionBy("cohort_month"))
    number = lambda day: F.year(day) * 12 + F.month(day)
    return counts.withColumn("cohort_visitors", size).where("active_month IS NOT NULL").select(
        "cohort_month", (number(F.col("active_month")) - number(F.col("cohort_month"))).cast("int").alias("months_since"),
        "cohort_visitors", "active_visitors", (F.col("active_visitors") / F.col("cohort_visitors")).alias("share"),
    )


def visitor_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen in a month, how many are active in that month and each later one."""
    use_utc(spark)
    return cohort_retention(read_table(spark, base_dir, "visitor_records"))
