"""People behind visitors, known by their e-mail addresses: a contact list, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.tiers import rf_segment
from vidpulse.plans import gold
from vidpulse.session import new_work_dir, use_utc
from vidpulse.sources.sinks import overwrite_parquet, write_partitions

STORE_PARTS = 64
"""Parts that a store of visitor batches is kept in; an erasure rewrites only those it must."""
PEOPLE_TABLES = ("silver/fact_visitors", "gold/fact_audience_insights")


def address(email: Column) -> Column:
    """An e-mail address as compared: in lower case, without leading and trailing spaces; null if blank."""
    plain = F.lower(F.trim(email))
    return F.when(plain != "", plain)


# ---------------------------------------------------------------- contact list

def contacts(audience: DataFrame) -> DataFrame:
    """One row per known person of the gold audience, their devices put together.

    Name and organisation come from the most recently active visitor that gives one.
    """
    def latest(name: str) -> Column:
        plain = F.trim(F.col(name))
        return F.max_by(plain, F.when(plain != "", F.struct("last_active_at", "visitor_key"))).alias(name)

    people = audience.withColumn("email", address(F.col("email"))).where("email IS NOT NULL").groupBy("email").agg(
        F.count("*").alias("visitors"), latest("name"), latest("org_name"),
        F.min("created_at").alias("first_seen_at"), F.max("last_active_at").alias("last_active_at"),
        F.sum("frequency").alias("frequency"), F.min("recency_days").alias("recency_days"),
    )
    return people.withColumn("rf_segment", rf_segment(F.col("recency_days"), F.col("frequency")))


def contact_list(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Contact list for marketing: each known person with their combined activity and segment."""
    use_utc(spark)
    return contacts(gold.audience_from_raw(spark, base_dir, as_of))


# ---------------------------------------------------------------- erasure

def store_visitor_batches(records: DataFrame, store_dir: str) -> None:
    """Keep landed visitor records in ``STORE_PARTS`` parts, each batch whole in one of them."""
    part = F.pmod(F.xxhash64("batch_key"), F.lit(STORE_PARTS)).cast("int")
    records.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(store_dir)


def erase_people(spark: SparkSession, addresses: DataFrame, store_dir: str, out_dir: str) -> DataFrame:
    """Remove people from stored visitor batches, silver and gold, given their addresses (email).

    A visitor goes with all its records if any of them carries such an address.  Only
    parts of the store that hold one are rewritten; every other record stays as it is.
    The run fails if anything is left of an erased visitor or address.  It may be repeated
    after a failure; a second run removes nothing.  Returns, and appends to
    ``<out_dir>/erasures``, visitor_key, records_removed and batches_changed.
    """
    use_utc(spark)
    work = new_work_dir(spark, "erasure")
    asked = overwrite_parquet(addresses.select(address(F.col("email")).alias("asked")).where("asked IS NOT NULL").distinct(), f"{work}/asked")
    records = spark.read.parquet(store_dir)
    known = address(F.col("visitor_identity.email"))
    visitors = records.select("visitor_key", known.alias("asked")).join(asked, "asked", "left_semi").select("visitor_key").distinct()
    gone = records.join(visitors, "visitor_key", "left_semi").groupBy("visitor_key").agg(
        F.count("*").alias("records_removed"), F.count_distinct("batch_key").alias("batches_changed"),
        F.collect_set("part").alias("parts"),
    )
    gone = overwrite_parquet(gone, f"{work}/gone")
    touched = [row.part for row in gone.select(F.explode("parts").alias("part")).distinct().collect()]
    if touched:
        left = records.where(F.col("part").isin(touched)).join(gone, "visitor_key", "left_anti")
        left = overwrite_parquet(left.select(*records.columns), f"{work}/left")
        write_partitions(left, store_dir, ["part"])
        filled = {row.part for row in left.select("part").distinct().collect()}
        for part in set(touched) - filled:  # a part without any rows is not replaced by the write above
            left.where(F.col("part") == part).drop("part").write.mode("overwrite").parquet(f"{store_dir}/part={part}")
        for name in PEOPLE_TABLES:
            table = spark.read.parquet(f"{out_dir}/{name}").join(gone, "visitor_key", "left_anti")
            overwrite_parquet(overwrite_parquet(table, f"{work}/{name}"), f"{out_dir}/{name}")
    places = [spark.read.parquet(store_dir).select("visitor_key", known.alias("asked"))]
    places += [spark.read.parquet(f"{out_dir}/{name}").select("visitor_key", address(F.col("email")).alias("asked")) for name in PEOPLE_TABLES]
    for place in places:
        if not (place.join(gone, "visitor_key", "left_semi").isEmpty() and place.join(asked, "asked", "left_semi").isEmpty()):
            raise RuntimeError("some records of erased visitors are left; run the erasure again")
    log = gone.drop("parts")
    log.write.mode("append").parquet(f"{out_dir}/erasures")
    return log
