"""Visitors over time: every version of a visitor's record, and how segments change from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.functions.tiers import rf_segment
from vidpulse.operators.latest import latest_per_key
from vidpulse.plans import silver
from vidpulse.schemas import VISITOR_COLUMNS
from vidpulse.session import new_work_dir, use_utc
from vidpulse.sources.bronze import JSON_TIMESTAMP_FORMAT
from vidpulse.sources.tables import read_table
from vidpulse.sources.versioned import newest_version, read_current, write_next

VALUES = [name for name in VISITOR_COLUMNS if name != "visitor_key"]
HISTORY_COLUMNS = ("visitor_key", "valid_from", "valid_to", *VALUES)


def month_number(time: Column) -> Column:
    """Months since year 0, so that successive months are successive numbers."""
    return (F.year(time) * 12 + F.month(time) - 1).cast("int")


def current_steps(flat: DataFrame) -> DataFrame:
    """The records that became their visitor's current one when they landed, in the columns of ``flat``.

    ``opens`` tells whether a step changed any value.  Records landing together act together.
    A visitor's best record so far is carried from month to month, so the rows of a busy
    visitor are compared in as many tasks as it has months.  Whole records move once, to
    their visitor and month; of the best one only its rank and a digest of its values are
    carried.  The steps are all that later records need to be compared with: steps of
    steps and new records are the steps of everything.
    """
    order = silver.visitor_preference(flat)
    month = ["visitor_key", "month"]
    dated = flat.withColumn("month", month_number(F.col("landed_at")))
    dealt = dated.where("visitor_key IS NOT NULL AND month IS NOT NULL").repartition(*month)
    together = latest_per_key(dealt, [*month, "landed_at"], [name for name in order if name != "landed_at"])
    values = F.to_json(F.struct(*VALUES), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    # Landings differ in time, so no later column is needed to rank them.
    rank = F.struct("last_active_at", "last_event_key", "landed_at", F.unhex(F.sha2(values, 256)).alias("digest"))
    ranked = together.withColumn("rank", rank)
    months = ranked.groupBy(*month).agg(F.max("rank").alias("best"))
    before = Window.partitionBy("visitor_key").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(*month, F.max("best").over(before).alias("carried"))
    within = Window.partitionBy(*month).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    compared = ranked.withColumn("so_far", F.max("rank").over(within)).join(carried, month)
    best = F.greatest("so_far", "carried")
    steps = compared.where(best.isNull() | (F.col("rank") > best))
    return steps.select(*flat.columns, (best.isNull() | (F.col("rank.digest") != best["digest"])).alias("opens"))


def periods(steps: DataFrame) -> DataFrame:
    """One row per unbroken period in which a visitor's current values stay the same."""
    month = ["visitor_key", "month"]
    opening = steps.where("opens").withColumn("month", month_number(F.col("landed_at")))
    months = opening.groupBy(*month).agg(F.min("landed_at").alias("first_at"))
    by_month, within = Window.partitionBy("visitor_key").orderBy("month"), Window.partitionBy(*month).orderBy("landed_at")
    followed = months.select(*month, F.lead("first_at").over(by_month).alias("next_at"))
    spans = opening.withColumn("replaced_at", F.lead("landed_at").over(within)).join(followed, month)
    return spans.withColumn("valid_from", F.col("landed_at")).withColumn("valid_to", F.coalesce("replaced_at", "next_at")).select(*HISTORY_COLUMNS)


def add_to_history(spark: SparkSession, records: DataFrame, table_dir: str) -> DataFrame:
    """Add landed visitor records to the history stored under ``table_dir``; returns the whole history.

    The result is that of a rebuild from all records, in whatever order batches are
    added; adding one twice changes nothing.
    """
    use_utc(spark)
    flat = silver.flatten_visitors(records)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in flat.schema.fields)
    stored = read_current(spark, f"{table_dir}/steps", schema)
    version = (newest_version(spark, f"{table_dir}/steps") or 0) + 1
    write_next(current_steps(stored.unionByName(flat)), f"{table_dir}/steps", version)
    history = periods(read_current(spark, f"{table_dir}/steps", f"{schema}, opens boolean"))
    write_next(history, f"{table_dir}/history", version)
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in history.schema.fields)
    return read_current(spark, f"{table_dir}/history", columns)


def visitor_history(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of each visitor's record with the period in which it was the current one."""
    table_dir = table_dir or f"{new_work_dir(spark, 'warehouse')}/silver/visitor_history"
    return add_to_history(spark, read_table(spark, base_dir, "visitor_records"), table_dir)


def segment_migration(records: DataFrame) -> DataFrame:
    """Per month, how many visitors moved from one recency-frequency segment to another, or stayed.

    A visitor has one row for each month that changed its current record; that record
    counts at every month's close until the next one.
    """
    flat = silver.flatten_visitors(records).withColumn("month", month_number(F.col("landed_at")))
    newest = latest_per_key(flat, ["visitor_key", "month"], silver.visitor_preference(flat.drop("month")))
    best = F.struct(*silver.visitor_preference(newest.drop("month")))
    by_month = Window.partitionBy("visitor_key").orderBy("month")
    current = newest.select("visitor_key", "month", F.max(best).over(by_month).alias("best")).select(
        "visitor_key", "month",
        F.struct(F.to_date("best.last_active_at").alias("active"), (F.col("best.load_count") + F.col("best.play_count")).alias("frequency")).alias("now"),
    )
    last_month = flat.select(F.max("month")).scalar()
    spans = current.select(
        "month", "now", F.lag("now").over(by_month).alias("before"),
        F.coalesce(F.lead("month").over(by_month) - 1, last_month).alias("until"),
    )
    close = lambda month: F.make_date((month / 12).cast("int"), month % 12 + 1, F.lit(1))
    segment = lambda state, month: rf_segment(F.datediff(close(month), state["active"]), state["frequency"])
    closes = spans.select("*", F.explode(F.sequence("month", "until")).alias("closed"))
    at, first = F.col("closed"), F.col("closed") == F.col("month")
    moved = (
        F.when(~first, segment(F.col("now"), at))
        .when(F.col("before").isNull(), F.lit("New"))
        .otherwise(segment(F.col("before"), at))
    )
    return closes.groupBy(
        close(at).alias("month"), moved.alias("from_segment"), segment(F.col("now"), at + 1).alias("to_segment")
    ).agg(F.count("*").alias("visitors"))


def rf_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """How visitors move between Active, Infrequent and Dormant from one month's close to the next."""
    use_utc(spark)
    return segment_migration(read_table(spark, base_dir, "visitor_records"))
