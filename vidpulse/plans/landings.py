"""Care for what has landed: merging small files into large ones, and undoing a faulty ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from vidpulse.functions.names import snapshot_name_parts
from vidpulse.plans import gold, silver
from vidpulse.plans.refresh import refresh_all_layers
from vidpulse.schemas import ENTITY_CURVES, ENTITY_STATS, ENTITY_VISITORS
from vidpulse.session import as_of_date, new_work_dir, use_utc
from vidpulse.sources.bronze import JSON_TIMESTAMP_FORMAT
from vidpulse.sources.sinks import overwrite_parquet, read_or_empty, write_partitions
from vidpulse.sources.tables import read_table, table_path

LANDED_TABLES = {"stat_files": ENTITY_STATS, "curve_files": ENTITY_CURVES, "visitor_records": ENTITY_VISITORS}


# ---------------------------------------------------------------- compaction

DAY_CONTENTS = "entity string, day date, objects bigint, records bigint, body_bytes bigint, checksum decimal(30,0)"


def day_contents(rows: DataFrame, entity: str) -> DataFrame:
    """What landed of an entity on each UTC day, with a checksum over all values of its rows in any order."""
    is_plain = {field.name: isinstance(field.dataType, AtomicType) for field in rows.schema.fields}
    values = [F.col(name) if plain else F.to_json(name, {"ignoreNullFields": "false"}) for name, plain in is_plain.items()]
    row_hash = F.xxhash64(*values, *[F.col(name).isNull() for name in is_plain])  # the hash skips nulls
    body_bytes = F.octet_length("body").cast("bigint") if "body" in is_plain else F.lit(None).cast("bigint")
    return rows.groupBy(F.lit(entity).alias("entity"), F.to_date("landed_at").alias("day")).agg(
        F.count_distinct("batch_key" if entity == ENTITY_VISITORS else "object_key").alias("objects"),
        F.count("*").alias("records"),
        F.sum(body_bytes).alias("body_bytes"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("checksum"),
    )


def compact_landings(spark: SparkSession, base_dir: str, store_dir: str) -> DataFrame:
    """Keep the landed tables in few large files by landing day under ``store_dir``; returns what each day holds.

    The store is a folder of tables like ``base_dir``, so every refresh can read it instead.
    Only days on which something new landed are written again, and they are compared with
    the input afterwards; any difference is an error, and so is a day whose landings are
    gone from the input.  The run may be repeated after a failure.
    """
    use_utc(spark)
    work = new_work_dir(spark, "compaction")
    same = ["day", "records", "checksum"]
    found = None
    for table, entity in LANDED_TABLES.items():
        rows, place, contents = read_table(spark, base_dir, table), table_path(store_dir, table), f"{store_dir}/contents/{table}"
        wanted = overwrite_parquet(day_contents(rows, entity), f"{work}/{table}")
        known = read_or_empty(spark, contents, DAY_CONTENTS)
        if not known.join(wanted, "day", "left_anti").isEmpty():
            raise ValueError(f"{table} no longer has all days that the store holds")
        changed = wanted.join(known, same, "left_anti")
        if not changed.isEmpty():
            new = rows.withColumn("day", F.to_date("landed_at")).join(changed.select("day"), "day", "left_semi")
            write_partitions(new.hint("rebalance", "day"), place, ["day"])
            stored = spark.read.parquet(place).join(changed.select("day"), "day", "left_semi").drop("day")
            if not changed.join(day_contents(stored.select(*rows.columns), entity), same, "left_anti").isEmpty():
                raise RuntimeError(f"the stored days of {table} differ from what landed")
            overwrite_parquet(wanted, contents)
        found = wanted if found is None else found.unionByName(wanted)
    return found.drop("checksum")


def compact_bronze(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge all landed files into few large ones by entity and day."""
    return compact_landings(spark, base_dir, store_dir or new_work_dir(spark, "compact-bronze"))


# ---------------------------------------------------------------- withdrawal

GOLD_KEYS = {  # table: key, time and activity shown in the log
    "fact_media_performance": ("media_id", "snapshot_ts", "play_count"),
    "fact_audience_insights": ("visitor_key", "last_active_at", "frequency"),
}


def _media_id(entity: str) -> Column:
    return snapshot_name_parts(F.col("object_key"), entity)[1]


def gold_changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Rows of a gold table that are gone or differ in anything but ingested_at.

    Rows are compared by a digest of their values, so that whole rows don't move.
    """
    key, updated, activity = GOLD_KEYS[table]
    values = F.to_json(F.struct(*[name for name in before.columns if name != "ingested_at"]), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    compared = F.struct(F.unhex(F.sha2(values, 256)).alias("digest"), updated, activity)
    old, new = before.select(key, compared.alias("old")), after.select(key, compared.alias("new"))
    return old.join(new, key, "left").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.lit(table).alias("table_name"), F.col(key).alias("entity_key"),
        F.when(F.col("new").isNull(), "removed").otherwise("reverted").alias("change"),
        F.col(f"old.{updated}").alias("updated_before"), F.col(f"new.{updated}").alias("updated_after"),
        F.col(f"old.{activity}").alias("activity_before"), F.col(f"new.{activity}").alias("activity_after"),
    )


def rebuild_touched(spark: SparkSession, out_dir: str, rows: dict[str, DataFrame], moved: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Bring silver and then gold in line with ``rows``, given the landed rows that came or went.

    Only media and visitors with such rows are worked out again; all others keep their
    stored rows as they are.  Returns ``gold_changes`` of both tables.
    """
    work = new_work_dir(spark, "withdrawal")
    media = moved["stat_files"].select(_media_id(ENTITY_STATS).alias("media_id")).unionByName(
        moved["curve_files"].select(_media_id(ENTITY_CURVES).alias("media_id"))
    )
    media = overwrite_parquet(media.distinct(), f"{work}/media")
    visitors = overwrite_parquet(moved["visitor_records"].select("visitor_key").distinct(), f"{work}/visitors")
    of_media = lambda table, entity: rows[table].withColumn("media_id", _media_id(entity)).join(media, "media_id", "left_semi").drop("media_id")
    rebuilt = {
        "fact_media": ("media_id", media, silver.fact_media(of_media("stat_files", ENTITY_STATS))),
        "fact_media_engagement": ("media_id", media, silver.fact_media_engagement(of_media("curve_files", ENTITY_CURVES))),
        "fact_visitors": ("visitor_key", visitors, silver.fact_visitors(rows["visitor_records"].join(visitors, "visitor_key", "left_semi"))),
    }
    stored = {}
    for name, (key, touched, new) in rebuilt.items():
        kept = spark.read.parquet(f"{out_dir}/silver/{name}").join(touched, key, "left_anti")
        stored[name] = overwrite_parquet(kept.select(*new.columns).unionByName(new), f"{work}/{name}")
    for name, table in stored.items():
        overwrite_parquet(table, f"{out_dir}/silver/{name}")
    after = {
        "fact_media_performance": gold.media_performance(stored["fact_media"], stored["fact_media_engagement"]),
        "fact_audience_insights": gold.audience_insights(stored["fact_visitors"], as_of_date(spark, as_of)),
    }
    after = {name: overwrite_parquet(table, f"{work}/{name}") for name, table in after.items()}
    performance, audience = (gold_changes(spark.read.parquet(f"{out_dir}/gold/{name}"), table, name) for name, table in after.items())
    log = overwrite_parquet(performance.unionByName(audience), f"{work}/log")
    for name, table in after.items():
        overwrite_parquet(table, f"{out_dir}/gold/{name}")
    return log


def withdraw(spark: SparkSession, base_dir: str, out_dir: str, since: str, as_of=None) -> DataFrame:
    """Set aside all that landed at or after ``since`` and return stored silver and gold to what is left.

    The rows are kept as they landed under ``<out_dir>/withdrawn`` (see ``put_back``), and the
    changes of gold, which are returned, are added to ``<out_dir>/withdrawals``.  A second run
    changes nothing more.
    """
    use_utc(spark)
    is_late = F.col("landed_at") >= F.lit(since).cast("timestamp")
    landed = {table: read_table(spark, base_dir, table) for table in LANDED_TABLES}
    moved = {table: overwrite_parquet(rows.where(is_late), f"{out_dir}/withdrawn/{table}") for table, rows in landed.items()}
    left = {table: rows.where(~is_late) for table, rows in landed.items()}
    log = rebuild_touched(spark, out_dir, left, moved, as_of)
    log.write.mode("append").parquet(f"{out_dir}/withdrawals")
    return log


def put_back(spark: SparkSession, base_dir: str, out_dir: str, since: str, as_of=None) -> None:
    """Undo ``withdraw``: silver and gold again stand for the withdrawn rows and all that landed before ``since``."""
    use_utc(spark)
    moved = {table: spark.read.parquet(f"{out_dir}/withdrawn/{table}") for table in LANDED_TABLES}
    is_early = F.col("landed_at") < F.lit(since).cast("timestamp")
    rows = {table: read_table(spark, base_dir, table).where(is_early).unionByName(moved[table]) for table in LANDED_TABLES}
    rebuild_touched(spark, out_dir, rows, moved, as_of)


def withdraw_landings(spark: SparkSession, base_dir: str, since: str = "2026-12-01", out_dir: str | None = None, as_of=None) -> DataFrame:
    """Refresh all layers, then undo what landed since a given time; returns what that changes in gold."""
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    refresh_all_layers(spark, base_dir, out_dir, as_of)
    return withdraw(spark, base_dir, out_dir, since, as_of)
