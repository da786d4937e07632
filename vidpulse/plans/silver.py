"""Bronze to silver: parse landed objects, set invalid ones aside, keep the newest.

Statistics and curve objects are rows of (object_key, landed_at, body); the
media id and snapshot time come from the object's name, the values from its
JSON body.  Visitor records are nested rows that are flattened and reduced to
one current row per visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import json_values as J
from vidpulse.functions.names import snapshot_name_parts
from vidpulse.functions.times import parse_iso_utc
from vidpulse.operators.curves import explode_curve, inline_curve_totals
from vidpulse.operators.latest import latest_per_key
from vidpulse.schemas import (
    CURVE_FIELDS,
    CURVE_MEASURES,
    ENTITY_CURVES,
    ENTITY_STATS,
    FACT_MEDIA_COLUMNS,
    FACT_MEDIA_ENGAGEMENT_COLUMNS,
    FACT_VISITORS_COLUMNS,
    STAT_COUNTER_FIELDS,
    STAT_FIELDS,
)
from vidpulse.session import new_work_dir, run_timestamp, use_utc
from vidpulse.sources.sinks import overwrite_parquet
from vidpulse.sources.tables import read_table

ENTITY_FIELDS = {ENTITY_STATS: STAT_FIELDS, ENTITY_CURVES: CURVE_FIELDS}


# ---------------------------------------------------------------- object names and validity

def object_metadata(objects: DataFrame, entity: str) -> DataFrame:
    """entity, object_key, name_ok, media_id, snapshot_ts for every object; the body is not read."""
    name_ok, media_id, snapshot_ts = snapshot_name_parts(F.col("object_key"), entity)
    return objects.select(
        F.lit(entity).alias("entity"),
        "object_key",
        name_ok.alias("name_ok"),
        media_id.alias("media_id"),
        snapshot_ts.alias("snapshot_ts"),
    )


def classify_objects(objects: DataFrame, entity: str) -> DataFrame:
    """Objects with their name parts, parsed body (``obj``) and ``reason`` (null when valid).

    reason is 'bad_name' when the name breaks the layout, else 'bad_body' when
    the body is not a JSON object holding any of the entity's fields.
    """
    name_ok, media_id, snapshot_ts = snapshot_name_parts(F.col("object_key"), entity)
    obj = J.parse_object(F.col("body"))
    flagged = objects.select(
        "object_key", "landed_at",
        name_ok.alias("name_ok"), media_id.alias("media_id"), snapshot_ts.alias("snapshot_ts"),
        obj.alias("obj"),
    )
    reason = (
        F.when(~F.col("name_ok"), F.lit("bad_name"))
        .when(~J.has_any_field(F.col("obj"), ENTITY_FIELDS[entity]), F.lit("bad_body"))
    )
    return flagged.withColumn("reason", reason)


def quarantined(objects: DataFrame, entity: str) -> DataFrame:
    """entity, object_key, landed_at, reason for every object that cannot be used."""
    return (
        classify_objects(objects, entity)
        .where(F.col("reason").isNotNull())
        .select(F.lit(entity).alias("entity"), "object_key", "landed_at", "reason")
    )


def valid_objects(objects: DataFrame, entity: str) -> DataFrame:
    """object_key, landed_at, media_id, snapshot_ts, obj (VARIANT) of the usable objects."""
    return (
        classify_objects(objects, entity)
        .where(F.col("reason").isNull())
        .select("object_key", "landed_at", "media_id", "snapshot_ts", "obj")
    )


def typed_objects(objects: DataFrame, entity: str) -> DataFrame:
    """Every object with its name parts, ``reason`` (null when valid) and typed values.

    Values are read from any body that is a JSON object, but only rows with
    a null reason are usable.  The result holds no VARIANT column, so it can
    be cached or stored; jobs that need both the quarantine and the valid
    rows compute it once and split it.
    """
    flagged = classify_objects(objects, entity)
    return flagged.select(
        "object_key", "landed_at", "media_id", "snapshot_ts", "reason", *object_values(F.col("obj"), entity)
    )


def object_values(obj: F.Column, entity: str) -> list:
    """The typed values of a statistics or curve object."""
    if entity == ENTITY_STATS:
        return stat_values(obj)
    return [
        J.number(J.field(obj, "engagement")).alias("engagement"),
        J.whole_number_array(obj, "engagement_data").alias("engagement_data"),
        J.whole_number_array(obj, "rewatch_data").alias("rewatch_data"),
    ]


def set_aside(typed: DataFrame, entity: str) -> DataFrame:
    """Quarantine rows (entity, object_key, landed_at, reason) of ``typed_objects``."""
    return typed.where(F.col("reason").isNotNull()).select(
        F.lit(entity).alias("entity"), "object_key", "landed_at", "reason"
    )


# ---------------------------------------------------------------- statistics

def stat_values(obj: F.Column) -> list:
    """The six metrics of a statistics object, typed by the value rules."""
    out = []
    for name in STAT_FIELDS:
        value = J.field(obj, name)
        typed = J.whole_number(value) if name in STAT_COUNTER_FIELDS else J.number(value)
        out.append(typed.alias(name))
    return out


def stat_snapshots(stat_objects: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Every valid statistics object as a typed row keyed by object_key.

    ``typed`` may pass an already computed ``typed_objects`` of the same objects.
    """
    typed = typed if typed is not None else typed_objects(stat_objects, ENTITY_STATS)
    return typed.where(F.col("reason").isNull()).select(
        "object_key", *STAT_FIELDS, "media_id", "snapshot_ts"
    )


def fact_media(stat_objects: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Newest valid snapshot per media (ties: greatest object_key), in silver column order.

    Objects count by the stamp in their name, not by when they landed, so a
    late object takes its place in time; invalid objects never win.
    """
    snaps = stat_snapshots(stat_objects, typed)
    newest = latest_per_key(snaps, ["media_id"], ["snapshot_ts", "object_key"])
    return newest.select(*FACT_MEDIA_COLUMNS)


# ---------------------------------------------------------------- engagement curves

def curve_snapshots(curve_objects: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Every valid curve object: object_key, landed_at, media_id, snapshot_ts, engagement,
    engagement_data and rewatch_data (array<bigint> of counts under the whole-number rule;
    null when missing or not arrays).  ``typed`` may pass a computed ``typed_objects``."""
    typed = typed if typed is not None else typed_objects(curve_objects, ENTITY_CURVES)
    return typed.where(F.col("reason").isNull()).select(
        "object_key", "landed_at", "media_id", "snapshot_ts", "engagement", "engagement_data", "rewatch_data"
    )


def curve_history(curve_objects: DataFrame) -> DataFrame:
    """Every valid curve object in long form, one row per position."""
    snaps = curve_snapshots(curve_objects)
    rows = explode_curve(snaps, ["object_key", "media_id", "snapshot_ts", "engagement"])
    return rows.select(
        "object_key", "media_id", "snapshot_ts", "engagement_idx",
        "engagement_count", "rewatch_count", "engagement",
    )


def newest_curves(curve_objects: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """The newest valid curve object per media, chosen before its arrays are looked at."""
    snaps = curve_snapshots(curve_objects, typed).drop("landed_at")
    return latest_per_key(snaps, ["media_id"], ["snapshot_ts", "object_key"])


def fact_media_engagement(curve_objects: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Newest valid curve per media in long form; a newest curve without positions gives no rows."""
    rows = explode_curve(newest_curves(curve_objects, typed), ["media_id", "snapshot_ts", "engagement"])
    return rows.select(*FACT_MEDIA_ENGAGEMENT_COLUMNS)


def snapshot_measures(curve_objects: DataFrame) -> DataFrame:
    """object_key, media_id, snapshot_ts of every valid curve object, with its totals as the struct ``measures``.

    They are computed on each curve's row, and null where it has no positions.
    """
    measures = inline_curve_totals(F.col("engagement_data"), F.col("rewatch_data"))
    return curve_snapshots(curve_objects).select("object_key", "media_id", "snapshot_ts", measures.alias("measures"))


def snapshot_curve_totals(curve_objects: DataFrame) -> DataFrame:
    """Totals of every valid curve object with at least one position."""
    return snapshot_measures(curve_objects).where(F.col("measures").isNotNull()).select(
        "object_key", "media_id", "snapshot_ts", *[F.col(f"measures.{c}").alias(c) for c in CURVE_MEASURES]
    )


def newest_curve_totals(curve_objects: DataFrame) -> DataFrame:
    """media_id and the totals of its newest valid curve; four nulls where that has no positions.

    Curves are totalled before the newest is chosen, so that arrays never move between executors.
    """
    newest = latest_per_key(snapshot_measures(curve_objects), ["media_id"], ["snapshot_ts", "object_key"])
    return newest.select("media_id", *[F.col(f"measures.{c}").alias(c) for c in CURVE_MEASURES])


# ---------------------------------------------------------------- visitors

def flat_visitor_columns() -> list:
    """Typed, flat columns of a visitor record (times parsed as ISO-8601 UTC)."""
    ident = F.col("visitor_identity")
    agent = F.col("user_agent_details")
    return [
        F.col("visitor_key"),
        parse_iso_utc(F.col("created_at")).alias("created_at"),
        parse_iso_utc(F.col("last_active_at")).alias("last_active_at"),
        F.col("last_event_key"),
        F.col("load_count"),
        F.col("play_count"),
        F.col("identifying_event_key"),
        ident["name"].alias("name"),
        ident["email"].alias("email"),
        ident["org"]["name"].alias("org_name"),
        ident["org"]["title"].alias("org_title"),
        agent["browser"].alias("browser"),
        agent["browser_version"].alias("browser_version"),
        agent["platform"].alias("platform"),
        agent["mobile"].alias("mobile"),
    ]


def flatten_visitors(records: DataFrame) -> DataFrame:
    """Every landed visitor record as a flat typed row, repeats kept, with batch_key and landed_at."""
    return records.select("batch_key", "landed_at", *flat_visitor_columns())


def visitor_preference(flat: DataFrame) -> list[str]:
    """Ranking of a visitor's records, as column names: latest activity, then greatest
    last_event_key, landed_at and batch_key; the remaining columns only make exact ties
    deterministic."""
    leading = ["last_active_at", "last_event_key", "landed_at", "batch_key"]
    rest = [c for c in flat.columns if c not in leading and c != "visitor_key"]
    return leading + rest


def current_visitors(records: DataFrame) -> DataFrame:
    """One flat row per visitor_key: the preferred record, with batch_key and landed_at."""
    flat = flatten_visitors(records)
    return latest_per_key(flat, ["visitor_key"], visitor_preference(flat))


def fact_visitors(records: DataFrame, ingested_at=None) -> DataFrame:
    """Silver visitors: the current record of each visitor, stamped with one run time."""
    current = current_visitors(records)
    return current.withColumn("ingested_at", run_timestamp(ingested_at)).select(*FACT_VISITORS_COLUMNS)


# ---------------------------------------------------------------- queries over a folder of raw tables

def query_snapshot_file_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity, media id and stamp recovered from the name of every landed media object."""
    use_utc(spark)
    stats = object_metadata(read_table(spark, base_dir, "stat_files"), ENTITY_STATS)
    curves = object_metadata(read_table(spark, base_dir, "curve_files"), ENTITY_CURVES)
    return stats.unionByName(curves)


def query_media_stat_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid statistics object as a typed row."""
    use_utc(spark)
    return stat_snapshots(read_table(spark, base_dir, "stat_files"))


def quarantine_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable statistics and curve objects, with the reason."""
    stats = quarantined(read_table(spark, base_dir, "stat_files"), ENTITY_STATS)
    curves = quarantined(read_table(spark, base_dir, "curve_files"), ENTITY_CURVES)
    return stats.unionByName(curves)


def query_quarantine_bronze_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set unusable media objects aside in a quarantine table and return it."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    return overwrite_parquet(quarantine_all(spark, base_dir), f"{out_dir}/quarantine/media_objects")


def query_curve_history_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid curve object in long form."""
    use_utc(spark)
    return curve_history(read_table(spark, base_dir, "curve_files"))


def query_curve_snapshot_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of every valid curve snapshot, to follow how each curve grows."""
    use_utc(spark)
    return snapshot_curve_totals(read_table(spark, base_dir, "curve_files"))


def query_flatten_visitor_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed visitor record, flat and typed."""
    use_utc(spark)
    return flatten_visitors(read_table(spark, base_dir, "visitor_records"))


def build_fact_media(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver fact_media: set invalid objects aside, keep the newest valid snapshot per media.

    The two tables are written by a scan each, so that no parsed objects need to be held.
    """
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    objects = read_table(spark, base_dir, "stat_files")
    overwrite_parquet(quarantined(objects, ENTITY_STATS), f"{out_dir}/quarantine/media")
    return overwrite_parquet(fact_media(objects), f"{out_dir}/silver/fact_media")


def build_fact_media_engagement(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver fact_media_engagement: newest valid curve per media, one row per position; invalid objects are set aside."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    objects = read_table(spark, base_dir, "curve_files")
    overwrite_parquet(quarantined(objects, ENTITY_CURVES), f"{out_dir}/quarantine/media_engagement")
    return overwrite_parquet(fact_media_engagement(objects), f"{out_dir}/silver/fact_media_engagement")


def build_fact_visitors(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, ingested_at=None
) -> DataFrame:
    """Silver fact_visitors: flatten records, parse times, keep each visitor's preferred record."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    records = read_table(spark, base_dir, "visitor_records")
    return overwrite_parquet(fact_visitors(records, ingested_at), f"{out_dir}/silver/fact_visitors")
