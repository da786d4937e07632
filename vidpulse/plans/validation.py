"""Looking at raw and landed data: metric pairs, curve alignment, profiles, inventories, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import json_values as J
from vidpulse.operators.profile import profile
from vidpulse.operators.topk import numbered
from vidpulse.plans import silver
from vidpulse.schemas import ENTITY_CURVES, ENTITY_STATS, ENTITY_VISITORS, RAW_TABLES, STAT_FIELDS
from vidpulse.session import use_utc
from vidpulse.sources.tables import read_table, table_path


def metric_pairs(snapshots: DataFrame) -> DataFrame:
    """Each statistics snapshot as six (metric, value) rows, values as double; nulls kept."""
    typed = snapshots.select(
        "object_key", "media_id", "snapshot_ts", *[F.col(m).cast("double").alias(m) for m in STAT_FIELDS]
    )
    return typed.unpivot(["object_key", "media_id", "snapshot_ts"], list(STAT_FIELDS), "metric", "value")


def stat_metric_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid statistics object as metric/value rows, for inspecting what the API returned."""
    use_utc(spark)
    return metric_pairs(silver.stat_snapshots(read_table(spark, base_dir, "stat_files")))


def curve_alignment(curve_objects: DataFrame) -> DataFrame:
    """Every curve object with a good name and a JSON-object body: array lengths and whether they match."""
    flagged = silver.classify_objects(curve_objects, ENTITY_CURVES)
    parsed = flagged.where(F.col("name_ok") & F.col("obj").isNotNull())
    lengths = parsed.select(
        "object_key", "media_id", "snapshot_ts",
        J.array_length(F.col("obj"), "engagement_data").alias("engagement_len"),
        J.array_length(F.col("obj"), "rewatch_data").alias("rewatch_len"),
    )
    valid = F.coalesce(F.col("engagement_len") == F.col("rewatch_len"), F.lit(False))
    return lengths.withColumn("is_valid", valid)


def curve_alignment_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsable curve object with its array lengths and whether they line up."""
    use_utc(spark)
    return curve_alignment(read_table(spark, base_dir, "curve_files"))


def table_profile(spark: SparkSession, base_dir: str, tables: Sequence[str] | None = None) -> DataFrame:
    """Row count, and each column's type and non-null count, for every raw table.

    Types and columns are those of the files themselves, so that a column nobody
    declared shows up.
    """
    use_utc(spark)
    names = list(tables or RAW_TABLES)
    out = None
    for name in names:
        one = profile(spark.read.parquet(table_path(base_dir, name)), name)
        out = one if out is None else out.unionByName(one)
    return out


def file_inventory(stat_objects: DataFrame, curve_objects: DataFrame, visitor_rows: DataFrame) -> DataFrame:
    """Every landed object with its usable rows: 1 or 0 for media objects, records for visitor batches."""
    def media(objects: DataFrame, entity: str) -> DataFrame:
        flagged = silver.classify_objects(objects, entity)
        return flagged.select(
            F.lit(entity).alias("entity"), "object_key",
            F.when(F.col("reason").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
        )

    batches = visitor_rows.groupBy("batch_key").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(ENTITY_VISITORS).alias("entity"), F.col("batch_key").alias("object_key"), "row_count"
    )
    return media(stat_objects, ENTITY_STATS).unionByName(media(curve_objects, ENTITY_CURVES)).unionByName(batches)


def bronze_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed object or visitor batch with the number of usable rows it holds."""
    use_utc(spark)
    return file_inventory(
        read_table(spark, base_dir, "stat_files"),
        read_table(spark, base_dir, "curve_files"),
        read_table(spark, base_dir, "visitor_records"),
    )


def head_and_tail(df: DataFrame, order: str, columns: Sequence[str], n: int = 5) -> DataFrame:
    """First and last n rows by the numeric column ``order``: position ('first' or 'last') and
    n (1.. counted from that end).

    Each end is a top-n (a bounded sort per task), not a full sort.
    """
    def end(label: str, ascending: bool) -> DataFrame:
        ordering = F.col(order).asc() if ascending else F.col(order).desc()
        rows = df.select(*columns).orderBy(ordering).limit(n)
        key = [F.col(order) if ascending else -F.col(order)]
        return numbered(rows, key, columns, "n").select(F.lit(label).alias("position"), "n", *columns)

    return end("first", True).unionByName(end("last", False))


def table_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last five statistics polls in poll order, as a quick look at the table."""
    use_utc(spark)
    polls = read_table(spark, base_dir, "stat_polls")
    return head_and_tail(polls, "poll_id", ["poll_id", "media_id", "polled_at", "http_status"])


def union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Concatenate table parts by column name, keeping duplicates; a column a part lacks is null there.

    No parts at all is an error.
    """
    parts = list(parts)
    if not parts:
        raise ValueError("union_parts needs at least one part")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def union_parquet_parts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet parts whose columns differ, merging their schemas by name."""
    paths = list(paths)
    if not paths:
        raise ValueError("union_parquet_parts needs at least one path")
    return spark.read.option("mergeSchema", "true").parquet(*paths)
