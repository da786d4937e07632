"""Bronze landings: append-only JSON Lines partitioned by entity and batch.

A landed row carries its tags (entity, media, time, batch) as columns rather
than in a file name, so Spark writes it in parallel and readers prune by
partition.  Each batch goes to its own ``batch_id`` partition and is written
in dynamic-overwrite mode, so retrying a batch after a failure replaces what
the failed attempt left instead of adding copies.  A batch counts as landed
(committed) once the state written after it exists; see ``vidpulse.plans.ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.sources.sinks import read_or_empty, write_partitions

# Microsecond timestamps in JSON text, with an explicit offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

SNAPSHOT_LANDING = (
    "poll_id bigint, media_id string, snapshot_ts timestamp, payload string, "
    "digest string, kept boolean, entity string, batch_id bigint"
)


def land(df: DataFrame, path: str, partition_by=("entity", "batch_id")) -> None:
    """Write ``df`` as JSON Lines into its batch partitions, replacing a failed attempt."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .partitionBy(*partition_by)
        .json(path)
    )


def read_landed(spark: SparkSession, path: str, schema: str, entity: str | None = None) -> DataFrame:
    """Rows landed under ``path`` (partition columns included in ``schema``); empty when none.

    With ``entity``, only that entity's folder is read, so entities may use
    different partition layouts below it (visitor landings add one folder
    per feed pass).
    """
    reader = spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    target = path
    if entity is not None:
        reader = reader.option("basePath", path)
        target = f"{path.rstrip('/')}/entity={entity}"
    try:
        return reader.json(target)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def standing_snapshots(landed: DataFrame) -> DataFrame:
    """Landed snapshots that still stand: a late poll can withdraw one that an earlier batch kept."""
    newest = landed.groupBy("entity", "media_id", "snapshot_ts", "poll_id", "digest").agg(
        F.max_by(F.struct("payload", "kept", "batch_id"), F.struct("batch_id", "kept")).alias("newest")
    )
    return newest.select("poll_id", "media_id", "snapshot_ts", "digest", "entity", "newest.*").where("kept")


def write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one version of a state table under ``path/batch_id=<n>``; writing it commits the batch."""
    write_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])


def read_state(spark: SparkSession, path: str, schema: str) -> tuple[int | None, DataFrame | None]:
    """(newest committed batch id, that version of the state table); (None, None) before the first run.

    The version is selected by its literal batch id, so writing the next
    version later cannot change what the returned DataFrame holds.
    """
    newest = committed_batch(spark, path)
    if newest is None:
        return None, None
    versions = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return newest, versions.where(F.col("batch_id") == newest).drop("batch_id")


def read_state_log(spark: SparkSession, path: str, schema: str) -> tuple[int | None, DataFrame | None]:
    """(newest committed batch id, the rows of all versions with their batch_id), for state kept as a log."""
    newest = committed_batch(spark, path)
    if newest is None:
        return None, None
    versions = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return newest, versions.where(F.col("batch_id") <= newest)


def committed_batch(spark: SparkSession, state_path: str) -> int | None:
    """Id of the newest committed batch (the newest state version), or None."""
    versions = read_or_empty(spark, state_path, "batch_id bigint")
    row = versions.agg(F.max("batch_id")).first()
    return None if row is None else row[0]


def landed_snapshots_as_objects(landed: DataFrame, entity: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Our own snapshot landings in the object-table shape (object_key, landed_at, body).

    Each landed payload becomes one object named
    ``raw-data/<folder>/<entity>_<media_id>_<yyyyMMdd_HHmmss>.json``, the stamp
    being the snapshot time as wall-clock time in ``zone``, as in
    one-file-per-object landings.  The silver jobs then read both layouts
    the same way.  landed_at is the snapshot time.
    """
    folder = "media" if entity == "media" else entity
    stamp = F.date_format(F.from_utc_timestamp(F.col("snapshot_ts"), zone), "yyyyMMdd_HHmmss")
    key = F.concat(F.lit(f"raw-data/{folder}/{entity}_"), F.col("media_id"), F.lit("_"), stamp, F.lit(".json"))
    return standing_snapshots(landed.where(F.col("entity") == entity)).select(
        key.alias("object_key"), F.col("snapshot_ts").alias("landed_at"), F.col("payload").alias("body")
    )
