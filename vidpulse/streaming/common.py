"""Stream sources, batch-partitioned output tables and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.sources.sinks import read_or_empty, write_partitions


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet landing folder as a stream; each new file is picked up once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=("batch_id",)) -> None:
    """Write one micro-batch's rows under its batch id, replacing a previous attempt."""
    write_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, list(partition_by))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a batch-partitioned table (column batch_id included); empty when none.

    When the table has been compacted, this is the newest compacted base
    (see ``compact``) plus only the batch partitions written after it, so
    the cost of reading stays bounded by what arrived since the last
    compaction rather than by the table's whole history.
    """
    log = read_or_empty(spark, path, f"{schema}, batch_id bigint")
    bases = read_or_empty(spark, f"{path}_base", f"{schema}, batch_id bigint, upto bigint")
    upto = bases.agg(F.max("upto")).first()[0]
    if upto is None:
        return log
    base = bases.where(F.col("upto") == upto).drop("upto")
    return base.unionByName(log.where(F.col("batch_id") > upto))


def compact(
    spark: SparkSession, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Write a compacted base of a batch-partitioned table; returns the last batch id it covers.

    ``reduce`` maps the table's rows (with batch_id) to fewer rows that
    readers resolve to the same result, keeping batch_id.  The base is
    written under ``<path>_base/upto=<n>``; readers switch to it once it is
    complete, and older partitions stay in place for the caller's retention
    policy to remove.
    """
    rows = read_batches(spark, path, schema)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    reduced = reduce(rows.where(F.col("batch_id") <= upto))
    write_partitions(reduced.withColumn("upto", F.lit(upto).cast("bigint")), f"{path}_base", ["upto"])
    return upto


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose another store.

    The default store holds every key's state on the executor heap; state
    here grows with the number of visitors and media, so it belongs in
    RocksDB, which keeps it off-heap and on local disk and checkpoints only
    the changes.  A query started once keeps the store recorded in its
    checkpoint.
    """
    if spark.conf.get(STATE_STORE_CONF, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "update",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start processing everything available now through ``handler``; the query stops by itself.

    The checkpoint folder keeps offsets and state, so a later start resumes
    where this one stopped, and a start after a crash repeats only the
    unfinished micro-batch.  Scheduled runs use this; a continuously running
    deployment can start the same writer with a processing-time trigger.

    Stateful operators split their state into ``state_partitions`` parts
    (default: the cluster's default parallelism, one per core), fixed when
    the query first starts and kept in its checkpoint.  The session's shuffle
    setting, sized for batch jobs, is only borrowed for the start.
    """
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    if state_partitions is None:
        try:
            state_partitions = spark.sparkContext.defaultParallelism
        except Exception:  # sessions without a local context keep their setting
            state_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    batch_setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", batch_setting)


def run_until_done(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "update",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Process everything available now through ``handler`` and wait until done."""
    query = start(stream, handler, checkpoint_dir, output_mode, state_partitions)
    query.awaitTermination()
    return query


def wait_all(queries: list[StreamingQuery]) -> None:
    """Wait for streams started together; the first failure is raised after all have stopped."""
    failure = None
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as err:
            failure = failure or err
    if failure is not None:
        raise failure
