"""Writing fact tables, bronze landings and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table, read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` into ``path``, replacing only the partitions it holds rows for.

    Retrying a batch therefore rewrites the same partitions instead of adding
    copies, which is what makes landing idempotent.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as err:  # a missing path is the only expected failure
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
