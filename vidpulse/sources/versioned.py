"""Versioned Parquet tables: each merge writes a new version, readers open the newest.

A merge reads the newest version, combines it with new rows and writes the
result as the next version to ``<path>/version=<n>``.  A small table beside the
versions then points to it, so readers open that folder and no other, however many
versions there are.  A version counts only once the pointer names it: a failed merge
leaves the previous version current, and a retry simply writes the same version
again.  Earlier versions stay for readers still at work on them, and for the table's
owner to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.sources.sinks import overwrite_parquet, read_or_empty


def _pointers(spark: SparkSession, path: str) -> list[int]:
    """The versions named by the two pointers; they are written in turn, so that one is always whole."""
    rows = [read_or_empty(spark, f"{path}/newest/{place}", "version bigint").first() for place in (0, 1)]
    return [0 if row is None else row[0] for row in rows]


def newest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest version written under ``path``, or None."""
    return max(_pointers(spark, path)) or None


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version of the table, or an empty table with ``schema``."""
    version = newest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={version}")


def write_next(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` (from 1) of the table at ``path``, and point to it."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    first, second = _pointers(spark, path)
    place = 0 if first <= second else 1
    overwrite_parquet(spark.range(1).selectExpr(f"{version}L AS version"), f"{path}/newest/{place}")
