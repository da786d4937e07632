"""Reading the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.schemas import RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw table from ``<base_dir>/<name>.parquet``.

    Raw tables are read with their declared schema, so a later file with an
    extra or reordered column cannot change what the jobs see, and the scan
    prunes to the columns a job uses.  A table may be kept in folders by day.
    """
    schema = RAW_TABLES.get(name)
    if schema is None:
        return spark.read.parquet(table_path(base_dir, name))
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.names)
