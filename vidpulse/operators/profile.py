"""Column profiles of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: table_name, column_name, data_type, row_count, non_null_count.

    All counts come from one aggregate pass over the table; the result is then
    unpivoted into rows.  A struct or array counts as non-null when the value
    itself is present, whatever it holds.
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(names)],
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    F.col(f"_nn_{i}").alias("non_null_count"),
                )
                for i, c in enumerate(names)
            ])
        ).alias("_c"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.data_type").alias("data_type"),
        F.col("_rows").alias("row_count"),
        F.col("_c.non_null_count").alias("non_null_count"),
    )
