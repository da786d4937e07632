"""Counts and shares of a column's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, count_name: str = "count", keep_nulls: bool = False) -> DataFrame:
    """Rows per distinct value, largest first (ties by value), as (column, count_name).

    Values compare exactly as stored.  Null values are dropped unless
    ``keep_nulls``, in which case null forms its own group.
    """
    rows = df if keep_nulls else df.where(F.col(column).isNotNull())
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())


def with_share(counts: DataFrame, count_name: str, share_name: str = "share") -> DataFrame:
    """Add each row's share of the total count.

    The total is a scalar subquery over the (small) counted result, computed
    once and read as a constant, so no single-partition window or pairing of
    rows is involved.
    """
    total = counts.select(F.sum(count_name)).scalar()
    return counts.withColumn(share_name, F.col(count_name) / total)
