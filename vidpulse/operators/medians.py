"""Exact medians per key, without bringing a key's values together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAR_MEDIAN = (0.49, 0.51)
"""Quantiles that lie safely on either side of the median, given how exact approximate ones are."""


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Per key the median of the non-null values, the mean of the middle two for an even number.

    Approximate quantiles first tell which values can be the median.  Smaller ones are
    then only counted, so that no more than about a fiftieth of a key's different
    values is ever sorted.
    """
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("value"))
    near = values.groupBy(*keys).agg(
        F.percentile_approx("value", list(NEAR_MEDIAN), 10_000).alias("near"), F.count("*").alias("number")
    )
    close = F.when(F.col("value") >= F.col("near")[0], F.col("value"))
    counts = values.join(near, list(keys)).where(F.col("value") <= F.col("near")[1])
    counts = counts.groupBy(*keys, "number", close.alias("close")).agg(F.count("*").alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("close")))
    ranked = counts.withColumn("upto", upto)
    at = lambda rank: F.min(F.when(F.col("upto") >= F.expr(rank), F.col("close")))
    return ranked.groupBy(*keys).agg(((at("(number + 1) div 2") + at("number div 2 + 1")) / 2).alias(name))
