"""Numbering the rows of a bounded top-k result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(top: DataFrame, sort_key: Sequence[Column], columns: Sequence[str], name: str = "rank") -> DataFrame:
    """Number the rows of ``top`` 1, 2, ... in ascending order of ``sort_key``.

    ``top`` must already be bounded (a ``limit``), because its rows are
    gathered into one array, sorted there and exploded with their positions.
    That numbers a handful of rows without a window over a single partition.
    Build descending keys by negating numbers and nulls-last keys with
    ``isNull()`` first.
    """
    packed = top.agg(
        F.sort_array(
            F.collect_list(F.struct(F.struct(*sort_key).alias("k"), F.struct(*columns).alias("v")))
        ).alias("_rows")
    )
    return packed.select(F.posexplode("_rows").alias("_pos", "_row")).select(
        (F.col("_pos") + 1).cast("int").alias(name), "_row.v.*"
    )
