"""Keeping the preferred row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest.

    ``order`` lists the ranking, most significant first: column names, or
    expressions for rankings that are not plain columns.  Within each, a null
    ranks below every value, so a null time loses but survives when it is
    all a key has.  The remaining columns break exact ties, so the result is
    deterministic.

    This is an aggregate, not a window: each task keeps only its best row per
    key before the shuffle, so a key that holds a third of all rows costs one
    row per task in the exchange instead of one giant sorted partition.  The
    row travels as a single struct (ranking fields first), so no column is
    shuffled twice.  Null keys form one group.
    """
    keys = list(keys)
    fields, ranked = [], set()
    for i, item in enumerate(order):
        if isinstance(item, str):
            fields.append(F.col(item).alias(item))
            ranked.add(item)
        else:
            fields.append(item.alias(f"_rank{i}"))
    rest = [c for c in df.columns if c not in keys and c not in ranked]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields, *[F.col(c) for c in rest])).alias("_best"))
    return best.select(*keys, "_best.*").select(*df.columns)
