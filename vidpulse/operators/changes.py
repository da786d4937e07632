"""Ordered series per key: previous-row values and change detection.

A window partitioned by key alone puts every row of a key in one task, which
stalls a job when one key holds a large share of the data.  Here rows are
windowed per (key, chunk) instead, where chunk is a coarse ordering bucket
such as the day.  The first row of each chunk takes its predecessor (the last
row of the key's preceding chunk) from a window over those first rows only,
one per chunk, so a hot key spreads over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    chunk: Column,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: the value on the previous row of the same key.

    Rows are ordered by ``order`` (a total order within the key) and ``chunk``
    must not decrease along that order.  The first row of a key gets nulls,
    or the values of ``seed`` (columns ``key`` and ``columns``), which stands
    for the row that preceded these rows, such as the state an earlier run
    left behind.
    """
    columns = list(columns)
    values = F.struct(*[F.col(c) for c in columns])
    rows = df.withColumn("_chunk", chunk).withColumn("_values", values)
    inner = Window.partitionBy(key, "_chunk").orderBy(*order)
    whole_chunk = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (
        rows.withColumn("_prev", F.lag("_values").over(inner))
        .withColumn("_first", F.row_number().over(inner) == 1)
        .withColumn("_chunk_last", F.last("_values").over(whole_chunk))
    )
    # Only the first row of each chunk needs a value from outside its chunk:
    # the last value of the key's previous chunk.  Those rows (one per chunk)
    # are windowed per key and put back by a union, so no join is needed and
    # both branches read the same windowed rows.
    across = Window.partitionBy(key).orderBy("_chunk")
    first = rows.where(F.col("_first")).withColumn("_prev", F.lag("_chunk_last").over(across))
    if seed is not None:
        seeded = seed.select(key, F.struct(*[F.col(c) for c in columns]).alias("_seed"))
        first = first.join(seeded, [key], "left").withColumn(
            "_prev", F.coalesce(F.col("_prev"), F.col("_seed"))
        ).drop("_seed")
    rows = rows.where(~F.col("_first")).unionByName(first)
    for c in columns:
        rows = rows.withColumn(f"prev_{c}", F.col("_prev").getField(c))
    return rows.drop("_chunk", "_values", "_prev", "_first", "_chunk_last")


def mark_changes(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    chunk: Column,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Add ``changed``: true when ``value`` differs from the previous row of the key, or there is none.

    ``seed`` (columns ``key`` and ``value``) is the value current before these
    rows, carried from an earlier run.  Comparing with the previous row equals
    comparing with the last kept row: a row is dropped only when it equals its
    predecessor, so the last kept value always equals the previous row's.
    """
    marked = with_previous(df, key, order, [value], chunk, seed)
    prev = F.col(f"prev_{value}")
    return marked.withColumn("changed", prev.isNull() | (F.col(value) != prev)).drop(f"prev_{value}")
