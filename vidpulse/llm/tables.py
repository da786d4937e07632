"""Reading corpus tables and staging intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vidpulse.session import new_work_dir

ROWS_PER_BATCH = 512
"""Rows handed to a Python worker at a time; documents can be long, so batches are short."""
BYTES_PER_BATCH = "8m"
"""A batch of very long documents ends at this size, whatever number of rows it has."""


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<base_dir>/<name>.parquet``, with batches sized for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    table = spark.read.parquet(f"{base_dir}/{name}.parquet")
    return table.select(*columns) if columns else table


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from stored rows: nothing is computed twice, and a
    lost executor costs only its own tasks.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` is called that."""
    taken = {column.lower() for column in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(df: DataFrame, name: str, stored: bool = False) -> tuple[DataFrame, str]:
    """``df`` with a column that numbers its rows, and that column's name.

    The numbers stay the same however often the table is read, and tell apart rows
    that are equal in every column.  For that, ``df`` is staged with its numbers.
    If it is ``stored``, which means Parquet files as they were read, perhaps with
    fewer columns, a row's file and place in it make its number, and nothing is copied.
    """
    row = unused_name(df, "row_number")
    if not stored:
        return staged(df.withColumn(row, F.monotonically_increasing_id()), name), row
    path, file = unused_name(df, "file_path"), unused_name(df, "file_number")
    place = df.metadataColumn("_metadata")
    paths = df.select(place["file_path"].alias(path), place["file_size"].alias("size")).distinct()
    order = Window.orderBy(F.desc("size"), path)  # large files first, as Spark reads them
    files = staged(paths.select(path, F.row_number().over(order).cast("long").alias(file)), name)
    placed = df.withColumns({path: place["file_path"], row: place["row_index"]}).join(F.broadcast(files), path)
    return placed.withColumn(row, F.shiftleft(file, 40) + F.col(row)).drop(path, file), row


def with_results(
    df: DataFrame, column: str, start: Callable[[], Callable[[list], Sequence[Sequence]]], schema: str
) -> DataFrame:
    """``df`` with columns that Python computes from the values of one column.

    ``start`` runs once in each task and returns a function from a list of values
    to one sequence per column of ``schema``.  All other columns pass through as
    Arrow data, untouched.
    """
    added = StructType.fromDDL(schema)
    kinds = [field.type for field in to_arrow_schema(added)]
    names = [*df.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            results = compute(batch.column(batch.schema.get_field_index(column)).to_pylist())
            arrays = [pa.array(values, kind) for values, kind in zip(results, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names)

    return df.mapInArrow(run, StructType([*df.schema.fields, *added.fields]))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def sampled_rows(df: DataFrame, rows: int, label: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (with doc_id and text), or all if it has fewer.

    With a ``label`` column, each of its values gets an equal share of the rows.
    A hash of the row decides, so the choice doesn't depend on how rows are stored.
    """
    kinds = df.groupBy(F.col(label) if label else F.lit(True).alias("all")).agg(F.count("*").alias("count"))
    counts = {row[0]: row["count"] for row in kinds.collect()}
    chances = {value: rows / len(counts) / count for value, count in counts.items()}
    wanted = F.lit(next(iter(chances.values()), 0.0))
    if label:
        for value, chance in chances.items():
            wanted = F.when(F.col(label) == value, chance).otherwise(wanted)
    return df.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < wanted * (1 << 30))
