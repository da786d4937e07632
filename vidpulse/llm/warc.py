"""Web archives (WARC 1.1) written from pages and read back as a table of chunks.

No record is held in memory as a whole by the reader, whoever wrote the archive: it
takes at most ``SEGMENT_BYTES`` at a time.  Payloads longer than that are written as
WARC segments: a first record and continuation records that carry the segment's
number.  Reading gives one row per chunk, with the record's identifier, the chunk's number, its
bytes, and the length and SHA-256 digest of the payload so far, which the last
chunk has for the whole payload.

Of records with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with
the smallest page_id is a response and the others are revisit records, which name
it and carry no payload; smaller payloads are all responses.  A null html is an
empty payload.  Rows that share the smallest page_id are all responses.  A null
page_id comes after all others, and groups with no other are all responses.  An
empty table gives an archive without records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import read_table, staged
from vidpulse.session import new_work_dir

SEGMENT_BYTES = 1 << 20
LEAST_REVISIT = 100
END = "\r\n\r\n"
"""What ends every record, and the header within it."""
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
"""The standard's name for revisit records of a payload that was archived before."""
CHUNKS = (
    "record_id string, chunk_no int, data binary, payload_bytes long, payload_digest string, "
    "is_last boolean, record_type string, refers_to string"
)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) with payload, digest, size and, for revisits, first_id of the response."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    firsts = rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    # Few pages share a payload, and stored groups let the join split a large one.
    shared = staged(firsts.where("copies > 1").select("digest", "first_id"), "warc-shared")
    joined = rows.join(shared, "digest", "left")
    return joined.withColumn("first_id", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))


def header_line(name: str, value: Column) -> Column:
    """A header field and its line end, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages (page_id, url, html) as compressed WARC files, one for each task, into the folder ``path``."""
    rows = archived_pages(pages)
    is_revisit = F.col("first_id").isNotNull()
    count = F.when(is_revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("size") / segment_bytes))).cast("int")
    segments = rows.withColumn("segments", count).withColumn("segment", F.explode(F.expr("sequence(1, segments)")))
    start = (F.col("segment") - 1) * segment_bytes + 1
    part = F.when(is_revisit, F.lit(b"")).otherwise(F.substring(F.col("payload"), start, F.lit(segment_bytes)))
    record = F.coalesce(F.col("page_id").cast("string"), F.lit("null"))
    is_first, in_parts = F.col("segment") == 1, F.col("segments") > 1
    kind = F.when(~is_first, "continuation").when(is_revisit, "revisit").otherwise("response")
    header = F.concat(
        F.lit("WARC/1.1"),
        header_line("WARC-Type", kind),
        header_line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), record, F.when(is_first, "").otherwise(F.concat(F.lit(":"), F.col("segment"))), F.lit(">"))),
        header_line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        header_line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        header_line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header_line("WARC-Profile", F.when(is_revisit, SAME_PAYLOAD)),
        header_line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">"))),
        header_line("WARC-Refers-To-Length", F.when(is_revisit, F.col("size"))),
        header_line("WARC-Segment-Number", F.when(in_parts, F.col("segment"))),
        header_line("WARC-Segment-Origin-ID", F.when(~is_first, F.concat(F.lit("<urn:page:"), record, F.lit(">")))),
        header_line("WARC-Segment-Total-Length", F.when(in_parts & (F.col("segment") == F.col("segments")), F.col("size"))),
        header_line("Content-Length", F.octet_length("part")),
        F.lit(END),
    )
    text = F.concat(header.cast("binary"), F.col("part")).cast("string").alias("value")
    segments.withColumn("part", part).select(text).write.option("lineSep", END).option("compression", "gzip").text(path)


def record_headers(stream: BinaryIO) -> Iterator[dict[str, str]]:
    """The header fields of each record; the caller reads the content before it goes on."""
    while line := stream.readline():
        if line.strip():
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name] = value.strip()
            yield fields


def identifier(field: str | None) -> str | None:
    """The page_id that a record identifier stands for, or the identifier itself in archives of others."""
    found = re.match(r"<urn:page:([^:>]*)", field or "")
    return found[1] if found else field and field.strip("<>")


def record_chunks(stream: BinaryIO, chunk_bytes: int = SEGMENT_BYTES) -> Iterator[tuple]:
    """Rows of the chunk table, in the archive's order; at most ``chunk_bytes`` of content are in memory."""
    for fields in record_headers(stream):
        if int(fields.get("WARC-Segment-Number", 1)) == 1:
            kind, number, length, digest = fields["WARC-Type"], 0, 0, hashlib.sha256()
            record, refers_to = identifier(fields["WARC-Record-ID"]), identifier(fields.get("WARC-Refers-To"))
        is_end = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
        left = int(fields["Content-Length"])
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"the archive ends within record {record}")
            left -= len(data)
            number, length = number + 1, length + len(data)
            digest.update(data)
            size, seen = length, digest.hexdigest()
            if kind == "revisit":  # the payload is that of the record it refers to
                size = int(fields.get("WARC-Refers-To-Length", length))
                seen = fields.get("WARC-Payload-Digest", seen).removeprefix("sha256:")
            yield record, number, data, size, seen, is_end and not left, kind, refers_to
            if not left:
                break


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of all WARC files in a folder; each file is read as a stream by one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CHUNKS.split(", ")]
        for batch in batches:
            for file in batch.column("path").to_pylist():
                store, place = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
                with store.open_input_stream(place, compression=None) as raw, gzip.open(raw) as stream:
                    rows, held = [], 0
                    for row in record_chunks(stream):
                        rows.append(row)
                        held += len(row[2])
                        if held > 4 * SEGMENT_BYTES:
                            yield chunk_batch(rows, names)
                            rows, held = [], 0
                    if rows:
                        yield chunk_batch(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")
    return files.mapInArrow(read, CHUNKS)


def chunk_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string()]
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and return what it holds of each."""
    pages = read_table(spark, base_dir, "pages", "page_id", "url", "html")
    path = new_work_dir(spark, "warc")
    write_archive(pages, path)
    number = lambda name: F.expr(f"try_cast({name} AS bigint)")
    return read_archive(spark, path).where("is_last").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
