"""Text that occurs more than once, found by sorting suffixes: every byte covered by a repeated string.

A string of ``LENGTH`` bytes is repeated if it starts anywhere else too, in the same
document or in another; occurrences may overlap, and none crosses documents.

Not every suffix need be sorted.  Of the ``GRAM``-byte pieces inside a string, the one
with the smallest hash marks a place that all its copies share, so only suffixes at
such places (about one in 50) can prove a repeat, and of these only the ones whose
first ``GRAM`` bytes occur elsewhere.  Each task sorts its suffixes into runs for every
bucket, where a suffix is stored as the number of bytes that it shares with the one
before it and the rest.  The runs of a bucket are merged by a loser tree that knows how
far each suffix agrees with the last winner, and so never compares those bytes again.
The bytes that neighbours share in the merged order, together with the bytes before
each suffix, tell which strings around a place are repeated.

Suffixes with the same first ``GRAM`` bytes meet in one bucket.  Should more than
``GROUP_ROWS`` agree so far, the strings around them are counted one by one instead,
which spreads such a group over all tasks.

A null or empty text has no bytes, and texts below ``LENGTH`` bytes hold no such
string.  Repeated rows are documents of their own.  An empty table gives an empty
result.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import numbered, read_table, staged, unused_name, with_results

LENGTH = 200
GRAM = LENGTH // 2 + 1
PLACES = LENGTH - GRAM + 1
"""Pieces of ``GRAM`` bytes in a string, and so the places where its mark may lie."""
BUCKET_ROWS = 100_000
GROUP_ROWS = 200_000
RUN_ROWS = 50_000
PIECE = 1 << 20
"""Bytes hashed at a time."""

FACTOR = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.append(np.uint64(1), np.full(PIECE + LENGTH, FACTOR, np.uint64)))
INVERSES = np.cumprod(np.append(np.uint64(1), np.full(PIECE + LENGTH, pow(FACTOR, -1, 1 << 64), np.uint64)))
BYTE_HASHES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = choose(values[:-step], values[step:])
        covered += step
    return values


def marks(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that copies of a string share, with the hashes of the ``GRAM`` bytes from there."""
    places, hashes = [], []
    for start in range(0, max(1, len(text) - LENGTH + 1), PIECE):
        piece = text[start : start + PIECE + LENGTH - 1]
        if len(piece) < LENGTH:
            break
        sums = np.append(np.uint64(0), np.cumsum(BYTE_HASHES[piece] * POWERS[: len(piece)]))
        grams = (sums[GRAM:] - sums[:-GRAM]) * INVERSES[: len(piece) - GRAM + 1]
        grams = (grams ^ grams >> np.uint64(32)) * np.uint64(FACTOR)
        order = (grams >> np.uint64(32)).astype(np.uint32)
        smallest = sliding(order, PLACES, np.minimum)
        edge = np.zeros(PLACES - 1, np.uint32)
        own = np.nonzero(sliding(np.concatenate([edge, smallest, edge]), PLACES, np.maximum) == order)[0]
        places.append(own + start)
        hashes.append(grams[own])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, first = np.unique(np.concatenate(places), return_index=True)
    return found, np.concatenate(hashes)[first].view(np.int64)


def marked_places(docs: DataFrame, row: str) -> DataFrame:
    """row, places and grams (lists of one length) of every document (``row``, text) long enough."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        for batch in batches:
            rows, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            found = [(number, *marks(np.frombuffer(text, np.uint8))) for number, text in zip(rows, texts, strict=True) if len(text or b"") >= LENGTH]
            columns = list(zip(*found, strict=True)) or [()] * 3
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "places", "grams"])

    return docs.select(row, "text").mapInArrow(find, "row long, places array<int>, grams array<long>")


def shared_bytes(first: bytes, second: bytes, known: int = 0) -> int:
    """How many bytes two strings have in common at their start, given that ``known`` are."""
    end = min(len(first), len(second))
    step = 16
    while known < end:
        if first[known : known + step] != second[known : known + step]:
            if step == 1:
                return known
            step //= 4
        else:
            known = min(end, known + step)
    return end


def suffix(text: bytes, place: int) -> bytes:
    """What is sorted: up to ``LENGTH`` bytes from a place on, then the bytes before it, last one first.

    A byte that UTF-8 never uses marks a document's end.
    """
    after = text[place : place + LENGTH]
    before = text[max(0, place - PLACES + 1) : place][::-1]
    return after + b"\xff" + before if len(after) < LENGTH else after + before


def sorted_run(entries: list[tuple[bytes, int, int]]) -> dict:
    """A run of (suffix, row, place), front-coded: shared lengths, sizes and bytes of the rests, rows and places."""
    entries.sort()
    shared, rests, last = [], [], b""
    for text, _, _ in entries:
        shared.append(shared_bytes(last, text))
        rests.append(text[shared[-1] :])
        last = text
    return {
        "shared": np.array(shared, "<u2").tobytes(),
        "sizes": np.array([len(rest) for rest in rests], "<u2").tobytes(),
        "rests": zstandard.compress(b"".join(rests)),
        "rows": np.array([row for _, row, _ in entries], "<i8").tobytes(),
        "places": np.array([place for _, _, place in entries], "<i4").tobytes(),
    }


RUN = pa.schema({"bucket": pa.int32()} | dict.fromkeys(["shared", "sizes", "rests", "rows", "places"], pa.binary()))


def suffix_runs(marked: DataFrame, buckets: int) -> DataFrame:
    """Front-coded sorted runs by bucket of documents (row, text) with their ``marks`` (place, gram)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = {}, 0

        def runs() -> Iterator[pa.RecordBatch]:
            for bucket, entries in held.items():
                yield pa.RecordBatch.from_pylist([{"bucket": bucket, **sorted_run(entries)}], RUN)
            held.clear()

        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for row, text, found in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True):
                for mark in found:
                    held.setdefault(mark["gram"] % buckets, []).append((suffix(text, mark["place"]), row, mark["place"]))
                    count += 1
                    if count == RUN_ROWS:
                        yield from runs()
                        count = 0
        yield from runs()

    return marked.select("row", "text", "marks").mapInArrow(
        build, "bucket int, shared binary, sizes binary, rests binary, rows binary, places binary"
    )


def read_run(run: dict) -> Iterator[tuple[bytes, int, int, int]]:
    """The entries of a run in order: suffix, bytes shared with the one before, row and place."""
    shared, sizes = np.frombuffer(run["shared"], "<u2").tolist(), np.frombuffer(run["sizes"], "<u2").tolist()
    rows, places = np.frombuffer(run["rows"], "<i8").tolist(), np.frombuffer(run["places"], "<i4").tolist()
    rests, text, start = zstandard.decompress(run["rests"]), b"", 0
    for common, size, row, place in zip(shared, sizes, rows, places, strict=True):
        if size or common < len(text):
            text = text[:common] + rests[start : start + size]
            start += size
        yield text, common, row, place


def merged(runs: Iterable[Iterator[tuple[bytes, int, int, int]]]) -> Iterator[tuple[bytes, int, int, int]]:
    """All runs merged into one by a loser tree; entries as in ``read_run``.

    Every entry in the tree carries how many bytes it shares with the last winner it
    lost to.  Of two entries, the one that shares more with that winner comes first;
    only if they share equally much are they compared, from there on.
    """
    runs = list(runs)
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    end = (None, -1, 0, 0)
    runs += [iter(())] * (leaves - len(runs))

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """(winner, loser) of two entries (run, suffix, shared, row, place); the loser learns what it shares with the winner."""
        if b[2] > a[2]:
            a, b = b, a
        if a[2] > b[2] or a[1] is None:
            return a, b
        common = shared_bytes(a[1], b[1], a[2])
        if b[1][common:] < a[1][common:]:
            a, b = b, a
        return a, (b[0], b[1], common, b[3], b[4])

    losers: list = [None] * leaves
    level = [(number, text, 0 if text is not None else -1, row, place) for number, run in enumerate(runs) for text, _, row, place in [next(run, end)]]
    width = leaves
    while width > 1:
        width //= 2
        pairs = [play(level[2 * place], level[2 * place + 1]) for place in range(width)]
        losers[width : 2 * width] = [loser for _, loser in pairs]
        level = [winner for winner, _ in pairs]
    winner = level[0]
    while winner[1] is not None:
        yield winner[1:]
        number = winner[0]
        winner = (number, *next(runs[number], end))
        place = (number + leaves) // 2
        while place:
            winner, losers[place] = play(winner, losers[place])
            place //= 2


def repeated_around(texts: list[bytes], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted suffixes the first and last byte, from its place, that repeated strings around it cover.

    Both are 0 where no string is repeated.  A string that starts ``back`` bytes before
    a place is repeated if another suffix agrees in the ``LENGTH`` - ``back`` bytes from
    the place on and in the ``back`` bytes before it.
    """
    after = np.array([min(LENGTH, len(text)) if (end := text.find(b"\xff", 0, LENGTH)) < 0 else end for text in texts])
    lefts = [text[LENGTH:] if size == LENGTH else text[size + 1 :] for text, size in zip(texts, after.tolist(), strict=True)]
    before = np.array([len(left) for left in lefts])
    order = sorted(range(len(lefts)), key=lefts.__getitem__)
    shared_before = np.array([0] + [shared_bytes(lefts[a], lefts[b]) for a, b in zip(order, order[1:], strict=False)])
    first, last = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    left_class = np.empty(len(texts), np.int64)
    for back in range(PLACES):
        right_class = np.cumsum(shared < LENGTH - back)
        left_class[order] = np.cumsum(shared_before < back)
        able = np.nonzero((after >= LENGTH - back) & (before >= back))[0]
        both = right_class[able] * (len(texts) + 1) + left_class[able]
        ranked = np.argsort(both, kind="stable")
        same = np.diff(both[ranked]) == 0
        again = able[ranked[np.append(same, False) | np.append(False, same)]]
        last[again] = np.where(last[again] == 0, LENGTH - back, last[again])
        first[again] = -back
    return first, last


def merge_bucket(table: pa.Table) -> pa.Table:
    """row, start and stop of the repeated text around every suffix in the runs of a bucket."""
    entries = list(merged(read_run(run) for run in table.to_pylist()))
    texts = [entry[0] for entry in entries]
    first, last = repeated_around(texts, np.array([entry[1] for entry in entries]))
    rows, places = np.array([entry[2] for entry in entries]), np.array([entry[3] for entry in entries])
    found = last > 0
    return pa.table({"row": rows[found], "start": (places + first)[found], "stop": (places + last)[found]})


def counted_strings(marked: DataFrame) -> DataFrame:
    """row, start and stop of all repeated strings around the places given, by counting them one by one."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for row, text, found in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True):
                starts = sorted({mark["place"] - back for mark in found for back in range(PLACES)})
                starts = starts[bisect_right(starts, -1) : bisect_right(starts, len(text) - LENGTH)]
                digests = [xxhash.xxh3_128_digest(text[start : start + LENGTH]) for start in starts]
                arrays = [pa.array([row] * len(starts), pa.int64()), pa.array(starts, pa.int64()), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["row", "start", "digest"])

    found = staged(marked.select("row", "text", "marks").mapInArrow(strings, "row long, start long, digest binary"), "repeats-strings")
    again = found.groupBy("digest").agg(F.count("*").alias("count")).where("count > 1")
    return found.join(again, "digest", "left_semi").select("row", "start", (F.col("start") + LENGTH).alias("stop"))


def repeated_spans(docs: DataFrame, row: str) -> DataFrame:
    """``row`` and spans, the ordered list of (start, stop) of all repeated text, of documents that hold some.

    ``docs`` has text and ``row``, a number that no two documents share.
    """
    places = staged(marked_places(docs, row), "repeats-places")
    pairs = places.select("row", F.explode(F.arrays_zip("places", "grams")).alias("mark"))
    grams = pairs.select("row", F.col("mark.places").alias("place"), F.col("mark.grams").alias("gram"))
    again = grams.groupBy("gram").agg(F.count("*").alias("count")).where("count > 1")
    again = staged(again.select("gram", (F.col("count") > GROUP_ROWS).alias("crowded")), "repeats-grams")
    found = grams.join(again, "gram").groupBy("row", "crowded").agg(F.collect_list(F.struct("place", "gram")).alias("marks"))
    texts = docs.select(F.col(row).alias("row"), "text")
    marked = staged(texts.join(found, "row"), "repeats-texts")
    total = marked.where("NOT crowded").agg(F.sum(F.size("marks"))).first()[0] or 0
    runs = suffix_runs(marked.where("NOT crowded"), 1 + total // BUCKET_ROWS)
    spans = runs.groupBy("bucket").applyInArrow(merge_bucket, "row long, start long, stop long")
    spans = spans.unionByName(counted_strings(marked.where("crowded")))

    def join_up(lists: list[list[dict]]) -> list[list]:
        return [[joined(sorted((span["start"], span["stop"]) for span in spans)) for spans in lists]]

    listed = spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    whole = with_results(listed, "found", lambda: join_up, "spans array<struct<start: long, stop: long>>")
    return whole.select(F.col("row").alias(row), "spans")


def joined(spans: list[tuple[int, int]]) -> list[dict]:
    """Sorted spans with those that touch or overlap made one."""
    found: list[dict] = []
    for start, stop in spans:
        if found and start <= found[-1]["stop"]:
            found[-1]["stop"] = max(stop, found[-1]["stop"])
        else:
            found.append({"start": start, "stop": stop})
    return found


def without_repeats(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``docs`` (with a column text) with removed, the spans of repeated text, and kept, all other bytes.

    Files as they were read (``stored``) are not copied first.
    """
    rows, row = numbered(docs, "repeats-input", stored)
    removed, kept = unused_name(docs, "removed"), unused_name(docs, "kept")
    spans = staged(repeated_spans(rows, row), "repeats-spans").toDF(row, removed)
    both = unused_name(rows, "text_and_spans")
    found = rows.join(spans, row, "left").withColumn(removed, F.coalesce(removed, F.array().cast(spans.schema[removed].dataType)))

    def cut(pairs: list[dict]) -> list[list[bytes]]:
        return [[without(pair["text"] or b"", pair["spans"]) for pair in pairs]]

    whole = found.withColumn(both, F.struct(F.col("text").cast("binary").alias("text"), F.col(removed).alias("spans"))).drop(row)
    plain = whole.toDF(*[f"column{place}" for place in range(len(whole.columns))])  # names with dots can't go to Python
    cut_out = with_results(plain, plain.columns[-1], lambda: cut, "rest binary").drop(plain.columns[-1])
    return cut_out.toDF(*whole.columns[:-1], kept)


def without(text: bytes, spans: list[dict]) -> bytes:
    edges = [0, *(edge for span in spans for edge in (span["start"], span["stop"])), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(edges[::2], edges[1::2], strict=True))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of the rest."""
    found = without_repeats(read_table(spark, base_dir, "documents", "doc_id", "text"), stored=True)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
