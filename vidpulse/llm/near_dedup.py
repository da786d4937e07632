"""Near duplicates by HyperMinHash sketches, confirmed on whole shingle sets.

A document's set holds its different runs of adjacent words (shingles of five words
unless said otherwise; lower-cased A-Z, split at white space); a document with fewer
words has their whole sequence as its set.  Two documents are linked when their sets
have a Jaccard similarity of 0.8 or more, and linked documents form a component.

Each set is sketched in ``BUCKETS`` registers.  A register keeps the smallest
hash of its bucket as a floating-point number would: its leading zeros and the
``MANTISSA`` bits after them.  Empty buckets borrow from others in an order of
their own, so small sets fill all registers too.  Documents that agree in all
registers of a band are compared: an estimate from the registers, corrected for
chance collisions, goes first, and sets that may reach the limit are intersected.
With 32 bands of 4 registers, a pair at the limit escapes all bands about once in
10 million.

Documents with equal sets are one class and are compared once.  In a band's group,
members are first compared with one or two of them.  Members that are still in
different components are compared if they share one of their rarest shingles, as
all linked ones do.  So a large group of copies, or a passage that many documents
have in common, needs few comparisons, and no link between components is lost.

A null or empty text has an empty set and is linked with nothing.  Rows that share
a doc_id are told apart by their texts.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import numbered, read_table, staged, with_results

BUCKETS, MANTISSA, BAND = 128, 10, 4
SMALL_SET = 256
"""Sets below this size skip the estimate: their registers repeat few elements."""
LEAST_PERCENT = 80
SHINGLE_WORDS = 5
WORDS_KEPT = 100_000
PIVOT_ROUNDS = 2


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number


HASHES = WordHashes()
BORROWED_FROM = np.random.default_rng(7).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
"""For each bucket the order in which it looks for a filled one, should it be empty."""


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different shingles of ``width`` words of a text."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    found = hashes[:count]
    for place in range(1, width):
        following = hashes[place : place + count]
        found = found * np.uint64(0x9E3779B97F4A7C15) + (following ^ following >> np.uint64(31))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            found = (found ^ found >> np.uint64(shift)) * np.uint64(factor)
        found ^= found >> np.uint64(31)
    return np.unique(found)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set: leading zeros and mantissa of each bucket's smallest hash."""
    bits = BUCKETS.bit_length() - 1
    starts = np.searchsorted(hashes, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - bits))
    ends = np.append(starts[1:], len(hashes))
    smallest = hashes[np.minimum(starts, len(hashes) - 1)] << np.uint64(bits)
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    found = ((64 - exponent) << MANTISSA) + ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64).clip(0)
    filled = starts < ends
    if not filled.all():
        lender = BORROWED_FROM[np.arange(BUCKETS), filled[BORROWED_FROM].argmax(axis=1)]
        found = np.where(filled, found, found[lender])
    return found.astype("<u2")


def estimated_similarity(first: np.ndarray, second: np.ndarray, ratio: float) -> float:
    """Jaccard similarity from two sketches, less the registers expected to agree by chance.

    ``ratio`` is the smaller set's size over the larger one's.
    """
    by_chance = 0.1699 * BUCKETS / (1 << MANTISSA) * 4 * ratio / (1 + ratio) ** 2
    return (np.count_nonzero(first == second) - by_chance) / BUCKETS


def are_linked(first: bytes, second: bytes) -> bool:
    """Whether two sets (as bytes of sorted hashes) are similar enough."""
    a, b = np.frombuffer(first, "<u8"), np.frombuffer(second, "<u8")
    small, large = sorted((len(a), len(b)))
    if 100 * small < LEAST_PERCENT * large:
        return False
    if small >= SMALL_SET and estimated_similarity(registers(a), registers(b), small / large) < 0.6:
        return False  # more than five standard deviations below the limit
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= LEAST_PERCENT * (len(a) + len(b) - shared)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_shingles, node (a digest of the set, null if empty) and sketch."""

    def sketch(texts: list[str | None]) -> tuple[list, list, list]:
        sets = [shingle_set(text, width) for text in texts]
        nodes = [xxhash.xxh3_128_digest(one.tobytes()) if len(one) else None for one in sets]
        return [len(one) for one in sets], nodes, [registers(one).tobytes() if len(one) else None for one in sets]

    return with_results(docs, "text", lambda: sketch, "n_shingles long, node binary, sketch binary").drop("text")


def band_groups(classes: DataFrame) -> DataFrame:
    """Rows (band, node) of all classes that agree with another one in a band."""
    width = 2 * BAND
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1)),
        lambda band: F.concat(F.unhex(F.lpad(F.hex(band), 2, "0")), F.substring(F.col("sketch"), band * width + 1, F.lit(width))),
    )
    rows = classes.select(F.explode(bands).alias("band"), "node")
    shared = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return rows.join(shared, "band", "left_semi")


def candidate_sets(docs: DataFrame, sketches: DataFrame, groups: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets (node, shingles) of all classes in ``groups``, each from one of its documents."""
    nodes = groups.select("node").distinct()
    chosen = sketches.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("chosen_id"))
    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id"))).select("node", "text")

    def sets(texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        found = [shingle_set(text, width).tobytes() for text in texts]
        return found, [xxhash.xxh3_128_digest(one) for one in found]

    built = with_results(texts, "text", lambda: sets, "shingles binary, digest binary")
    return built.where("digest = node").select("node", "shingles").dropDuplicates(["node"])


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (first, second) whose whole sets are similar enough."""
    joined = pairs.join(sets.toDF("first", "a"), "first").join(sets.toDF("second", "b"), "second")

    def compare(both: list[dict]) -> list[list[bool]]:
        return [[are_linked(pair["a"], pair["b"]) for pair in both]]

    paired = joined.select("first", "second", F.struct("a", "b").alias("sets"))
    return with_results(paired, "sets", lambda: compare, "linked boolean").where("linked").select("first", "second")


def connected(links: DataFrame) -> DataFrame:
    """Each end of a link with the smallest node it is connected to: node, component.

    Every step takes the smallest component among neighbours and then that
    component's own one, so chains shrink to a fraction of their length.
    """
    edges = staged(links.union(links.select("second", "first")).toDF("node", "other").distinct(), "near-edges")
    labels = staged(edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")), "near-labels")
    while True:
        near = edges.join(labels.toDF("other", "seen"), "other").groupBy("node").agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "node").select("node", F.least("component", "seen").alias("next"), "component")
        ahead = labels.toDF("next", "ahead")
        moved = staged(lower.join(ahead, "next").select("node", F.least("next", "ahead").alias("next"), "component"), "near-labels")
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return labels


def compare_groups(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Components (node, component) of all nodes in ``groups`` (band, node)."""
    members = staged(groups.withColumn("component", F.col("node")), "near-members")
    for turn in range(PIVOT_ROUNDS):
        pivots = staged(open_groups(members, turn).select("band", "pivot.node", "pivot.component"), "near-pivots")
        pairs = members.alias("m").join(pivots.alias("o"), F.expr("m.band = o.band AND m.component <> o.component"))
        members = with_links(members, pairs, sets)
    still_open = members.join(open_groups(members, 0), "band", "left_semi").select("node", "component").distinct()
    return with_links(members, rare_pairs(staged(still_open, "near-open"), sets), sets).select("node", "component").distinct()


def open_groups(members: DataFrame, turn: int) -> DataFrame:
    """Groups with nodes in different components, each with a pivot to compare them with.

    In the first turn that is the smallest node, so that groups of the same
    documents share it; later on each group has one of its own.
    """
    order = F.xxhash64("node", "band", F.lit(turn)) if turn else F.lit(0)
    groups = members.groupBy("band").agg(
        F.min(F.struct(order, "node", "component")).alias("pivot"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    return groups.where("low < high")


def rare_pairs(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of ``nodes`` (node, component) in different components that may be similar enough, as m and o.

    Sets that are similar enough share at least one of their rarest shingles: so
    many of them that the rest is too small to reach the limit.  What very many
    documents have in common is thus never a reason to compare them.
    """

    def numbers(sets: list[bytes]) -> list[list[np.ndarray]]:
        return [[np.frombuffer(one, "<i8") for one in sets]]

    lists = with_results(nodes.join(sets, "node"), "shingles", lambda: numbers, "numbers array<bigint>")
    shingles = staged(lists.select("node", "component", F.explode("numbers").alias("shingle")), "near-shingles")
    held = shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    ranked = shingles.join(held, "shingle").groupBy("node", "component").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")  # as long as one document
    )
    rarest = F.expr(f"slice(ranked, 1, size(ranked) - CAST(ceil(size(ranked) * {LEAST_PERCENT} / 100) AS int) + 1)")
    listed = ranked.select("node", "component", F.size("ranked").alias("size"), F.posexplode(rarest).alias("place", "rare"))
    rare = staged(listed.select("node", "component", "size", "place", "rare.shingle"), "near-rare")
    apart = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare = staged(rare.join(apart, "shingle", "left_semi"), "near-rare-shared")
    # From the first shingle they share, in this order, enough must follow in both sets to reach the limit.
    enough = f"least(m.size - m.place, o.size - o.place) * {100 + LEAST_PERCENT} >= {LEAST_PERCENT} * (m.size + o.size)"
    return rare.alias("m").join(rare.alias("o"), F.expr(f"m.shingle = o.shingle AND m.component < o.component AND {enough}"))


def with_links(members: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` after the components of all ``pairs`` (m and o) that are similar enough have been made one."""
    ends = pairs.select(F.least("m.node", "o.node").alias("first"), F.greatest("m.node", "o.node").alias("second"))
    links = staged(confirmed_links(ends.distinct(), sets), "near-links")
    return members if links.isEmpty() else merged(members, links)


def merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the components that ``links`` connect made one."""
    of_node = members.select("node", "component").distinct()
    ends = links.join(of_node.toDF("first", "low"), "first").join(of_node.toDF("second", "high"), "second")
    joined = connected(ends.select(F.col("low").alias("first"), F.col("high").alias("second"))).toDF("component", "joined")
    whole = members.join(joined, "component", "left")
    return staged(whole.select("band", "node", F.coalesce("joined", "component").alias("component")), "near-members")


def near_copies(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles, component_id (its component's smallest doc_id) and kept."""
    sketches = staged(sketch_documents(docs.select("doc_id", "text"), width), "near-sketches")
    classes = sketches.where("node IS NOT NULL").select("node", "sketch").dropDuplicates(["node"])
    groups = staged(band_groups(classes), "near-groups")
    sets = staged(candidate_sets(docs, sketches, groups, width), "near-sets")
    components = compare_groups(groups, sets)
    smallest = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("low"), F.count("*").alias("copies"))
    known = staged(smallest.join(components, "node", "left"), "near-classes")
    lowest = known.where("component IS NOT NULL").groupBy("component").agg(F.min("low").alias("lowest"))
    grouped = known.join(lowest, "component", "left").withColumn("component_id", F.coalesce("lowest", "low"))
    # Documents without copies need no look-up, and stored classes let the join split large ones.
    found = staged(grouped.where("copies > 1 OR component_id <> low").select("node", "component_id"), "near-components")
    component: Column = F.coalesce("component_id", "doc_id")
    return sketches.join(found, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, stored: bool = False) -> DataFrame:
    """``docs`` (with a column text) with one row left of every component; columns stay as they are.

    Files as they were read (``stored``) are not copied first.
    """
    rows, row = numbered(docs, "near-input", stored)
    found = near_copies(rows.select(F.col(row).alias("doc_id"), "text"), width)
    dropped = found.where("NOT kept").select(F.col("doc_id").alias(row))
    return rows.join(dropped, row, "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of near duplicates among all documents, by their pairs of adjacent words."""
    return near_copies(read_table(spark, base_dir, "documents", "doc_id", "text"), width=2)
