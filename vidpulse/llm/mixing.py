"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words: the wanted total is shared by
weight, no target exceeds ``MOST_COPIES`` times what the source holds, and what
is cut off is shared out again among the others.  A document's expected copies
are its source's target over its source's size.  These are summed up along the
source's documents, one offset per source is added, and a document is taken once
for every whole number that the running sum crosses.  Documents run in order of
size, so both short and long ones are taken evenly.  Of ``OFFSETS`` random
offsets, a source uses the one whose documents come closest to its target in
words.  Documents that each hold over a ``LONG_SHARE`` of their source are too few
for an offset to even out.  They are taken first, from the longest down: expected
copies are rounded to a whole number, and the words this takes too many or too few
are carried over to the next document, and at last to the shorter ones.

Offsets come from hashes of the source's name and a seed, and ties in size run
in order of doc_id, so repeated runs agree.  A null text has size 0.  Rows
of a null source form a source of their own.  Repeated rows count one by one.
An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import numbered, read_table, staged

MOST_COPIES = 3
CLASSES_PER_DOUBLING = 4
"""Documents whose sizes lie within the same quarter of a doubling may run in any order."""
BLOCKS = 64
"""Parts that one size class of one source is numbered in."""
OFFSETS = 32
LONG_SHARE = 0.05


def word_count(text: Column) -> Column:
    """Number of words, split at white space (space and U+0009 to U+000D)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, source: str, size: str) -> DataFrame:
    """Words per source: source, source_size."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))


def repeating_weights(sizes: DataFrame, pattern: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sizes`` with a weight per source: the pattern over and over, by code point, null last."""
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = (F.row_number().over(order) - 1) % len(pattern) + 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, pattern)), place).cast("double"))


def word_targets(sources: DataFrame, total: float | None = None, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size, weight) with a target number of words each.

    Targets are ``share * weight`` up to ``most * source_size``.  ``share`` rises
    as capped sources pass on what they can't take, until no other hits its cap.
    ``total`` defaults to the size of all sources.
    """
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * F.lit(float(most))
    share = 0.0
    while True:
        capped = cap <= F.lit(share) * F.col("weight")
        taken, weights = sources.agg(
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0))
        ).first()
        higher = (total - taken) / weights if weights else share
        if higher <= share:
            break
        share = higher
    return sources.withColumn("target", F.least(cap, F.lit(share) * F.col("weight")))


def running_places(docs: DataFrame) -> DataFrame:
    """``docs`` (row_number, doc_id, source, size) with each row's place in its source, by size, from 1.

    A source of any size is numbered in many parts: first every part's rows are
    counted, then the rows of the parts before are added to the places within it.
    """
    size_class = F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING)
    parted = docs.withColumns({"class": size_class, "block": F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))})
    earlier = Window.partitionBy("source").orderBy("class", "block").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        parted.groupBy("source", "class", "block")
        .agg(F.count("*").alias("rows"))
        .withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    )
    within = Window.partitionBy("source", "class", "block").orderBy("size", "doc_id", "row_number")
    same_part = F.col("p.source").eqNullSafe(F.col("r.source")) & F.expr("p.class = r.class AND p.block = r.block")
    place = (F.col("rows_before") + F.col("place")).alias("place")
    ranked = parted.withColumn("place", F.row_number().over(within)).alias("r").join(parts.alias("p"), same_part)
    return ranked.select(*[f"r.{name}" for name in docs.columns if name != "rate"], place)


def crossings(offset: Column) -> Column:
    """Whole numbers that the running sum of expected copies crosses at a row."""
    return F.floor(F.col("place") * F.col("rate") + offset) - F.floor((F.col("place") - 1) * F.col("rate") + offset)


def long_copies(long: DataFrame) -> DataFrame:
    """``long`` (rows with source, size and rate, a few of each source at most) with copies instead of rate.

    What rounding leaves of a source's words is carried from each row to the next shorter one.
    """
    names = [name for name in long.columns if name != "rate"]

    def take(so_far: Column, row: Column) -> Column:
        owed = so_far["owed"] + row["rate"] * row["size"]
        copies = F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), F.round(owed / row["size"]))).cast("long")
        return F.struct((owed - copies * row["size"]).alias("owed"), F.concat(so_far["copies"], F.array(copies)).alias("copies"))

    ordered = F.struct("size", "doc_id", "row_number", *[name for name in long.columns if name not in ("size", "doc_id", "row_number")])
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("copies"))
    sources = long.groupBy("source").agg(F.sort_array(F.collect_list(ordered), asc=False).alias("rows"))
    taken = sources.select("rows", F.aggregate("rows", start, take)["copies"].alias("copies"))
    return taken.select(F.inline(F.arrays_zip("rows", "copies"))).select(*[f"rows.{name}" for name in names], "copies")


def document_copies(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), total: float | None = None, seed: int = 0
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (row_number, doc_id, source, size).

    Adds source_size, target (words of the row's source) and copies.
    """
    sized = staged(docs, "mix-sizes")
    sources = staged(repeating_weights(source_sizes(sized, "source", "size"), weights), "mix-sources")
    rate = F.coalesce(F.expr("target / nullif(source_size, 0)"), F.lit(1.0))
    targets = word_targets(sources, total).withColumn("rate", rate)
    rows = sized.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    rows = rows.select("r.*", "source_size", "target", "rate")
    is_long = F.col("size") > F.col("source_size") * LONG_SHARE
    long = staged(long_copies(rows.where(is_long)), "mix-long")
    taken = long.groupBy("source").agg(F.sum(F.expr("copies * size")).alias("taken"), F.sum("size").alias("held"))
    others = (
        targets.alias("t").join(taken.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .withColumn("left_over", F.expr("(target - coalesce(taken, 0)) / nullif(source_size - coalesce(held, 0), 0)"))
        .select("t.source", F.greatest(F.lit(0.0), F.least(F.lit(float(MOST_COPIES)), F.coalesce("left_over", "rate"))).alias("rate"))
    )
    placed = staged(
        running_places(rows.where(~is_long)).alias("r")
        .join(staged(others, "mix-rates").alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.*", "t.rate"),
        "mix-places",
    )
    unit = F.lit(float(1 << 32))
    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(n)), F.lit(1 << 32)) / unit for n in range(OFFSETS)]
    wanted = F.sum(F.col("rate") * F.col("size"))
    missed = [F.abs(F.sum(crossings(offset) * F.col("size")) - wanted) for offset in offsets]
    choices = [F.struct(F.col(f"gap{n}").alias("gap"), offset.alias("offset")) for n, offset in enumerate(offsets)]
    best = (
        placed.groupBy("source")
        .agg(*[gap.alias(f"gap{n}") for n, gap in enumerate(missed)])
        .select("source", F.least(*choices)["offset"].alias("offset"))
    )
    short = (
        placed.alias("r")
        .join(staged(best, "mix-offsets").alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")))
        .select("r.*", crossings(F.col("offset")).alias("copies"))
    )
    return short.select(*long.columns).unionByName(long)


def mix_documents(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), total: float | None = None, seed: int = 0, stored: bool = False
) -> DataFrame:
    """The mix: rows of ``docs`` (with doc_id, text and source), each as often as it is taken.

    Files as they were read (``stored``) are not copied first.
    """
    rows, row = numbered(docs, "mix-input", stored)
    sized = rows.select(F.col(row).alias("row_number"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = document_copies(sized, weights, total, seed).where("copies > 0")
    repeats = copies.select(F.col("row_number").alias(row), F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    return rows.join(repeats.drop("copy"), row).select(*[F.col(f"`{name}`") for name in docs.columns])


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources weighing 1, 2, 3, 1, and so on."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "source", "text")
    size = word_count(F.col("text")).alias("size")
    mix = document_copies(docs.select(F.monotonically_increasing_id().alias("row_number"), "doc_id", "source", size))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken)
