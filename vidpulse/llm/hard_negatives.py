"""Hard negatives: vectors of another label that are nearly as close to an anchor as those of its own.

Every anchor has positives, its nearest vectors of the same label.  The hard negatives
of an anchor and a positive are the nearest vectors of other labels whose closeness is
a given share of the positive's.  Closeness is the inner product of vectors rounded
down to whole steps, so scores are exact; ties go to the smaller vec_id.

Vectors lie in blocks of about ``BLOCK_ROWS``, and each block has a tree, grown once.  A
node has up to ``SPLIT_POINTS`` split points, far from each other; every vector belongs
to the nearest one.  Each split point keeps the range of its distances to the vectors
of every sibling.  A search looks for scores within a window, which are distances
within an annulus around the anchor (one more component gives all vectors the same
length).  A sibling whose range can't meet the annulus, seen from any split point, is
left out.  The annulus shrinks as vectors are found, and leaves are compared exactly, so
nothing is missed.  The anchors are asked in blocks too, against every tree.

Rows with a null vec_id, label or vector, or with a null or non-finite component, take
no part.  A shorter vector counts as followed by zeros.  Scores must fit in 64 bits.
Equal vectors share a leaf, however many there are.  Other columns are ignored, and an
empty table gives an empty result.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import staged

STEPS = 256
"""Steps in which a component of 1 is measured."""
BLOCK_ROWS, QUESTION_ROWS = 16_384, 4_096
SPLIT_POINTS, LEAF_ROWS = 12, 256
SLACK = 1e-6
"""Distances this share of the longest vector apart may be equal but for rounding."""


@dataclass
class Node:
    """Split points (one to a row), and from each the least and greatest distance to every child's vectors."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    children: list


@dataclass
class Leaf:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and point (whole-number components) of the rows that can take part."""
    usable = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), point.alias("point"))


def matrix(points: pd.Series, width: int) -> np.ndarray:
    """One row of whole numbers for each vector, filled up with zeros."""
    rows = np.zeros((len(points), width), np.int64)
    for row, point in zip(rows, points, strict=True):
        row[: len(point)] = point
    return rows


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``: in floating point only if none can be rounded."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def spread_points(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Up to ``SPLIT_POINTS`` different points far from each other, out of a few drawn at random."""
    drawn = points[rng.permutation(len(points))[: 4 * SPLIT_POINTS]]
    chosen, gap = [0], distances(drawn, drawn[:1])[:, 0]
    while len(chosen) < SPLIT_POINTS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(drawn, drawn[chosen[-1:]])[:, 0])
    return drawn[chosen]


def grow(leaf: Leaf, points: np.ndarray, rng: np.random.Generator) -> Node | Leaf:
    """The tree over the vectors of ``leaf``; ``points`` are these vectors brought to one length."""
    if len(points) <= LEAF_ROWS:
        return leaf
    split = spread_points(points, rng)
    away = distances(split, points)
    own = away.argmin(axis=0)
    parts = [part for number in range(len(split)) if len(part := np.nonzero(own == number)[0])]
    if len(parts) == 1:
        return leaf
    nearest = np.stack([away[:, part].min(axis=1) for part in parts], axis=1)
    farthest = np.stack([away[:, part].max(axis=1) for part in parts], axis=1)
    children = [grow(Leaf(leaf.ids[part], leaf.labels[part], leaf.vectors[part]), points[part], rng) for part in parts]
    return Node(split, nearest, farthest, children)


class Search:
    """Answers a block of questions from a tree.

    A question has the anchor's vec_id, label and point, whether it asks for the same
    label or for others, and the lowest and highest score it wants.
    """

    def __init__(self, questions: pd.DataFrame, width: int, longest: float, wanted: int):
        self.vectors = matrix(questions["point"], width)
        self.ids, self.labels = questions["anchor_id"].to_numpy(np.int64), questions["label"].to_numpy(np.int64)
        self.same = questions["same_label"].to_numpy(bool)
        self.low, self.high = questions["low"].to_numpy(np.int64).copy(), questions["high"].to_numpy(np.int64)
        self.longest, self.wanted = longest, wanted
        self.points = np.hstack([self.vectors, np.zeros((len(questions), 1))])
        self.lengths = (self.points**2).sum(axis=1) + longest**2
        none = np.iinfo(np.int64)
        self.scores = np.full((len(questions), wanted), none.min)
        self.found = np.full((len(questions), wanted), none.max)

    def radius(self, scores: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """How far from the anchor vectors of these scores are."""
        return np.sqrt(np.maximum(self.lengths[asked] - 2.0 * scores, 0))

    def visit(self, node: Node | Leaf, asked: np.ndarray) -> None:
        """Look below ``node`` for answers to the questions numbered ``asked``."""
        if isinstance(node, Leaf):
            return self.compare(node, asked)
        away = distances(self.points[asked], node.points)
        slack = SLACK * self.longest
        inner = self.radius(self.high[asked], asked) - slack
        for number in np.argsort(node.nearest.min(axis=0)):
            outer = self.radius(self.low[asked], asked) + slack
            # From a split point, what lies in the annulus is this near and this far.
            least = np.maximum(away - outer[:, None], inner[:, None] - away)
            met = (least <= node.farthest[:, number]) & (away + outer[:, None] >= node.nearest[:, number])
            if (meets := met.all(axis=1)).any():
                self.visit(node.children[number], asked[meets])

    def compare(self, leaf: Leaf, asked: np.ndarray) -> None:
        scores = inner_products(self.vectors[asked], leaf.vectors)
        fits = (scores >= self.low[asked, None]) & (scores <= self.high[asked, None])
        fits &= ((self.labels[asked, None] == leaf.labels) == self.same[asked, None]) & (self.ids[asked, None] != leaf.ids)
        row, column = np.nonzero(fits)
        if not len(row):
            return
        number, score, vec_id = asked[row], scores[row, column], leaf.ids[column]
        order = np.lexsort((vec_id, -score, number))
        number, score, vec_id = number[order], score[order], vec_id[order]
        changed, starts = np.unique(number, return_index=True)
        place = np.arange(len(number)) - np.repeat(starts, np.diff(np.append(starts, len(number))))
        best = place < self.wanted
        new = np.full((2, len(changed), self.wanted), np.iinfo(np.int64).max)
        new[0] = np.iinfo(np.int64).min
        new[:, np.searchsorted(changed, number[best]), place[best]] = score[best], vec_id[best]
        scores = np.hstack([self.scores[changed], new[0]])
        found = np.hstack([self.found[changed], new[1]])
        order = np.lexsort((found, ~scores), axis=-1)[:, : self.wanted]
        self.scores[changed] = np.take_along_axis(scores, order, axis=1)
        self.found[changed] = np.take_along_axis(found, order, axis=1)
        self.low[changed] = np.maximum(self.low[changed], self.scores[changed, -1])


def nearest_in_windows(
    trees: DataFrame, blocks: int, questions: DataFrame, width: int, longest: float, wanted: int
) -> DataFrame:
    """The first ``wanted`` answers to each question from the trees of all blocks.

    Returns anchor_id, positive_id, vec_id, score and rank.
    """

    def search(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id"]
        if not len(tree) or not len(asked):
            return pd.DataFrame(columns=[*names, "vec_id", "score"])
        found = Search(asked, width, longest, wanted)
        found.visit(pickle.loads(tree["tree"].iloc[0]), np.arange(len(asked)))
        row, column = np.nonzero(found.found < np.iinfo(np.int64).max)
        return asked[names].iloc[row].assign(vec_id=found.found[row, column], score=found.scores[row, column])

    parts = max(1, -(-questions.count() // QUESTION_ROWS))
    part = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(parts)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = questions.select("*", part.alias("part"), every(blocks).alias("block"))
    held = trees.select("block", "tree", every(parts).alias("part"))
    keys = ["part", "block"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "anchor_id long, positive_id long, vec_id long, score long"
    )
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= wanted)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its positives the hard negatives, ranked from 1.

    Both tables have vec_id, label and embedding; anchors are rows of ``vectors``.  A
    negative's score is between ``least`` and ``most`` percent of the positive's.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    points = staged(whole_vectors(vectors), "negatives-points")
    asked = staged(whole_vectors(anchors).withColumnRenamed("vec_id", "anchor_id"), "negatives-anchors")
    length = F.aggregate("point", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    total, width, longest = points.agg(F.count("*"), F.max(F.size("point")), F.max(length)).first()
    width, longest = max(1, width or 0), float(longest or 0) ** 0.5

    def plant(block: pd.DataFrame) -> pd.DataFrame:
        rows = matrix(block["point"], width)
        rest = np.sqrt(np.maximum(longest**2 - (rows.astype(float) ** 2).sum(axis=1), 0))
        leaf = Leaf(block["vec_id"].to_numpy(), block["label"].to_numpy(), rows)
        tree = grow(leaf, np.column_stack([rows, rest]), np.random.default_rng(0))
        return pd.DataFrame({"block": block["block"].iloc[:1], "tree": [pickle.dumps(tree)]})

    blocks = max(1, -(-total // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    trees = points.withColumn("block", block).groupBy("block").applyInPandas(plant, "block int, tree binary")
    trees = staged(trees, "negatives-trees")
    limit = np.iinfo(np.int64).max // 4
    every = asked.select(
        "anchor_id", "label", "point", F.lit(0).cast("long").alias("positive_id"), F.lit(True).alias("same_label"),
        F.lit(-limit).alias("low"), F.lit(limit).alias("high"),
    )
    near = nearest_in_windows(trees, blocks, every, width, longest, positives)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = staged(near.where("positive_score >= 0"), "negatives-positives")  # a share of less than nothing is no window
    windows = near.join(asked, "anchor_id").select(
        "anchor_id", "label", "point", "positive_id", F.lit(False).alias("same_label"),
        F.expr(f"({least} * positive_score + 99) div 100").alias("low"), F.expr(f"{most} * positive_score div 100").alias("high"),
    )
    found = nearest_in_windows(trees, blocks, windows, width, longest, negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
