"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Each vector's two halves are quantised separately, so ``CENTROIDS`` centroids per
half make ``CENTROIDS`` squared cells.  A query visits cells in order of summed
closeness of their two centroids, taken from a heap, until they hold ``SHARE`` of
the vectors; those are then ranked by their exact inner products in double
precision.

Vectors lie in blocks of about ``BLOCK_ROWS``, queries in blocks of their own, and
each pair of blocks is searched by one task, whatever cells its vectors lie in.  So
neither a crowded cell nor the number of queries makes a task large.

The centroids are fitted on about ``TRAINING_ROWS`` vectors; every vector is
indexed.  Vectors that are null, zero or hold a null or non-finite component take
no part, nor do rows with a null vec_id.  Ties go to the smaller vec_id.  An empty
table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm.tables import read_table, staged

CENTROIDS = 16
SHARE = 0.65
BLOCK_ROWS = 16_384
TRAINING_ROWS = 10_000


def fit_centroids(points: np.ndarray, count: int = CENTROIDS, steps: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means from points drawn at random; fewer if there are fewer points."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(steps):
        nearest = closest(points, centres)
        for number in range(len(centres)):
            if (nearest == number).any():
                centres[number] = points[nearest == number].mean(axis=0)
    return centres


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells in falling order of first + second closeness, until they hold ``wanted`` vectors."""
    by_first, by_second = np.argsort(-first), np.argsort(-second)
    heap, seen, cells = [(-first[by_first[0]] - second[by_second[0]], 0, 0)], {(0, 0)}, []
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        cell = (by_first[i], by_second[j])
        if sizes[cell]:
            cells.append(cell)
            wanted -= sizes[cell]
        for step in ((i + 1, j), (i, j + 1)):
            if step not in seen and step[0] < len(by_first) and step[1] < len(by_second):
                seen.add(step)
                heapq.heappush(heap, (-first[by_first[step[0]]] - second[by_second[step[1]]], *step))
    return cells


def search_block(
    queries: pd.DataFrame, vectors: pd.DataFrame, halves: tuple[np.ndarray, np.ndarray], neighbours: int, share: float
) -> pd.DataFrame:
    """The nearest of a block of vectors for each of a block of queries (both vec_id and embedding)."""
    rows = []
    if len(queries) and len(vectors):
        vectors = vectors.sort_values("vec_id")
        ids, points = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(np.float64)
        middle, largest = halves[0].shape[1], np.abs(points).max()
        cells = closest(points[:, :middle], halves[0]), closest(points[:, middle:], halves[1])
        sizes = np.zeros((len(halves[0]), len(halves[1])), int)
        np.add.at(sizes, cells, 1)
        joint = cells[0] * len(halves[1]) + cells[1]
        order = np.argsort(joint, kind="stable")
        starts = np.append(0, sizes.ravel().cumsum())
        wanted = max(4 * neighbours, int(share * len(points)))
        for query_id, query in zip(queries["vec_id"], queries["embedding"], strict=True):
            query = query.astype(np.float64)
            found = visited_cells(halves[0] @ query[:middle], halves[1] @ query[middle:], sizes, wanted)
            numbers = [i * len(halves[1]) + j for i, j in found]
            near = np.concatenate([order[starts[number] : starts[number + 1]] for number in numbers])
            near = near[ids[near] != query_id]
            scores = points[near] @ query
            if len(near) > neighbours:  # all that rounding could bring among the nearest
                slack = 1e-12 * np.abs(query).sum() * largest
                near = near[scores >= np.partition(scores, -neighbours)[-neighbours] - slack]
            # Summed row by row, so that equal vectors get equal scores.
            scores = (points[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:neighbours]
            rows += zip([query_id] * len(best), ids[near[best]], scores[best], strict=True)
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, share: float = SHARE) -> DataFrame:
    """For each query its nearest vectors but itself: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding, with one number of dimensions.
    """
    usable = F.expr(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    vectors = staged(vectors.where(usable).select("vec_id", "embedding"), "nearest-vectors")
    queries = staged(queries.where(usable).select("vec_id", "embedding"), "nearest-queries")
    total, asked = vectors.count(), queries.count()
    blocks, query_blocks = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // BLOCK_ROWS))
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(TRAINING_ROWS / max(1, total) * (1 << 30))
    rows = vectors.where(chosen).select("embedding").collect() or vectors.select("embedding").take(1)
    sample = np.array([row.embedding for row in rows] or np.zeros((1, 2)), float)
    width = sample.shape[1]
    halves = fit_centroids(sample[:, : width // 2]), fit_centroids(sample[:, width // 2 :])

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return search_block(asked, block, halves, neighbours, share)

    own = lambda count: F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked_in = queries.select("vec_id", "embedding", own(query_blocks).alias("query_block")).select("*", every(blocks).alias("block"))
    held_in = vectors.select("vec_id", "embedding", own(blocks).alias("block")).select("*", every(query_blocks).alias("query_block"))
    keys = ["query_block", "block"]
    found = asked_in.groupBy(*keys).cogroup(held_in.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose vec_id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
