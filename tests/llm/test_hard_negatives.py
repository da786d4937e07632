"""Hard negatives against comparing every anchor with every vector."""

import math

import numpy as np
import pytest

from vidpulse.llm import hard_negatives
from vidpulse.llm.hard_negatives import STEPS

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def compared(rows, is_anchor):
    """All hard negatives, by sorting every other vector for each anchor."""
    usable = [
        (vec_id, label, [math.floor(STEPS * x) for x in vector])
        for vec_id, label, vector, _ in rows
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for anchor, own, point in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(point, other)), vec_id, label) for vec_id, label, other in usable if vec_id != anchor)
        for score, positive, _ in [one for one in scored if one[2] == own][:5]:
            fits = [one for one in scored if one[2] != own and 50 * -score <= 100 * -one[0] <= 95 * -score]
            found += [(anchor, positive, rank, one[1], -score, -one[0]) for rank, one in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("leaf_rows, block_rows", [(256, 16_384), (4, 100)])
def test_matches_comparing_all(spark, monkeypatch, leaf_rows, block_rows):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "QUESTION_ROWS", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(n, int(rng.integers(4)), (centres[n % 6] + rng.normal(size=8) * 0.4).round(1).tolist(), "x") for n in range(300)]
    rows += [(n, n % 2, centres[0].round(1).tolist(), "copy") for n in range(300, 400)]
    rows += [(400, 1, [0.0] * 8, None), (450, None, [1.0] * 8, None), (500, 1, None, None), (550, 1, [None] * 8, None)]
    rows += [(600, 1, [math.inf] * 8, None), (650, 1, [math.nan] * 8, None), (None, 1, [1.0] * 8, None), (700, 3, [2.0, 1.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == compared(rows, lambda vec_id: vec_id % 10 == 0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, empty).isEmpty()
