"""Hard negatives against all inner products, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.llm import negatives
from ratinglab.llm.negatives import hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<double>, score string"


def plain(rows, anchors, positives=5, keep=3):
    """(anchor, positive, rank, negative, both scores), by looking at every row."""
    found = []
    for a, label, va in anchors:
        scored = sorted(((-int(np.dot(va, v)), i, other) for i, other, v in rows if i != a and len(v) == len(va)))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(inside[:keep], start=1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 6])
def test_hard_negatives_equal_all_products(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "LANE_BYTES", 4096)
    rng = np.random.default_rng(size)
    centres = rng.normal(0, 1, (6, size))
    vectors = centres[rng.integers(0, 6, 500)] + rng.normal(0, 0.2, (500, size))
    vectors[100:180] = vectors[100]
    labels = rng.integers(0, 3, 500)
    odd = [(900, 1, None), (910, None, vectors[0].tolist()), (920, 1, [float("nan")] * size), (930, 1, [None] * size),
           (None, 1, vectors[0].tolist()), (950, 1, []), (960, 1, [0.0] * size), (970, 2, [1.0] * (size + 1)),
           (971, 2, [2.0] * (size + 1)), (972, 0, [1.5] * (size + 1))]
    given = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    df = spark.createDataFrame([(*r, "x") for r in [*given, *odd]], SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = [(i, label, np.floor(256 * np.array(v)).astype(np.int64)) for i, label, v in [*given, odd[6], *odd[7:]]]
    want = plain(rows, [r for r in rows if r[0] % 10 == 0])
    assert len(want) > 200 and sorted(map(tuple, found.collect())) == want
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_large_components_are_scored_exactly():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2 ** 29, 2 ** 29, (200, 8)).astype(np.float64)
    index = negatives.MultiIndex(np.arange(200), np.zeros(200, int), vectors)
    want = index.vectors.astype(np.int64) @ vectors[7].astype(np.int64)
    assert (index.scores(np.arange(200), vectors[7]) == want).all()
    for high, low, start, end in index.cells(vectors[7]):
        assert all(low <= s <= high for s in want[start:end].tolist())
