"""Nearest neighbours against all distances, odd vectors included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratinglab.llm.nearest import nearest


def test_nearest_equal_all_distances(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (300, 12))
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [0.0] * 12), (920, [float("nan")] * 12), (930, [None] * 12), (None, vectors[0].tolist()),
           (940, [1.0, 2.0]), (941, [1.0, 5.0]), (950, [])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>")
    found = nearest(df, F.col("vec_id") % 10 == 0, 5).toPandas()
    for q in range(0, 300, 10):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        order = np.lexsort((np.arange(300), distance))[:5]
        mine = found[found.query_id == q].sort_values("rank")
        assert mine.vec_id.tolist() == order.tolist() and np.allclose(mine.score, distance[order])
    assert found[found.query_id == 940].vec_id.tolist() == [941]
    assert set(found.query_id) == {*range(0, 300, 10), 940}
    assert nearest(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
