"""Recommended and similar items, item products and latent factors, against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratinglab.operators.ranking import numbered
from ratinglab.plans.context import Analysis
from ratinglab.plans.recommendations import SIMILAR_ITEMS_SQL, first_unrated, item_similarities, similar_items_sql
from tests.conftest import duck_for


def test_first_unrated_places(spark):
    rng = random.Random(3)
    rated = {u: set(rng.sample(range(60), rng.choice([0, 1, 5, 30, 55]))) for u in range(40)}
    rows = [(u, p) for u, places in rated.items() for p in places] + [(u, None) for u in rated if u % 3 == 0 or not rated[u]]
    got: dict[int, list] = {}
    for r in sorted(first_unrated(spark.createDataFrame(rows, "user_id long, place long"), 10).collect()):
        got.setdefault(r.user_id, []).append((r["rank"], r.place))
    for u, places in rated.items():
        free = [p for p in range(100) if p not in places][:10]
        assert got[u] == list(enumerate(free, start=1))


def test_numbered_has_no_gaps(spark, tmp_path):
    def write(df):
        df.write.parquet(f"{tmp_path}/sorted")
        return spark.read.parquet(f"{tmp_path}/sorted")

    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("x")).repartition(13)
    got = numbered(rows, [F.desc("x")], write).collect()
    assert [r.place for r in sorted(got, key=lambda r: -r.x)] == list(range(5000))


def test_similar_items_equal_sql(spark, medium_dir):
    found = {(r.item_id, r["rank"]): r for r in item_similarities(Analysis(spark, medium_dir), 200).collect()}
    want = duck_for(medium_dir).execute(similar_items_sql(200)).fetchall()
    assert len(want) == len(found) > 300
    for item_id, _, rank, similar_id, _, similarity in want:
        assert abs(found[item_id, rank].similarity - similarity) < 1e-9
        assert found[item_id, rank].similar_id == similar_id
    assert "1000" in SIMILAR_ITEMS_SQL


def test_rated_places_move_once_by_item_and_once_by_user(spark):
    from ratinglab.plans.recommendations import first_unrated, rated_places

    ratings = spark.createDataFrame([(1, 10), (1, 10), (1, 12), (2, 99), (2, 98)], "user_id long, item_id long")
    items = spark.createDataFrame([(10, 0), (11, 1), (12, 2)], "item_id long, place long")
    rated = rated_places(ratings, items.hint("merge"))
    assert sorted(map(tuple, rated.collect()), key=str) == [(1, 0), (1, 2), (2, None)]
    found = first_unrated(rated, 2)
    # Both sides of the join by item, then one move by user.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (1, 2, 3), (2, 1, 0), (2, 2, 1)]
