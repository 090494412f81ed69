"""The smoother against a brute-force fit, the one-pass summaries against
exact counts, sampled and ranked profiles, and restarts of the streaming and
delivery jobs."""

from __future__ import annotations

import math
import os
import tempfile
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.operators.smoother import local_fit, loess
from ratinglab.plans import deliveries, models, reports
from ratinglab.sources.tables import read_ratings
from ratinglab.streaming import jobs


def _loess_fit(x, y, x0, span):
    n = len(x)
    q = max(min(int(math.floor(span * n + 1e-9)), n), 1)
    d = np.abs(x - x0)
    idx = np.argsort(d, kind="stable")[:q]
    h = d[idx].max()
    w = (1 - (d[idx] / h) ** 3) ** 3 if h > 0 else np.ones(q)
    X = np.vstack([np.ones(q), x[idx] - x0, (x[idx] - x0) ** 2]).T
    beta = np.linalg.lstsq(X * np.sqrt(w)[:, None], y[idx] * np.sqrt(w), rcond=None)[0]
    return beta[0]


def test_loess_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = np.sort(rng.uniform(0, 100, 300))
    y = np.sin(x / 15) + rng.normal(0, 0.2, len(x))
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    curve = sorted(loess(pts, "x", "y", grid=80, span=0.75).collect(), key=lambda r: r["point"])
    assert [r["point"] for r in curve] == list(range(1, 81))
    grid = np.linspace(x.min(), x.max(), 80)
    for r, g in zip(curve, grid):
        assert abs(r["x"] - g) < 1e-6 * max(1.0, abs(g))
        assert abs(r["fit"] - _loess_fit(x, y, g, 0.75)) < 1e-6
        assert r["lower"] < r["fit"] < r["upper"]
        assert abs((r["upper"] - r["fit"]) - (r["fit"] - r["lower"])) < 1e-9


def test_loess_far_from_nearly_all_points():
    """Two values far ahead of the rest, as wrong timestamps give, against exact fractions."""
    rng = np.random.default_rng(4)
    x = np.concatenate([1.0e15 + 6.048e11 * np.arange(40), [9.0e17, 1.1e18]])
    y = np.concatenate([3.5 + rng.normal(0, 0.1, 40), [4.0, 2.0]])
    for at in np.linspace(x[0], x[-1], 9):
        near = sorted(range(42), key=lambda i: abs(x[i] - at))[:31]
        t = [Fraction(float(x[i])) - Fraction(float(at)) for i in near]
        reach = max(map(abs, t))
        w = [(1 - (abs(v) / reach) ** 3) ** 3 for v in t]
        s = [sum(a * (v / reach) ** k for a, v in zip(w, t)) for k in range(5)]
        r = [sum(a * Fraction(float(y[i])) * (v / reach) ** k for a, v, i in zip(w, t, near)) for k in range(3)]

        def det(m):
            return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1]) - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
                    + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))

        normal = [[s[i + j] for j in range(3)] for i in range(3)]
        exact = det([[r[i], *normal[i][1:]] for i in range(3)]) / det(normal)
        value, norm, _ = local_fit(x, y, 31, at)
        assert value == pytest.approx(float(exact), rel=1e-9) and norm > 0


def test_stored_results_follow_rows_added_by_relative_path(spark, small_dir, tmp_path):
    folder = os.path.relpath(tmp_path)
    for table in ("ratings", "catalogue"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    before = reports.global_mean(spark, folder).collect()
    spark.read.parquet(f"{small_dir}/ratings.parquet").limit(500).withColumn("user_id", F.lit(-1).cast("long")).write.mode(
        "append").parquet(f"{folder}/ratings.parquet")
    after = reports.global_mean(spark, folder).collect()
    assert sum(r["n"] for r in after) > sum(r["n"] for r in before)


def test_smooth_trend_has_eighty_points(spark, small_dir):
    rows = reports.smooth_trend(spark, small_dir).collect()
    assert sorted(r["point"] for r in rows) == list(range(1, 81))


def test_approx_top_items_bounds(spark, medium_dir):
    ratings = read_ratings(spark, medium_dir)
    total = ratings.count()
    exact = {r["item_id"]: r["count"] for r in ratings.groupBy("item_id").count().collect()}
    top = reports.approx_top_items(spark, medium_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["n"] - exact[r["item_id"]]) <= 0.001 * total
    heavy = {i for i, c in exact.items() if c > 0.01 * total}
    assert heavy <= {r["item_id"] for r in top}


def test_approx_distinct_counts_within_five_percent(spark, medium_dir):
    exact = {r["column_name"]: r["distinct"] for r in reports.distinct_counts(spark, medium_dir).collect()}
    approx = {r["column_name"]: r["distinct"] for r in reports.approx_distinct_counts(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    for c, v in exact.items():
        if v < 1000:
            assert approx[c] == v, c
        else:
            assert abs(approx[c] - v) <= 0.05 * v, c


def test_approx_quartiles_within_one_percent_of_rank(spark, medium_dir):
    counts = {}
    for r in reports.year_item_counts(spark, medium_dir).collect():
        counts.setdefault(r["release_year"], []).append(r["n"])
    for r in reports.approx_popularity_quartiles(spark, medium_dir).collect():
        values = sorted(counts[r["release_year"]])
        assert r["items"] == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            target = q * (len(values) - 1)
            ok = [k for k, v in enumerate(values) if v == r[name]]
            assert ok and min(abs(k - target) for k in ok) <= slack + 1


def test_genre_profile_is_a_ranked_sample_of_the_ranking(spark, medium_dir):
    ranking = {r["genres"]: r for r in reports.genre_ranking(spark, medium_dir).collect()}
    sample = reports.genre_profile(spark, medium_dir, k=5).collect()
    assert len(sample) == min(5, len(ranking))
    assert {r["genres"] for r in sample} <= set(ranking)
    ordered = sorted(sample, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(sample) + 1))
    assert all(a["mean"] <= b["mean"] for a, b in zip(ordered, ordered[1:]))
    again = reports.genre_profile(spark, medium_dir, k=5).collect()
    assert sorted(r["genres"] for r in again) == sorted(r["genres"] for r in sample)


def test_tuned_ladder_uses_the_best_penalty(spark, small_dir):
    chosen = models.best_penalty(spark, small_dir).first()["penalty"]
    rows = {r["step"]: r for r in models.tuned_model_ladder(spark, small_dir).collect()}
    assert [rows[s]["penalty"] for s in range(1, 9)] == [0.0, 0.0, 0.0, 2.25] + [chosen] * 4
    final = {r["step"]: r["rmse"] for r in models.model_ladder_final(spark, small_dir).collect()}
    for s in range(1, 5):
        assert rows[s]["rmse"] == pytest.approx(final[s], abs=1e-12)


def _split_ratings(spark, source_dir, folder, parts):
    ratings = read_ratings(spark, source_dir).withColumn("_part", F.pmod(F.xxhash64("user_id", "ts"), F.lit(parts)))
    for p in range(parts):
        ratings.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
        for f in os.listdir(f"{folder}/part{p}"):
            if f.endswith(".parquet"):
                os.link(f"{folder}/part{p}/{f}", f"{folder}/ratings-{p}.parquet")


def test_streams_resume_after_restart(spark, small_dir):
    whole = tempfile.mkdtemp(prefix="stream-src-")
    _split_ratings(spark, small_dir, whole, 2)
    live = tempfile.mkdtemp(prefix="stream-live-")
    os.link(f"{whole}/ratings-0.parquet", f"{live}/ratings-0.parquet")
    first = jobs.rating_histogram(spark, live, "ratings-*.parquet").collect()
    assert sum(r["quantity"] for r in first) == spark.read.parquet(f"{whole}/ratings-0.parquet").count()
    os.link(f"{whole}/ratings-1.parquet", f"{live}/ratings-1.parquet")
    hist = {r["rating"]: r["quantity"] for r in jobs.rating_histogram(spark, live, "ratings-*.parquet").collect()}
    want = {r["rating"]: r["quantity"] for r in reports.rating_histogram(spark, small_dir).collect()}
    assert hist == want
    dedup = jobs.dedup_ratings(spark, live, "ratings-*.parquet")
    assert dedup.count() == read_ratings(spark, small_dir).distinct().count()
    again = jobs.dedup_ratings(spark, live, "ratings-*.parquet")
    assert again.count() == dedup.count()


def test_delivery_loads_are_idempotent(spark, small_dir):
    report = sorted(deliveries.ingest_archive_deliveries(spark, small_dir).collect())
    appended = deliveries.append_delivered_ratings(spark, small_dir).count()
    catalogue = deliveries.upsert_catalogue(spark, small_dir).count()
    assert sorted(deliveries.ingest_archive_deliveries(spark, small_dir).collect()) == report
    assert deliveries.append_delivered_ratings(spark, small_dir).count() == appended
    assert deliveries.upsert_catalogue(spark, small_dir).count() == catalogue
    for r in report:
        assert r["lines"] == r["ignored"] + r["accepted"] + r["rejected"]
    model = deliveries.refresh_final_model(spark, small_dir)
    assert model.where("effect = 0").count() == 1
