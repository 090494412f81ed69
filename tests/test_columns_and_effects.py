"""Hand-built rows for the column functions, the additive-effect recurrence
and the stratified holdout."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.functions.columns import extract_release_year, is_valid_rating, rating_text, round_to_week, week_label
from ratinglab.operators.effects import fit_additive, predict, rmse
from ratinglab.operators.holdout import stratified_holdout, with_row_ids


def test_week_rounds_to_nearest_sunday(spark):
    # 2000-01-05 is a Wednesday; noon is exactly midway and rounds up to Sunday 2000-01-09.
    wed_noon = 947073600
    cases = [(wed_noon, "2000-01-09"), (wed_noon - 1, "2000-01-02"), (946771200, "2000-01-02"),
             (0, "1970-01-04"), (None, None), (1500000000000, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ts long")
    got = [r[0] for r in df.select(week_label(round_to_week("ts"))).collect()]
    for (ts, want), g in zip(cases, got):
        if want is not None:
            assert g == want, ts
    assert got[4] is None
    # Millisecond timestamps are rounded as seconds all the same: a far-future Sunday.
    assert got[5] is not None and not got[5].startswith("+")


def test_release_year_takes_first_four_digit_parenthesis(spark):
    titles = [("Z (1968)", "1968"), ("2001: Z (1968)", "1968"), ("A (1990) (2004)", "1990"),
              ("B (12345)", None), ("C (1999-2001)", None), ("No year", None), (None, None),
              ("Ünïcode (2003) ", "2003")]
    df = spark.createDataFrame(titles, "title string, want string")
    for r in df.select(extract_release_year("title").alias("y"), "want").collect():
        assert r["y"] == r["want"]


def test_valid_ratings_are_the_ten_half_stars(spark):
    vals = [0.5, 1.0, 4.5, 5.0, 0.0, 3.25, 5.5, -1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "rating double")
    got = [r[0] for r in df.select(is_valid_rating("rating")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False]


def _brute_force(rows, keys, lam):
    mu = float(np.mean([r["rating"] for r in rows]))
    resid = [r["rating"] - mu for r in rows]
    tables = []
    for key in keys:
        sums, counts = {}, {}
        for r, e in zip(rows, resid):
            sums[r[key]] = sums.get(r[key], 0.0) + e
            counts[r[key]] = counts.get(r[key], 0) + 1
        eff = {k: sums[k] / (counts[k] + lam) for k in sums}
        resid = [e - eff[r[key]] for r, e in zip(rows, resid)]
        tables.append(eff)
    return mu, tables


def test_recurrence_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        rows.append({"item_id": int(rng.integers(0, 12)), "user_id": int(rng.integers(0, 30)),
                     "week": int(rng.integers(0, 5)), "genres": ["A", "B|C", None][int(rng.integers(0, 3))],
                     "release_year": [None, "1990", "2001"][int(rng.integers(0, 3))],
                     "rating": float(rng.integers(1, 11)) / 2})
    df = spark.createDataFrame(rows, "item_id long, user_id long, week long, genres string, "
                                     "release_year string, rating double")
    keys = ["item_id", "user_id", "week", "genres", "release_year"]
    model = fit_additive(df, keys, [0.0, 4.75])
    for p, lam in enumerate([0.0, 4.75]):
        mu, tables = _brute_force(rows, keys, lam)
        assert abs(model.mu - mu) < 1e-12
        for j, key in enumerate(keys):
            got = {r[key]: r[f"e_{p}"] for r in model.tables[j].collect()}
            assert set(got) == set(tables[j])
            for k, v in tables[j].items():
                assert abs(got[k] - v) < 1e-9
    scored = predict(model, df, {"prediction": (5, 1)})
    mu, tables = _brute_force(rows, keys, 4.75)
    want = math.sqrt(np.mean([(r["rating"] - mu - sum(t[r[k]] for t, k in zip(tables, keys))) ** 2 for r in rows]))
    assert abs(rmse(scored).first()["rmse"] - want) < 1e-9


def test_first_effect_shrinks_as_penalty_grows(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, 4.0), (2, 1, 1.0), (3, 3, 3.0)], "item_id long, user_id long, rating double")
    model = fit_additive(df, ["item_id"], [0.0, 1.0, 10.0])
    for r in model.tables[0].collect():
        assert abs(r["e_0"]) >= abs(r["e_1"]) >= abs(r["e_2"])


def test_unseen_key_gives_null_prediction_and_null_rmse(spark):
    train = spark.createDataFrame([(1, 4.0), (2, 3.0)], "item_id long, rating double")
    test = spark.createDataFrame([(1, 4.0), (9, 3.0)], "item_id long, rating double")
    model = fit_additive(train, ["item_id"], [0.0])
    out = rmse(predict(model, test, {"prediction": (1, 0)})).first()
    assert out["n"] == 2 and out["n_missing"] == 1 and out["rmse"] is None


@pytest.fixture(scope="module")
def keyed(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(0, 60)), int(rng.integers(0, 40)), float(rng.integers(1, 11)) / 2,
             int(rng.integers(0, 10**6))) for _ in range(3000)]
    rows += rows[:50]  # exact repeated rows
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    return with_row_ids(df)


def test_row_ids_are_unique_and_number_copies(keyed):
    assert keyed.select("row_id").distinct().count() == keyed.count() == 3050
    assert keyed.where(F.col("row_id").endswith("-2")).count() >= 50


@pytest.mark.parametrize("give_back", [True, False])
def test_holdout_properties(keyed, give_back):
    out = stratified_holdout(keyed, "0.2", 755, give_back=give_back, holdout_label="test")
    rows = out.collect()
    assert len(rows) == keyed.count()
    train = [r for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    users, items = {r["user_id"] for r in train}, {r["item_id"] for r in train}
    assert all(r["user_id"] in users and r["item_id"] in items for r in test)
    drawn = {}
    for r in rows:
        drawn.setdefault(r["stratum"], [0, 0])
        drawn[r["stratum"]][0] += 1
        drawn[r["stratum"]][1] += int(r["drawn"])
    for n, d in drawn.values():
        assert d == math.ceil(n * 0.2 - 1e-12)
    if give_back:
        assert not [r for r in rows if r["split"] == "dropped"]


def test_holdout_survives_repartitioning(keyed):
    a = stratified_holdout(keyed, "0.1", 1, True, "validation").select("row_id", "split").collect()
    b = stratified_holdout(keyed.repartition(13), "0.1", 1, True, "validation").select("row_id", "split").collect()
    assert sorted(a) == sorted(b)


def test_row_ids_number_every_copy_whatever_the_group_size(spark):
    # One unique row, a pair, a group larger than the chunk, and a row with no timestamp.
    rows = [(1, 10, 4.0, 100)] + [(2, 20, 3.5, 200)] * 2 + [(3, 30, 5.0, 300)] * 11 + [(4, 40, 0.5, None)] * 3
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long").repartition(5)
    got = sorted(r["row_id"] for r in with_row_ids(df, chunk=4).collect())
    want = sorted(["1-10-4.0-100-1"] + [f"2-20-3.5-200-{k}" for k in (1, 2)]
                  + [f"3-30-5.0-300-{k}" for k in range(1, 12)] + [f"4-40-0.5-null-{k}" for k in (1, 2, 3)])
    assert got == want


def test_rating_text_prints_one_decimal(spark):
    vals = [0.5, 1.0, 3.5, 5.0, 0.25, 0.75, -1.0, 7.0, 123.456, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "rating double")
    got = [r[0] for r in df.select(rating_text("rating")).collect()]
    want = [r[0] for r in df.select(F.format_string("%.1f", "rating")).collect()]
    assert got == want
    assert got[:4] == ["0.5", "1.0", "3.5", "5.0"]


def test_combinations_are_written_once_for_all_later_effects(spark):
    rows = spark.createDataFrame([(i % 3, i % 5, i % 2, i % 7, i % 4, float(i % 6)) for i in range(60)],
                                 "a int, b int, c int, d int, e int, rating double")
    written = []
    fit_additive(rows, list("abcde"), [1.0], materialize=lambda name, df: written.append(name) or df)
    assert [name for name in written if name.startswith("combos")] == ["combos_2"]


def test_split_tables_hold_ids_as_numbers_only(spark, small_dir):
    from ratinglab.plans.context import Analysis

    an = Analysis(spark, small_dir)
    for split in (an.keyed(), an.outer(), an.inner()):
        assert "copy" in split.columns and not [f.name for f in split.schema if f.dataType.simpleString() == "string" and f.name != "split"]
    assert an.outer_train("row_id").union(an.validation("row_id")).distinct().count() == an.keyed().count()


def test_penalties_are_fitted_no_further_than_needed(spark):
    rows = [(i % 3, i % 5, None if i % 4 == 0 else i % 4, float(i % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "a long, b long, c long, rating double")
    whole = fit_additive(df, ["a", "b", "c"], [0.0, 4.75])
    part = fit_additive(df, ["a", "b", "c"], [0.0, 4.75], depths=[1, 3])
    assert [t.columns for t in part.tables] == [["a", "n", "e_0", "e_1"], ["b", "n", "e_1"], ["c", "n", "e_1"]]
    variants = {"short": (1, 0), "long": (3, 1)}
    want, got = (sorted(predict(m, df, variants).collect(), key=str) for m in (whole, part))
    assert [r["long"] for r in got] == pytest.approx([r["long"] for r in want])
    assert [r["short"] for r in got] == pytest.approx([r["short"] for r in want])


def test_keys_without_a_null_effect_join_by_plain_equality(spark):
    df = spark.createDataFrame([(1, None, 3.0), (2, 5, 4.0)], "a long, b long, rating double")
    model = fit_additive(df, ["a", "b"], [0.0])
    plans = [model.attach(df, j, [0], "x_")._jdf.queryExecution().analyzed().toString() for j in range(2)]
    assert ["<=>" in p for p in plans] == [False, True]
    # A row without the key has no effect where none was fitted for null, and its own where one was.
    unknown = spark.createDataFrame([(None, None, 3.0)], df.schema)
    assert model.attach(unknown, 0, [0], "x_").first()["x_e_0"] is None
    assert model.attach(unknown, 1, [0], "x_").first()["x_e_0"] is not None
