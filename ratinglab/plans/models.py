"""Model ladders, penalty sweeps and the stored final model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import week_label
from ratinglab.operators import quality
from ratinglab.operators.effects import AdditiveModel, effect_col, predict, rmse_columns
from ratinglab.plans.context import MODEL_KEYS, Analysis

# The eight models of the ladder: (step, method, number of effects, penalty).
# The method strings are the labels under which the models are reported.
LADDER = [
    (1, "Just the average", 0, 0.0),
    (2, "Movie Effect Model", 1, 0.0),
    (3, "Movie + User Effects Model", 2, 0.0),
    (4, "Regularized Movie Effect Model", 1, 2.25),
    (5, "Regularized Movie + User Effect Model", 2, 4.75),
    (6, "Reg Movie + User + Date Effect Model", 3, 4.75),
    (7, "Reg Movie + User + Date + Genres Effect Model", 4, 4.75),
    (8, "Reg Movie + User + Date + Genres + Year Effect Model", 5, 4.75),
]

FINAL_PENALTY = 4.75
# The penalty grid of the sweep: 4.0 to 5.5 by 0.25.
PENALTY_GRID = [4.0 + 0.25 * i for i in range(7)]


def score_ladder(model: AdditiveModel, test: DataFrame, ladder: list[tuple[int, str, int, float]]) -> DataFrame:
    """One pass over the test rows: every model's prediction, then one
    aggregate of all their errors, unpivoted to one row per step."""
    variants = {f"p{step}": (m, model.penalty_index(pen)) for step, _, m, pen in ladder}
    scored = predict(model, test.select(*model.keys, "rating"), variants)
    aggs = []
    for step, _, _, _ in ladder:
        aggs += rmse_columns("rating", f"p{step}", prefix=f"s{step}_")
    wide = scored.agg(*aggs)
    stack = ", ".join(
        f"{step}, '{method}', s{step}_rmse, s{step}_n, s{step}_n_missing" for step, method, _, _ in ladder)
    return wide.selectExpr(f"stack({len(ladder)}, {stack}) as (step, method, rmse, n, n_missing)").select(
        F.col("step").cast("int"), "method", F.col("rmse").cast("double"),
        F.col("n").cast("long"), F.col("n_missing").cast("long"))


def ladder_model(an: Analysis, side: str, ladder=LADDER) -> AdditiveModel:
    """The model behind a ladder: each penalty is fitted as far as a step needs it."""
    penalties = sorted({pen for _, _, _, pen in ladder})
    return an.model(side, MODEL_KEYS, penalties, depths=[max(m for _, _, m, pen in ladder if pen == p) for p in penalties])


def _ladder(an: Analysis, side: str, ladder=LADDER) -> DataFrame:
    penalties = sorted({pen for _, _, _, pen in ladder})
    model = ladder_model(an, side, ladder)
    test = an.inner_test() if side == "inner" else an.validation()
    return an.ws.table(f"ladder_{side}_{'-'.join(map(str, penalties))}", lambda: score_ladder(model, test, ladder))


def model_ladder_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the eight additive models fitted on inner training rows and
    scored on inner test rows."""
    return _ladder(Analysis(spark, data_dir), "inner")


def model_ladder_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight models refitted on the outer training side and scored on the
    untouched validation rows; the table is written."""
    return _ladder(Analysis(spark, data_dir), "outer")


def comparison(dev: DataFrame, final: DataFrame) -> DataFrame:
    return (
        dev.select("step", "method", F.col("rmse").alias("dev_rmse"))
        .join(final.select("step", F.col("rmse").alias("final_rmse")), "step", "full")
        .select("step", "method", "dev_rmse", "final_rmse")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development and final RMSE of the eight models side by side."""
    an = Analysis(spark, data_dir)
    return comparison(_ladder(an, "inner"), _ladder(an, "outer"))


def run_full_analysis(spark: SparkSession, data_dir: str, max_share: dict[str, float] | None = None,
                      fail_on_defects: bool = False) -> DataFrame:
    """From the stored tables to the side-by-side RMSE table of the eight models.

    Checks the ratings first (warning, or failing when ``fail_on_defects``,
    when a defect exceeds its share), then writes the keyed rows, both
    splits, both ladders and the comparison. Every written table is
    reused on a rerun, so a run stopped part-way resumes where it stopped.
    """
    an = Analysis(spark, data_dir)
    quality.validate(an.ratings(), an.catalogue(), quality.DEFAULT_MAX_SHARE if max_share is None else max_share,
                     fail=fail_on_defects)
    an.outer()
    an.inner()
    dev = _ladder(an, "inner")
    final = _ladder(an, "outer")
    return an.ws.table("comparison", lambda: comparison(dev, final))


def sweep(model: AdditiveModel, test: DataFrame, effects: int) -> DataFrame:
    """RMSE of the first ``effects`` effects at every fitted penalty, in one pass."""
    variants = {f"p{i}": (effects, i) for i in range(len(model.penalties))}
    scored = predict(model, test.select(*model.keys, "rating"), variants)
    aggs = []
    for i in range(len(model.penalties)):
        aggs += rmse_columns("rating", f"p{i}", prefix=f"s{i}_")
    wide = scored.agg(*aggs)
    stack = ", ".join(f"CAST({pen!r} AS DOUBLE), s{i}_rmse, s{i}_n_missing" for i, pen in enumerate(model.penalties))
    return wide.selectExpr(f"stack({len(model.penalties)}, {stack}) as (penalty, rmse, n_missing)")


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the regularised item + user model at each penalty 4.0 .. 5.5 on the inner split."""
    an = Analysis(spark, data_dir)
    model = an.model("inner", MODEL_KEYS[:2], PENALTY_GRID)
    return an.ws.table("sweep_item_user", lambda: sweep(model, an.inner_test("rating", *model.keys), 2)).select("penalty", "rmse")


def choose_penalty(curve: DataFrame) -> DataFrame:
    """The penalty with the lowest RMSE; ties and all-null curves go to the smallest penalty."""
    return curve.orderBy(F.col("rmse").asc_nulls_last(), F.col("penalty").asc()).limit(1).select("penalty", "rmse")


def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty of the sweep with the lowest RMSE."""
    return choose_penalty(penalty_sweep(spark, data_dir))


def penalty_sweep_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the five-effect model at each penalty 4.0 .. 5.5 on the inner split."""
    an = Analysis(spark, data_dir)
    model = an.model("inner", MODEL_KEYS, PENALTY_GRID, start=an.model("inner", MODEL_KEYS[:2], PENALTY_GRID))
    return an.ws.table("sweep_full", lambda: sweep(model, an.inner_test(), 5))


def tuned_model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final ladder with steps 5 to 8 at the penalty chosen by the sweep."""
    an = Analysis(spark, data_dir)
    best = best_penalty(spark, data_dir).collect()[0]["penalty"]
    ladder = [(s, m, k, (best if s >= 5 else pen)) for s, m, k, pen in LADDER]
    pens = {s: pen for s, _, _, pen in ladder}
    out = _ladder(an, "outer", ladder)
    pen_col = F.lit(None).cast("double")
    for s, pen in pens.items():
        pen_col = F.when(F.col("step") == s, F.lit(float(pen))).otherwise(pen_col)
    return out.select("step", "method", pen_col.alias("penalty"), "rmse", "n", "n_missing")


def model_rows(model: AdditiveModel, penalty: float) -> DataFrame:
    """A fitted model as rows: effect 0 is mu; effect j > 0 has one row per key value."""
    p = model.penalty_index(penalty)
    spark = model.tables[0].sparkSession if model.tables else None
    parts = []
    for j, (key, table) in enumerate(zip(model.keys, model.tables), start=1):
        k = week_label(key) if key == "week" else F.col(key).cast("string")
        parts.append(table.select(F.lit(j).alias("effect"), k.alias("key"),
                                  F.col(effect_col(p)).alias("value"), F.col("n").cast("long").alias("n")))
    head = spark.createDataFrame([(0, None, model.mu, model.n_train)], "effect int, key string, value double, n long")
    out = head
    for part in parts:
        out = out.unionByName(part)
    return out


def final_model(an: Analysis, penalty: float = FINAL_PENALTY) -> AdditiveModel:
    """The five-effect model on outer training rows; at the ladder's last penalty
    it is the model the final ladder already fitted and wrote."""
    return ladder_model(an, "outer") if penalty == FINAL_PENALTY else an.model("outer", MODEL_KEYS, [penalty])


def fit_final(an: Analysis, penalty: float = FINAL_PENALTY) -> DataFrame:
    model = final_model(an, penalty)
    return an.ws.table(f"final_model_{penalty!r}", lambda: model_rows(model, penalty))


def fit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final five-effect model (penalty 4.75) fitted on outer training rows,
    stored as rows of (effect, key, value, n)."""
    return fit_final(Analysis(spark, data_dir))


def score_rows(an: Analysis, rows: DataFrame, penalty: float = FINAL_PENALTY) -> DataFrame:
    model = final_model(an, penalty)
    scored = predict(model, rows, {"prediction": (5, model.penalty_index(penalty))})
    return scored.withColumn("residual", F.col("rating") - F.col("prediction"))


def scored_validation(an: Analysis) -> DataFrame:
    return an.ws.table("scored_validation", lambda: score_rows(
        an, an.validation().select("row_id", "rating", *MODEL_KEYS)))


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation row predicted by the final model, with its residual."""
    return scored_validation(Analysis(spark, data_dir)).select("row_id", "rating", "prediction", "residual")


def rmse_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's validation error per genre combination."""
    scored = scored_validation(Analysis(spark, data_dir))
    return scored.groupBy("genres").agg(*rmse_columns("rating", "prediction")).select("genres", "n", "n_missing", "rmse")


def power_of_two_floor(n: F.Column) -> F.Column:
    """The largest power of two not above a positive count, exact for longs."""
    guess = F.floor(F.log2(n))

    def two_to(k):
        return F.pow(F.lit(2.0), k).cast("long")

    low = two_to(guess)
    exact = F.when(low > n, two_to(guess - 1)).when(two_to(guess + 1) <= n, two_to(guess + 1)).otherwise(low)
    return F.when(n > 0, exact)


def rmse_by_item_support(spark: SparkSession, data_dir: str, penalty: float = FINAL_PENALTY) -> DataFrame:
    """The final model's validation error by the item's number of outer training
    ratings, in doubling bins 1, 2-3, 4-7, ...; validation items with no
    training rating form the bin 0-0. Shows where the penalty matters: the
    thinly rated items whose effects it shrinks."""
    an = Analysis(spark, data_dir)
    model = final_model(an, penalty)
    support = model.tables[0].select(F.col("item_id").alias("_item"), F.col("n").alias("_support"))
    scored = scored_validation(an)
    joined = scored.join(support, scored["item_id"] == support["_item"], "left")
    lower = F.coalesce(power_of_two_floor(F.col("_support")), F.lit(0).cast("long"))
    return (joined.groupBy(lower.alias("support_from"))
            .agg(*rmse_columns("rating", "prediction"))
            .select("support_from",
                    F.greatest(F.col("support_from") * 2 - 1, F.lit(0).cast("long")).alias("support_to"),
                    "n", "n_missing", "rmse"))


def _effects_sql(prefix: str, keys: list[str], penalty: float) -> list[str]:
    """CTEs ``{prefix}1 .. {prefix}m``: the recurrence at one penalty, in DuckDB."""
    ctes = []
    for j, key in enumerate(keys, start=1):
        joins = "".join(
            f" LEFT JOIN {prefix}{i} ON t.{keys[i - 1]} IS NOT DISTINCT FROM {prefix}{i}.k" for i in range(1, j))
        minus = "".join(f" - {prefix}{i}.b" for i in range(1, j))
        ctes.append(
            f"{prefix}{j} AS (SELECT t.{key} AS k, sum(t.rating - mu.mu{minus}) / (count(*) + CAST({penalty!r} AS DOUBLE)) AS b "
            f"FROM train t CROSS JOIN mu{joins} GROUP BY t.{key})")
    return ctes


def scored_ladder_sql(train_sql: str, test_sql: str, ladder=LADDER, keys=MODEL_KEYS) -> str:
    """DuckDB WITH clause whose table ``scored`` holds the ladder's predictions p1, p2, ... for ``test_sql``."""
    pens = sorted({pen for _, _, _, pen in ladder})
    ctes = [f"train AS ({train_sql})", f"test AS ({test_sql})", "mu AS (SELECT avg(rating) AS mu FROM train)"]
    for pi, pen in enumerate(pens):
        ctes += _effects_sql(f"e{pi}_", keys, pen)
    joins, preds = [], []
    for pi, _ in enumerate(pens):
        for j, key in enumerate(keys, start=1):
            joins.append(f"LEFT JOIN e{pi}_{j} ON s.{key} IS NOT DISTINCT FROM e{pi}_{j}.k")
    for step, method, m, pen in ladder:
        pi = pens.index(pen)
        terms = "".join(f" + e{pi}_{j}.b" for j in range(1, m + 1))
        preds.append(f"mu.mu{terms} AS p{step}")
    scored = f"SELECT s.user_id, s.rating, {', '.join(preds)} FROM test s CROSS JOIN mu {' '.join(joins)}"
    return f"WITH {', '.join(ctes)}, scored AS ({scored})"


def ladder_sql(train_sql: str, test_sql: str, ladder=LADDER, keys=MODEL_KEYS) -> str:
    """DuckDB statement of the model ladder: fit on ``train_sql``, score ``test_sql``."""
    rows = []
    for step, method, m, pen in ladder:
        rows.append(
            f"SELECT {step} AS step, '{method}' AS method, "
            f"CASE WHEN count(*) FILTER (WHERE p{step} IS NULL) = 0 AND count(*) > 0 "
            f"THEN sqrt(avg((rating - p{step}) * (rating - p{step}))) END AS rmse, "
            f"count(*) AS n, count(*) FILTER (WHERE p{step} IS NULL) AS n_missing FROM scored")
    return f"{scored_ladder_sql(train_sql, test_sql, ladder, keys)} " + " UNION ALL ".join(rows)


def _split_sql():
    from ratinglab.plans import splits
    return splits


MODEL_LADDER_DEV_SQL = ladder_sql(
    f"SELECT * FROM ({_split_sql().INNER_HOLDOUT_SQL}) x WHERE split = 'train'",
    f"SELECT * FROM ({_split_sql().INNER_HOLDOUT_SQL}) x WHERE split = 'test'")

MODEL_LADDER_FINAL_SQL = ladder_sql(
    f"SELECT * FROM ({_split_sql().OUTER_HOLDOUT_SQL}) x WHERE split = 'train'",
    f"SELECT * FROM ({_split_sql().OUTER_HOLDOUT_SQL}) x WHERE split = 'validation'")


def sweep_sql(train_sql: str, test_sql: str, keys: list[str], grid=PENALTY_GRID) -> str:
    """DuckDB statement of a penalty sweep: one row (penalty, rmse, n_missing) per penalty."""
    ctes = [f"train AS ({train_sql})", f"test AS ({test_sql})", "mu AS (SELECT avg(rating) AS mu FROM train)"]
    rows = []
    for pi, pen in enumerate(grid):
        ctes += _effects_sql(f"g{pi}_", keys, pen)
        joins = " ".join(f"LEFT JOIN g{pi}_{j} ON s.{k} IS NOT DISTINCT FROM g{pi}_{j}.k" for j, k in enumerate(keys, 1))
        terms = "".join(f" + g{pi}_{j}.b" for j in range(1, len(keys) + 1))
        ctes.append(f"p{pi} AS (SELECT s.rating, mu.mu{terms} AS p FROM test s CROSS JOIN mu {joins})")
        rows.append(
            f"SELECT CAST({pen!r} AS DOUBLE) AS penalty, "
            f"CASE WHEN count(*) FILTER (WHERE p IS NULL) = 0 AND count(*) > 0 "
            f"THEN sqrt(avg((rating - p) * (rating - p))) END AS rmse, "
            f"count(*) FILTER (WHERE p IS NULL) AS n_missing FROM p{pi}")
    return f"WITH {', '.join(ctes)} " + " UNION ALL ".join(rows)


_INNER_TRAIN = f"SELECT * FROM ({_split_sql().INNER_HOLDOUT_SQL}) x WHERE split = 'train'"
_INNER_TEST = f"SELECT * FROM ({_split_sql().INNER_HOLDOUT_SQL}) x WHERE split = 'test'"
OUTER_TRAIN_ROWS_SQL = f"SELECT * FROM ({_split_sql().OUTER_HOLDOUT_SQL}) x WHERE split = 'train'"
VALIDATION_ROWS_SQL = f"SELECT * FROM ({_split_sql().OUTER_HOLDOUT_SQL}) x WHERE split = 'validation'"

PENALTY_SWEEP_SQL = f"SELECT penalty, rmse FROM ({sweep_sql(_INNER_TRAIN, _INNER_TEST, MODEL_KEYS[:2])}) s"

PENALTY_SWEEP_FULL_MODEL_SQL = sweep_sql(_INNER_TRAIN, _INNER_TEST, MODEL_KEYS)

BEST_PENALTY_SQL = f"SELECT penalty, rmse FROM ({PENALTY_SWEEP_SQL}) s ORDER BY rmse NULLS LAST, penalty LIMIT 1"

MODEL_COMPARISON_SQL = f"""
SELECT CAST(d.step AS INTEGER) AS step, d.method, d.rmse AS dev_rmse, f.rmse AS final_rmse
FROM ({MODEL_LADDER_DEV_SQL}) d JOIN ({MODEL_LADDER_FINAL_SQL}) f ON d.step = f.step
"""

FINAL_EFFECT_CTES = _effects_sql("f", MODEL_KEYS, FINAL_PENALTY)


def _final_model_sql(train_sql: str) -> str:
    key_text = {
        "week": "regexp_replace(strftime(k, '%Y-%m-%d'), '^\\+', '')",
    }
    parts = ["SELECT 0 AS effect, CAST(NULL AS VARCHAR) AS key, mu AS value, (SELECT count(*) FROM train) AS n FROM mu"]
    for j, key in enumerate(MODEL_KEYS, start=1):
        text = key_text.get(key, "CAST(k AS VARCHAR)")
        parts.append(f"SELECT {j} AS effect, {text} AS key, b AS value, n FROM f{j}")
    ctes = [f"train AS ({train_sql})", "mu AS (SELECT avg(rating) AS mu FROM train)"]
    ctes += [c.replace(" AS b FROM", " AS b, count(*) AS n FROM") for c in FINAL_EFFECT_CTES]
    return f"WITH {', '.join(ctes)} " + " UNION ALL ".join(parts)


FIT_FINAL_MODEL_SQL = _final_model_sql(OUTER_TRAIN_ROWS_SQL)

_SCORED_VALIDATION_SQL = (
    f"WITH train AS ({OUTER_TRAIN_ROWS_SQL}), mu AS (SELECT avg(rating) AS mu FROM train), {', '.join(FINAL_EFFECT_CTES)} "
    f"SELECT s.row_id, s.item_id, s.genres, s.rating, mu.mu + f1.b + f2.b + f3.b + f4.b + f5.b AS prediction "
    f"FROM ({VALIDATION_ROWS_SQL}) s CROSS JOIN mu "
    + " ".join(f"LEFT JOIN f{j} ON s.{k} IS NOT DISTINCT FROM f{j}.k" for j, k in enumerate(MODEL_KEYS, 1)))

SCORE_VALIDATION_SQL = (
    f"SELECT row_id, rating, prediction, rating - prediction AS residual FROM ({_SCORED_VALIDATION_SQL}) v")

RMSE_BY_GENRES_SQL = f"""
SELECT genres, count(*) AS n, count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL) = 0
            THEN sqrt(avg((rating - prediction) * (rating - prediction))) END AS rmse
FROM ({_SCORED_VALIDATION_SQL}) v GROUP BY genres
"""

RMSE_BY_ITEM_SUPPORT_SQL = f"""
WITH v AS ({_SCORED_VALIDATION_SQL}),
sup AS (SELECT item_id, count(*) AS c FROM ({OUTER_TRAIN_ROWS_SQL}) t GROUP BY item_id),
b AS (SELECT v.rating, v.prediction, sup.c, CAST(floor(log2(sup.c)) AS INTEGER) AS g
      FROM v LEFT JOIN sup ON v.item_id = sup.item_id),
e AS (SELECT rating, prediction,
             CASE WHEN c IS NULL THEN CAST(0 AS BIGINT)
                  WHEN (CAST(1 AS BIGINT) << g) > c THEN CAST(1 AS BIGINT) << (g - 1)
                  WHEN (CAST(1 AS BIGINT) << (g + 1)) <= c THEN CAST(1 AS BIGINT) << (g + 1)
                  ELSE CAST(1 AS BIGINT) << g END AS lo
      FROM b)
SELECT lo AS support_from, greatest(lo * 2 - 1, 0) AS support_to, count(*) AS n,
       count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       CASE WHEN count(*) FILTER (WHERE prediction IS NULL) = 0
            THEN sqrt(avg((rating - prediction) * (rating - prediction))) END AS rmse
FROM e GROUP BY lo
"""
