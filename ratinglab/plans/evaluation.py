"""How far the additive models can be trusted: gains that may be chance, and errors in years they have not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import MILLISECOND_TS, bad_timestamp, is_valid_rating
from ratinglab.operators.effects import fit_additive, predict, predict_any
from ratinglab.plans.context import MODEL_KEYS, Analysis
from ratinglab.plans.models import FINAL_PENALTY, LADDER, OUTER_TRAIN_ROWS_SQL, VALIDATION_ROWS_SQL, ladder_model, scored_ladder_sql
from ratinglab.plans.splits import ENRICH_RATINGS_SQL, VALID_RATINGS_SQL_LIST

#: Each step of the ladder with the simpler step that it refines.
REFINES = {2: 1, 3: 2, 4: 2, 5: 3, 6: 5, 7: 6, 8: 7}


def ladder_gain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each model of the final ladder lowers the squared error of the one it refines, with a two-error band.

    A band that holds 0 means that the gain may be chance. One user's errors go
    together, so the standard error comes from sums per user. Rows that either
    model can't predict are left out.
    """
    an = Analysis(spark, data_dir)
    model = ladder_model(an, "outer")
    scored = predict(model, an.validation("user_id", "rating", *[k for k in MODEL_KEYS if k != "user_id"]),
                     {f"p{step}": (effects, model.penalty_index(pen)) for step, _, effects, pen in LADDER})

    def error(step: int) -> F.Column:
        return F.pow(F.col("rating") - F.col(f"p{step}"), 2)

    gains = {step: error(base) - error(step) for step, base in REFINES.items()}
    users = scored.groupBy("user_id").agg(
        *[F.count(d).alias(f"n{step}") for step, d in gains.items()], *[F.sum(d).alias(f"d{step}") for step, d in gains.items()])
    totals = users.agg(*[part for step in REFINES for part in (
        F.sum(f"n{step}").alias(f"n{step}"), F.count(f"d{step}").alias(f"u{step}"), F.sum(f"d{step}").alias(f"d{step}"),
        F.sum(F.col(f"d{step}") * F.col(f"d{step}")).alias(f"dd{step}"),
        F.sum(F.col(f"d{step}") * F.col(f"n{step}")).alias(f"dn{step}"),
        F.sum(F.col(f"n{step}") * F.col(f"n{step}")).alias(f"nn{step}"))])
    method = {step: name for step, name, *_ in LADDER}
    rows = ", ".join(f"{step}, '{method[step]}', {base}, n{step}, u{step}, d{step}, dd{step}, dn{step}, nn{step}"
                     for step, base in REFINES.items())
    # The sum over users of (d - n * gain)^2, multiplied out.
    spread = F.greatest(F.col("dd") - 2 * F.col("gain") * F.col("dn") + F.col("gain") * F.col("gain") * F.col("nn"), F.lit(0.0))
    return (totals.selectExpr(f"stack({len(REFINES)}, {rows}) AS (step, method, base, n, users, d, dd, dn, nn)")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
            .withColumn("gain", F.when(F.col("n") > 0, F.col("d") / F.col("n")))
            .withColumn("se", F.when(F.col("n") > 0, F.sqrt(spread) / F.col("n")))
            .select("step", "method", "base", "n", "users", "gain", "se",
                    (F.col("gain") - 2 * F.col("se")).alias("lower"), (F.col("gain") + 2 * F.col("se")).alias("upper")))


def backtest_by_year(spark: SparkSession, data_dir: str, penalty: float = FINAL_PENALTY) -> DataFrame:
    """The final model's error in each year when it only knows the years before.

    All years are fitted side by side: a rating stands once in the training rows
    of every later year, and every effect belongs to a year and a key. ``cold``
    rows have a user or an item that the earlier years do not know.
    """
    an = Analysis(spark, data_dir)
    write = an.materializer(f"backtest_{penalty!r}")
    year = F.year(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")))
    rows = write("rows", an.enriched().where(is_valid_rating("rating") & ~bad_timestamp("ts")).select(
        year.alias("year"), "rating", *MODEL_KEYS))
    # One row a calendar year.
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = write("years", rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).select(
        "year", F.sum("n").over(before).alias("training_rows"), (F.sum("total").over(before) / F.sum("n").over(before)).alias("mu"),
    ).where("training_rows > 0"))

    keys = [F.struct(F.col("tested"), F.col(k)).alias(k) for k in MODEL_KEYS]
    later = F.broadcast(years.select(F.col("year").alias("tested"), "mu"))
    train = rows.join(later, F.col("tested") > F.col("year")).select((F.col("rating") - F.col("mu")).alias("rating"), *keys)
    model = fit_additive(train, MODEL_KEYS, [penalty], materialize=write)
    tested = rows.join(F.broadcast(years), "year").withColumn("tested", F.col("year")).select(
        "year", "training_rows", "mu", "rating", *keys)
    # Item and user first: what is unseen there makes a row cold.
    known = predict_any(model, tested, penalty, MODEL_KEYS[:2]).withColumnsRenamed({"prediction": "first", "unseen": "cold"})
    scored = predict_any(model, known, penalty, MODEL_KEYS[2:])
    off = F.col("rating") - F.col("mu")
    error = F.pow(off - F.col("first") - F.col("prediction"), 2)
    return scored.groupBy("year").agg(
        F.max("training_rows").alias("training_rows"), F.count(F.lit(1)).alias("n"),
        F.sum((F.col("cold") > 0).cast("long")).alias("cold"), F.sqrt(F.avg(off * off)).alias("rmse_mean"),
        F.sqrt(F.avg(error)).alias("rmse"), F.sqrt(F.avg(F.when(F.col("cold") == 0, error))).alias("rmse_warm"))


LADDER_GAIN_TEST_SQL = scored_ladder_sql(OUTER_TRAIN_ROWS_SQL, VALIDATION_ROWS_SQL) + ", d AS (" + " UNION ALL ".join(
    f"SELECT {step} AS step, '{name}' AS method, {REFINES[step]} AS base, user_id, "
    f"(rating - p{REFINES[step]}) ** 2 - (rating - p{step}) ** 2 AS d FROM scored"
    for step, name, *_ in LADDER if step in REFINES) + """),
g AS (SELECT step, method, base, count(d) AS n, count(DISTINCT user_id) FILTER (WHERE d IS NOT NULL) AS users, avg(d) AS gain
      FROM d GROUP BY ALL),
u AS (SELECT step, sum(off) AS off FROM (SELECT step, user_id, d - gain AS off FROM d JOIN g USING (step)) x GROUP BY step, user_id),
e AS (SELECT step, sqrt(sum(off * off)) AS root FROM u GROUP BY step)
SELECT step, method, base, n, users, gain, root / n AS se, gain - 2 * root / n AS lower, gain + 2 * root / n AS upper
FROM g JOIN e USING (step)
"""


def _backtest_sql(penalty: float = FINAL_PENALTY) -> str:
    ctes, joins = [], ""
    for j, key in enumerate(MODEL_KEYS):
        minus = "".join(f" - e{i}.b" for i in range(j))
        ctes.append(f"e{j} AS (SELECT t.tested, t.{key} AS k, sum(t.rating - t.mu{minus}) / (count(*) + {penalty!r}::DOUBLE) AS b "
                    f"FROM train t{joins} GROUP BY ALL)")
        joins += f" LEFT JOIN e{j} ON t.tested = e{j}.tested AND t.{key} IS NOT DISTINCT FROM e{j}.k"
    error = "rating - mu" + "".join(f" - coalesce(e{j}.b, 0)" for j in range(len(MODEL_KEYS)))
    return f"""
WITH r AS (SELECT *, year(make_timestamp(ts * 1000000)) AS year FROM ({ENRICH_RATINGS_SQL}) e
           WHERE rating IN {VALID_RATINGS_SQL_LIST} AND ts > 0 AND ts < {MILLISECOND_TS}),
y AS (SELECT a.year AS tested, count(*) AS training_rows, avg(r.rating) AS mu
      FROM (SELECT DISTINCT year FROM r) a JOIN r ON r.year < a.year GROUP BY a.year),
train AS (SELECT r.*, y.* FROM r JOIN y ON r.year < y.tested), {', '.join(ctes)},
s AS (SELECT t.tested, t.training_rows, t.rating - t.mu AS off, {error} AS miss, e0.b IS NULL OR e1.b IS NULL AS cold
      FROM (SELECT * FROM r JOIN y ON r.year = y.tested) t{joins})
SELECT CAST(tested AS INTEGER) AS year, max(training_rows) AS training_rows, count(*) AS n, count(*) FILTER (WHERE cold) AS cold,
       sqrt(avg(off * off)) AS rmse_mean, sqrt(avg(miss * miss)) AS rmse, sqrt(avg(miss * miss) FILTER (WHERE NOT cold)) AS rmse_warm
FROM s GROUP BY tested
"""


BACKTEST_BY_YEAR_SQL = _backtest_sql()
