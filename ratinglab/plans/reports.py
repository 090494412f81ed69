"""Profiles, data checks and model diagnostics over the stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import extract_release_year, is_valid_rating
from ratinglab.operators import profiles, quality, sketches
from ratinglab.operators.effects import AdditiveModel, effect_col, predict
from ratinglab.operators.holdout import KEY_COLUMNS
from ratinglab.plans.context import Analysis
from ratinglab.plans.splits import (
    INNER_HOLDOUT_FULL_SQL, INNER_HOLDOUT_SQL, OUTER_HOLDOUT_SQL, OUTER_TRAIN_SQL, VALID_RATINGS_SQL_LIST,
)

# Genre combinations need this many training ratings to be profiled.
MIN_GENRE_SUPPORT = 1000
GENRE_SAMPLE = 80
TOP_K = 10


# Distinct counts and shapes ---------------------------------------------------
def _by_source(an: Analysis, count: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """``count`` the values of each column. Titles and genres depend on the item alone, so one row an item is enough."""
    of_items = ["title", "genres"]
    rated = an.described(an.outer_train("item_id").distinct(), of_items)
    return count(an.outer_train(*KEY_COLUMNS), KEY_COLUMNS).unionByName(count(rated, of_items))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of each column of the outer training side."""
    return _by_source(Analysis(spark, data_dir), profiles.distinct_counts)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per column of the outer training side
    (within a few percent; exact for small counts)."""
    return _by_source(Analysis(spark, data_dir), profiles.approx_distinct_counts)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and data columns of the raw ratings, the enriched rows and each
    side of both holdouts."""
    an = Analysis(spark, data_dir)
    raw = an.ratings().count()
    outer = {r["split"]: r["c"] for r in an.outer().groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    inner = {r["split"]: r["c"] for r in an.inner().groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    rows = [
        ("ratings", raw, 4), ("enriched", raw, 8),
        ("outer_train", outer.get("train", 0), 9), ("validation", outer.get("validation", 0), 9),
        ("inner_train", inner.get("train", 0), 9), ("inner_test", inner.get("test", 0), 9),
        ("dropped", inner.get("dropped", 0), 9),
    ]
    return spark.createDataFrame(rows, "dataset string, rows bigint, columns int")


def rating_histogram_of(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("quantity")).select(
        "rating", "quantity", is_valid_rating("rating").alias("valid"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value over the whole ratings table, null and off-scale included."""
    return rating_histogram_of(Analysis(spark, data_dir).ratings())


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rows of the inner and the outer training rows."""
    an = Analysis(spark, data_dir)
    inner = an.inner_train("rating").agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n")).select(
        F.lit("inner_train").alias("dataset"), "mean", "n")
    outer = an.outer_train("rating").agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n")).select(
        F.lit("outer_train").alias("dataset"), "mean", "n")
    return inner.unionByName(outer)


# Group statistics -------------------------------------------------------------
def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item on inner training rows: rows, sum, mean and offset from the overall mean."""
    an = Analysis(spark, data_dir)
    train = an.inner_train("item_id", "rating")
    mu = train.agg(F.avg("rating")).first()[0]
    return train.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).select(
        "item_id", "n", "total", (F.col("total") / F.col("n")).alias("mean"),
        (F.col("total") / F.col("n") - F.lit(mu)).alias("offset"))


def year_item_counts_of(an: Analysis) -> DataFrame:
    return an.inner_train("release_year", "item_id").groupBy("release_year", "item_id").agg(F.count(F.lit(1)).alias("n"))


def year_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per (release year, item) on inner training rows."""
    return year_item_counts_of(Analysis(spark, data_dir))


def item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (item, title) pairs of the outer training rows."""
    return Analysis(spark, data_dir).outer_train("item_id", "title").distinct()


def weekly_trend_of(rows: DataFrame) -> DataFrame:
    return rows.groupBy("week").agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n"))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rows per rounded week on inner training rows."""
    return weekly_trend_of(Analysis(spark, data_dir).inner_train("week", "rating"))


def release_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year on inner training rows: n, mean, standard error and a two-se band."""
    return profiles.group_mean_error(Analysis(spark, data_dir).inner_train(), "release_year")


def _supported_genres(an: Analysis, min_n: int) -> DataFrame:
    return profiles.group_mean_error(an.inner_train(), "genres").where(F.col("n") >= min_n)


def genre_ranking(spark: SparkSession, data_dir: str, min_n: int = MIN_GENRE_SUPPORT) -> DataFrame:
    """All genre combinations with enough inner training ratings, ranked by mean."""
    return profiles.rank_by(_supported_genres(Analysis(spark, data_dir), min_n), "mean", "genres").withColumn(
        "rank", F.col("rank").cast("int"))


def genre_profile(spark: SparkSession, data_dir: str, min_n: int = MIN_GENRE_SUPPORT,
                  k: int = GENRE_SAMPLE, seed: int = 1) -> DataFrame:
    """A seeded uniform sample of k supported genre combinations, ranked by mean."""
    sample = profiles.seeded_sample(_supported_genres(Analysis(spark, data_dir), min_n), k, "genres", seed)
    return profiles.rank_by(sample, "mean", "genres").withColumn("rank", F.col("rank").cast("int"))


def popularity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year, box-plot statistics of inner training ratings per item."""
    return profiles.box_stats(year_item_counts_of(Analysis(spark, data_dir)), "release_year")


def user_activity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of inner training ratings per user, in one row.

    Users are counted per number of ratings first, so everything after that
    runs on one row for each number that occurs.
    """
    per_user = Analysis(spark, data_dir).inner_train("user_id").groupBy("user_id").agg(F.count("*").alias("n"))
    sizes = per_user.groupBy("n").agg(F.count("*").alias("users"))
    q1, median, q3 = sizes.agg(F.percentile("n", [0.25, 0.5, 0.75], F.col("users"))).first()[0] or (None, None, None)
    reach = 1.5 * (q3 - q1) if q1 is not None else None
    inside = F.col("n").between(q1 - reach, q3 + reach) if q1 is not None else F.lit(True)
    return sizes.agg(
        F.coalesce(F.sum("users"), F.lit(0)).alias("users"), F.lit(q1).cast("double").alias("q1"),
        F.lit(median).cast("double").alias("median"), F.lit(q3).cast("double").alias("q3"),
        F.min(F.when(inside, F.col("n"))).alias("lower_whisker"), F.max(F.when(inside, F.col("n"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("users"))), F.lit(0)).alias("outlier_users"),
        F.sort_array(F.collect_list(F.when(~inside, F.col("n")))).alias("outliers"))


def approx_popularity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year, approximate quartiles of inner training ratings per item."""
    return profiles.approx_quartiles(year_item_counts_of(Analysis(spark, data_dir)), "release_year")


def approx_top_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most rated items over all ratings rows, from a one-pass mergeable summary."""
    return sketches.top_items(Analysis(spark, data_dir).ratings(), "item_id", k)


# Data checks ------------------------------------------------------------------
def validate_ratings(spark: SparkSession, data_dir: str, max_share: dict[str, float] | None = None,
                     fail: bool = False) -> DataFrame:
    """Defects of the ratings table by kind; warns (or fails) over ``max_share`` (by default the shares that the full analysis uses)."""
    an = Analysis(spark, data_dir)
    return quality.validate(
        an.ratings(), an.catalogue(), quality.DEFAULT_MAX_SHARE if max_share is None else max_share, fail)


def quarantine_invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows no model should use, with the first failing check; written to their own table."""
    an = Analysis(spark, data_dir)
    return an.ws.table("quarantine", lambda: quality.quarantine(an.ratings(), an.catalogue()))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating for each user and item, as a matrix needs it: the latest usable one; written.

    Of several at the same time the highest counts, so the order of arrival
    does not matter. ``n`` is the number of usable rows behind it."""
    an = Analysis(spark, data_dir)
    latest = F.max(F.struct("ts", "rating")).alias("latest")
    return an.ws.table("current_ratings", lambda: quality.usable(an.ratings(), an.catalogue()).groupBy("user_id", "item_id").agg(
        latest, F.count(F.lit(1)).alias("n")).select("user_id", "item_id", "latest.rating", "latest.ts", "n"))


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who rated the same item more than once."""
    return quality.repeated_pairs(Analysis(spark, data_dir).ratings())


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated items missing from the catalogue, with their volume."""
    an = Analysis(spark, data_dir)
    return quality.orphans(an.ratings(), an.catalogue())


def catalogue_title_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue items whose title or genres would break year extraction, labels or grouping."""
    return quality.title_issues(Analysis(spark, data_dir).catalogue())


def catalogue_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release year of every catalogue item as read from its title."""
    return Analysis(spark, data_dir).catalogue().select("item_id", extract_release_year("title").alias("release_year"))


# Model diagnostics ------------------------------------------------------------
def _item_model(an: Analysis, penalty: float = 0.0) -> AdditiveModel:
    return an.model("inner", ["item_id"], [penalty])


def regularised_item_effects(spark: SparkSession, data_dir: str, penalty: float = 2.25) -> DataFrame:
    """Shrunken item effects (penalty 2.25) and their support on inner training rows."""
    return _item_effects(_item_model(Analysis(spark, data_dir), penalty))


def _item_effects(model: AdditiveModel) -> DataFrame:
    return model.tables[0].select("item_id", F.col(effect_col(0)).alias("effect"), "n")


def _item_effects_with_titles(an: Analysis) -> DataFrame:
    return _item_effects(_item_model(an)).join(an.items().select("item_id", "title"), "item_id", "left")


def _top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def best_items(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k items with the highest unpenalised item effect, any support."""
    eff = _item_effects_with_titles(Analysis(spark, data_dir))
    return _top(eff, [F.col("effect").desc(), F.col("item_id").asc()], k).select("rank", "item_id", "title", "effect", "n")


def worst_items(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k items with the lowest unpenalised item effect, any support."""
    eff = _item_effects_with_titles(Analysis(spark, data_dir))
    return _top(eff, [F.col("effect").asc(), F.col("item_id").asc()], k).select("rank", "item_id", "title", "effect", "n")


def largest_residuals(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k inner test rows the plain item-effect model misses by most."""
    an = Analysis(spark, data_dir)
    scored = predict(_item_model(an), an.inner_test("row_id", "item_id", "title", "rating"), {"prediction": (1, 0)})
    res = scored.select("row_id", "item_id", "title", (F.col("rating") - F.col("prediction")).alias("residual"))
    order = [F.abs(F.col("residual")).desc_nulls_last(), F.col("row_id").asc()]
    return _top(res, order, k).select("rank", "row_id", "item_id", "title", "residual")


def smooth_trend(spark: SparkSession, data_dir: str, grid: int = 80, span: float = 0.75) -> DataFrame:
    """LOESS curve with a 95% band through the weekly mean ratings of inner
    training rows, on an 80-point grid; each week is one point."""
    from ratinglab.operators.smoother import loess

    weekly = weekly_trend_of(Analysis(spark, data_dir).inner_train("week", "rating")).where(F.col("week").isNotNull())
    pts = weekly.select(F.unix_micros("week").cast("double").alias("x"), F.col("rating").alias("y"))
    curve = loess(pts, "x", "y", grid=grid, span=span)
    return curve.select("point", F.timestamp_micros(F.round("x").cast("long")).alias("week"), "fit", "lower", "upper")


# Reference SQL ----------------------------------------------------------------
# DuckDB statements of what the report jobs return, over views named
# ``ratings`` and ``catalogue``; the tests compare each job with its statement.
INNER_TRAIN_ROWS_SQL = f"SELECT * FROM ({INNER_HOLDOUT_SQL}) i WHERE split = 'train'"
INNER_TEST_ROWS_SQL = f"SELECT * FROM ({INNER_HOLDOUT_SQL}) i WHERE split = 'test'"

RATING_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS quantity, coalesce(rating IN {VALID_RATINGS_SQL_LIST}, false) AS valid
FROM ratings GROUP BY rating
"""

GLOBAL_MEAN_SQL = f"""
SELECT 'inner_train' AS dataset, avg(rating) AS mean, count(*) AS n FROM ({INNER_TRAIN_ROWS_SQL}) a
UNION ALL
SELECT 'outer_train' AS dataset, avg(rating) AS mean, count(*) AS n FROM ({OUTER_TRAIN_SQL}) b
"""

ITEM_RATING_STATS_SQL = f"""
WITH t AS ({INNER_TRAIN_ROWS_SQL}), mu AS (SELECT avg(rating) AS mu FROM t)
SELECT item_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean,
       sum(rating) / count(*) - any_value(mu.mu) AS "offset"
FROM t CROSS JOIN mu GROUP BY item_id
"""

YEAR_ITEM_COUNTS_SQL = f"""
SELECT release_year, item_id, count(*) AS n FROM ({INNER_TRAIN_ROWS_SQL}) t GROUP BY release_year, item_id
"""

ITEM_TITLES_SQL = f"SELECT DISTINCT item_id, title FROM ({OUTER_TRAIN_SQL}) t"

WEEKLY_TREND_SQL = f"""
SELECT week, avg(rating) AS rating, count(*) AS n FROM ({INNER_TRAIN_ROWS_SQL}) t GROUP BY week
"""


def group_profile_sql(rows_sql: str, key: str) -> str:
    """Per ``key``: n, mean, standard error (null for one row) and the two-se band."""
    return f"""
SELECT {key}, n, mean, se, mean - 2 * se AS lower, mean + 2 * se AS upper FROM (
  SELECT {key}, count(*) AS n, avg(rating) AS mean,
         CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
  FROM ({rows_sql}) t GROUP BY {key}) g
"""


RELEASE_YEAR_PROFILE_SQL = group_profile_sql(INNER_TRAIN_ROWS_SQL, "release_year")

GENRE_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY mean, genres NULLS FIRST) AS INTEGER) AS rank
FROM ({group_profile_sql(INNER_TRAIN_ROWS_SQL, "genres")}) p WHERE n >= {MIN_GENRE_SUPPORT}
"""

POPULARITY_BOX_STATS_SQL = f"""
WITH c AS ({YEAR_ITEM_COUNTS_SQL}),
q AS (
  SELECT release_year, count(*) AS items, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
         quantile_cont(n, 0.75) AS q3
  FROM c GROUP BY release_year),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.release_year, any_value(f.items) AS items, any_value(f.q1) AS q1, any_value(f.median) AS median,
       any_value(f.q3) AS q3,
       min(c.n) FILTER (WHERE c.n >= f.lo) AS lower_whisker,
       max(c.n) FILTER (WHERE c.n <= f.hi) AS upper_whisker,
       coalesce(list_sort(list(c.n) FILTER (WHERE c.n < f.lo OR c.n > f.hi)), []) AS outliers
FROM f JOIN c ON f.release_year IS NOT DISTINCT FROM c.release_year
GROUP BY f.release_year
"""

USER_ACTIVITY_BOX_STATS_SQL = f"""
WITH c AS (SELECT user_id, count(*) AS n FROM ({INNER_TRAIN_ROWS_SQL}) t GROUP BY user_id),
q AS (SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3 FROM c),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT count(*) AS users, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(n) FILTER (WHERE n >= lo) AS lower_whisker, max(n) FILTER (WHERE n <= hi) AS upper_whisker,
       count(*) FILTER (WHERE n < lo OR n > hi) AS outlier_users,
       coalesce(list_sort(list(DISTINCT n) FILTER (WHERE n < lo OR n > hi)), []) AS outliers
FROM c, f
"""

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct "
    f"FROM ({OUTER_TRAIN_SQL}) t" for c in [*KEY_COLUMNS, "title", "genres"])

TABLE_SHAPE_SQL = f"""
WITH o AS ({OUTER_HOLDOUT_SQL}), i AS ({INNER_HOLDOUT_FULL_SQL})
SELECT 'ratings' AS dataset, count(*) AS rows, 4 AS columns FROM ratings
UNION ALL SELECT 'enriched', count(*), 8 FROM ratings
UNION ALL SELECT 'outer_train', count(*) FILTER (WHERE split = 'train'), 9 FROM o
UNION ALL SELECT 'validation', count(*) FILTER (WHERE split = 'validation'), 9 FROM o
UNION ALL SELECT 'inner_train', count(*) FILTER (WHERE split = 'train'), 9 FROM i
UNION ALL SELECT 'inner_test', count(*) FILTER (WHERE split = 'test'), 9 FROM i
UNION ALL SELECT 'dropped', count(*) FILTER (WHERE split = 'dropped'), 9 FROM i
"""

_ORPHAN_SQL = "r.item_id NOT IN (SELECT item_id FROM catalogue)"
_BAD_TS_SQL = "(r.ts IS NULL OR r.ts <= 0 OR r.ts >= 100000000000)"

VALIDATE_RATINGS_SQL = f"""
SELECT 'rows' AS "check", count(*) AS rows FROM ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'off_scale', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN {VALID_RATINGS_SQL_LIST}) FROM ratings
UNION ALL SELECT 'bad_ts', count(*) FILTER (WHERE {_BAD_TS_SQL}) FROM ratings r
UNION ALL SELECT 'orphan_item', count(*) FILTER (WHERE {_ORPHAN_SQL}) FROM ratings r
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings) d)
UNION ALL SELECT 'repeated_pair', CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS c FROM ratings GROUP BY user_id, item_id) p
"""

QUARANTINE_INVALID_RATINGS_SQL = f"""
SELECT * FROM (
  SELECT r.user_id, r.item_id, r.rating, r.ts,
         CASE WHEN r.rating IS NULL THEN 'null_rating'
              WHEN r.rating NOT IN {VALID_RATINGS_SQL_LIST} THEN 'off_scale'
              WHEN {_BAD_TS_SQL} THEN 'bad_ts'
              WHEN {_ORPHAN_SQL} THEN 'orphan_item' END AS reason
  FROM ratings r) q
WHERE reason IS NOT NULL
"""

CURRENT_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts, n FROM (
  SELECT r.user_id, r.item_id, r.rating, r.ts, count(*) OVER pair AS n,
         row_number() OVER (PARTITION BY r.user_id, r.item_id ORDER BY r.ts DESC, r.rating DESC) AS place
  FROM ratings r
  WHERE r.rating IN {VALID_RATINGS_SQL_LIST} AND NOT ({_BAD_TS_SQL}) AND NOT ({_ORPHAN_SQL})
  WINDOW pair AS (PARTITION BY r.user_id, r.item_id)) p
WHERE place = 1
"""

REPEATED_RATINGS_SQL = """
SELECT user_id, item_id, CAST(sum(c) AS BIGINT) AS n, CAST(sum(c) - count(*) AS BIGINT) AS exact_copies,
       count(DISTINCT rating) AS distinct_ratings, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT user_id, item_id, rating, ts, count(*) AS c FROM ratings GROUP BY ALL) v
GROUP BY user_id, item_id HAVING sum(c) > 1
"""

ORPHAN_RATINGS_SQL = f"""
SELECT r.item_id, count(*) AS n, count(DISTINCT r.user_id) AS users, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM ratings r WHERE {_ORPHAN_SQL} GROUP BY r.item_id
"""

CATALOGUE_TITLE_ISSUES_SQL = r"""
SELECT item_id, 'no_year' AS issue, title FROM catalogue WHERE NOT regexp_matches(title, '\([0-9]{4}\)')
UNION ALL
SELECT item_id, 'shared_title', title FROM catalogue
  WHERE title IN (SELECT title FROM catalogue GROUP BY title HAVING count(*) > 1)
UNION ALL
SELECT item_id, 'untrimmed', title FROM catalogue WHERE regexp_matches(title, '^\s|\s$|  ')
UNION ALL
SELECT item_id, 'no_genres', title FROM catalogue WHERE genres IS NULL OR genres IN ('', '(no genres listed)')
"""

CATALOGUE_RELEASE_YEARS_SQL = r"""
SELECT item_id, nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS release_year FROM catalogue
"""

REGULARISED_ITEM_EFFECTS_SQL = f"""
WITH t AS ({INNER_TRAIN_ROWS_SQL}), mu AS (SELECT avg(rating) AS mu FROM t)
SELECT item_id, sum(rating - mu.mu) / (count(*) + CAST(2.25 AS DOUBLE)) AS effect, count(*) AS n
FROM t CROSS JOIN mu GROUP BY item_id
"""

_ITEM_EFFECTS_SQL = f"""
WITH t AS ({INNER_TRAIN_ROWS_SQL}), mu AS (SELECT avg(rating) AS mu FROM t)
SELECT item_id, max(title) AS title, sum(rating - mu.mu) / count(*) AS effect, count(*) AS n
FROM t CROSS JOIN mu GROUP BY item_id
"""

BEST_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY effect DESC, item_id) AS INTEGER) AS rank, item_id, title, effect, n
FROM ({_ITEM_EFFECTS_SQL}) e ORDER BY effect DESC, item_id LIMIT {TOP_K}
"""

WORST_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY effect, item_id) AS INTEGER) AS rank, item_id, title, effect, n
FROM ({_ITEM_EFFECTS_SQL}) e ORDER BY effect, item_id LIMIT {TOP_K}
"""

LARGEST_RESIDUALS_SQL = f"""
WITH t AS ({INNER_TRAIN_ROWS_SQL}), mu AS (SELECT avg(rating) AS mu FROM t),
b AS (SELECT item_id, sum(rating - mu.mu) / count(*) AS b FROM t CROSS JOIN mu GROUP BY item_id),
r AS (SELECT s.row_id, s.item_id, s.title, s.rating - (mu.mu + b.b) AS residual
      FROM ({INNER_TEST_ROWS_SQL}) s CROSS JOIN mu LEFT JOIN b ON s.item_id = b.item_id)
SELECT CAST(row_number() OVER (ORDER BY abs(residual) DESC NULLS LAST, row_id) AS INTEGER) AS rank,
       row_id, item_id, title, residual
FROM r ORDER BY abs(residual) DESC NULLS LAST, row_id LIMIT {TOP_K}
"""
