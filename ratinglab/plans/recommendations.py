"""What to show next: items for every user, and items that go with an item."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import extract_release_year, is_valid_rating
from ratinglab.operators.effects import predict_any
from ratinglab.operators.matrix import center_cells
from ratinglab.operators.products import largest_cosines
from ratinglab.operators.ranking import numbered
from ratinglab.plans.context import Analysis
from ratinglab.plans.models import FINAL_EFFECT_CTES, FINAL_PENALTY, OUTER_TRAIN_ROWS_SQL, final_model
from ratinglab.plans.splits import RELEASE_YEAR_SQL, VALID_RATINGS_SQL_LIST

TOP = 10
MIN_SUPPORT = 1000


def first_unrated(rated: DataFrame, k: int = TOP) -> DataFrame:
    """(user_id, rank, place): the first ``k`` places of a common order that each user has not rated.

    ``rated`` has one (user_id, place) for each rated item, and a null place for
    a rated item outside the order. The n-th free place lies n places on, plus
    the rated ones that come before it: those with fewer than n free places
    before them. So no user meets any item but the rated ones.
    """
    before = F.row_number().over(Window.partitionBy("user_id").orderBy(F.asc_nulls_last("place"))) - 1
    free = rated.select("user_id", (F.col("place") - before).alias("free"))
    passed = free.groupBy("user_id").agg(F.array(*[F.count_if(F.col("free") <= n) for n in range(k)]).alias("passed"))
    return passed.select("user_id", F.posexplode("passed").alias("rank", "passed")).select(
        "user_id", (F.col("rank") + 1).alias("rank"), (F.col("rank") + F.col("passed")).alias("place"))


def rated_places(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """(user_id, place) of the rated items, once each; place is null for items that are not in ``items``.

    Repeats are dropped where a user's places come together, so ratings move
    once by item and once by user.
    """
    return (ratings.select("user_id", "item_id").join(items.select("item_id", "place"), "item_id", "left")
            .select("user_id", "place").repartition("user_id").distinct())


def scored_catalogue(an: Analysis) -> DataFrame:
    """(item_id, title, score): what the final model expects of each item, but for the user's own effect."""
    items = an.catalogue().select("item_id", "title", "genres", extract_release_year("title").alias("release_year"))
    return predict_any(final_model(an), items, FINAL_PENALTY, ["item_id", "genres", "release_year"]).select(
        "item_id", "title", F.col("prediction").alias("score"))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the ten catalogue items they have not rated that the final model expects them to like most.

    The user's effect is the same for all items, so one order of the catalogue
    serves every user. Written for those who serve it.
    """
    an = Analysis(spark, data_dir)

    def build() -> DataFrame:
        items = an.ws.table("catalogue_order", lambda: numbered(
            scored_catalogue(an), [F.desc("score"), F.col("item_id")], lambda df: an.ws.table("catalogue_sorted", lambda: df)))
        rated = rated_places(an.ratings(), items)
        # With a mean of 0, what is predicted of a user alone is the user's effect.
        own = predict_any(replace(final_model(an), mu=0.0), first_unrated(rated), FINAL_PENALTY, ["user_id"])
        return own.join(items, "place").select(
            "user_id", "rank", "item_id", "title", (F.col("score") + F.col("prediction")).alias("score"))
    return an.ws.table("recommended_items", build)


def item_similarities(an: Analysis, min_support: int = MIN_SUPPORT, k: int = TOP) -> DataFrame:
    """(item_id, rank, similar_id, similarity): the ``k`` items most alike to each in the centred ratings of their users."""
    tag = f"similar_{min_support}"
    valid = an.ratings().where(is_valid_rating("rating")).select("user_id", "item_id", "rating")
    kept = valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_support).select("item_id")
    pairs = an.ws.table(f"{tag}/cells", lambda: valid.join(kept, "item_id", "left_semi")
                        .groupBy("user_id", "item_id").agg(F.avg("rating").alias("value")))
    cells = an.ws.table(f"{tag}/centred", lambda: center_cells(pairs))
    alike = largest_cosines(cells, k, an.materializer(f"{tag}/work")).toDF("item_id", "similar_id", "similarity")
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_id")
    return alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item with at least 1000 ratings, the ten items that the same users like and dislike along with it."""
    an = Analysis(spark, data_dir)
    titles = an.catalogue().select("item_id", "title")
    other = titles.select(F.col("item_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return (item_similarities(an).join(titles, "item_id", "left").join(other, "similar_id", "left")
            .select("item_id", "title", "rank", "similar_id", "similar_title", "similarity"))


# Reference SQL ----------------------------------------------------------------
# DuckDB statements over views named ``ratings`` and ``catalogue``: every user
# beside every item, and every pair of items.
RECOMMEND_ITEMS_SQL = f"""
WITH train AS ({OUTER_TRAIN_ROWS_SQL}), mu AS (SELECT avg(rating) AS mu FROM train), {', '.join(FINAL_EFFECT_CTES)},
items AS (
  SELECT c.item_id, c.title, mu.mu + coalesce(f1.b, 0) + coalesce(f4.b, 0) + coalesce(f5.b, 0) AS score
  FROM (SELECT *, {RELEASE_YEAR_SQL} AS release_year FROM catalogue) c CROSS JOIN mu
  LEFT JOIN f1 ON c.item_id = f1.k LEFT JOIN f4 ON c.genres IS NOT DISTINCT FROM f4.k
  LEFT JOIN f5 ON c.release_year IS NOT DISTINCT FROM f5.k),
free AS (
  SELECT u.user_id, i.*, row_number() OVER (PARTITION BY u.user_id ORDER BY i.score DESC, i.item_id) AS rank
  FROM (SELECT DISTINCT user_id FROM ratings) u CROSS JOIN items i
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.item_id = i.item_id))
SELECT free.user_id, CAST(rank AS INTEGER) AS rank, item_id, title, score + coalesce(f2.b, 0) AS score
FROM free LEFT JOIN f2 ON free.user_id = f2.k WHERE rank <= {TOP}
"""


def similar_items_sql(min_support: int = MIN_SUPPORT) -> str:
    return f"""
WITH valid AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IN {VALID_RATINGS_SQL_LIST}),
kept AS (SELECT item_id FROM valid GROUP BY item_id HAVING count(*) >= {min_support}),
pairs AS (SELECT user_id, item_id, avg(rating) AS v FROM valid WHERE item_id IN (SELECT item_id FROM kept) GROUP BY ALL),
less_item AS (SELECT user_id, item_id, v - avg(v) OVER (PARTITION BY item_id) AS v FROM pairs),
cells AS (SELECT user_id, item_id, v - avg(v) OVER (PARTITION BY user_id) AS v FROM less_item),
sizes AS (SELECT item_id, sqrt(sum(v * v)) AS size FROM cells GROUP BY item_id HAVING sum(v * v) > 1e-18),
dots AS (SELECT a.item_id AS a, b.item_id AS b, sum(a.v * b.v) AS dot FROM cells a JOIN cells b USING (user_id) GROUP BY ALL),
ranked AS (
  SELECT a.item_id, b.item_id AS similar_id, coalesce(dot, 0) / (a.size * b.size) AS similarity,
         row_number() OVER (PARTITION BY a.item_id ORDER BY coalesce(dot, 0) / (a.size * b.size) DESC, b.item_id) AS rank
  FROM sizes a JOIN sizes b ON a.item_id <> b.item_id LEFT JOIN dots ON dots.a = a.item_id AND dots.b = b.item_id)
SELECT r.item_id, c.title, CAST(rank AS INTEGER) AS rank, similar_id, d.title AS similar_title, similarity
FROM ranked r LEFT JOIN catalogue c ON r.item_id = c.item_id LEFT JOIN catalogue d ON r.similar_id = d.item_id
WHERE rank <= {TOP}
"""


SIMILAR_ITEMS_SQL = similar_items_sql()
