"""Enrichment and the two holdouts, with reference SQL for each.

The SQL constants state in DuckDB what each job returns over views named
``ratings`` and ``catalogue``; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.plans.context import SPLIT_COLUMNS, Analysis

VALID_RATINGS_SQL_LIST = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# Rating week: nearest Sunday 00:00 UTC, as DuckDB integer arithmetic.
WEEK_SQL = ("make_timestamp(CAST(((ts + 43200) - (((ts + 43200) % 604800) + 604800) % 604800 + 259200) "
            "AS BIGINT) * 1000000)")
RELEASE_YEAR_SQL = r"nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '')"

ENRICH_RATINGS_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, r.ts, c.title, c.genres,
       {WEEK_SQL.replace('ts', 'r.ts')} AS week,
       {RELEASE_YEAR_SQL.replace('title', 'c.title')} AS release_year
FROM ratings r LEFT JOIN catalogue c ON r.item_id = c.item_id
"""

KEYED_ROWS_SQL = f"""
SELECT concat_ws('-', user_id, item_id, printf('%.1f', rating), coalesce(CAST(ts AS VARCHAR), 'null'),
                 row_number() OVER (PARTITION BY user_id, item_id, rating, ts)) AS row_id,
       user_id, item_id, rating, ts, title, genres, week, release_year
FROM ({ENRICH_RATINGS_SQL}) e
WHERE rating IN {VALID_RATINGS_SQL_LIST}
"""


def holdout_sql(source: str, seed: int, fraction: str, give_back: bool, label: str) -> str:
    """DuckDB statement of a stratified holdout of ``source`` (a subquery)."""
    drop_or_keep = "'train'" if give_back else "'dropped'"
    return f"""
WITH src AS ({source}),
q AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS b FROM src),
s AS (
  SELECT src.*, 1 + len(list_filter(q.b[2:len(q.b) - 1], lambda x: src.rating > x)) AS stratum
  FROM src, q
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || row_id), row_id) AS pos,
         count(*) OVER (PARTITION BY stratum) AS n
  FROM s
),
flagged AS (SELECT *, pos <= CAST(ceil(n * {fraction}) AS BIGINT) AS drawn FROM ranked),
users AS (SELECT DISTINCT user_id FROM flagged WHERE NOT drawn),
items AS (SELECT DISTINCT item_id FROM flagged WHERE NOT drawn)
SELECT row_id, user_id, item_id, rating, ts, title, genres, week, release_year, stratum, drawn,
       CASE WHEN NOT drawn THEN 'train'
            WHEN user_id IN (SELECT user_id FROM users) AND item_id IN (SELECT item_id FROM items) THEN '{label}'
            ELSE {drop_or_keep} END AS split
FROM flagged
"""


OUTER_HOLDOUT_FULL_SQL = holdout_sql(KEYED_ROWS_SQL, 1, "0.1", True, "validation")

OUTER_HOLDOUT_SQL = f"""
SELECT row_id, user_id, item_id, rating, ts, title, genres, week, release_year, split
FROM ({OUTER_HOLDOUT_FULL_SQL}) o
"""

OUTER_TRAIN_SQL = f"""
SELECT row_id, user_id, item_id, rating, ts, title, genres, week, release_year
FROM ({OUTER_HOLDOUT_SQL}) o WHERE split = 'train'
"""

INNER_HOLDOUT_FULL_SQL = holdout_sql(OUTER_TRAIN_SQL, 755, "0.2", False, "test")

INNER_HOLDOUT_SQL = f"""
SELECT row_id, user_id, item_id, rating, ts, title, genres, week, release_year, split
FROM ({INNER_HOLDOUT_FULL_SQL}) i WHERE split <> 'dropped'
"""

INNER_TRAIN_SQL = f"SELECT * FROM ({INNER_HOLDOUT_SQL}) i WHERE split = 'train'"

HOLDOUT_REPORT_SQL = f"""
WITH o AS ({OUTER_HOLDOUT_FULL_SQL}),
q AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS b FROM o)
SELECT CAST(stratum AS INTEGER) AS stratum,
       CASE WHEN len(q.b) = 1 THEN q.b[1] ELSE q.b[stratum] END AS lower,
       CASE WHEN len(q.b) = 1 THEN q.b[1] ELSE q.b[stratum + 1] END AS upper,
       count(*) AS rows,
       count(*) FILTER (WHERE drawn) AS drawn,
       count(*) FILTER (WHERE drawn AND split = 'train') AS returned,
       count(*) FILTER (WHERE drawn AND split = 'validation') AS held
FROM o, q
GROUP BY stratum, q.b
"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row with title, genres, rounded week and release year."""
    return Analysis(spark, data_dir).enriched()


def outer_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings split 90/10 by rating stratum (seed 1); drawn rows with an
    unseen user or item are returned to training. Written for later jobs."""
    an = Analysis(spark, data_dir)
    return an.described(an.outer(), [*SPLIT_COLUMNS, "split"])


def inner_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer training rows split 80/20 by rating stratum (seed 755); drawn rows
    with an unseen user or item are dropped. Written for later jobs."""
    an = Analysis(spark, data_dir)
    return an.described(an.inner().where(F.col("split") != "dropped"), [*SPLIT_COLUMNS, "split"])


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum of the outer split: bounds, rows, rows drawn, drawn rows
    given back to training and rows held out."""
    outer = Analysis(spark, data_dir).outer()
    return (
        outer.groupBy("stratum", "stratum_lower", "stratum_upper")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("drawn").cast("long")).alias("drawn"),
            F.sum((F.col("drawn") & (F.col("split") == "train")).cast("long")).alias("returned"),
            F.sum((F.col("split") == "validation").cast("long")).alias("held"),
        )
        .select(F.col("stratum").cast("int"), F.col("stratum_lower").alias("lower"),
                F.col("stratum_upper").alias("upper"), "rows", "drawn", "returned", "held")
    )
