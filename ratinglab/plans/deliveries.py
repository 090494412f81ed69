"""Loading delivered archives into the stored tables, once.

Deliveries are processed a batch of new archives at a time. A batch writes
its typed ratings, typed catalogue lines, quarantined lines and load report
into a folder named after its archives, and only then writes its ledger
entry. Readers see only batches with a ledger entry, so a run stopped at any
point leaves no half-applied delivery, and the next run processes exactly the
archives that no committed batch holds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import is_valid_rating
from ratinglab.operators.effects import predict_any
from ratinglab.operators.enrich import enrich
from ratinglab.plans.context import Analysis
from ratinglab.plans.models import FINAL_EFFECT_CTES, FINAL_PENALTY, OUTER_TRAIN_ROWS_SQL, final_model, fit_final
from ratinglab.plans.splits import RELEASE_YEAR_SQL, WEEK_SQL
from ratinglab.sources import archives
from ratinglab.sources.tables import read_archive_lines, read_catalogue, read_ratings, table_path
from ratinglab.workspace import Workspace, fingerprint

ACCEPTED_RATINGS = "archive string, line_no long, user_id long, item_id long, rating double, ts long"
ACCEPTED_ITEMS = "archive string, line_no long, item_id long, title string, genres string"
QUARANTINE = "archive string, member string, line_no long, line string, reason string"
REPORT = "archive string, member string, lines long, ignored long, accepted long, rejected long"


class DeliveryStore:
    """The ledger and outputs of archive loads for one delivery folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self.ws = Workspace(spark, fingerprint(spark, "deliveries-v2", "source=" + source))

    def batches(self) -> list[tuple[int, str]]:
        """Committed batches as (number, folder tag)."""
        out, n = [], 0
        while True:
            done = self.ws.committed(f"ledger/b{n}")
            if done is None:
                return out
            tag = self.spark.read.parquet(done).select("tag").first()["tag"]
            out.append((n, tag))
            n += 1

    def _union(self, part: str, schema: str) -> DataFrame:
        frames = [self.ws.table(f"batches/{tag}/{part}", lambda: None) for _, tag in self.batches()]
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def applied_archives(self) -> DataFrame:
        frames = [self.spark.read.parquet(self.ws.committed(f"ledger/b{n}")) for n, _ in self.batches()]
        if not frames:
            return self.spark.createDataFrame([], "archive string, tag string")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def ingest(self, lines: DataFrame) -> int:
        """Load archives not yet applied; returns how many were new."""
        applied = self.applied_archives().select("archive")
        new = [r["archive"] for r in lines.select("archive").distinct().join(applied, "archive", "left_anti").collect()]
        if not new:
            return 0
        new.sort()
        n = len(self.batches())
        tag = f"b{n}-" + hashlib.sha1("\n".join(new).encode()).hexdigest()[:12]
        new_df = self.spark.createDataFrame([(a,) for a in new], "archive string")
        # The classified lines are written once, split into folders by status
        # so each output below reads only its own; the raw text is kept only
        # for rejected lines, the one output that needs it.
        classified = self.ws.table(
            f"batches/{tag}/classified",
            lambda: archives.classify_lines(lines.join(F.broadcast(new_df), "archive", "left_semi")).withColumn(
                "line", F.when(F.col("status") == "rejected", F.col("line"))),
            partition_by=["status"])
        acc = classified.where(F.col("status") == "accepted")
        self.ws.table(f"batches/{tag}/ratings", lambda: acc.where(F.col("member") == archives.RATINGS_MEMBER).select(
            "archive", "line_no", "user_id", F.col("r_item_id").alias("item_id"), "rating", "ts"))
        self.ws.table(f"batches/{tag}/items", lambda: acc.where(F.col("member") == archives.MOVIES_MEMBER).select(
            "archive", "line_no", F.col("m_item_id").alias("item_id"), "title", "genres"))
        self.ws.table(f"batches/{tag}/quarantine", lambda: classified.where(F.col("status") == "rejected").select(
            "archive", "member", "line_no", "line", "reason"))
        self.ws.table(f"batches/{tag}/report", lambda: archives.load_report(classified))
        self.ws.write_once(f"ledger/b{n}", new_df.withColumn("tag", F.lit(tag)))
        return len(new)

    def report(self) -> DataFrame:
        return self._union("report", REPORT)

    def accepted_ratings(self) -> DataFrame:
        return self._union("ratings", ACCEPTED_RATINGS)

    def accepted_items(self) -> DataFrame:
        return self._union("items", ACCEPTED_ITEMS)

    def quarantine(self) -> DataFrame:
        return self._union("quarantine", QUARANTINE)

    def state_tag(self) -> str:
        return ",".join(tag for _, tag in self.batches())


def store_for(spark: SparkSession, data_dir: str, ingest: bool = True) -> DeliveryStore:
    store = DeliveryStore(spark, table_path(data_dir, "archive_lines"))
    if ingest:
        store.ingest(read_archive_lines(spark, data_dir))
    return store


def ingest_archive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered archive not yet loaded; return the per-member load
    report of all loaded archives."""
    return store_for(spark, data_dir).report()


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the well-formed ratings.dat lines (values as written)."""
    return archives.parse_ratings(read_archive_lines(spark, data_dir))


def parse_catalogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the movies.dat lines with an integer item id."""
    return archives.parse_catalogue(read_archive_lines(spark, data_dir))


def merge_catalogue(catalogue: DataFrame, statements: DataFrame) -> DataFrame:
    """Catalogue rows updated by delivered statements: per item the statement
    latest by (archive, line_no) wins; new items are inserted."""
    latest = statements.groupBy("item_id").agg(
        F.max_by(F.struct("title", "genres"), F.struct("archive", "line_no")).alias("_s"))
    j = catalogue.select("item_id", "title", "genres").join(latest, "item_id", "full")
    stated = F.col("_s").isNotNull()
    return j.select("item_id",
                    F.when(stated, F.col("_s.title")).otherwise(F.col("title")).alias("title"),
                    F.when(stated, F.col("_s.genres")).otherwise(F.col("genres")).alias("genres"))


def new_delivered_ratings(ratings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Distinct valid delivered rows that equal no stored ratings row.

    The stored table is scanned once and matched against the delivered keys,
    which Spark broadcasts when they are small; the table is not shuffled
    then."""
    keys = ["user_id", "item_id", "rating", "ts"]
    fresh = delivered.where(is_valid_rating("rating")).select(*keys).distinct()
    matched = ratings.select(*keys).join(fresh, keys, "left_semi").distinct()
    return fresh.join(matched, keys, "left_anti")


def merged_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """(merged catalogue, appended ratings, state tag) after loading new deliveries."""
    store = store_for(spark, data_dir)
    tag = store.state_tag()
    ws = Workspace(spark, fingerprint(spark, "merged-v1", tag, paths=(
        table_path(data_dir, "ratings"), table_path(data_dir, "catalogue"))))
    catalogue = ws.table("catalogue", lambda: merge_catalogue(read_catalogue(spark, data_dir), store.accepted_items()))
    ratings = read_ratings(spark, data_dir)
    added = ws.table("appended_ratings", lambda: new_delivered_ratings(ratings, store.accepted_ratings()))
    ws.write_once("applied_archives", store.applied_archives())
    return catalogue, ratings.unionByName(added), ws.key


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue merged with delivered movies.dat statements; written."""
    return merged_tables(spark, data_dir)[0]


def append_delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings plus each new distinct delivered rating, added once."""
    return merged_tables(spark, data_dir)[1]


def refresh_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries, redo the outer split and refit and store the final model."""
    catalogue, ratings, key = merged_tables(spark, data_dir)
    an = Analysis(spark, data_dir, ratings=ratings, catalogue=catalogue, key="refresh-" + key)
    return fit_final(an)


def score_delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ratings scored by the stored final model of the ratings table; written.

    The deliveries play no part in the model: it is loaded, not fitted again.
    ``unseen`` tells how many of a row's five keys the model does not know;
    each of these adds nothing to the prediction.
    """
    catalogue, _, state = merged_tables(spark, data_dir)
    an = Analysis(spark, data_dir)
    lines = fingerprint(spark, "scored-v1", state, paths=(table_path(data_dir, "archive_lines"),))

    def build() -> DataFrame:
        rows = enrich(parse_rating_lines(spark, data_dir).where(is_valid_rating("rating")), catalogue)
        return predict_any(final_model(an), rows, FINAL_PENALTY).select(
            "archive", "line_no", "user_id", "item_id", "rating", "prediction",
            (F.col("rating") - F.col("prediction")).alias("residual"), "unseen")
    return an.ws.table(f"scored_deliveries_{lines}", build)


# Reference SQL ----------------------------------------------------------------
# DuckDB statements of the parsers, the load report and both merges, over views
# named ``archive_lines``, ``ratings`` and ``catalogue``.
_CLEAN_SQL = r"regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r+$', '')"
_INT_SQL = r"'^[+-]?[0-9]+$'"
_DEC_SQL = r"'^([0-9]+\.?[0-9]*|\.[0-9]+)$'"
_VALID_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

_RATING_FIELDS_SQL = f"""
SELECT archive, member, line_no, line, l,
       CASE WHEN len(f) = 4 AND regexp_matches(trim(f[1]), {_INT_SQL}) THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id,
       CASE WHEN len(f) = 4 AND regexp_matches(trim(f[2]), {_INT_SQL}) THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS item_id,
       CASE WHEN len(f) = 4 AND regexp_matches(trim(f[3]), {_DEC_SQL}) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS rating,
       CASE WHEN len(f) = 4 AND regexp_matches(trim(f[4]), {_INT_SQL}) THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS ts
FROM (SELECT *, string_split(l, '::') AS f FROM (SELECT *, {_CLEAN_SQL} AS l FROM archive_lines) c) s
"""

PARSE_RATING_LINES_SQL = f"""
SELECT archive, line_no, user_id, item_id, rating, ts FROM ({_RATING_FIELDS_SQL}) r
WHERE member = 'ratings.dat' AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
"""

def _catalogue_fields_sql(source: str = "archive_lines") -> str:
    """Catalogue fields of every line of ``source``, its other columns kept."""
    return f"""
SELECT *,
       CASE WHEN p1 > 0 AND regexp_matches(trim(substr(l, 1, p1 - 1)), {_INT_SQL})
            THEN TRY_CAST(trim(substr(l, 1, p1 - 1)) AS BIGINT) END AS m_item_id,
       CASE WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END AS title,
       CASE WHEN p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END AS genres
FROM (SELECT *, strpos(rest, '::') AS p2 FROM (
  SELECT *, CASE WHEN p1 > 0 THEN substr(l, p1 + 2) END AS rest FROM (
    SELECT *, strpos(l, '::') AS p1 FROM (SELECT *, {_CLEAN_SQL} AS l FROM ({source}) src) c) a) b) d
"""


PARSE_CATALOGUE_LINES_SQL = f"""
SELECT archive, line_no, m_item_id AS item_id, title, genres
FROM ({_catalogue_fields_sql("SELECT archive, member, line_no, line FROM archive_lines")}) m
WHERE member = 'movies.dat' AND m_item_id IS NOT NULL
"""

INGEST_ARCHIVE_DELIVERIES_SQL = rf"""
WITH r AS (SELECT archive, member, line_no, line, user_id, item_id, rating, ts FROM ({_RATING_FIELDS_SQL}) x),
s AS (
  SELECT archive, member,
         CASE WHEN regexp_replace(l, '\s', '', 'g') = '' THEN 'ignored'
              WHEN member = 'ratings.dat' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
                   AND rating IN {_VALID_SQL} THEN 'accepted'
              WHEN member = 'movies.dat' AND m_item_id IS NOT NULL THEN 'accepted'
              ELSE 'rejected' END AS status
  FROM ({_catalogue_fields_sql("SELECT * FROM r")}) m)
SELECT archive, member, count(*) AS lines, count(*) FILTER (WHERE status = 'ignored') AS ignored,
       count(*) FILTER (WHERE status = 'accepted') AS accepted, count(*) FILTER (WHERE status = 'rejected') AS rejected
FROM s GROUP BY archive, member
"""

UPSERT_CATALOGUE_SQL = f"""
WITH s AS (SELECT item_id, arg_max(struct_pack(title := title, genres := genres), struct_pack(a := archive, n := line_no)) AS st
           FROM ({PARSE_CATALOGUE_LINES_SQL}) p GROUP BY item_id)
SELECT coalesce(c.item_id, s.item_id) AS item_id,
       CASE WHEN s.item_id IS NOT NULL THEN s.st.title ELSE c.title END AS title,
       CASE WHEN s.item_id IS NOT NULL THEN s.st.genres ELSE c.genres END AS genres
FROM catalogue c FULL JOIN s ON c.item_id = s.item_id
"""

APPEND_DELIVERED_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts FROM ratings
UNION ALL
(SELECT DISTINCT user_id, item_id, rating, ts FROM ({PARSE_RATING_LINES_SQL}) p WHERE rating IN {_VALID_SQL}
 EXCEPT
 SELECT user_id, item_id, rating, ts FROM ratings)
"""

_UNSEEN_SQL = " + ".join(f"CASE WHEN f{j}.b IS NULL THEN 1 ELSE 0 END" for j in range(1, 6))
_KNOWN_SQL = " + ".join(f"coalesce(f{j}.b, 0)" for j in range(1, 6))

SCORE_DELIVERED_RATINGS_SQL = f"""
WITH train AS ({OUTER_TRAIN_ROWS_SQL}), mu AS (SELECT avg(rating) AS mu FROM train), {', '.join(FINAL_EFFECT_CTES)},
d AS (SELECT r.*, c.genres, {WEEK_SQL.replace('ts', 'r.ts')} AS week, {RELEASE_YEAR_SQL.replace('title', 'c.title')} AS release_year
      FROM ({PARSE_RATING_LINES_SQL}) r LEFT JOIN ({UPSERT_CATALOGUE_SQL}) c ON r.item_id = c.item_id WHERE r.rating IN {_VALID_SQL}),
s AS (SELECT d.*, mu.mu + {_KNOWN_SQL} AS prediction, {_UNSEEN_SQL} AS unseen
      FROM d CROSS JOIN mu LEFT JOIN f1 ON d.item_id = f1.k LEFT JOIN f2 ON d.user_id = f2.k
      LEFT JOIN f3 ON d.week IS NOT DISTINCT FROM f3.k LEFT JOIN f4 ON d.genres IS NOT DISTINCT FROM f4.k
      LEFT JOIN f5 ON d.release_year IS NOT DISTINCT FROM f5.k)
SELECT archive, line_no, user_id, item_id, rating, prediction, rating - prediction AS residual, CAST(unseen AS INTEGER) AS unseen
FROM s
"""
