"""Streaming jobs over a folder of arriving Parquet files.

Each job has its own checkpoint in the shared workspace, so a restart resumes
where it stopped. Append-only results go to Spark's file sink, whose commit
log makes them exactly-once. Aggregates run in complete mode over small key
spaces (weeks, items, rating values) and each micro-batch writes a snapshot
through ``foreachBatch``; a replayed batch finds its snapshot already written
and skips it, and readers take the snapshot of the last committed batch.
No watermark is used, so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import is_valid_rating, round_to_week
from ratinglab.session import ensure_checkpoint_dir
from ratinglab.sources import archives
from ratinglab.sources.tables import ARCHIVE_LINES_SCHEMA, RATINGS_SCHEMA
from ratinglab.workspace import Workspace, fingerprint

HISTOGRAM = "rating double, quantity bigint, valid boolean"
WEEKLY = "week timestamp, n bigint, rating double"
ITEM_STATS = "item_id bigint, n bigint, total double, mean double, last_ts bigint"

#: Keeps the first batch over a full folder, and what is redone after a failure, bounded.
FILES_PER_BATCH = 1000

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
# Keeps large state on executor disk, checkpointed to the shared folder.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_files(spark: SparkSession, folder: str, glob: str, schema, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Files of ``folder`` matching ``glob`` read as a stream, at most ``max_files`` in a batch."""
    return (spark.readStream.schema(schema).option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", max_files).parquet(folder))


def _workspace(spark: SparkSession, folder: str, glob: str) -> Workspace:
    ensure_checkpoint_dir(spark)
    return Workspace(spark, fingerprint(spark, "streams-v1", f"source={folder}/{glob}"))


def _last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    try:
        files = spark.read.text(f"{checkpoint}/commits").select(F.input_file_name().alias("f")).distinct().collect()
    except Exception:
        return None
    ids = [int(r["f"].rstrip("/").rsplit("/", 1)[-1]) for r in files if r["f"].rstrip("/").rsplit("/", 1)[-1].isdigit()]
    return max(ids) if ids else None


def run_snapshots(agg: DataFrame, ws: Workspace, name: str, schema: str) -> DataFrame:
    """Run a complete-mode aggregate until the source is drained; return the
    snapshot of the last committed batch."""
    spark = ws.spark
    checkpoint = ws.path(f"{name}/checkpoint")

    def sink(batch: DataFrame, batch_id: int) -> None:
        ws.write_once(f"{name}/snapshots/b{batch_id:012d}", batch)

    query = (agg.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    last = _last_committed_batch(spark, checkpoint)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(ws.committed(f"{name}/snapshots/b{last:012d}"))


def run_append(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Append a stream to a file-sink table until drained; return the table."""
    out, checkpoint = ws.path(f"{name}/table"), ws.path(f"{name}/checkpoint")
    query = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return ws.spark.read.schema(df.schema).parquet(out)


def rating_histogram(spark: SparkSession, folder: str, glob: str = "ratings.parquet") -> DataFrame:
    """Running count of rows per rating value (null and off-scale included)."""
    ws = _workspace(spark, folder, glob)
    s = stream_files(spark, folder, glob, RATINGS_SCHEMA)
    agg = s.groupBy("rating").agg(F.count(F.lit(1)).alias("quantity"))
    snap = run_snapshots(agg, ws, "rating_histogram", "rating double, quantity bigint")
    return snap.select("rating", "quantity", is_valid_rating("rating").alias("valid"))


def weekly_trend(spark: SparkSession, folder: str, glob: str = "ratings.parquet") -> DataFrame:
    """Mean valid rating per rounded week, late rows included."""
    ws = _workspace(spark, folder, glob)
    s = stream_files(spark, folder, glob, RATINGS_SCHEMA)
    agg = (s.where(is_valid_rating("rating") & F.col("ts").isNotNull())
           .groupBy(round_to_week("ts").alias("week"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    snap = run_snapshots(agg, ws, "weekly_trend", "week timestamp, n bigint, total double")
    return snap.select("week", "n", (F.col("total") / F.col("n")).alias("rating"))


def item_stats(spark: SparkSession, folder: str, glob: str = "ratings.parquet") -> DataFrame:
    """Per item: count, sum and mean of valid ratings and the latest timestamp."""
    ws = _workspace(spark, folder, glob)
    s = stream_files(spark, folder, glob, RATINGS_SCHEMA)
    agg = (s.where(is_valid_rating("rating")).groupBy("item_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.max("ts").alias("last_ts")))
    snap = run_snapshots(agg, ws, "item_stats", "item_id bigint, n bigint, total double, last_ts bigint")
    return snap.select("item_id", "n", "total", (F.col("total") / F.col("n")).alias("mean"), "last_ts")


def dedup_ratings(spark: SparkSession, folder: str, glob: str = "ratings.parquet") -> DataFrame:
    """Incoming ratings with exact repeated rows removed, whenever the copies arrive.

    The seen-rows state grows with the distinct rows, partitioned over the
    cluster by the state store (RocksDB keeps it on local disk, checkpointed
    to the shared folder)."""
    ws = _workspace(spark, folder, glob)
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    s = stream_files(spark, folder, glob, RATINGS_SCHEMA)
    return run_append(s.dropDuplicates(["user_id", "item_id", "rating", "ts"]), ws, "dedup_ratings")


def ingest_deliveries(spark: SparkSession, folder: str, glob: str = "archive_lines.parquet") -> DataFrame:
    """Parse archive lines as they arrive: accepted ratings are appended to a
    table and rejected lines to a quarantine, each exactly once."""
    ws = _workspace(spark, folder, glob)
    lines = stream_files(spark, folder, glob, ARCHIVE_LINES_SCHEMA)
    classified = archives.classify_lines(lines)
    ratings = classified.where((F.col("status") == "accepted") & (F.col("member") == archives.RATINGS_MEMBER)).select(
        "archive", "line_no", "user_id", F.col("r_item_id").alias("item_id"), "rating", "ts")
    rejected = classified.where(F.col("status") == "rejected").select("archive", "member", "line_no", "line", "reason")
    run_append(rejected, ws, "ingest_quarantine")
    return run_append(ratings, ws, "ingest_ratings")


def streaming_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value, maintained as ratings arrive."""
    return rating_histogram(spark, data_dir)


def streaming_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per rounded week, maintained as ratings arrive."""
    return weekly_trend(spark, data_dir)


def streaming_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item count, sum, mean and last timestamp, maintained as ratings arrive."""
    return item_stats(spark, data_dir)


def streaming_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings stream with exact repeated rows removed."""
    return dedup_ratings(spark, data_dir)


def streaming_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines parsed as they arrive into typed ratings, exactly once."""
    return ingest_deliveries(spark, data_dir)


# Reference SQL ----------------------------------------------------------------
# DuckDB statements of each stream's final result once every row has arrived,
# over views named ``ratings`` and ``archive_lines``.
_VALID_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"
_WEEK_SQL = ("make_timestamp(CAST(((ts + 43200) - (((ts + 43200) % 604800) + 604800) % 604800 + 259200) "
             "AS BIGINT) * 1000000)")

STREAMING_WEEKLY_TREND_SQL = f"""
SELECT {_WEEK_SQL} AS week, count(*) AS n, avg(rating) AS rating
FROM ratings WHERE rating IN {_VALID_SQL} AND ts IS NOT NULL GROUP BY 1
"""

STREAMING_ITEM_STATS_SQL = f"""
SELECT item_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean, max(ts) AS last_ts
FROM ratings WHERE rating IN {_VALID_SQL} GROUP BY item_id
"""

STREAMING_RATING_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS quantity, coalesce(rating IN {_VALID_SQL}, false) AS valid FROM ratings GROUP BY rating
"""

STREAMING_DEDUP_RATINGS_SQL = "SELECT DISTINCT user_id, item_id, rating, ts FROM ratings"


def _streaming_ingest_sql() -> str:
    from ratinglab.plans.deliveries import PARSE_RATING_LINES_SQL

    return f"SELECT * FROM ({PARSE_RATING_LINES_SQL}) p WHERE rating IN {_VALID_SQL}"


STREAMING_INGEST_DELIVERIES_SQL = _streaming_ingest_sql()
