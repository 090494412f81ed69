"""Uniform shuffle of a table into shards of exact size.

The rows of each input partition are permuted where they lie. How many of them
go to each shard is drawn beforehand as a matrix with fixed row and column
sums (a multivariate hypergeometric draw), so the exchange moves every row
once and fills every shard exactly. A second permutation inside each shard
finishes the shuffle: every order of all rows is equally likely.

Only DataFrame functions are used. The matrix is drawn in two steps, first for
runs of partitions and then, run by run in parallel, for their partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.llm.common import read_table, stored

#: Partitions whose matrix rows are drawn together in one task.
RUN = 1000
#: Cells into which the second permutation splits each shard, so that no task sorts a whole shard.
CELLS = 256


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) that follows from the hashed parts, the same on every retry."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) * F.lit(2.0 ** -53)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 9, taken back by eight factors."""
    y = n + F.lit(9.0)
    product = n + F.lit(1.0)
    for k in range(2, 9):
        product = product * (n + F.lit(float(k)))
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.log(y) - y + F.lit(0.5 * math.log(2 * math.pi)) + series - F.log(product)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """The number of marked items among ``drawn`` out of ``total``, at quantile ``u``.

    Sums the probabilities upwards from nine standard deviations (and nine
    items) below the mean; what lies outside is under one in 10^15.
    """
    def quantile(s: Column) -> Column:
        chance = F.exp(
            _log_factorial(s.K) - _log_factorial(s.lo) - _log_factorial(s.K - s.lo)
            + _log_factorial(s.T - s.K) - _log_factorial(s.n - s.lo) - _log_factorial(s.T - s.K - s.n + s.lo)
            - _log_factorial(s.T) + _log_factorial(s.n) + _log_factorial(s.T - s.n))
        steps = F.when(s.lo < s.hi, F.sequence(s.lo.cast("long"), s.hi.cast("long") - 1)).otherwise(
            F.array().cast("array<bigint>"))

        def step(at: Column, _: Column) -> Column:
            p = at.p * (s.K - at.k) * (s.n - at.k) / ((at.k + 1) * (s.T - s.K - s.n + at.k + 1))
            return F.when(s.u <= at.below, at).otherwise(
                F.struct((at.k + 1).alias("k"), p.alias("p"), (at.below + p).alias("below")))

        return F.aggregate(steps, _let(chance, lambda p: F.struct(s.lo.alias("k"), p.alias("p"), p.alias("below"))),
                           step, lambda at: at.k.cast("long"))

    def bounds(s: Column) -> Column:
        mean = s.n * s.K / s.T
        spread = 9 + 9 * F.sqrt(mean * (1 - s.K / s.T) * (s.T - s.n) / F.greatest(s.T - 1, F.lit(1.0)))
        return _let(F.struct(
            s.T.alias("T"), s.K.alias("K"), s.n.alias("n"), s.u.alias("u"),
            F.greatest(F.lit(0.0), s.n - (s.T - s.K), F.floor(mean - spread).cast("double")).alias("lo"),
            F.least(s.K, s.n, F.ceil(mean + spread).cast("double")).alias("hi")), quantile)

    given = F.struct(total.cast("double").alias("T"), marked.cast("double").alias("K"),
                     drawn.cast("double").alias("n"), u.alias("u"))
    return F.when((marked == 0) | (drawn == 0), F.lit(0).cast("long")).otherwise(_let(given, bounds))


def _deal(sources: Column, room: Column, shards: int, seed: int, salt: str) -> Column:
    """Rows of the matrix for ``sources`` (id, n): array of (id, counts), filling ``room`` exactly."""
    none = F.array().cast("array<bigint>")

    def row(left: Column, source: Column) -> Column:
        def cell(at: Column, j: Column) -> Column:
            space = F.get(left, j)
            x = hypergeometric(at.T, space, at.n, _uniform(F.lit(seed), F.lit(salt), source.id, j))
            return _let(x, lambda x: F.struct(
                (at.T - space).alias("T"), (at.n - x).alias("n"), F.concat(at.x, F.array(x)).alias("x")))

        total = F.aggregate(left, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)),
                           F.struct(total.alias("T"), source.n.alias("n"), none.alias("x")), cell, lambda at: at.x)

    def deal(at: Column, source: Column) -> Column:
        return _let(row(at.room, source), lambda x: F.struct(
            F.zip_with(at.room, x, lambda a, b: a - b).alias("room"),
            F.concat(at.rows, F.array(F.struct(source.id.alias("id"), x.alias("x")))).alias("rows")))

    start = F.struct(room.alias("room"), F.array().cast("array<struct<id:bigint,x:array<bigint>>>").alias("rows"))
    return F.aggregate(sources, start, deal, lambda at: at.rows)


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """(part, counts): how many rows of each partition go to each shard.

    ``sizes`` has (part bigint, n bigint). Row sums are the partition sizes;
    column sums are the shard sizes, at most one apart.
    """
    listed = F.sort_array(F.collect_list(F.struct(F.col("part").alias("id"), "n")))
    runs = (sizes.groupBy(F.floor(F.col("part") / RUN).alias("run"))
            .agg(F.sum("n").alias("n"), listed.alias("parts")))
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: F.floor(F.col("n") / shards) + F.when(
        j < F.col("n") % shards, 1).otherwise(0))
    dealt = (runs.agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct(F.col("run").alias("id"), "n"))).alias("runs"))
             .select(F.explode(_deal(F.col("runs"), room, shards, seed, "run")).alias("row"))
             .select(F.col("row.id").alias("run"), F.col("row.x").alias("room")))
    return (runs.select("run", "parts").join(dealt, "run")
            .select(F.explode(_deal(F.col("parts"), F.col("room"), shards, seed, "part")).alias("row"))
            .select(F.col("row.id").alias("part"), F.col("row.x").alias("counts")))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """All rows of ``df`` in uniformly random order, cut into shards of equal size.

    Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in its
    shard); columns of ``df`` with these names are replaced. Shard sizes are at
    most one apart. Rows are never looked at, so nulls, equal rows and long
    texts are dealt like any others; an empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = stored(
        df.select(F.struct(*kept, F.lit(0).alias("__")).alias("row"), F.rand(seed).alias("at"))
        .sortWithinPartitions("at").select("row", F.monotonically_increasing_id().alias("at")), "permuted")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    matrix = communication_matrix(rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")), shards, seed)
    # A row's shard: how many of the partition's running totals lie at or below its place.
    shard = F.aggregate("counts", F.struct(F.lit(0).alias("j"), F.lit(0).cast("long").alias("to")), lambda a, n: F.struct(
        (a.j + F.when(a.to + n <= F.col("place"), 1).otherwise(0)).alias("j"), (a.to + n).alias("to")), lambda a: a.j)
    sent = (rows.select("row", "at", part.alias("part"), place.alias("place")).join(matrix, "part")
            .select("row", "at", shard.alias("shard"), _uniform(F.lit(seed), F.lit("order"), "at").alias("u"))
            .withColumn("cell", F.floor(F.col("u") * CELLS)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sent.groupBy("shard", "cell").agg(F.count("*").alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "cell").orderBy("u", "at")
    return (sent.withColumn("k", F.row_number().over(inside)).join(starts, ["shard", "cell"])
            .select("row.*", F.col("shard").cast("int").alias("shard"),
                    (F.col("start") + F.col("k") - 1).cast("long").alias("slot")).drop("__"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of a uniform shuffle; counts are at most one apart.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(documents, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
