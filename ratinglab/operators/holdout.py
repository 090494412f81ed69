"""Repeatable stratified holdouts.

A holdout draws ``ceil(p * n)`` rows from each stratum of the target, the rows
with the smallest seeded MD5 of their row id. Rows drawn whose user or item
would be unseen in training are either given back to training or dropped.

Nothing here sends a whole stratum to one task. Rows are counted per
(stratum, hash prefix); running totals over that small table find, per
stratum, the prefix bucket where the draw stops; only the rows of that one
bucket are ranked, to find the last row drawn. Every other row is compared with
that one where it stands. The chosen rows are exactly those of a full sort.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratinglab.functions.columns import rating_text

KEY_COLUMNS = ["user_id", "item_id", "rating", "ts"]

# Copies of one row above this count are numbered in parallel chunks.
COPY_CHUNK = 1 << 16


def row_id() -> Column:
    """The id ``user-item-rating-ts-copy`` of a row with KEY_COLUMNS and its ``copy`` number."""
    return F.concat_ws(
        "-", F.col("user_id").cast("string"), F.col("item_id").cast("string"),
        rating_text("rating"), F.coalesce(F.col("ts").cast("string"), F.lit("null")),
        F.col("copy").cast("string"),
    )


def with_row_ids(ratings: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Give each row its ``copy`` number among identical rows, from 1, and its :func:`row_id`.

    Identical rows are counted with a partial aggregate and then regenerated,
    so a group of copies never has to sit in one task; very large groups are
    regenerated in chunks spread over the cluster.
    """
    counts = ratings.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    # Nearly every row is unique: it keeps k = 1 without building an array.
    single = counts.where(F.col("_copies") == 1).select(*KEY_COLUMNS, F.lit(1).cast("long").alias("copy"))
    small = counts.where((F.col("_copies") > 1) & (F.col("_copies") <= chunk)).select(
        *KEY_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("copy")
    )
    big = (
        counts.where(F.col("_copies") > chunk)
        .select(
            *KEY_COLUMNS, "_copies",
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk).cast("long"))).alias("_chunk"),
        )
        .repartition(*KEY_COLUMNS, "_chunk")
        .select(
            *KEY_COLUMNS,
            F.explode(F.sequence(F.col("_chunk") * chunk + 1,
                                 F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk))).alias("copy"),
        )
    )
    keyed = single.unionByName(small).unionByName(big)
    return keyed.select(row_id().alias("row_id"), *KEY_COLUMNS, "copy")


def quantile_breaks(rows: DataFrame, value: str = "rating") -> list[float]:
    """Distinct 0/25/50/75/100% quantiles (linear interpolation) of ``value``.

    Spark's exact percentile keeps one counter per distinct value, so this is
    a small aggregate for a rating scale.
    """
    return _breaks_and_count(rows, value)[0]


def _breaks_and_count(rows: DataFrame, value: str) -> tuple[list[float], int]:
    r = rows.agg(F.percentile(F.col(value), F.array(*[F.lit(p) for p in (0.0, 0.25, 0.5, 0.75, 1.0)])).alias("q"),
                 F.count(F.col(value)).alias("n")).collect()[0]
    if r["q"] is None:
        return [], 0
    return sorted(set(float(x) for x in r["q"])), int(r["n"])


def prefix_length(rows_per_stratum: int) -> int:
    """Hex digits of the hash prefix that splits a stratum into buckets.

    About sqrt(n) buckets of about sqrt(n) rows each: the running totals run
    over the buckets and the final ranking over the rows of one bucket, so
    both stay near sqrt(n) rows per stratum (a million at 10^12 rows).
    """
    if rows_per_stratum <= 1:
        return 1
    return max(1, min(8, round(math.log(math.sqrt(rows_per_stratum), 16))))


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """Right-closed bins over ``breaks``; the lowest bin also holds its lower end."""
    if len(breaks) <= 2:
        return F.lit(1)
    expr = None
    for i, b in enumerate(breaks[1:-1], start=1):
        cond = value <= F.lit(b)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(breaks) - 1))


def stratum_bounds(breaks: list[float]) -> list[tuple[int, float, float]]:
    if len(breaks) == 1:
        return [(1, breaks[0], breaks[0])]
    return [(i, breaks[i - 1], breaks[i]) for i in range(1, len(breaks))]


def _by_stratum(values: dict[int, object], cast: str) -> Column:
    """A per-stratum constant as a CASE expression (at most four strata)."""
    expr = None
    for k, v in values.items():
        cond = F.col("stratum") == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return (expr if expr is not None else F.lit(None)).cast(cast)


def stratified_draw(rows: DataFrame, fraction: float | str | Decimal, seed, id_col: str = "row_id",
                    value: str = "rating", prefix_len: int | None = None) -> DataFrame:
    """Flag the drawn rows: per stratum the first ``ceil(fraction * n)`` by
    (md5(seed:id), id); ids are unique. Adds ``stratum``, ``stratum_lower``,
    ``stratum_upper`` and ``drawn``.

    Rows are counted per (stratum, hash prefix); running totals over that
    table give, per stratum, the prefix bucket where the draw stops and how
    many of its rows are still needed. Only that bucket's rows are ranked, for
    the last one drawn. Its hash enters the plan as a constant, so that
    ``drawn`` is one comparison within each row."""
    breaks, n = _breaks_and_count(rows, value)
    if not breaks:
        return rows.select("*", F.lit(None).cast("int").alias("stratum"),
                           F.lit(None).cast("double").alias("stratum_lower"),
                           F.lit(None).cast("double").alias("stratum_upper"),
                           F.lit(False).alias("drawn"))
    bounds = stratum_bounds(breaks)
    if prefix_len is None:
        prefix_len = prefix_length(n // len(bounds))
    frac = F.lit(Decimal(str(fraction)))
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col)))
    keyed = rows.select("*", stratum_of(F.col(value), breaks).alias("stratum"), h.alias("_h")) \
        .withColumn("_bucket", F.substring("_h", 1, prefix_len))

    per_bucket = keyed.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("stratum")
    cuts = (
        per_bucket
        .withColumn("_cum", F.sum("_c").over(running))
        .withColumn("_n", F.sum("_c").over(whole))
        .withColumn("_m", F.ceil(F.col("_n") * frac).cast("long"))
        .where((F.col("_cum") - F.col("_c") < F.col("_m")) & (F.col("_cum") >= F.col("_m")))
        .select("stratum", "_bucket", (F.col("_m") - (F.col("_cum") - F.col("_c"))).alias("_need"))
        .collect()
    )
    cut = _by_stratum({r["stratum"]: r["_bucket"] for r in cuts}, "string")
    need = _by_stratum({r["stratum"]: r["_need"] for r in cuts}, "long")
    order = Window.partitionBy("stratum").orderBy("_h", id_col)
    last = (keyed.where(F.col("_bucket") == cut).select("stratum", "_h", id_col).withColumn("_at", F.row_number().over(order))
            .where(F.col("_at") == need).collect())
    # A stratum without a last row draws nothing (fraction 0).
    drawn = F.col("_h") <= _by_stratum({r["stratum"]: r["_h"] for r in last}, "string")
    return keyed.withColumns({
        "stratum_lower": _by_stratum({k: lo for k, lo, _ in bounds}, "double"),
        "stratum_upper": _by_stratum({k: hi for k, _, hi in bounds}, "double"),
        "drawn": F.coalesce(drawn, F.lit(False)),
    }).drop("_h", "_bucket")


def mark_seen(drawn: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``seen``: the drawn row's user and item both occur among the undrawn of all ``rows``.

    They do if they have more rows than drawn ones, so the undrawn rows need not be told apart for it.
    """
    for key in ("user_id", "item_id"):
        taken = drawn.groupBy(key).agg(F.count(F.lit(1)).alias("_taken"))
        left = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).join(taken, key).where("_n > _taken")
        drawn = drawn.join(left.select(key, F.lit(True).alias(f"_{key}_seen")), key, "left")
    return (drawn.withColumn("seen", F.coalesce(F.col("_user_id_seen") & F.col("_item_id_seen"), F.lit(False)))
            .drop("_user_id_seen", "_item_id_seen"))


def stratified_holdout(rows: DataFrame, fraction, seed, give_back: bool, holdout_label: str,
                       id_col: str = "row_id", value: str = "rating", materialize=None) -> DataFrame:
    """Split ``rows`` into 'train' and ``holdout_label``.

    Drawn rows with an unseen user or item go back to 'train' when
    ``give_back``; otherwise they get the split 'dropped'. Keeps the columns
    ``stratum``, ``stratum_lower``, ``stratum_upper`` and ``drawn`` for reports.
    ``materialize(name, df)`` writes and reads back the drawn rows, which are
    read several times.
    """
    flagged = stratified_draw(rows, fraction, seed, id_col=id_col, value=value)
    drawn = flagged.where(F.col("drawn"))
    if materialize is not None:
        drawn = materialize("drawn", drawn)
    undrawn = flagged.where(~F.col("drawn")).withColumn("seen", F.lit(None).cast("boolean"))
    drawn = mark_seen(drawn, rows)
    drawn = drawn.withColumn(
        "split", F.when(F.col("seen"), F.lit(holdout_label)).otherwise(F.lit("train" if give_back else "dropped")))
    undrawn = undrawn.withColumn("split", F.lit("train"))
    return undrawn.unionByName(drawn.select(*undrawn.columns))
