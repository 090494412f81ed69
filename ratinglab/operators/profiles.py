"""Group profiles and distinct counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def group_mean_error(rows: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Per key (null a group): n, mean, se = sample sd / sqrt(n) (null for one
    row) and mean -/+ 2 se. One partial-then-final aggregate."""
    v = F.col(value)
    out = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_sd"))
    se = F.when(F.col("n") > 1, F.col("_sd") / F.sqrt(F.col("n")))
    return out.select(key, "n", "mean", se.alias("se")).select(
        key, "n", "mean", "se", (F.col("mean") - 2 * F.col("se")).alias("lower"), (F.col("mean") + 2 * F.col("se")).alias("upper"))


def rank_by(df: DataFrame, stat: str, label: str) -> DataFrame:
    """Number rows 1, 2, ... by ``stat`` ascending, ties by ``label``.

    Used on aggregated rows only (one per category), so the single ordered
    window is small."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col(stat).asc_nulls_last(), F.col(label).asc_nulls_first())))


def seeded_sample(df: DataFrame, k: int, key: str, seed: int = 1) -> DataFrame:
    """k rows drawn uniformly without replacement (all when fewer), by a seeded
    hash order of a unique key; repeatable across runs and partitionings."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("\u0000null"))))
    return df.orderBy(h, F.col(key).asc_nulls_first()).limit(k)


def distinct_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct values per column, null counted as one value when present.

    Each column is read and combined on its own. Whole numbers are marked in
    bitmaps of 32768 neighbouring values, so a shuffle moves one bit a value
    where they lie close together; other columns move each value once a task."""
    return reduce(DataFrame.unionByName, [_distinct(rows, c).select(F.lit(c).alias("column_name"), "distinct") for c in columns])


def _distinct(rows: DataFrame, column: str) -> DataFrame:
    value = F.col(column)
    if not isinstance(rows.schema[column].dataType, IntegralType):
        return rows.select(column).distinct().agg(F.count(F.lit(1)).alias("distinct"))
    maps = rows.groupBy(F.bitmap_bucket_number(value).alias("_bucket")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(value))).alias("_n"))
    found = F.sum(F.when(F.col("_bucket").isNull(), 1).otherwise(F.col("_n")))
    return maps.agg(F.coalesce(found, F.lit(0)).cast("long").alias("distinct"))


def approx_distinct_counts(rows: DataFrame, columns: list[str], rsd: float = 0.015, exact_below: int = 1000) -> DataFrame:
    """HyperLogLog++ distinct counts per column (null counted as one value).

    ``rsd`` 0.015 gives 2^13 registers per column: a relative standard error
    near 1.2%, so a 5% error is beyond four standard errors, at half the
    merge cost of 2^14 registers.

    Columns whose estimate could be under ``exact_below`` are counted exactly
    in a second pass. Those have few values, so each keeps a set of its
    values, combined map-side, instead of a distinct expansion of the rows."""
    aggs = []
    for c in columns:
        aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"a_{c}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"z_{c}"))
    est = rows.agg(*aggs).collect()[0]
    values = {c: int(est[f"a_{c}"] or 0) + int(est[f"z_{c}"] or 0) for c in columns}
    small = [c for c in columns if values[c] < 2 * exact_below]
    if small:
        exact = rows.agg(*[F.size(F.collect_set(F.col(c))).alias(c) for c in small]).collect()[0]
        for c in small:
            values[c] = int(exact[c]) + int(est[f"z_{c}"] or 0)
    spark = rows.sparkSession
    return spark.createDataFrame([(c, values[c]) for c in columns], "column_name string, distinct bigint")


def box_stats(counts: DataFrame, group: str, value: str = "n") -> DataFrame:
    """Box-plot statistics of ``value`` per ``group`` (null a group).

    Quartiles interpolate linearly between order statistics; whiskers are the
    most extreme values within 1.5 IQR of the quartiles; outliers lie beyond,
    ascending with repeats. Spark's exact percentile keeps one counter per
    distinct value of the group, and the outlier list is bounded by the group."""
    q = counts.groupBy(group).agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(group, "items", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    fences = q.select(F.col(group).alias("_g"), "q1", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    j = counts.join(fences, counts[group].eqNullSafe(fences["_g"]), "inner")
    v = F.col(value)
    outside = (v < F.col("_lo")) | (v > F.col("_hi"))
    w = j.groupBy("_g").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sort_array(F.collect_list(F.when(outside, v))).alias("outliers"))
    return q.join(w, q[group].eqNullSafe(w["_g"]), "inner").select(
        group, "items", "q1", "median", "q3",
        F.col("lower_whisker").cast("long"), F.col("upper_whisker").cast("long"),
        F.col("outliers").cast("array<bigint>"))


def approx_quartiles(counts: DataFrame, group: str, value: str = "n", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group from a mergeable quantile sketch (rank
    error about items / accuracy)."""
    return counts.groupBy(group).agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
        group, "items", F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"))
