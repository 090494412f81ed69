"""Heavy hitters in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values whose counts a sketch keeps. Estimates are off by less than 1 in 2000 of all rows.
TRACKED = 10_000


def top_items(df: DataFrame, key: str = "item_id", k: int = 20, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` largest estimated counts, rank 1 the largest, ties by lower key; rows without a key don't count."""
    counted = (df.where(F.col(key).isNotNull())
               .agg(F.expr(f"approx_top_k(`{key}`, {tracked}, {tracked})").alias("top"))
               .select(F.inline("top")).select(F.col("item").alias(key), F.col("count").alias("n")))
    order = [F.col("n").desc(), F.col(key).asc()]
    return counted.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, F.col("n").cast("long"))
