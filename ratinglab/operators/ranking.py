"""Places of rows in a total order, without sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: monotonically_increasing_id() holds the partition above this many bits, and the place in it below.
_PLACE_BITS = 33


def numbered(df: DataFrame, order: list[Column], write: Callable[[DataFrame], DataFrame], name: str = "place") -> DataFrame:
    """``df`` with ``name``, each row's place in ``order``, gapless from 0.

    The sorted rows are written, so that their partitions stay as they are;
    the partitions' sizes then tell where each one starts.
    """
    rows = write(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _PLACE_BITS)
    # One row for each partition of the sort.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1)
    return rows.withColumn("_part", part).join(starts, "_part").select(*df.columns, place.alias(name))
