"""Attach item attributes and derived keys to rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.columns import extract_release_year, round_to_week


def enrich(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every rating row, repeats kept, with title, genres, week and release year.

    A left join keeps ratings of items missing from the catalogue (title and
    genres null). The catalogue is one row per item; Spark broadcasts it when
    its measured size is small and falls back to a shuffle join (with skew
    splitting for a hot item) when it is not.
    """
    items = catalogue.select("item_id", "title", "genres")
    return (
        ratings.join(items, "item_id", "left")
        .select(
            *ratings.columns, "title", "genres",
            round_to_week("ts").alias("week"),
            extract_release_year("title").alias("release_year"),
        )
    )
