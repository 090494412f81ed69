"""Shared intermediates of the analysis, written once per set of input tables.

``Analysis(spark, data_dir)`` builds the enriched rows, the outer and inner
holdouts and the fitted models on first use and writes each to the workspace;
every later job in the same or a later run reads them back. A run stopped
part-way resumes from the tables already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions.columns import extract_release_year, is_valid_rating, round_to_week
from ratinglab.operators.effects import AdditiveModel, fit_additive
from ratinglab.operators.enrich import enrich
from ratinglab.operators.holdout import KEY_COLUMNS, row_id, stratified_holdout, with_row_ids
from ratinglab.session import ensure_checkpoint_dir
from ratinglab.sources.tables import read_catalogue, read_ratings, table_path
from ratinglab.workspace import Workspace, fingerprint

OUTER_SEED, OUTER_FRACTION = 1, "0.1"
INNER_SEED, INNER_FRACTION = 755, "0.2"

SPLIT_COLUMNS = ["row_id", "user_id", "item_id", "rating", "ts", "title", "genres", "week", "release_year"]
ITEM_COLUMNS = {"title", "genres", "release_year"}
MODEL_KEYS = ["item_id", "user_id", "week", "genres", "release_year"]


class Analysis:
    """Lazily built, written intermediates for one folder of stored tables."""

    def __init__(self, spark: SparkSession, data_dir: str, ratings: DataFrame | None = None,
                 catalogue: DataFrame | None = None, key: str | None = None):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._ratings = ratings
        self._catalogue = catalogue
        if key is None:
            key = fingerprint(spark, "analysis-v5", paths=(table_path(data_dir, "ratings"), table_path(data_dir, "catalogue")))
        self.ws = Workspace(spark, key)
        self._models: dict = {}

    # stored inputs -------------------------------------------------------
    def ratings(self) -> DataFrame:
        if self._ratings is None:
            self._ratings = read_ratings(self.spark, self.data_dir)
        return self._ratings

    def catalogue(self) -> DataFrame:
        if self._catalogue is None:
            self._catalogue = read_catalogue(self.spark, self.data_dir)
        return self._catalogue

    def materializer(self, prefix: str):
        return lambda name, df: self.ws.table(f"{prefix}/{name}", lambda: df)

    # derived rows --------------------------------------------------------
    def enriched(self) -> DataFrame:
        """Every ratings row with title, genres, week and release year (not written)."""
        return enrich(self.ratings(), self.catalogue())

    def items(self) -> DataFrame:
        """What is known of each catalogue item; a small table that readers of the splits join."""
        return self.ws.table("items", lambda: self.catalogue().select(
            "item_id", "title", "genres", extract_release_year("title").alias("release_year")))

    def described(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        """``columns`` of split rows; the catalogue is joined only where one of them comes from it."""
        if "week" in columns:  # before the join, which then moves weeks instead of times
            rows = rows.withColumn("week", round_to_week("ts"))
        if ITEM_COLUMNS & set(columns):
            rows = rows.join(self.items(), "item_id", "left")
        return rows.select(*[row_id().alias(c) if c == "row_id" else c for c in columns])

    def keyed(self) -> DataFrame:
        """Valid-rating rows with their copy numbers, written once; the row ids that follow from them are not stored."""
        return self.ws.table("keyed", lambda: with_row_ids(self.ratings().where(is_valid_rating("rating"))).drop("row_id"))

    def _split(self, name: str, rows: DataFrame, fraction: str, seed: int, **how) -> DataFrame:
        def named(df: DataFrame) -> DataFrame:
            return df.withColumn("row_id", row_id())
        return stratified_holdout(
            named(rows), fraction, seed, materialize=lambda part, df: named(self.ws.table(f"{name}_work/{part}", lambda: df.drop("row_id"))),
            **how).drop("row_id")

    def outer(self) -> DataFrame:
        """The outer 90/10 split (seed 1): 'train' and 'validation'; drawn rows
        with an unseen user or item return to training. Written with one
        folder per split, so each side is read without scanning the other,
        and without row ids, titles, genres, weeks and years, which readers add."""
        return self.ws.table("outer", lambda: self._split(
            "outer", self.keyed(), OUTER_FRACTION, OUTER_SEED, give_back=True, holdout_label="validation"), partition_by=["split"])

    def inner(self) -> DataFrame:
        """The inner 80/20 split (seed 755) of the outer training rows: 'train',
        'test' and 'dropped' (drawn rows with an unseen user or item)."""
        return self.ws.table("inner", lambda: self._split(
            "inner", self.outer_train(*KEY_COLUMNS, "copy"), INNER_FRACTION, INNER_SEED, give_back=False, holdout_label="test"),
            partition_by=["split"])

    def _side(self, split: DataFrame, side: str, columns: tuple[str, ...]) -> DataFrame:
        return self.described(split.where(F.col("split") == side), list(columns) or SPLIT_COLUMNS)

    # The sides of both splits, with the named columns or all SPLIT_COLUMNS.
    def outer_train(self, *columns: str) -> DataFrame:
        return self._side(self.outer(), "train", columns)

    def validation(self, *columns: str) -> DataFrame:
        return self._side(self.outer(), "validation", columns)

    def inner_train(self, *columns: str) -> DataFrame:
        return self._side(self.inner(), "train", columns)

    def inner_test(self, *columns: str) -> DataFrame:
        return self._side(self.inner(), "test", columns)

    # models --------------------------------------------------------------
    def model(self, side: str, keys: list[str], penalties: list[float],
              start: AdditiveModel | None = None, depths: list[int] | None = None) -> AdditiveModel:
        """The additive model of the 'inner' or 'outer' training rows.

        ``start`` is a model of the first keys at the same penalties, to go on from;
        ``depths`` has the number of effects that each penalty is needed for, if not all.

        It is fitted once. A later session loads the stored mean and effect
        tables and needs neither the splits nor the ratings for that."""
        tag = f"model_{side}_{'-'.join(k[:4] for k in keys)}_{'-'.join(repr(float(p)) for p in penalties)}"
        if depths:
            tag += f"_upto_{'-'.join(map(str, depths))}"
        if tag not in self._models:
            self._models[tag] = self._stored_model(tag, keys, penalties) or self._fitted_model(
                tag, side, keys, penalties, start, depths)
        return self._models[tag]

    def _stored_model(self, tag: str, keys: list[str], penalties: list[float]) -> AdditiveModel | None:
        about = self.ws.existing(f"{tag}/about")
        if about is None:
            return None
        mean = about.first()
        tables = [self.ws.existing(f"{tag}/effect_{j}_{key}") for j, key in enumerate(keys)] if mean["mu"] is not None else []
        return AdditiveModel(mean["mu"], mean["n"], list(keys), list(penalties), tables)

    def _fitted_model(self, tag: str, side: str, keys: list[str], penalties: list[float],
                      start: AdditiveModel | None, depths: list[int] | None) -> AdditiveModel:
        train = (self.inner_train if side == "inner" else self.outer_train)("rating", *keys)
        model = fit_additive(train, keys, penalties, start=start, depths=depths, materialize=self.materializer(tag))
        # Written last, this marks the model as whole.
        self.ws.write_once(f"{tag}/about", self.spark.createDataFrame([(model.mu, model.n_train)], "mu double, n long"))
        return model
