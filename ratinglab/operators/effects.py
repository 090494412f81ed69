"""Additive effect models fitted by one forward pass of shrunken group means.

For ordered keys k1..km and a penalty L, on the training rows::

    r0          = rating - mu
    effect_j(v) = sum of r(j-1) over rows with kj = v / (rows with kj = v + L)
    rj          = r(j-1) - effect_j(kj)
    prediction  = mu + sum_j effect_j(kj)

Earlier effects are never refitted, so the key order matters. Several
penalties are fitted in the same pass, one effect column per penalty, since
the group sums and counts they divide do not depend on the penalty.

Each step is a partial-then-final aggregate on its key, never a window, so a
hot item or user is combined map-side instead of landing in one task. Effect
tables are written and read back, which keeps every plan linear in the number
of effects. Once the remaining keys are low-cardinality (week, genres,
release year) the training rows are summed per combination of those keys, and
the later steps run on that small table with row counts as weights; this is
exact, because every later residual sum is a sum over such combinations.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _identity(name: str, df: DataFrame) -> DataFrame:
    return df


def effect_col(p: int) -> str:
    return f"e_{p}"


@dataclass
class AdditiveModel:
    """mu plus one effect table per key: ``(<key>, n, e_0, e_1, ...)``, one
    effect column for each penalty that is fitted so far."""

    mu: float | None
    n_train: int
    keys: list[str]
    penalties: list[float]
    tables: list[DataFrame] = field(default_factory=list)
    _null_keys: dict[int, bool] = field(default_factory=dict, repr=False)

    def penalty_index(self, penalty: float) -> int:
        for i, p in enumerate(self.penalties):
            if abs(p - penalty) < 1e-12:
                return i
        raise KeyError(penalty)

    def attach(self, rows: DataFrame, j: int, penalties: Iterable[int], prefix: str) -> DataFrame:
        """``rows`` with effect ``j`` at the given penalty indices, null where the key value has none.

        Without an effect of null, plain equality does: rows that another join
        on this key has brought together then need not be shuffled again.
        """
        key, table = self.keys[j], self.tables[j]
        if j not in self._null_keys:
            self._null_keys[j] = isinstance(table.schema[key].dataType, StructType) or not table.where(F.col(key).isNull()).isEmpty()
        effects = table.select(F.col(key).alias("_k"), *[F.col(effect_col(p)).alias(f"{prefix}{effect_col(p)}") for p in penalties])
        same = rows[key].eqNullSafe(effects["_k"]) if self._null_keys[j] else rows[key] == effects["_k"]
        return rows.join(effects, same, "left").drop("_k")


def fit_additive(train: DataFrame, keys: list[str], penalties: list[float], rating: str = "rating",
                 compress_from: int | None = None, materialize=_identity,
                 start: AdditiveModel | None = None, depths: list[int] | None = None) -> AdditiveModel:
    """Fit effects for ``keys`` in order, for every penalty at once.

    Rows with a null rating are not used. ``compress_from`` is the first step
    whose keys and all later ones are low-cardinality (default 2 when there
    are more than two keys). ``materialize(name, df)`` writes a table and
    reads it back. ``start`` is a model of the same rows and penalties by the
    first keys, whose effects are taken over. ``depths`` has the number of
    effects that each penalty is needed for, all by default; rows then carry no
    residuals of a penalty beyond its last effect.
    """
    rows = train.where(F.col(rating).isNotNull()).select(*keys, F.col(rating).alias("_r"))
    if start is None:
        mu, n = materialize("mu", rows.agg(F.avg("_r").alias("mu"), F.count(F.lit(1)).alias("n"))).collect()[0]
    else:
        mu, n = start.mu, start.n_train
    model = AdditiveModel(mu=mu, n_train=n, keys=list(keys), penalties=list(penalties))
    if mu is None:
        return model
    depths = depths or [len(keys)] * len(penalties)

    def fitted(j: int) -> list[int]:
        """Indices of the penalties that effect ``j`` is fitted for."""
        return [p for p, depth in enumerate(depths) if depth > j]

    if compress_from is None:
        compress_from = 2 if len(keys) > 2 else len(keys)

    def residuals(upto: int) -> DataFrame:
        """Training rows with w = 1 and s_p = r(upto) for each penalty p that effect ``upto`` needs."""
        P = fitted(upto)
        base = rows.select(*keys, F.lit(1).cast("long").alias("_w"), *[(F.col("_r") - F.lit(mu)).alias(f"s_{p}") for p in P])
        for j in range(upto):
            base = model.attach(base, j, P, "t_")
            base = base.select(*keys, "_w", *[(F.col(f"s_{p}") - F.col(f"t_{effect_col(p)}")).alias(f"s_{p}") for p in P])
        return base

    compressed, first = None, 0
    if start is not None:
        for j, table in enumerate(start.tables):
            model.tables.append(materialize(f"effect_{j}_{keys[j]}", table))
    for j in range(len(model.tables), len(keys)):
        key, P = keys[j], fitted(j)
        if j < compress_from:
            base = residuals(j)
        else:
            if compressed is None:
                later = keys[j:]
                compressed = materialize(
                    f"combos_{j}",
                    residuals(j).groupBy(*later).agg(F.sum("_w").alias("_w"), *[F.sum(f"s_{p}").alias(f"s_{p}") for p in P]),
                )
                first = j
            # The effects found since are small tables, so the combinations are not written again for them.
            base = compressed
            for i in range(first, j):
                base = model.attach(base, i, P, "t_")
                base = base.select(*keys[first:], "_w",
                                   *[(F.col(f"s_{p}") - F.col("_w") * F.col(f"t_{effect_col(p)}")).alias(f"s_{p}") for p in P])
        table = base.groupBy(key).agg(
            F.sum("_w").alias("n"),
            *[(F.sum(f"s_{p}") / (F.sum("_w") + F.lit(float(penalties[p])))).alias(effect_col(p)) for p in P],
        )
        model.tables.append(materialize(f"effect_{j}_{key}", table))
    return model


def predict(model: AdditiveModel, rows: DataFrame, variants: dict[str, tuple[int, int]]) -> DataFrame:
    """Add one prediction column per variant ``name -> (number of effects, penalty index)``.

    A key value without an effect gives a null prediction; predictions are
    not clipped to the rating scale.
    """
    needed = max([m for m, _ in variants.values()] + [0])
    out = rows
    for j in range(needed):
        out = model.attach(out, j, sorted({p for m, p in variants.values() if m > j}), f"x{j}_")
    preds = []
    for name, (m, p) in variants.items():
        expr: Column = F.lit(model.mu).cast("double")
        for j in range(m):
            expr = expr + F.col(f"x{j}_{effect_col(p)}")
        preds.append(expr.alias(name))
    return out.select(*rows.columns, *preds)


def predict_any(model: AdditiveModel, rows: DataFrame, penalty: float, keys: list[str] | None = None) -> DataFrame:
    """Add ``prediction`` and ``unseen`` to rows that the model need not know.

    A key value without an effect (a null included) adds 0, which is what the
    penalised formula gives for no rows; ``unseen`` counts these. ``keys`` are
    the effects to use, all by default. Without training rows there is no mean
    to start from, and the prediction is null.
    """
    out, p = rows, model.penalty_index(penalty)
    value, unseen = F.lit(model.mu).cast("double"), F.lit(0)
    for j in range(len(model.tables)):
        if keys is None or model.keys[j] in keys:
            out = model.attach(out, j, [p], f"x{j}_")
            found = F.col(f"x{j}_{effect_col(p)}")
            value, unseen = value + F.coalesce(found, F.lit(0.0)), unseen + F.when(found.isNull(), 1).otherwise(0)
    return out.select(*rows.columns, value.alias("prediction"), unseen.cast("int").alias("unseen"))


def rmse_columns(truth: str, prediction: str, prefix: str = "") -> list[Column]:
    """Aggregates n, n_missing and rmse; rmse is null when any prediction is null."""
    t, p = F.col(truth), F.col(prediction)
    n = F.count(F.lit(1))
    missing = F.sum(F.when(p.isNull() | t.isNull(), 1).otherwise(0))
    mse = F.avg(F.pow(t - p, 2))
    return [
        n.alias(f"{prefix}n"),
        F.coalesce(missing, F.lit(0)).cast("long").alias(f"{prefix}n_missing"),
        F.when((missing == 0) & (n > 0), F.sqrt(mse)).alias(f"{prefix}rmse"),
    ]


def rmse(df: DataFrame, truth: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: n, n_missing and the root mean squared error."""
    return df.agg(*rmse_columns(truth, prediction))
