"""Local quadratic regression (LOESS) through a series of points.

At each of ``grid`` equally spaced x values, a weighted least-squares quadratic
is fitted over the nearest ``span`` share of the points, with tricube weights
on distance / (largest distance among them). The band is fit -/+ z standard
errors; the residual scale comes from the same fit at every point of the series.

A series has one point per week or the like, so it is small and every task gets
all of it; the places to fit are spread over the tasks. A few wrong timestamps
can stretch the grid far beyond nearly all points, where double precision loses
every digit of the normal equations. They are solved with 60 digits instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = 60


def local_fit(xs: np.ndarray, ys: np.ndarray, q: int, at: float) -> tuple[float, float, float] | None:
    """Fit at ``at`` over its ``q`` nearest points: value, squared norm of the smoothing weights, weight of ``at`` itself.

    None when the points with weight do not determine a quadratic.
    """
    near = np.argsort(np.abs(xs - at), kind="stable")[:q]
    with localcontext() as context:
        context.prec = DIGITS
        centre = Decimal(float(at))
        offsets = [Decimal(float(x)) - centre for x in xs[near]]
        reach = max(abs(t) for t in offsets) or Decimal(1)
        S, T, Y = [Decimal(0)] * 5, [Decimal(0)] * 5, [Decimal(0)] * 3
        for offset, y in zip(offsets, ys[near]):
            t = offset / reach
            w = (1 - abs(t) ** 3) ** 3
            if not w:
                continue
            y, power = Decimal(float(y)), w
            for k in range(5):
                S[k] += power
                T[k] += power * w
                if k < 3:
                    Y[k] += power * y
                power *= t
        first = (S[2] * S[4] - S[3] * S[3], S[2] * S[3] - S[1] * S[4], S[1] * S[3] - S[2] * S[2])
        det = S[0] * first[0] + S[1] * first[1] + S[2] * first[2]
        if det <= S[0] ** 3 * Decimal(10) ** (10 - DIGITS):
            return None
        a, b, c = (f / det for f in first)
        norm = a * a * T[0] + b * b * T[2] + c * c * T[4] + 2 * (a * b * T[1] + a * c * T[2] + b * c * T[3])
        return float(a * Y[0] + b * Y[1] + c * Y[2]), float(norm), float(a)


def loess(points: DataFrame, x: str, y: str, grid: int = 80, span: float = 0.75, z: float = 1.96) -> DataFrame:
    """(point, x, fit, lower, upper) at ``grid`` values from min(x) to max(x); ``points`` has one row per x."""
    spark = points.sparkSession
    schema = "point int, x double, fit double, lower double, upper double"
    series = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).toPandas().sort_values(["x", "y"])
    n = len(series)
    if not n:
        return spark.createDataFrame([], schema)
    xs, ys = series["x"].to_numpy(), series["y"].to_numpy()
    q = max(min(int(math.floor(span * n + 1e-9)), n), 1)
    places = np.concatenate([np.linspace(xs[0], xs[-1], grid), xs])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [local_fit(xs, ys, q, places[i]) or (None, None, None) for i in batch["id"]]
            yield pd.DataFrame({"id": batch["id"], **{c: [f[k] for f in found] for k, c in enumerate(("fit", "norm", "own"))}})

    fits = (spark.range(len(places)).repartition(min(len(places), 32), "id")
            .mapInPandas(fit, "id long, fit double, norm double, own double").toPandas().sort_values("id"))
    at_points = fits.iloc[grid:].reset_index(drop=True)
    known = at_points["fit"].notna()
    rss = ((ys - at_points["fit"])[known] ** 2).sum()
    freedom = (1 - 2 * at_points["own"] + at_points["norm"])[known].sum()
    scale = math.sqrt(rss / freedom) if freedom > 1e-9 else 0.0
    rows = []
    for point, (value, norm) in enumerate(zip(fits["fit"][:grid], fits["norm"][:grid])):
        lost = value is None or math.isnan(value)
        band = 0.0 if lost else z * scale * math.sqrt(max(norm, 0.0))
        rows.append((point + 1, float(places[point]), *((None,) * 3 if lost else (value, value - band, value + band))))
    return spark.createDataFrame(rows, schema)
