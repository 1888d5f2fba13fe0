"""Ordinal regression: ordered classes behind one weighted sum.

The chance of a class up to c is a logistic curve of a threshold less the weighted
features, so classes differ by their thresholds only and keep their order.  The fit
takes damped Newton steps.  Each step is one pass over the examples, which sums the
loss, its gradient and its curvature in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factsift.session import kept

MOST_STEPS = 60


@dataclass
class OrdinalModel:
    weights: list[float]
    thresholds: list[float]

    def prediction(self, features: str = "features") -> Column:
        """The most probable class, the lowest of equals."""
        total = sum((F.lit(w) * F.col(features)[j] for j, w in enumerate(self.weights)), F.lit(0.0))
        upto = [1 / (1 + F.exp(total - F.lit(t))) for t in self.thresholds]
        each = F.array(*(a - b for a, b in zip([*upto, F.lit(1.0)], [F.lit(0.0), *upto], strict=True)))
        return (F.array_position(each, F.array_max(each)) - 1).cast("double")


def _curve(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -700, 700)))


def loss_terms(x: np.ndarray, y: np.ndarray, p: np.ndarray, classes: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed loss, gradient and curvature at the parameters ``p``, weights first, then thresholds."""
    width = x.shape[1]
    size = width + classes - 1
    total = x @ p[:width]
    edges = np.concatenate([[-np.inf], p[width:], [np.inf]])
    high, low = _curve(edges[y + 1] - total), _curve(edges[y] - total)
    high[y == classes - 1], low[y == 0] = 1.0, 0.0
    chance = np.maximum(high - low, 1e-300)
    # With respect to the upper and the lower edge of each example's class.
    upper, lower = high * (1 - high) / chance, low * (1 - low) / chance
    gradient, curvature = np.zeros(size), np.zeros((size, size))
    slope = upper - lower
    gradient[:width] = x.T @ slope
    bend_upper, bend_lower = upper**2 - upper * (1 - 2 * high), lower**2 + lower * (1 - 2 * low)
    cross = -upper * lower
    both = bend_upper + bend_lower + 2 * cross
    curvature[:width, :width] = (x * both[:, None]).T @ x
    for edge in range(classes - 1):
        own, next_ = y == edge, y == edge + 1
        k = width + edge
        gradient[k] = lower[next_].sum() - upper[own].sum()
        curvature[k, k] = bend_upper[own].sum() + bend_lower[next_].sum()
        curvature[:width, k] = -((bend_upper + cross)[own] @ x[own]) - ((bend_lower + cross)[next_] @ x[next_])
        curvature[k, :width] = curvature[:width, k]
        if edge:
            curvature[k, k - 1] = curvature[k - 1, k] = cross[own].sum()
    return float(-np.log(chance).sum()), gradient, curvature


def fit_ordinal(examples: DataFrame, classes: int, tolerance: float = 1e-9) -> OrdinalModel:
    """Fits ``(label, features)``; without examples all parameters are 0.

    Features are scaled while fitting, so their units don't matter.  A class without
    examples shares its thresholds with its neighbours, up to a small gap.
    """
    data = kept(examples.select(F.col("label").cast("int").alias("label"), "features"))
    first = data.first()
    if first is None:
        return OrdinalModel([], [0.0] * (classes - 1))
    width = len(first["features"])
    columns = [F.col("features")[j] for j in range(width)]
    stats = data.agg(*(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns), *(F.count(F.when(F.col("label") == k, 1)) for k in range(classes))).first()
    centre, spread = np.array(stats[:width], float), np.array(stats[width : 2 * width], float)
    spread[spread == 0] = 1
    counts = np.array(stats[2 * width :], float) + 1e-3
    share = np.cumsum(counts)[:-1] / counts.sum()
    at = np.concatenate([np.zeros(width), np.log(share / (1 - share))])
    total = counts.sum()

    def terms(p: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                if len(part):
                    x = (np.stack(part["features"].to_numpy()) - centre) / spread
                    loss, gradient, curvature = loss_terms(x, part["label"].to_numpy(), p, classes)
                    yield pd.DataFrame({"terms": [np.concatenate([[loss], gradient, curvature.ravel()])]})

        size = len(p)
        found = data.mapInPandas(sums, "terms array<double>")
        row = found.agg(*(F.sum(F.col("terms")[k]) for k in range(1 + size + size * size))).first()
        values = np.array(row, float) / total
        return float(values[0]), values[1 : 1 + size], values[1 + size :].reshape(size, size)

    loss, gradient, curvature = terms(at)
    for _ in range(MOST_STEPS):
        step = np.linalg.lstsq(curvature + 1e-12 * np.eye(len(at)), gradient, rcond=None)[0]
        if gradient @ step < tolerance:
            break
        length = 1.0
        while length > 1e-6:
            new = at - length * step
            if (np.diff(new[width:]) > 0).all():
                after = terms(new)
                if after[0] <= loss:
                    break
            length /= 2
        else:
            break
        at, (loss, gradient, curvature) = new, after
    weights = at[:width] / spread
    return OrdinalModel(weights.tolist(), (at[width:] + weights @ centre).tolist())
