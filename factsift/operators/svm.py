"""Linear SVM by full-batch subgradient steps.

The recurrence (hinge loss, step size 1, L2 parameter 0.01, no intercept, no
feature scaling), with ``s = 2y - 1`` and ``w`` starting at zero:

    g   = -(1/N) * sum of s*x over examples with s*(w.x) < 1
    w_t = (1 - 0.01/sqrt(t)) * w_(t-1) - g/sqrt(t)

After a step t >= 2 the fit stops early when
``||w_t - w_(t-1)|| < 0.001 * max(||w_t||, 1)``.

Each step is one distributed aggregation: the current weights are literals in
the margin expression, and the ten gradient sums plus the active-row count are
computed in a single ``agg`` (partial sums per partition, then a tiny merge).
The examples are checkpointed first so that every step reads a short lineage
that survives executor loss.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.session import kept


@dataclass
class SvmStep:
    step: int
    weights: list[float]
    active_rows: int
    delta_norm: float


@dataclass
class SvmFit:
    weights: list[float]
    steps: list[SvmStep] = field(default_factory=list)


def expand_features(examples: DataFrame, num_features: int, features_col: str = "features") -> DataFrame:
    """Turn an ``array<double>`` column into columns ``x0 .. x{d-1}``."""
    return examples.select(
        "*", *[F.col(features_col).getItem(j).cast("double").alias(f"x{j}") for j in range(num_features)]
    )


def _margin(weights: list[float]):
    terms = [F.col(f"x{j}") * F.lit(float(w)) for j, w in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def fit_svm_subgradient(
    examples: DataFrame,
    label_col: str = "label",
    features_col: str = "features",
    num_features: int = 10,
    iterations: int = 10,
    step_size: float = 1.0,
    reg_param: float = 0.01,
    convergence_tol: float = 0.001,
    early_stop: bool = True,
) -> SvmFit:
    """Fit the weights; ``examples`` holds a 0/1 label and an ``array<double>`` of features."""
    data = expand_features(
        examples.select(F.col(label_col).cast("double").alias("y"), F.col(features_col)),
        num_features,
        features_col,
    ).select((2 * F.col("y") - 1).alias("s"), *[f"x{j}" for j in range(num_features)])
    data = kept(data).persist()
    try:
        n = data.count()
        w = [0.0] * num_features
        steps: list[SvmStep] = []
        for t in range(1, iterations + 1):
            active = F.col("s") * _margin(w) < F.lit(1.0)
            sums = data.agg(
                F.count(F.when(active, F.lit(1))).alias("active"),
                *[F.sum(F.when(active, F.col("s") * F.col(f"x{j}")).otherwise(F.lit(0.0))).alias(f"g{j}") for j in range(num_features)],
            ).first()
            grad = [-(sums[f"g{j}"] or 0.0) / n for j in range(num_features)]
            rate = step_size / math.sqrt(t)
            new_w = [(1.0 - rate * reg_param) * wj - rate * gj for wj, gj in zip(w, grad)]
            delta = math.sqrt(sum((a - b) ** 2 for a, b in zip(new_w, w)))
            steps.append(SvmStep(t, new_w, int(sums["active"]), delta))
            norm = math.sqrt(sum(a * a for a in new_w))
            w = new_w
            if early_stop and t >= 2 and delta < convergence_tol * max(norm, 1.0):
                break
        return SvmFit(w, steps)
    finally:
        data.unpersist()
