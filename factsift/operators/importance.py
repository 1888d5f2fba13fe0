"""Impurity importance of features in random forests stored as node rows.

Class counts are summed from the leaves of each tree to its root, level by level.  A
split's gain is its node's Gini impurity, weighted by rows, less that of its
children.  Each tree shares one unit among the features it split on, and the
shares are averaged over the trees that split at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_COLUMNS = ["tree_id", "node_id", "feature_index", "left_node", "right_node", "class_counts"]


def _impurity(counts: np.ndarray) -> float:
    total = counts.sum()
    return float(total - (counts**2).sum() / total) if total else 0.0


def tree_gains(nodes: pd.DataFrame) -> dict[int, float]:
    """Each feature's share of the gain of one tree; empty if the tree gains nothing."""
    found = {n.node_id: n for n in nodes.itertuples(index=False)}
    children = {n: [int(c) for c in (row.left_node, row.right_node) if pd.notna(c) and int(c) in found] for n, row in found.items()}
    levels = [[0] if 0 in found else []]
    while levels[-1]:
        levels.append([c for n in levels[-1] for c in children[n]])
    classes = max((len(c) for c in nodes["class_counts"] if c is not None), default=0)
    counts: dict[int, np.ndarray] = {}
    gains: dict[int, float] = {}
    for node in (n for level in reversed(levels) for n in level):
        row, below = found[node], [counts[c] for c in children[node]]
        counts[node] = np.array(row.class_counts, float) if row.class_counts is not None else sum(below, np.zeros(classes))
        if below and pd.notna(row.feature_index):
            gain = _impurity(counts[node]) - sum(map(_impurity, below))
            gains[int(row.feature_index)] = gains.get(int(row.feature_index), 0.0) + gain
    total = sum(gains.values())
    return {f: g / total for f, g in gains.items()} if total else {}


def feature_importance(nodes: DataFrame, features: int) -> DataFrame:
    """``(model_id, feature_index, importance)`` for every model of ``nodes`` and every feature, unused ones included."""

    def shares(key: tuple, tree: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], f, share) for f, share in tree_gains(tree).items()], columns=["model_id", "feature_index", "share"])

    # A tree is bounded by its depth, so it fits one task.
    gained = nodes.select("model_id", *NODE_COLUMNS).groupBy("model_id", "tree_id").applyInPandas(shares, "model_id string, feature_index int, share double")
    summed = gained.groupBy("model_id", "feature_index").agg(F.sum("share").alias("share"))
    totals = summed.groupBy("model_id").agg(F.sum("share").alias("total"))
    places = nodes.select("model_id").distinct().select("model_id", F.explode(F.sequence(F.lit(0), F.lit(features - 1))).alias("feature_index"))
    found = places.join(summed, ["model_id", "feature_index"], "left").join(totals, "model_id", "left")
    return found.select("model_id", "feature_index", F.coalesce(F.col("share") / F.col("total"), F.lit(0.0)).alias("importance"))
