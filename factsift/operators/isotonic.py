"""Calibration by monotone regression over any number of scores.

The best curve that never falls comes from pooling neighbours: wherever a pool has at
least the mean of the next one, the two become one pool, in any order.  So pools
are merged inside groups of neighbours, each in its own task, and the groups are then
shifted by half, until a round with each position merges nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.operators.ranking import dense_rank_in_groups
from factsift.session import kept

#: Neighbouring pools that one task merges.
GROUP = 100_000


def pooled(positives: list[int], rows: list[int]) -> Iterator[tuple[int, int]]:
    """(first, last) of the pools of a series, left to right."""
    pools: list[list[int]] = []
    for n, (p, r) in enumerate(zip(positives, rows, strict=True)):
        pools.append([n, n, p, r])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, p_last, r_last = pools.pop()
            pools[-1] = [pools[-1][0], last, pools[-1][2] + p_last, pools[-1][3] + r_last]
    return ((first, last) for first, last, _, _ in pools)


def calibrated(points: DataFrame, group: int = GROUP) -> DataFrame:
    """``(run_id, score, rows, positives, calibrated)`` of ``(run_id, score, rows, positives)``, one row a run and score."""
    points = kept(dense_rank_in_groups(points, ["run_id"], ["score"], "place"))
    pools = points.select("run_id", F.col("place").alias("first"), F.col("place").alias("last"), "rows", "positives", F.col("place").alias("rank"))

    def merge(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("first")
        firsts, lasts, positives, rows = (part[c].tolist() for c in ("first", "last", "positives", "rows"))
        merged = [(key[0], firsts[a], lasts[b], sum(rows[a : b + 1]), sum(positives[a : b + 1])) for a, b in pooled(positives, rows)]
        return pd.DataFrame(merged, columns=["run_id", "first", "last", "rows", "positives"])

    largest = points.agg(F.max("place")).first()[0] or 0
    count, shift, still = points.count(), 0, 0
    while still < 2:
        cell = F.floor((F.col("rank") + shift) / group).alias("cell")
        cells = pools.select("run_id", cell, "first", "last", "rows", "positives").groupBy("run_id", "cell")
        pools = kept(cells.applyInPandas(merge, "run_id string, first bigint, last bigint, rows bigint, positives bigint"))
        if largest < group:
            break  # every run was one group
        before, count = count, pools.count()
        still = still + 1 if count == before else 0
        pools = dense_rank_in_groups(pools, ["run_id"], ["first"], "rank")
        shift = 0 if shift else group // 2
    places = pools.select("run_id", (F.col("positives") / F.col("rows")).alias("calibrated"), F.explode(F.sequence("first", "last")).alias("place"))
    return points.join(places, ["run_id", "place"]).select("run_id", "score", "rows", "positives", "calibrated")
