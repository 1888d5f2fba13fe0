"""Running sums and dense ranks that stay parallel at any size.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to one
task.  That is fine for a few hundred thousand rows, but a dictionary of
distinct speakers or the distinct scores of a large run can grow with the
data.  Above ``window_limit`` rows the input is cut into key ranges whose
bounds come from an approximate quantile pass; each (group, range) is ranked
in its own task and a tiny table of range totals supplies the offsets.

Callers pass tables that are already aggregated (distinct values, distinct
scores), so every order key is unique within its group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WINDOW_LIMIT = 500_000
DEFAULT_ROWS_PER_RANGE = 500_000


def _order(cols: list[str], descending: bool):
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_cols: list[str],
    descending: bool = False,
    prefix: str = "cum_",
    window_limit: int = DEFAULT_WINDOW_LIMIT,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``prefix + v`` = sum of ``v`` over rows of the group up to and including this one.

    Rows are ordered by ``order_cols`` (ascending, or descending when asked).
    The last order column must be numeric; it defines the ranges on the
    large-input path.
    """
    n = df.count()
    if n <= window_limit:
        w = (
            Window.partitionBy(*group_cols)
            .orderBy(*_order(order_cols, descending))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return df.select("*", *[F.sum(v).over(w).alias(prefix + v) for v in value_cols])

    ranges = max(2, -(-n // rows_per_range))
    key = order_cols[-1]
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.select(F.col(key).cast("double").alias(key)).approxQuantile(key, probs, 1.0 / (4 * ranges))
    splits = [float("-inf")] + sorted(set(b for b in bounds if b == b)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_range_key", outputCol="_range").transform(
        df.withColumn("_range_key", F.col(key).cast("double"))
    ).drop("_range_key")
    lead = order_cols[:-1]
    range_cols = lead + ["_range"]

    local = Window.partitionBy(*group_cols, *range_cols).orderBy(*_order(order_cols, descending)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = bucketed.select("*", *[F.sum(v).over(local).alias("_local_" + v) for v in value_cols])

    # One row per (group, range): at most groups x ranges rows, so it is broadcast.
    totals = bucketed.groupBy(*group_cols, *range_cols).agg(*[F.sum(v).alias("_total_" + v) for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(*_order(range_cols, descending)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group_cols,
        *range_cols,
        *[F.coalesce(F.sum("_total_" + v).over(before), F.lit(0)).alias("_offset_" + v) for v in value_cols],
    )
    keys = group_cols + [c for c in range_cols if c not in group_cols]
    offsets = offsets.withColumnsRenamed({c: "_of_" + c for c in keys})
    same = reduce(and_, [ranked[c].eqNullSafe(offsets["_of_" + c]) for c in keys])
    joined = ranked.join(F.broadcast(offsets), same)
    return joined.select(
        *df.columns,
        *[(F.col("_offset_" + v) + F.col("_local_" + v)).alias(prefix + v) for v in value_cols],
    )


def dense_rank_in_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    rank_col: str = "code",
    window_limit: int = DEFAULT_WINDOW_LIMIT,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``rank_col`` = 0-based position of the row within its group by ``order_cols``."""
    with_one = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_sums(
        with_one,
        group_cols,
        order_cols,
        ["_one"],
        window_limit=window_limit,
        rows_per_range=rows_per_range,
    )
    return ranked.withColumn(rank_col, (F.col("cum__one") - 1).cast("bigint")).drop("_one", "cum__one")
