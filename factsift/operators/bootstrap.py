"""Bootstrap intervals of the quality metrics.

All metrics follow from a run's confusion table, so drawing its rows with replacement
comes down to drawing the table's counts from a multinomial distribution.  No
scored row is read again, however large the run.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.operators.metrics import metrics_report
from factsift.session import kept

RESAMPLES = 600


def resampled(confusion: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """``(sample, label, prediction, rows)``: each run's table drawn anew; ``sample`` holds the run_id and a number."""

    def draw(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        # The same draws on every run, and the same for all metrics.
        rng = np.random.default_rng(zlib.crc32(str(key[0]).encode()))
        table = table.sort_values(["label", "prediction"])
        rows = table["rows"].to_numpy(float)
        drawn = rng.multinomial(int(rows.sum()), rows / rows.sum(), resamples)
        number, cell = np.nonzero(drawn)
        return pd.DataFrame({
            "run_id": key[0], "number": number, "label": table["label"].to_numpy()[cell], "prediction": table["prediction"].to_numpy()[cell], "rows": drawn[number, cell],
        })

    drawn = confusion.groupBy("run_id").applyInPandas(draw, "run_id string, number int, label double, prediction double, rows bigint")
    return drawn.select(F.struct("run_id", "number").alias("sample"), "label", "prediction", "rows")


def metric_bounds(confusion: DataFrame, resamples: int = RESAMPLES, share: float = 0.95) -> DataFrame:
    """The metric report of each run with ``lower`` and ``upper``, between which ``share`` of the resamples lie.

    Resamples without a value for a metric are left out; NaN if none has one.
    """
    values = metrics_report(kept(resampled(confusion, resamples)), "sample").where(~F.isnan("value"))
    edge = (1 - share) / 2
    bounds = values.groupBy(F.col("sample.run_id").alias("run_id"), "line_no").agg(
        F.expr(f"percentile_disc({edge}) within group (order by value)").alias("lower"),
        F.expr(f"percentile_disc({1 - edge}) within group (order by value)").alias("upper"),
    )
    missing = F.lit(float("nan"))
    return metrics_report(confusion).join(bounds, ["run_id", "line_no"], "left").select(
        "run_id", "line_no", "section", "metric", "value", F.coalesce("lower", missing).alias("lower"), F.coalesce("upper", missing).alias("upper")
    )
