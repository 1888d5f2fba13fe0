"""ROC and precision-recall curves and their trapezoid areas.

A row is positive when its label is above 0.5.  Thresholds are the distinct
scores of a run in descending order; at threshold t, TP and FP count positive
and negative rows scoring at least t.  Scores are first reduced to
``(run, score, positives, negatives)`` by a hash aggregation, then cumulated
with :func:`factsift.operators.ranking.running_sums`, which stays parallel
when a run has very many distinct scores.

The ROC curve runs from (0, 0) through (FP/M, TP/P) to (1, 1).  The PR curve
starts at recall 0 with the precision of the first threshold.  For the areas,
a rate whose denominator is zero counts as 0, so a run without positive rows
has areas 0.0 and one without negative rows has areas 1.0.  Each trapezoid is
formed with the previous point, which is the cumulative count minus this
threshold's own rows, so no ordered look-back is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.operators.ranking import running_sums

NAN = float("nan")


def score_counts(
    pairs: DataFrame, run_col: str = "run_id", score_col: str = "score", label_col: str = "label"
) -> DataFrame:
    """``(run, score, pos, neg)`` per distinct score; null and NaN scores are left out."""
    scored = pairs.where(F.col(score_col).isNotNull() & ~F.isnan(F.col(score_col)))
    positive = F.col(label_col) > F.lit(0.5)
    return scored.groupBy(F.col(run_col).alias(run_col), F.col(score_col).cast("double").alias("score")).agg(
        F.sum(F.when(positive, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(positive, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def curve_points(counts: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Cumulative counts per threshold: run, score, pos, neg, tp, fp, P, M, point_no."""
    totals = counts.groupBy(run_col).agg(F.sum("pos").alias("P"), F.sum("neg").alias("M"))
    counts = counts.withColumn("_one", F.lit(1).cast("bigint"))
    cum = running_sums(counts, [run_col], ["score"], ["pos", "neg", "_one"], descending=True)
    # One row per run: broadcast.
    return (
        cum.join(F.broadcast(totals), run_col)
        .withColumnRenamed("cum_pos", "tp")
        .withColumnRenamed("cum_neg", "fp")
        .withColumn("point_no", F.col("cum__one").cast("int"))
        .drop("_one", "cum__one")
    )


def _rate(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def curve_areas(points: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Per run: trapezoid areas under ROC and PR from :func:`curve_points`."""
    tp, fp, P, M = F.col("tp"), F.col("fp"), F.col("P"), F.col("M")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    tpr, fpr = _rate(tp, P), _rate(fp, M)
    prev_tpr, prev_fpr = _rate(prev_tp, P), _rate(prev_fp, M)
    precision = tp.cast("double") / (tp + fp).cast("double")
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(
        prev_tp.cast("double") / (prev_tp + prev_fp).cast("double")
    )
    roc_piece = (fpr - prev_fpr) * (tpr + prev_tpr) / 2
    pr_piece = (tpr - prev_tpr) * (precision + prev_precision) / 2
    # The closing ROC segment from the last point to (1, 1) has width 1 - fpr of
    # the last point: zero unless the run has no negative rows.
    closing = F.when(F.col("point_no") == F.col("_points"), (1 - fpr) * (1 + tpr) / 2).otherwise(F.lit(0.0))
    npoints = points.groupBy(run_col).agg(F.max("point_no").alias("_points"))
    return (
        points.join(F.broadcast(npoints), run_col)
        .groupBy(run_col)
        .agg(
            F.sum(roc_piece + closing).alias("area_under_roc"),
            F.sum(pr_piece).alias("area_under_pr"),
            F.sum(F.col("pos") + F.col("neg")).alias("scored_rows"),
        )
    )


def hard_class_areas(confusion: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Curve areas of each run scoring rows by their predicted class."""
    positive = F.col("label") > F.lit(0.5)
    counts = confusion.groupBy(run_col, F.col("prediction").alias("score")).agg(
        F.sum(F.when(positive, F.col("rows")).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(positive, 0).otherwise(F.col("rows"))).cast("bigint").alias("neg"),
    )
    return curve_areas(curve_points(counts, run_col), run_col).select(run_col, "area_under_pr", "area_under_roc")


def _nan_rate(num, den):
    return F.when(den == 0, F.lit(NAN)).otherwise(num.cast("double") / den.cast("double"))


def roc_curve(points: DataFrame, run_col: str = "run_id") -> DataFrame:
    """One row per ROC point: point 0 is (0, 0) with a null threshold."""
    body = points.select(
        run_col,
        "point_no",
        F.col("score").alias("threshold"),
        _nan_rate(F.col("fp"), F.col("M")).alias("fpr"),
        _nan_rate(F.col("tp"), F.col("P")).alias("tpr"),
    )
    origin = points.select(run_col).distinct().select(
        run_col,
        F.lit(0).cast("int").alias("point_no"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(body)


def pr_curve(points: DataFrame, run_col: str = "run_id") -> DataFrame:
    """One row per PR point: point 0 has recall 0 and the first threshold's precision."""
    recall = F.when(F.col("P") == 0, F.lit(NAN)).otherwise(F.col("tp").cast("double") / F.col("P").cast("double"))
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    body = points.select(run_col, "point_no", F.col("score").alias("threshold"), recall.alias("recall"), precision.alias("precision"))
    first = body.where(F.col("point_no") == 1).select(
        run_col,
        F.lit(0).cast("int").alias("point_no"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"),
        F.col("precision"),
    )
    return first.unionByName(body)
