"""Classification quality metrics over (prediction, label) pairs.

Every metric is derived from one confusion table, ``(run, label, prediction,
rows)``, built by a single hash aggregation.  Its size is bounded by runs x
classes squared whatever the number of pairs, and map-side combine means a
run holding most of the pairs costs no more than any other.  All later steps
work on that small table.

Definitions (per run; p prediction, y label, N rows; for class c, n_c rows
have label c, q_c have prediction c, tp_c have both):

* area_under_pr / area_under_roc: trapezoid areas of the curves that use the
  prediction itself as the score, with ``y > 0.5`` as positive (see curves)
* explained_variance: (1/N) sum (p - mean y)^2
* mean_absolute_error, mean_squared_error, root_mean_squared_error
* accuracy: sum tp_c / N
* weighted_false_positive_rate: sum (n_c/N) (q_c - tp_c)/(N - n_c); NaN with one label
* weighted_precision: sum (n_c/N) tp_c/q_c, 0 for a class never predicted
* weighted_recall: sum (n_c/N) tp_c/n_c (equals accuracy)
* weighted_f1: sum (n_c/N) 2 tp_c/(n_c + q_c)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.functions.report_text import REPORT_CAPTIONS, REPORT_HEADINGS, REPORT_METRICS, fixed6
from factsift.operators.curves import hard_class_areas
from factsift.session import kept

NAN = float("nan")


def confusion_counts(
    pairs: DataFrame, run_col: str = "run_id", label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """``(run, label, prediction, rows)`` for every pair present."""
    return pairs.groupBy(
        F.col(run_col).alias(run_col),
        F.col(label_col).cast("double").alias("label"),
        F.col(prediction_col).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def kept_confusion_counts(
    pairs: DataFrame, run_col: str = "run_id", label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """:func:`confusion_counts`, computed once and checkpointed.

    Every metric reads the confusion table several times (areas, regression
    and weighted metrics); checkpointing it runs the pass over the pairs
    once.  The table holds at most runs x classes x classes rows and lives
    in the shared checkpoint folder, so it survives the loss of an executor.
    """
    return kept(confusion_counts(pairs, run_col, label_col, prediction_col))


def class_counts(confusion: DataFrame, run_col: str = "run_id") -> DataFrame:
    """``(run, class, support, predicted, true_positives, total)`` per class seen as a label or a prediction."""
    sides = confusion.select(
        run_col,
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("class"),
                    F.col("rows").alias("support"),
                    F.lit(0).cast("bigint").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("rows"))
                    .otherwise(F.lit(0))
                    .cast("bigint")
                    .alias("true_positives"),
                ),
                F.struct(
                    F.col("prediction").alias("class"),
                    F.lit(0).cast("bigint").alias("support"),
                    F.col("rows").alias("predicted"),
                    F.lit(0).cast("bigint").alias("true_positives"),
                ),
            )
        ).alias("s"),
    ).select(run_col, "s.*")
    per_class = sides.groupBy(run_col, "class").agg(
        F.sum("support").alias("support"),
        F.sum("predicted").alias("predicted"),
        F.sum("true_positives").alias("true_positives"),
    )
    totals = confusion.groupBy(run_col).agg(F.sum("rows").alias("total"))
    # One row per run on both sides; the join is between two small tables.
    return per_class.join(totals, run_col)


def _ratio(num, den, when_zero):
    return F.when(den == 0, F.lit(when_zero)).otherwise(num.cast("double") / den.cast("double"))


def per_class_metrics(confusion: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Precision, recall, F1 and false positive rate of every class of every run."""
    c = class_counts(confusion, run_col)
    return c.select(
        run_col,
        F.col("class"),
        "support",
        "predicted",
        "true_positives",
        _ratio(F.col("true_positives"), F.col("predicted"), 0.0).alias("precision"),
        _ratio(F.col("true_positives"), F.col("support"), 0.0).alias("recall"),
        _ratio(2 * F.col("true_positives"), F.col("support") + F.col("predicted"), 0.0).alias("f1"),
        _ratio(F.col("predicted") - F.col("true_positives"), F.col("total") - F.col("support"), NAN).alias(
            "false_positive_rate"
        ),
    )


def weighted_metrics(confusion: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Per run: accuracy and the four class-weighted averages."""
    c = class_counts(confusion, run_col).where(F.col("support") > 0)
    weight = F.col("support").cast("double") / F.col("total").cast("double")
    fpr = F.when(
        F.col("total") == F.col("support"),
        F.lit(NAN),
    ).otherwise((F.col("predicted") - F.col("true_positives")).cast("double") / (F.col("total") - F.col("support")))
    precision = _ratio(F.col("true_positives"), F.col("predicted"), 0.0)
    recall = F.col("true_positives").cast("double") / F.col("support").cast("double")
    f1 = _ratio(2 * F.col("true_positives"), F.col("support") + F.col("predicted"), 0.0)
    return c.groupBy(run_col).agg(
        (F.sum("true_positives").cast("double") / F.first("total").cast("double")).alias("accuracy"),
        F.sum(weight * fpr).alias("weighted_false_positive_rate"),
        F.sum(weight * precision).alias("weighted_precision"),
        F.sum(weight * recall).alias("weighted_recall"),
        F.sum(weight * f1).alias("weighted_f1"),
    )


def regression_metrics(confusion: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Per run: explained variance and the three error measures over class codes."""
    totals = confusion.groupBy(run_col).agg(
        F.sum("rows").alias("_n"),
        (F.sum(F.col("rows") * F.col("label")) / F.sum("rows")).alias("_mean_label"),
    )
    j = confusion.join(totals, run_col)
    diff = F.col("prediction") - F.col("label")
    spread = F.col("prediction") - F.col("_mean_label")
    agg = j.groupBy(run_col).agg(
        (F.sum(F.col("rows") * spread * spread) / F.first("_n")).alias("explained_variance"),
        (F.sum(F.col("rows") * F.abs(diff)) / F.first("_n")).alias("mean_absolute_error"),
        (F.sum(F.col("rows") * diff * diff) / F.first("_n")).alias("mean_squared_error"),
    )
    return agg.withColumn("root_mean_squared_error", F.sqrt("mean_squared_error"))


def all_metrics(confusion: DataFrame, run_col: str = "run_id") -> DataFrame:
    """One wide row per run with every metric of the report plus weighted F1."""
    areas = hard_class_areas(confusion, run_col)
    return (
        areas.join(regression_metrics(confusion, run_col), run_col)
        .join(weighted_metrics(confusion, run_col), run_col)
    )


def metrics_report(confusion: DataFrame, run_col: str = "run_id") -> DataFrame:
    """The ten-row report per run: ``(run, line_no, section, metric, value)``."""
    wide = all_metrics(confusion, run_col)
    rows = F.array(
        *[
            F.struct(
                F.lit(no).cast("int").alias("line_no"),
                F.lit(section).alias("section"),
                F.lit(metric).alias("metric"),
                F.col(metric).cast("double").alias("value"),
            )
            for no, section, metric in REPORT_METRICS
        ]
    )
    return wide.select(run_col, F.explode(rows).alias("r")).select(run_col, "r.*")


def format_report(report: DataFrame, run_col: str = "run_id") -> DataFrame:
    """The 13 text lines of each run's report: ``(run, line_no, line)``."""
    caption_rows = F.create_map(
        *[x for metric, (no, caption) in REPORT_CAPTIONS.items() for x in (F.lit(metric), F.lit(caption))]
    )
    line_nos = F.create_map(*[x for metric, (no, _) in REPORT_CAPTIONS.items() for x in (F.lit(metric), F.lit(no))])
    values = report.select(
        run_col,
        line_nos[F.col("metric")].cast("int").alias("line_no"),
        F.concat(caption_rows[F.col("metric")], F.lit(": "), fixed6(F.col("value"))).alias("line"),
    )
    runs = report.select(run_col).distinct()
    headings = runs.select(
        run_col,
        F.explode(
            F.array(*[F.struct(F.lit(no).cast("int").alias("line_no"), F.lit(text).alias("line")) for no, text in REPORT_HEADINGS])
        ).alias("h"),
    ).select(run_col, "h.*")
    return values.unionByName(headings)


def forest_summary_metrics(confusion: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Per run the forest jobs' four rows: weighted_f1, test_error, accuracy, error_rate."""
    w = weighted_metrics(confusion, run_col)
    rows = F.array(
        F.struct(F.lit(1).alias("line_no"), F.lit("weighted_f1").alias("metric"), F.col("weighted_f1").alias("value")),
        F.struct(F.lit(2).alias("line_no"), F.lit("test_error").alias("metric"), (1 - F.col("weighted_f1")).alias("value")),
        F.struct(F.lit(3).alias("line_no"), F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit(4).alias("line_no"), F.lit("error_rate").alias("metric"), (1 - F.col("accuracy")).alias("value")),
    )
    return w.select(run_col, F.explode(rows).alias("r")).select(
        run_col, F.col("r.line_no").cast("int").alias("line_no"), "r.metric", F.col("r.value").cast("double").alias("value")
    )
