"""Layout of the ten-metric quality report and its 13 text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report's ten metrics in line order: (line_no, section, metric).
REPORT_METRICS = [
    (1, "binary", "area_under_pr"),
    (2, "binary", "area_under_roc"),
    (3, "regression", "explained_variance"),
    (4, "regression", "mean_absolute_error"),
    (5, "regression", "mean_squared_error"),
    (6, "regression", "root_mean_squared_error"),
    (7, "multiclass", "accuracy"),
    (8, "multiclass", "weighted_false_positive_rate"),
    (9, "multiclass", "weighted_precision"),
    (10, "multiclass", "weighted_recall"),
]

# Section headings of the text report and the line they stand on.
REPORT_HEADINGS = [
    (1, "Binary Classification Metrics"),
    (4, "Regression Metrics"),
    (9, "Multiclass Metrics"),
]

# Caption of each metric in the text report, with its line number.
REPORT_CAPTIONS = {
    "area_under_pr": (2, "Area under the precision-recall curve"),
    "area_under_roc": (3, "Area under the receiver operating characteristic (ROC) curve"),
    "explained_variance": (5, "Explained variance regression score"),
    "mean_absolute_error": (6, "Mean absolute error"),
    "mean_squared_error": (7, "Mean squared error"),
    "root_mean_squared_error": (8, "Square root of the mean squared error"),
    "accuracy": (10, "Model accuracy"),
    "weighted_false_positive_rate": (11, "Weighted false positive rate"),
    "weighted_precision": (12, "Weighted averaged precision"),
    "weighted_recall": (13, "Weighted averaged recall"),
}

# Captions of the forest jobs' two-line summary; the first value is weighted F1.
SUMMARY_CAPTIONS = ["Accuracy", "Test Error"]


def fixed6(value: Column) -> Column:
    """A double as fixed-point text with six decimals; NaN prints ``nan``."""
    return F.when(F.isnan(value), F.lit("nan")).otherwise(F.format_string("%.6f", value))
