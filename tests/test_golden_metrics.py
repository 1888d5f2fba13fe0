"""The ten-metric report against two published two-class reports.

Both reports come from 1,283 test rows whose confusion counts can be
recovered from their values: an SVM that predicts class 0 for every row
(941 true negatives, 342 false negatives) and a logistic regression with
906 true negatives, 35 false positives, 315 false negatives and 27 true
positives.  Pairs with those counts must give the published values, printed
to six decimals.
"""

import pytest

from factsift.operators import metrics

# Published values in report order: area under PR, area under ROC, explained
# variance, mean absolute error, mean squared error, root mean squared error,
# accuracy, weighted false positive rate, weighted precision, weighted recall.
SVM_REPORT = [0.266563, 0.500000, 0.071056, 0.266563, 0.266563, 0.516297, 0.733437, 0.733437, 0.537930, 0.733437]
LOGISTIC_REPORT = [0.357691, 0.520876, 0.093617, 0.272798, 0.272798, 0.522301, 0.727202, 0.685449, 0.660305, 0.727202]


def pairs_of(spark, counts):
    """``(run_id, label, prediction)`` rows repeating each (label, prediction) ``n`` times."""
    rows = [("run", float(y), float(p)) for (y, p), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "run_id string, label double, prediction double")


@pytest.mark.parametrize(
    "counts,published",
    [
        ({(0, 0): 941, (1, 0): 342}, SVM_REPORT),
        ({(0, 0): 906, (0, 1): 35, (1, 0): 315, (1, 1): 27}, LOGISTIC_REPORT),
    ],
    ids=["svm", "logistic"],
)
def test_report_matches_published_values(spark, counts, published):
    confusion = metrics.confusion_counts(pairs_of(spark, counts).repartition(3))
    report = sorted(metrics.metrics_report(confusion).collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in report] == list(range(1, 11))
    for r, want in zip(report, published):
        assert r["value"] == pytest.approx(want, abs=5.1e-7), r["metric"]
