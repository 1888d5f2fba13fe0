"""Metric, report and curve queries against their reference SQL."""

import pytest
from oracle import assert_same

from factsift.plans import evaluation_queries as eq

CASES = [
    ("confusion_counts", eq.confusion_counts, eq.CONFUSION_COUNTS_SQL),
    ("area_under_pr", eq.area_under_pr, eq.AREA_UNDER_PR_SQL),
    ("area_under_roc", eq.area_under_roc, eq.AREA_UNDER_ROC_SQL),
    ("explained_variance", eq.explained_variance, eq.EXPLAINED_VARIANCE_SQL),
    ("mean_absolute_error", eq.mean_absolute_error, eq.MEAN_ABSOLUTE_ERROR_SQL),
    ("mean_squared_error", eq.mean_squared_error, eq.MEAN_SQUARED_ERROR_SQL),
    ("root_mean_squared_error", eq.root_mean_squared_error, eq.ROOT_MEAN_SQUARED_ERROR_SQL),
    ("accuracy", eq.accuracy, eq.ACCURACY_SQL),
    ("weighted_false_positive_rate", eq.weighted_false_positive_rate, eq.WEIGHTED_FALSE_POSITIVE_RATE_SQL),
    ("weighted_precision", eq.weighted_precision, eq.WEIGHTED_PRECISION_SQL),
    ("weighted_recall", eq.weighted_recall, eq.WEIGHTED_RECALL_SQL),
    ("weighted_f1", eq.weighted_f1, eq.WEIGHTED_F1_SQL),
    ("test_error", eq.test_error, eq.TEST_ERROR_SQL),
    ("metrics_report", eq.metrics_report, eq.METRICS_REPORT_SQL),
    ("format_report", eq.format_report, eq.FORMAT_REPORT_SQL),
    ("per_class_metrics", eq.per_class_metrics, eq.PER_CLASS_METRICS_SQL),
    ("roc_curve", eq.roc_curve, eq.ROC_CURVE_SQL),
    ("pr_curve", eq.pr_curve, eq.PR_CURVE_SQL),
    ("score_curve_areas", eq.score_curve_areas, eq.SCORE_CURVE_AREAS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, mid_dir, name, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql)


def test_write_report_round_trip_and_refusal(spark, odd_dir):
    import tempfile

    from factsift.operators import sinks

    out = tempfile.mkdtemp(prefix="reports-") + "/reports"
    assert_same(eq.write_report(spark, odd_dir, out), odd_dir, eq.WRITE_REPORT_SQL)
    before = sorted(r.line for r in sinks.read_run_lines(spark, out).collect())
    with pytest.raises(sinks.ExistingOutputError):
        eq.write_report(spark, odd_dir, out)
    assert sorted(r.line for r in sinks.read_run_lines(spark, out).collect()) == before


def test_write_score_summary_overwrites(spark, odd_dir):
    import tempfile

    out = tempfile.mkdtemp(prefix="summaries-") + "/summaries"
    first = eq.write_score_summary(spark, odd_dir, out)
    assert_same(first, odd_dir, eq.WRITE_SCORE_SUMMARY_SQL, places=12)
    again = eq.write_score_summary(spark, odd_dir, out)
    assert_same(again, odd_dir, eq.WRITE_SCORE_SUMMARY_SQL, places=12)
