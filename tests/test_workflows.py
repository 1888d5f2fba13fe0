"""End-to-end jobs: a brute-force SVM check, metric laws, sinks and invalid rows."""

import math
import tempfile
import uuid

import numpy as np
import pytest
from oracle import duck, norm

from factsift.operators import sinks
from factsift.operators.cleaning import InvalidRecordsError
from factsift.plans import report_queries
from factsift.plans.cleaning_queries import LABELED_EXAMPLES_SQL
from factsift.plans.evaluation_queries import METRICS_REPORT_SQL
from factsift.plans.workflows import JobOptions, forest_score_job, linear_report_job
from factsift.sources import tables


def fresh_path() -> str:
    return f"{tempfile.mkdtemp(prefix='factsift-job-')}/{uuid.uuid4().hex}"


def brute_force_svm(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The ten-step subgradient recurrence with its early stop, in NumPy."""
    s = 2 * y - 1
    n = len(y)
    w = np.zeros(x.shape[1])
    for t in range(1, 11):
        active = s * (x @ w) < 1
        g = -(s[active, None] * x[active]).sum(axis=0) / n
        new_w = (1 - 0.01 / math.sqrt(t)) * w - g / math.sqrt(t)
        delta = np.linalg.norm(new_w - w)
        w = new_w
        if t >= 2 and delta < 0.001 * max(np.linalg.norm(w), 1.0):
            break
    return w


def test_svm_report_matches_brute_force(spark, mid_dir):
    con = duck(mid_dir)
    ex = con.execute(LABELED_EXAMPLES_SQL).fetchall()
    train = [r for r in ex if r[1] == "train"]
    test = [r for r in ex if r[1] == "test"]
    w = brute_force_svm(np.array([r[4] for r in train]), np.array([r[2] for r in train]))
    margins = np.array([r[4] for r in test]) @ w
    pairs = [("svm", float(r[2]), 1.0 if m > 0 else 0.0) for r, m in zip(test, margins)]
    con.execute("CREATE TABLE pairs (run_id VARCHAR, label DOUBLE, prediction DOUBLE)")
    con.executemany("INSERT INTO pairs VALUES (?, ?, ?)", pairs)
    con.execute("CREATE OR REPLACE VIEW scored_pairs AS SELECT * FROM pairs")
    want = sorted(norm(tuple(r[1:])) for r in con.execute(METRICS_REPORT_SQL).fetchall())

    got = report_queries.svm_binary_report(spark, mid_dir, output=fresh_path())
    assert got.columns == ["line_no", "section", "metric", "value"]
    assert sorted(norm(tuple(r)) for r in got.collect()) == want


def _laws(values: dict, max_abs_error: float):
    assert values["accuracy"] == pytest.approx(values["weighted_recall"], abs=1e-12)
    assert values["root_mean_squared_error"] == pytest.approx(math.sqrt(values["mean_squared_error"]), abs=1e-12)
    assert 0 <= values["mean_absolute_error"] <= max_abs_error
    for m in ["area_under_pr", "area_under_roc", "accuracy", "weighted_false_positive_rate", "weighted_precision"]:
        assert 0 <= values[m] <= 1


@pytest.mark.parametrize("classes", [2, 6])
def test_logistic_report_laws_and_text(spark, mid_dir, classes):
    out = fresh_path()
    report = linear_report_job(
        tables.statements(spark, mid_dir), out, "logistic", classes, JobOptions(skip_invalid=True)
    ).collect()
    assert [r["line_no"] for r in sorted(report, key=lambda r: r["line_no"])] == list(range(1, 11))
    values = {r["metric"]: r["value"] for r in report}
    _laws(values, classes - 1)
    if classes == 2:
        assert values["mean_absolute_error"] == pytest.approx(values["mean_squared_error"], abs=1e-12)
    lines = [r["line"] for r in sinks.read_lines(spark, out).orderBy("line_no").collect()]
    assert len(lines) == 13
    assert lines[0] == "Binary Classification Metrics"
    assert lines[9].endswith(f"{values['accuracy']:.6f}")
    with pytest.raises(sinks.ExistingOutputError):
        linear_report_job(tables.statements(spark, mid_dir), out, "logistic", classes, JobOptions(skip_invalid=True))


@pytest.mark.parametrize("classes", [2, 6])
def test_forest_scores_summary_and_preview(spark, mid_dir, classes):
    out = fresh_path()
    options = JobOptions(skip_invalid=True, show_preview=False)
    run = forest_score_job(tables.statements(spark, mid_dir), out, classes, options)
    scores = {r["metric"]: r["value"] for r in run.scores.collect()}
    assert scores["test_error"] == pytest.approx(1 - scores["weighted_f1"], abs=1e-12)
    assert scores["error_rate"] == pytest.approx(1 - scores["accuracy"], abs=1e-12)
    assert all(0 <= v <= 1 for v in scores.values())
    preview = run.preview.collect()
    assert len(preview) == 25
    assert [r["line_id"] for r in preview] == sorted(r["line_id"] for r in preview)
    for r in preview:
        assert sum(r["probability"]) == pytest.approx(1.0)
        assert sum(r["votes"]) == pytest.approx(20.0)
    lines = [r["line"] for r in sinks.read_lines(spark, out).orderBy("line_no").collect()]
    assert lines == [f"Accuracy = {scores['weighted_f1']!r}", f"Test Error = {1 - scores['weighted_f1']!r}"]
    # A second run replaces the summary instead of failing.
    forest_score_job(tables.statements(spark, mid_dir), out, classes, options)
    assert sinks.read_lines(spark, out).count() == 2


def test_invalid_counts_fail_unless_skipped(spark, odd_dir):
    with pytest.raises(InvalidRecordsError):
        linear_report_job(tables.statements(spark, odd_dir), fresh_path(), "svm", 2, JobOptions(skip_invalid=False))
    report = linear_report_job(tables.statements(spark, odd_dir), fresh_path(), "svm", 2, JobOptions(skip_invalid=True))
    assert report.count() == 10
