"""The fitted models against NumPy versions, optimality conditions and the rules of a tree."""

import math

import numpy as np
import pytest
from oracle import duck
from pyspark.sql import Observation
from pyspark.sql import functions as F

from factsift.operators import models
from factsift.plans import model_queries as mq
from factsift.plans.cleaning_queries import LABELED_EXAMPLES_SQL


@pytest.fixture(scope="module")
def examples(small_dir):
    rows = [r for r in duck(small_dir).execute(LABELED_EXAMPLES_SQL).fetchall() if r[1] == "train"]
    return np.array([r[4] for r in rows], float), np.array([r[2] for r in rows], int), np.array([r[3] for r in rows], int)


def svm_steps(x, y):
    """(weights, rows inside the margin, length of the change) of all ten steps."""
    s, w = 2 * y - 1, np.zeros(x.shape[1])
    for t in range(1, 11):
        inside = s * (x @ w) < 1
        new = (1 - 0.01 / math.sqrt(t)) * w + (s[inside, None] * x[inside]).sum(0) / len(y) / math.sqrt(t)
        yield new, int(inside.sum()), float(np.linalg.norm(new - w))
        w = new


def weights_of(rows):
    return np.array([r["weight"] for r in sorted(rows, key=lambda r: r["feature_index"])])


def test_svm_weights_and_trace(spark, small_dir, examples):
    x, y, _ = examples
    steps = list(svm_steps(x, y))
    trace = mq.svm_step_trace(spark, small_dir).collect()
    assert len(trace) == 100
    for t, (weights, inside, change) in enumerate(steps, 1):
        own = [r for r in trace if r["step"] == t]
        assert weights_of(own) == pytest.approx(weights, rel=1e-9, abs=1e-9)
        assert {r["active_rows"] for r in own} == {inside} and own[0]["delta_norm"] == pytest.approx(change)
    last = next((w for t, (w, _, change) in enumerate(steps, 1) if t > 1 and change < 0.001 * max(np.linalg.norm(w), 1)), steps[-1][0])
    assert weights_of(mq.fit_svm(spark, small_dir).collect()) == pytest.approx(last, rel=1e-9, abs=1e-9)


def log_loss(x, y, w):
    """Mean loss of margins x @ w with a class 0 of margin 0."""
    margins = np.concatenate([np.zeros((len(x), 1)), x @ w], axis=1)
    top = margins.max(1)
    return float((top + np.log(np.exp(margins - top[:, None]).sum(1)) - margins[np.arange(len(x)), y]).mean())


def best_log_loss(x, y, classes):
    """The smallest loss, by damped Newton steps on scaled features."""
    x = x / np.maximum(np.abs(x).max(0), 1)
    w = np.zeros((x.shape[1], classes - 1))
    loss = log_loss(x, y, w)
    for _ in range(60):
        margins = np.concatenate([np.zeros((len(x), 1)), x @ w], axis=1)
        p = np.exp(margins - margins.max(1)[:, None])
        p = (p / p.sum(1)[:, None])[:, 1:]
        gradient = np.einsum("nj,nc->jc", x, p - (y[:, None] == np.arange(1, classes))) / len(x)
        bend = np.einsum("nc,cd->ncd", p, np.eye(classes - 1)) - p[:, :, None] * p[:, None, :]
        hessian = np.einsum("nj,ncd,nk->jckd", x, bend, x, optimize=True).reshape(w.size, w.size) / len(x)
        step = np.linalg.lstsq(hessian + 1e-10 * np.eye(w.size), gradient.ravel(), rcond=None)[0].reshape(w.shape)
        length = 1.0
        while length > 1e-4 and log_loss(x, y, w - length * step) > loss:
            length /= 2
        w = w - length * step
        if loss - (loss := log_loss(x, y, w)) < 1e-12:
            break
    return loss


def test_logistic_fits_reach_the_optimum(spark, small_dir, examples):
    x, two, six = examples
    w = weights_of(mq.fit_logistic_binary(spark, small_dir).collect())[:, None]
    assert log_loss(x, two, w) <= min(math.log(2), best_log_loss(x, two, 2) * 1.001)
    rows = mq.fit_logistic_multiclass(spark, small_dir).collect()
    w = np.stack([weights_of([r for r in rows if r["class_index"] == c]) for c in range(1, 6)], axis=1)
    assert log_loss(x, six, w) <= min(math.log(6), best_log_loss(x, six, 6) * 1.01)


def test_linear_svc_beats_zero_weights(spark, small_dir, examples):
    x, y, _ = examples
    w = weights_of(mq.fit_linear_svc(spark, small_dir).collect())
    assert np.isfinite(w).all()
    assert np.maximum(0, 1 - (2 * y - 1) * (x @ w)).mean() + 0.005 * (w @ w) <= 1


@pytest.mark.parametrize("fit, label", [(mq.fit_forest_binary, 1), (mq.fit_forest_multiclass, 2)])
def test_every_example_reaches_one_leaf(spark, small_dir, examples, fit, label):
    x, y = examples[0], examples[label]
    nodes = {}
    for r in fit(spark, small_dir).collect():
        nodes.setdefault(r["tree_id"], {})[r["node_id"]] = r
    assert sorted(nodes) == list(range(20))
    votes = np.zeros((len(x), len(np.unique(y))))
    for tree in nodes.values():
        reached, waiting = set(), [(0, 0, np.arange(len(x)))]
        while waiting:
            node, depth, rows = waiting.pop()
            r = tree[node]
            reached.add(node)
            assert depth <= 5
            if r["left_node"] is None:
                counts = np.array(r["class_counts"])
                assert r["feature_index"] is None and len(counts) == votes.shape[1] and counts.min() >= 0 < counts.sum()
                votes[rows] += counts / counts.sum()
            else:
                assert r["class_counts"] is None
                left = x[rows, r["feature_index"]] <= r["threshold"]
                waiting += [(r["left_node"], depth + 1, rows[left]), (r["right_node"], depth + 1, rows[~left])]
        assert reached == set(tree)
        # A bootstrap sample is about as large as the examples.
        assert sum(sum(r["class_counts"]) for r in tree.values() if r["class_counts"]) == pytest.approx(len(x), rel=0.25)
    assert votes.sum(1) == pytest.approx(np.full(len(x), 20.0))
    # Labels are indexed by falling frequency; ties may go either way.
    _, counts = np.unique(y, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    right = (np.unique(y)[order][votes.argmax(1)] == y).mean()
    assert right >= counts.max() / len(y)


def test_preview_shows_what_the_forest_scores(spark, small_dir):
    preview = {r["line_id"]: r for r in mq.preview_rows(spark, small_dir).collect()}
    test = mq.unique_statements(spark, small_dir, ["split", "verdict", *mq.COUNT_COLUMNS]).where((F.col("split") == "test") & mq.all_counts_valid())
    assert sorted(preview) == sorted(r["line_id"] for r in test.select("line_id").collect())[:25]
    scored = mq.score_forest(spark, small_dir).where(F.col("line_id").isin(list(preview)) & (F.col("model_id") == "forest6-a")).collect()
    assert len(scored) == len(preview)
    for r in scored:
        own = preview[r["line_id"]]
        assert (own["votes"], own["probability"], own["prediction"]) == (r["votes"], r["probability"], r["prediction"])


def test_two_class_forest_scores_in_a_session_that_observes(spark):
    seen = Observation()
    spark.range(10).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 10
    rows = spark.createDataFrame([(n % 2, [float(n % 2), float(n)]) for n in range(60)], "label int, features array<double>")
    fit = models.fit_forest(rows, "label")
    scored = fit.model.transform(models.with_vector(fit.indexer.transform(rows)))
    assert scored.where("prediction = label_index").count() == 60
