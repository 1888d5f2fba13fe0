"""The insight queries against their SQL, brute-force versions and optimality conditions."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from oracle import assert_same, duck

from factsift.operators import bootstrap, encoding, history, importance, isotonic, metrics, ordinal, topics
from factsift.plans import insight_queries as iq
from factsift.plans.cleaning_queries import LABELED_EXAMPLES_SQL
from factsift.plans.evaluation_queries import METRICS_REPORT_SQL
from factsift.sources import tables

CASES = {
    "history": (iq.speaker_history_as_of, iq.SPEAKER_HISTORY_AS_OF_SQL),
    "encoding": (iq.out_of_fold_encoding, iq.OUT_OF_FOLD_ENCODING_SQL),
    "topics": (iq.subject_patterns, iq.SUBJECT_PATTERNS_SQL),
    "words": (iq.statement_text_report, iq.STATEMENT_TEXT_REPORT_SQL),
    "calibration": (iq.score_calibration, iq.SCORE_CALIBRATION_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, small_dir, name):
    query, sql = CASES[name]
    assert_same(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_importance_of_a_small_forest(spark):
    # Tree 0 splits 4 + 4 rows perfectly on feature 1; tree 1 first gains nothing on feature 0.
    nodes = [
        ("m", 0, 0, 1, 1, 2, None), ("m", 0, 1, None, None, None, [4.0, 0.0]), ("m", 0, 2, None, None, None, [0.0, 4.0]),
        ("m", 1, 0, 0, 1, 2, None), ("m", 1, 1, 2, 3, 4, None), ("m", 1, 2, None, None, None, [2.0, 2.0]),
        ("m", 1, 3, None, None, None, [2.0, 0.0]), ("m", 1, 4, None, None, None, [0.0, 2.0]),
        ("still", 0, 0, None, None, None, [1.0, 1.0]),
    ]
    nodes = spark.createDataFrame(nodes, "model_id string, tree_id int, node_id int, feature_index int, left_node int, right_node int, class_counts array<double>")
    got = {(r["model_id"], r["feature_index"]): r["importance"] for r in importance.feature_importance(nodes, 3).collect()}
    assert got == {("m", 0): 0.0, ("m", 1): 0.5, ("m", 2): 0.5, **{("still", f): 0.0 for f in range(3)}}


def test_kept_forests_match_sql(spark, small_dir):
    found = iq.forest_feature_importance(spark, small_dir).cache()
    assert_same(found.select("model_id", "feature_index", "importance"), small_dir, iq.KEPT_IMPORTANCE_SQL)
    sums = {}
    for r in found.collect():
        assert r["fitted_importance"] >= 0
        sums[r["model_id"]] = sums.get(r["model_id"], 0) + r["fitted_importance"]
    assert list(sums.values()) == pytest.approx([1.0] * len(sums))


def test_history_counts_only_earlier_train_verdicts(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(1, "train", "false", "a", day), (2, "train", "false", "a", day), (3, "test", "false", "a", day + dt.timedelta(1)), (4, "train", None, "a", day + dt.timedelta(2)), (5, "test", "x", None, day), (6, "train", "true", None, day + dt.timedelta(3))]
    got = history.history_before(spark.createDataFrame(rows, "line_id bigint, split string, verdict string, speaker string, landed_at timestamp"))
    assert {r["line_id"]: r["false_before"] for r in got.collect()} == {1: 0, 2: 0, 3: 2, 4: 2, 5: 0, 6: 0}


def counted(rows, read):
    """``rows`` that add to the accumulator ``read`` how many of them were computed."""

    def pass_on(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(pass_on, rows.schema)


def test_history_reads_the_statements_once_for_counts_and_once_for_models(spark, small_dir, monkeypatch):
    rows, read = tables.statements(spark, small_dir), spark.sparkContext.accumulator(0)
    monkeypatch.setattr(tables, "statements", lambda *_: counted(rows, read))
    assert_same(iq.speaker_history_as_of(spark, small_dir), small_dir, iq.SPEAKER_HISTORY_AS_OF_SQL)
    assert read.value == 2 * rows.count()


def test_rates_of_all_columns_are_learned_in_one_pass(spark):
    rows = [(0, "train", 1, None, "x"), (1, "train", 0, None, "x"), (1, "train", 0, None, "x"), (2, "train", 1, "", "y"), (3, "test", 1, None, "z"), (4, None, 0, "", None)]
    rows, read = spark.createDataFrame(rows, "line_id bigint, split string, label int, a string, b string"), spark.sparkContext.accumulator(0)
    got = encoding.out_of_fold_rates(counted(rows, read), ["a", "b"]).collect()
    assert sorted((r["line_id"], r["a_rate"], r["b_rate"]) for r in got) == [(0, 0, 0), (1, 1, 1), (1, 1, 1), (2, 1 / 3, 1 / 3), (3, 1 / 3, 0.5), (4, 1, 0.5)]
    assert read.value == 2 * 6  # once to learn, once to encode


def test_rates_without_train_rows_are_null(spark):
    rows = spark.createDataFrame([(1, "test", 1, "x")], "line_id bigint, split string, label int, a string")
    assert [r["a_rate"] for r in encoding.out_of_fold_rates(rows, ["a"]).collect()] == [None]


def test_history_keeps_null_speakers_and_copied_rows(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(1, "train", "false", None, day), (2, None, "false", None, day + dt.timedelta(1)), (3, "train", None, "", day), (3, "train", None, "", day), (4, "test", "", "", day + dt.timedelta(1))]
    got = history.history_before(spark.createDataFrame(rows, "line_id bigint, split string, verdict string, speaker string, landed_at timestamp"))
    assert sorted((r["line_id"], r["false_before"], r["pants_on_fire_before"]) for r in got.collect()) == [(1, 0, 0), (2, 1, 0), (3, 0, 0), (3, 0, 0), (4, 0, 2)]


def best_rising(positives, rows):
    """The least-squares curve that never falls, by its formula over all stretches."""
    mean = lambda a, b: sum(positives[a : b + 1]) / sum(rows[a : b + 1])
    return [max(min(mean(a, b) for b in range(i, len(rows))) for a in range(i + 1)) for i in range(len(rows))]


@pytest.mark.parametrize("group", [4, 10, 1000])
def test_pools_merge_across_groups(spark, group):
    rng = random.Random(group)
    series = {"rising": [(n, 40) for n in range(40)], "falling": [(40 - n, 40) for n in range(40)], "mixed": [(rng.randrange(0, 9), rng.randrange(9, 20)) for _ in range(40)], "one": [(1, 2)]}
    points = [(run, float(n), r, p) for run, own in series.items() for n, (p, r) in enumerate(own)]
    got = isotonic.calibrated(spark.createDataFrame(points, "run_id string, score double, rows bigint, positives bigint"), group)
    got = {(r["run_id"], int(r["score"])): r["calibrated"] for r in got.collect()}
    for run, own in series.items():
        assert [got[run, n] for n in range(len(own))] == pytest.approx(best_rising(*zip(*own)))


def test_intervals_hold_the_exact_bounds(spark, small_dir):
    found = iq.metric_intervals(spark, small_dir).cache()
    assert_same(found.select("run_id", "line_no", "section", "metric", "value"), small_dir, METRICS_REPORT_SQL)
    bounds = {(r["run_id"], r["metric"]): (r["lower"], r["upper"], r["value"]) for r in found.collect()}
    sizes = dict(duck(small_dir).execute("SELECT run_id, count(*) FROM scored_pairs GROUP BY ALL").fetchall())
    for run, n in sizes.items():
        low, high, value = bounds[run, "accuracy"]
        assert low <= high and (low, high) == pytest.approx(bounds[run, "weighted_recall"][:2])
        assert [math.sqrt(x) for x in bounds[run, "mean_squared_error"][:2]] == pytest.approx(bounds[run, "root_mean_squared_error"][:2])
        if n >= 50:
            # Accuracy follows a binomial distribution, whose quantiles are exact.
            hits = round(value * n)
            chance, upto = [math.comb(n, k) * value**k * (1 - value) ** (n - k) for k in range(n + 1)] if n < 1000 else [], 0.0
            exact = []
            for k, c in enumerate(chance):
                exact += [k / n] * ((upto < 0.025 <= upto + c) + (upto < 0.975 <= upto + c))
                upto += c
            if exact and 0 < hits < n:
                assert abs(low - exact[0]) <= 0.2 * (exact[1] - exact[0]) + 1 / n and abs(high - exact[1]) <= 0.2 * (exact[1] - exact[0]) + 1 / n


def test_an_interval_without_values_is_nan(spark):
    confusion = spark.createDataFrame([("one class", 0.0, 0.0, 5)], "run_id string, label double, prediction double, rows bigint")
    got = {r["metric"]: (r["lower"], r["upper"]) for r in bootstrap.metric_bounds(confusion, 20).collect()}
    assert got["accuracy"] == (1.0, 1.0) and all(map(math.isnan, got["weighted_false_positive_rate"]))
    assert metrics.metrics_report(confusion).count() == 10


def test_topics_of_no_rows(spark):
    assert topics.frequent_topics(spark.createDataFrame([], "subject string, label int")).count() == 0
    lone = topics.frequent_topics(spark.createDataFrame([("b,,a,b", 1), (None, 0), ("", 1)], "subject string, label int"))
    assert sorted(map(tuple, lone.collect())) == [("a", 1, 1, 1), ("a,b", 2, 1, 1), ("b", 1, 1, 1)]


def test_ordinal_terms_are_derivatives():
    rng = np.random.default_rng(1)
    x, y, p = rng.normal(size=(50, 3)), rng.integers(0, 4, 50), np.array([0.3, -0.2, 0.1, -1.0, 0.2, 1.1])
    loss, gradient, curvature = ordinal.loss_terms(x, y, p, 4)
    for k in range(6):
        ahead, behind = (ordinal.loss_terms(x, y, p + s * 1e-5 * np.eye(6)[k], 4) for s in (1, -1))
        assert (ahead[0] - behind[0]) / 2e-5 == pytest.approx(gradient[k], abs=1e-4)
        assert (ahead[1] - behind[1]) / 2e-5 == pytest.approx(curvature[k], abs=1e-4)


def test_ordinal_fit_cannot_be_improved(spark, small_dir):
    rows = iq.ordinal_regression(spark, small_dir).collect()
    values = {(r["parameter"], r["index"]): r["value"] for r in rows}
    p = np.array([values["weight", n] for n in range(10)] + [values["threshold", n] for n in range(5)])
    assert (np.diff(p[10:]) >= 0).all()
    train = [r for r in duck(small_dir).execute(LABELED_EXAMPLES_SQL).fetchall() if r[1] == "train"]
    x, y = np.array([r[4] for r in train], float), np.array([r[3] for r in train], int)
    loss, gradient, curvature = ordinal.loss_terms(x, y, p, 6)
    # The loss is convex, so what one more Newton step could gain bounds the distance to the optimum.
    scale = np.append(np.maximum(np.abs(x).max(0), 1), np.ones(5))
    step = np.linalg.lstsq(curvature / np.outer(scale, scale), gradient / scale, rcond=1e-12)[0]
    assert gradient / scale @ step <= 1e-4 * loss
