"""Evaluation queries over scored (prediction, label) pairs of many runs.

Every query reduces ``scored_pairs`` to its confusion table first (one hash
aggregation), so the cost of the metric steps does not grow with the number
of pairs.  The ``*_SQL`` constants restate each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.operators import curves, metrics, sinks
from factsift.session import kept, scratch_path
from factsift.sources import tables


def _confusion(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kept_confusion_counts(tables.scored_pairs(spark, folder).select("run_id", "label", "prediction"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (run, label, prediction) present."""
    return _confusion(spark, folder)


CONFUSION_COUNTS_SQL = "SELECT run_id, label, prediction, count(*) AS rows FROM scored_pairs GROUP BY ALL"


def _metric(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return metrics.all_metrics(_confusion(spark, folder)).select("run_id", name)


def area_under_pr(spark, folder):
    """Area under the precision-recall curve of each run, scoring rows by predicted class."""
    return _metric(spark, folder, "area_under_pr")


def area_under_roc(spark, folder):
    """Area under the ROC curve of each run, scoring rows by predicted class."""
    return _metric(spark, folder, "area_under_roc")


def explained_variance(spark, folder):
    """Mean squared spread of predictions around the run's mean label."""
    return metrics.regression_metrics(_confusion(spark, folder)).select("run_id", "explained_variance")


def mean_absolute_error(spark, folder):
    """Mean absolute distance between predicted and true class codes."""
    return metrics.regression_metrics(_confusion(spark, folder)).select("run_id", "mean_absolute_error")


def mean_squared_error(spark, folder):
    """Mean squared distance between predicted and true class codes."""
    return metrics.regression_metrics(_confusion(spark, folder)).select("run_id", "mean_squared_error")


def root_mean_squared_error(spark, folder):
    """Square root of the mean squared class-code error."""
    return metrics.regression_metrics(_confusion(spark, folder)).select("run_id", "root_mean_squared_error")


def accuracy(spark, folder):
    """Share of rows whose prediction equals the label."""
    return metrics.weighted_metrics(_confusion(spark, folder)).select("run_id", "accuracy")


def weighted_false_positive_rate(spark, folder):
    """Class-frequency weighted false positive rate; NaN for a run with one label value."""
    return metrics.weighted_metrics(_confusion(spark, folder)).select("run_id", "weighted_false_positive_rate")


def weighted_precision(spark, folder):
    """Class-frequency weighted precision; a class never predicted adds 0."""
    return metrics.weighted_metrics(_confusion(spark, folder)).select("run_id", "weighted_precision")


def weighted_recall(spark, folder):
    """Class-frequency weighted recall (always equal to accuracy)."""
    return metrics.weighted_metrics(_confusion(spark, folder)).select("run_id", "weighted_recall")


def weighted_f1(spark, folder):
    """Class-frequency weighted F1."""
    return metrics.weighted_metrics(_confusion(spark, folder)).select("run_id", "weighted_f1")


def test_error(spark, folder):
    """One minus the weighted F1 of each run."""
    w = metrics.weighted_metrics(_confusion(spark, folder))
    return w.select("run_id", (1 - F.col("weighted_f1")).alias("test_error"))


def metrics_report(spark, folder):
    """The ten-metric report of every run in its fixed order and sections."""
    return metrics.metrics_report(_confusion(spark, folder))


def format_report(spark, folder):
    """The 13 text lines of every run's report."""
    return metrics.format_report(metrics.metrics_report(_confusion(spark, folder)))


def per_class_metrics(spark, folder):
    """Support, predictions, true positives, precision, recall, F1 and FPR of every class."""
    return metrics.per_class_metrics(_confusion(spark, folder))


def _points(spark, folder):
    pairs = tables.scored_pairs(spark, folder).select("run_id", "label", "score")
    return curves.curve_points(curves.score_counts(pairs))


def roc_curve(spark, folder):
    """ROC points of each run's continuous scores, one per distinct score."""
    return curves.roc_curve(_points(spark, folder))


def pr_curve(spark, folder):
    """Precision-recall points of each run's continuous scores, one per distinct score."""
    return curves.pr_curve(_points(spark, folder))


def score_curve_areas(spark, folder):
    """Areas under the ROC and PR curves of each run's continuous scores."""
    return curves.curve_areas(_points(spark, folder)).select("run_id", "scored_rows", "area_under_roc", "area_under_pr")


# ---------------------------------------------------------------- reference SQL

_CLASS_STATS = """
cc AS (SELECT run_id, label, prediction, count(*) AS rows FROM {src} GROUP BY ALL),
tot AS (SELECT run_id, sum(rows) AS n FROM cc GROUP BY run_id),
classes AS (SELECT run_id, label AS c FROM cc UNION SELECT run_id, prediction FROM cc),
cs AS (
  SELECT k.run_id, k.c,
    coalesce((SELECT sum(rows) FROM cc WHERE cc.run_id = k.run_id AND cc.label = k.c), 0) AS n_c,
    coalesce((SELECT sum(rows) FROM cc WHERE cc.run_id = k.run_id AND cc.prediction = k.c), 0) AS q_c,
    coalesce((SELECT sum(rows) FROM cc WHERE cc.run_id = k.run_id AND cc.label = k.c AND cc.prediction = k.c), 0) AS tp_c,
    t.n
  FROM classes k JOIN tot t USING (run_id))
"""

_WEIGHTED = """
wm AS (SELECT run_id,
  sum(tp_c) / any_value(n) AS accuracy,
  sum((n_c / n) * ((q_c - tp_c) / CASE WHEN n = n_c THEN 'NaN'::DOUBLE ELSE (n - n_c) END)) AS weighted_false_positive_rate,
  sum((n_c / n) * CASE WHEN q_c = 0 THEN 0.0 ELSE tp_c / q_c END) AS weighted_precision,
  sum((n_c / n) * tp_c / n_c) AS weighted_recall,
  sum((n_c / n) * 2 * tp_c / (n_c + q_c)) AS weighted_f1
  FROM cs WHERE n_c > 0 GROUP BY run_id)
"""

_REGRESSION = """
rg AS (SELECT run_id,
  avg(power(prediction - ybar, 2)) AS explained_variance,
  avg(abs(prediction - label)) AS mean_absolute_error,
  avg(power(prediction - label, 2)) AS mean_squared_error,
  sqrt(avg(power(prediction - label, 2))) AS root_mean_squared_error
  FROM (SELECT *, avg(label) OVER (PARTITION BY run_id) AS ybar FROM {src}) GROUP BY run_id)
"""

_AREAS = """
sc AS (SELECT run_id, {score} AS score, sum(CASE WHEN label > 0.5 THEN 1 ELSE 0 END) AS pos,
       sum(CASE WHEN label > 0.5 THEN 0 ELSE 1 END) AS neg FROM {src} WHERE {where} GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
        sum(pos) OVER (PARTITION BY run_id) AS p_all, sum(neg) OVER (PARTITION BY run_id) AS m_all,
        row_number() OVER w AS k, count(*) OVER (PARTITION BY run_id) AS kmax
        FROM sc WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rates AS (SELECT *, CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS tpr,
          CASE WHEN m_all = 0 THEN 0.0 ELSE fp / m_all END AS fpr, tp / (tp + fp) AS prec FROM cum),
seg AS (SELECT *, coalesce(lag(tpr) OVER o, 0.0) AS tpr0, coalesce(lag(fpr) OVER o, 0.0) AS fpr0,
        coalesce(lag(prec) OVER o, prec) AS prec0 FROM rates WINDOW o AS (PARTITION BY run_id ORDER BY score DESC)),
ar AS (SELECT run_id, sum(pos + neg) AS scored_rows,
       sum((fpr - fpr0) * (tpr + tpr0) / 2 + CASE WHEN k = kmax THEN (1 - fpr) * (1 + tpr) / 2 ELSE 0 END) AS area_under_roc,
       sum((tpr - tpr0) * (prec + prec0) / 2) AS area_under_pr FROM seg GROUP BY run_id)
"""


def _with(*parts: str, src: str = "scored_pairs", score: str = "prediction", where: str = "TRUE") -> str:
    return "WITH " + ",".join(p.format(src=src, score=score, where=where) for p in parts)


CLASS_STATS_SQL_PARTS = (_CLASS_STATS, _WEIGHTED, _REGRESSION, _AREAS)

AREA_UNDER_PR_SQL = _with(_AREAS) + " SELECT run_id, area_under_pr FROM ar"
AREA_UNDER_ROC_SQL = _with(_AREAS) + " SELECT run_id, area_under_roc FROM ar"
EXPLAINED_VARIANCE_SQL = _with(_REGRESSION) + " SELECT run_id, explained_variance FROM rg"
MEAN_ABSOLUTE_ERROR_SQL = _with(_REGRESSION) + " SELECT run_id, mean_absolute_error FROM rg"
MEAN_SQUARED_ERROR_SQL = _with(_REGRESSION) + " SELECT run_id, mean_squared_error FROM rg"
ROOT_MEAN_SQUARED_ERROR_SQL = _with(_REGRESSION) + " SELECT run_id, root_mean_squared_error FROM rg"
ACCURACY_SQL = _with(_CLASS_STATS, _WEIGHTED) + " SELECT run_id, accuracy FROM wm"
WEIGHTED_FALSE_POSITIVE_RATE_SQL = _with(_CLASS_STATS, _WEIGHTED) + " SELECT run_id, weighted_false_positive_rate FROM wm"
WEIGHTED_PRECISION_SQL = _with(_CLASS_STATS, _WEIGHTED) + " SELECT run_id, weighted_precision FROM wm"
WEIGHTED_RECALL_SQL = _with(_CLASS_STATS, _WEIGHTED) + " SELECT run_id, weighted_recall FROM wm"
WEIGHTED_F1_SQL = _with(_CLASS_STATS, _WEIGHTED) + " SELECT run_id, weighted_f1 FROM wm"
TEST_ERROR_SQL = _with(_CLASS_STATS, _WEIGHTED) + " SELECT run_id, 1 - weighted_f1 AS test_error FROM wm"

_REPORT_ROWS = """
rep AS (SELECT a.run_id, u.* FROM ar a JOIN rg r USING (run_id) JOIN wm w USING (run_id),
  LATERAL (SELECT * FROM (VALUES
    (1, 'binary', 'area_under_pr', a.area_under_pr),
    (2, 'binary', 'area_under_roc', a.area_under_roc),
    (3, 'regression', 'explained_variance', r.explained_variance),
    (4, 'regression', 'mean_absolute_error', r.mean_absolute_error),
    (5, 'regression', 'mean_squared_error', r.mean_squared_error),
    (6, 'regression', 'root_mean_squared_error', r.root_mean_squared_error),
    (7, 'multiclass', 'accuracy', w.accuracy),
    (8, 'multiclass', 'weighted_false_positive_rate', w.weighted_false_positive_rate),
    (9, 'multiclass', 'weighted_precision', w.weighted_precision),
    (10, 'multiclass', 'weighted_recall', w.weighted_recall)) v(line_no, section, metric, value)) u)
"""

def report_ctes(src: str) -> str:
    """CTEs ending in ``rep`` (run_id, line_no, section, metric, value) over ``(run_id, label, prediction)`` rows of ``src``."""
    parts = (_CLASS_STATS, _WEIGHTED, _REGRESSION, _AREAS, _REPORT_ROWS)
    return ",".join(p.format(src=src, score="prediction", where="TRUE") for p in parts)


METRICS_REPORT_SQL = (
    _with(_CLASS_STATS, _WEIGHTED, _REGRESSION, _AREAS, _REPORT_ROWS)
    + " SELECT run_id, CAST(line_no AS INTEGER) AS line_no, section, metric, CAST(value AS DOUBLE) AS value FROM rep"
)

_LINES = """
captions(metric, line_no, caption) AS (VALUES
  ('area_under_pr', 2, 'Area under the precision-recall curve'),
  ('area_under_roc', 3, 'Area under the receiver operating characteristic (ROC) curve'),
  ('explained_variance', 5, 'Explained variance regression score'),
  ('mean_absolute_error', 6, 'Mean absolute error'),
  ('mean_squared_error', 7, 'Mean squared error'),
  ('root_mean_squared_error', 8, 'Square root of the mean squared error'),
  ('accuracy', 10, 'Model accuracy'),
  ('weighted_false_positive_rate', 11, 'Weighted false positive rate'),
  ('weighted_precision', 12, 'Weighted averaged precision'),
  ('weighted_recall', 13, 'Weighted averaged recall')),
lines AS (
  SELECT rep.run_id, c.line_no, c.caption || ': ' || CASE WHEN isnan(rep.value) THEN 'nan' ELSE printf('%.6f', rep.value) END AS line
  FROM rep JOIN captions c USING (metric)
  UNION ALL
  SELECT run_id, h.line_no, h.line FROM (SELECT DISTINCT run_id FROM rep),
    (VALUES (1, 'Binary Classification Metrics'), (4, 'Regression Metrics'), (9, 'Multiclass Metrics')) h(line_no, line))
"""

FORMAT_REPORT_SQL = (
    _with(_CLASS_STATS, _WEIGHTED, _REGRESSION, _AREAS, _REPORT_ROWS, _LINES)
    + " SELECT run_id, CAST(line_no AS INTEGER) AS line_no, line FROM lines"
)

PER_CLASS_METRICS_SQL = _with(_CLASS_STATS) + (
    " SELECT run_id, c AS class, CAST(n_c AS BIGINT) AS support, CAST(q_c AS BIGINT) AS predicted,"
    " CAST(tp_c AS BIGINT) AS true_positives,"
    " CASE WHEN q_c = 0 THEN 0.0 ELSE tp_c / q_c END AS precision,"
    " CASE WHEN n_c = 0 THEN 0.0 ELSE tp_c / n_c END AS recall,"
    " 2 * tp_c / (n_c + q_c) AS f1,"
    " CASE WHEN n = n_c THEN 'NaN'::DOUBLE ELSE (q_c - tp_c) / (n - n_c) END AS false_positive_rate FROM cs"
)

_SCORED = "score IS NOT NULL AND NOT isnan(score)"

ROC_CURVE_SQL = _with(_AREAS, score="score", where=_SCORED) + (
    " SELECT run_id, CAST(k AS INTEGER) AS point_no, score AS threshold,"
    " CASE WHEN m_all = 0 THEN 'NaN'::DOUBLE ELSE fp / m_all END AS fpr,"
    " CASE WHEN p_all = 0 THEN 'NaN'::DOUBLE ELSE tp / p_all END AS tpr FROM cum"
    " UNION ALL SELECT DISTINCT run_id, 0, NULL, 0.0, 0.0 FROM cum"
)

PR_CURVE_SQL = _with(_AREAS, score="score", where=_SCORED) + (
    " SELECT run_id, CAST(k AS INTEGER) AS point_no, score AS threshold,"
    " CASE WHEN p_all = 0 THEN 'NaN'::DOUBLE ELSE tp / p_all END AS recall, tp / (tp + fp) AS precision FROM cum"
    " UNION ALL SELECT run_id, 0, NULL, 0.0, tp / (tp + fp) FROM cum WHERE k = 1"
)

SCORE_CURVE_AREAS_SQL = _with(_AREAS, score="score", where=_SCORED) + (
    " SELECT run_id, CAST(scored_rows AS BIGINT) AS scored_rows, area_under_roc, area_under_pr FROM ar"
)


def write_report(spark, folder, output: str | None = None):
    """Writes each run's 13 report lines as a text folder; returns the lines read back.

    A run whose folder already exists under ``output`` fails and is left as
    it is.  The metrics come from one confusion table checkpointed once, so
    the formatting and the write do not score the pairs twice.
    """
    confusion = kept(_confusion(spark, folder))
    lines = metrics.format_report(metrics.metrics_report(confusion))
    target = output or scratch_path(spark, "reports")
    sinks.write_report_lines(lines, target)
    return sinks.read_run_lines(spark, target)


WRITE_REPORT_SQL = FORMAT_REPORT_SQL


def write_score_summary(spark, folder, output: str | None = None):
    """Overwrites each forest run's two-line summary (weighted F1 and its complement); returns it parsed."""
    forest = tables.scored_pairs(spark, folder).where(F.col("run_id").startswith("forest"))
    confusion = metrics.confusion_counts(forest.select("run_id", "label", "prediction"))
    scores = metrics.weighted_metrics(confusion).select("run_id", "weighted_f1")
    target = output or scratch_path(spark, "score-summaries")
    sinks.write_summaries(sinks.summary_lines(spark, scores), target)
    return sinks.read_summaries(spark, target)


WRITE_SCORE_SUMMARY_SQL = _with(_CLASS_STATS, _WEIGHTED, src="(SELECT * FROM scored_pairs WHERE starts_with(run_id, 'forest'))") + (
    " SELECT run_id, CAST(n AS INTEGER) AS line_no, caption, CAST(v AS DOUBLE) AS value FROM wm,"
    " (VALUES (1, 'Accuracy'), (2, 'Test Error')) c(n, caption), LATERAL (SELECT CASE WHEN n = 1 THEN weighted_f1"
    " ELSE 1 - weighted_f1 END AS v)"
)
