"""Model fitting and scoring queries.

Fits read the training examples of the cleaned statements.  Scoring queries
use the kept models (``model_weights``, ``forest_nodes``) with features coded
by the kept code book extended for unseen values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.functions import labels as L
from factsift.functions.counts import COUNT_COLUMNS, all_counts_valid, parse_count
from factsift.operators import metrics, models, scoring, svm
from factsift.operators.cleaning import feature_array
from factsift.operators.dictionary import CATEGORY_COLUMNS, apply_codes, upsert_code_book
from factsift.plans.cleaning_queries import clean_statement_rows
from factsift.plans.common import SIX_CLASS_SQL, TWO_CLASS_SQL, count_sql, unique_statements, valid_sql
from factsift.plans.dictionary_queries import EXTENDED_CODE_BOOK_CTES
from factsift.plans.evaluation_queries import report_ctes
from factsift.session import kept
from factsift.sources import tables


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows of the labelled examples, computed once: label_two, label_six, features."""
    c = clean_statement_rows(spark, folder).where(F.col("split") == "train")
    examples = c.select(
        "line_id",
        F.col("label_two").cast("double").alias("label_two"),
        F.col("label_six").cast("double").alias("label_six"),
        feature_array().alias("features"),
    )
    return kept(examples)


def _weights_rows(spark: SparkSession, weights: list[float]) -> DataFrame:
    return spark.createDataFrame(
        [(j, float(w)) for j, w in enumerate(weights)], "feature_index int, weight double"
    )


def fit_svm(spark: SparkSession, folder: str) -> DataFrame:
    """The ten weights of the subgradient SVM recurrence (early stop included)."""
    fit = svm.fit_svm_subgradient(training_examples(spark, folder), label_col="label_two")
    return _weights_rows(spark, fit.weights)


def svm_step_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Weights, active rows and step norm after each of the ten steps (no early stop)."""
    fit = svm.fit_svm_subgradient(training_examples(spark, folder), label_col="label_two", early_stop=False)
    rows = [
        (s.step, j, float(w), int(s.active_rows), float(s.delta_norm))
        for s in fit.steps
        for j, w in enumerate(s.weights)
    ]
    return spark.createDataFrame(rows, "step int, feature_index int, weight double, active_rows bigint, delta_norm double")


def fit_logistic_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Ten weights of two-class logistic regression, no intercept or penalty."""
    model = models.fit_logistic(training_examples(spark, folder), "label_two", 2)
    return _weights_rows(spark, models.logistic_pivot_weights(model, 2)[1])


def fit_logistic_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """5 x 10 weights of six-class multinomial logistic regression, class 0 as pivot."""
    model = models.fit_logistic(training_examples(spark, folder), "label_six", 6)
    pivot = models.logistic_pivot_weights(model, 6)
    rows = [(c, j, float(w)) for c in sorted(pivot) for j, w in enumerate(pivot[c])]
    return spark.createDataFrame(rows, "class_index int, feature_index int, weight double")


def fit_linear_svc(spark: SparkSession, folder: str) -> DataFrame:
    """Ten weights of the regularised hinge-loss SVM solver."""
    weights = models.fit_linear_svc(training_examples(spark, folder), "label_two")
    return _weights_rows(spark, weights)


def _fit_forest_nodes(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    examples = training_examples(spark, folder).select(F.col(label_col).cast("int").alias("label"), "features")
    fit = models.fit_forest(examples, "label")
    return models.forest_node_rows(spark, fit.model)


def fit_forest_binary(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 trees of the two-class forest as node rows."""
    return _fit_forest_nodes(spark, folder, "label_two")


def fit_forest_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 trees of the six-class forest as node rows."""
    return _fit_forest_nodes(spark, folder, "label_six")


# ---------------------------------------------------------------- kept models


def coded_valid_rows(
    spark: SparkSession, folder: str, extra: list[str] | None = None, raw_copies: dict[str, str] | None = None
) -> DataFrame:
    """Valid statement rows with features coded by the extended kept code book.

    The code book is extended over all statements (whatever their counts),
    then rows with an invalid count are left out.  New values are coded by their
    first line, which copies don't change, so they are found without removing
    copies, a shuffle of all rows.  ``raw_copies`` maps new
    column names to category columns whose value is kept uncoded beside the
    features.
    """
    extra = extra or []
    rows = unique_statements(spark, folder, ["split", "verdict", *CATEGORY_COLUMNS, *COUNT_COLUMNS, *extra])
    if raw_copies:
        rows = rows.select("*", *[F.col(src).alias(name) for name, src in raw_copies.items()])
    book = upsert_code_book(tables.code_book(spark, folder), tables.statements(spark, folder).select("line_id", "split", *CATEGORY_COLUMNS))
    valid = rows.where(all_counts_valid())
    return _features(apply_codes(valid, kept(book)))


def _features(coded: DataFrame) -> DataFrame:
    return coded.select(
        "*",
        F.array(
            *[F.col(c).cast("double") for c in CATEGORY_COLUMNS],
            *[parse_count(c).cast("double") for c in COUNT_COLUMNS],
        ).alias("features"),
    )


def _linear_scores(spark: SparkSession, folder: str, keep_model, raw_copies: dict[str, str] | None = None) -> DataFrame:
    kept = [m for m in scoring.load_linear_models(tables.model_weights(spark, folder)) if keep_model(m)]
    rows = coded_valid_rows(spark, folder, raw_copies=raw_copies)
    return scoring.score_linear(rows, kept, keep=["line_id", "split", "verdict", *(raw_copies or {})])


def score_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and class of every valid statement under each kept SVM model."""
    s = _linear_scores(spark, folder, lambda m: m.kind == "svm")
    return s.select("model_id", "line_id", "margin", "prediction")


def score_logistic_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, probability of class 1 and class under each kept two-class logistic model."""
    s = _linear_scores(spark, folder, lambda m: m.kind == "logistic" and m.num_classes == 2)
    return s.select("model_id", "line_id", "margin", "probability", "prediction")


def score_logistic_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """All six margins and the class under each kept six-class model."""
    s = _linear_scores(spark, folder, lambda m: m.num_classes == 6)
    return s.select("model_id", "line_id", "margins", "prediction")


def score_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Votes, probabilities and class of every valid statement under each kept forest."""
    forests = scoring.load_forests(tables.forest_nodes(spark, folder))
    rows = coded_valid_rows(spark, folder)
    return scoring.score_forests(rows, forests, keep=["line_id"])


def prediction_pairs_of(spark: SparkSession, folder: str, raw_copies: dict[str, str] | None = None) -> DataFrame:
    """(model_id, line_id, prediction, label) for test rows under every kept linear model."""
    s = _linear_scores(spark, folder, lambda m: True, raw_copies).where(F.col("split") == "test")
    label = F.when(F.col("num_classes") == 2, L.label_binary("verdict")).otherwise(L.label_ordinal("verdict"))
    return s.select("model_id", "line_id", "prediction", label.cast("double").alias("label"), *(raw_copies or {}))


def prediction_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each test statement's prediction from every kept linear model, beside its true label."""
    return prediction_pairs_of(spark, folder)


def _pairs_sql(split_filter: str = "split = 'test'") -> str:
    joins = " ".join(
        f"LEFT JOIN book b_{c} ON b_{c}.feature = '{c}' AND b_{c}.value IS NOT DISTINCT FROM v.{c}" for c in CATEGORY_COLUMNS
    )
    xs = [f"CAST(b_{c}.code AS DOUBLE)" for c in CATEGORY_COLUMNS] + [
        f"CAST({count_sql('v.' + c)} AS DOUBLE)" for c in COUNT_COLUMNS
    ]
    return (
        f"{EXTENDED_CODE_BOOK_CTES},\n"
        f"valid AS (SELECT * FROM rows WHERE {split_filter} AND {valid_sql()}),\n"
        f"x AS (SELECT v.line_id, v.verdict, [{', '.join(xs)}] AS features FROM valid v {joins}),\n"
        "w AS (SELECT model_id, any_value(model_kind) AS kind, any_value(num_classes) AS k, class_index, "
        "list(weight ORDER BY feature_index) AS weights FROM (SELECT DISTINCT * FROM model_weights) GROUP BY model_id, class_index),\n"
        "m AS (SELECT w.model_id, w.kind, w.k, w.class_index, x.line_id, x.verdict, "
        "list_sum(list_transform(list_zip(x.features, w.weights), lambda p: p[1] * p[2])) AS margin FROM x CROSS JOIN w),\n"
        "two AS (SELECT model_id, line_id, verdict, CASE WHEN kind = 'svm' THEN (CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END) "
        "ELSE (CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END) END AS prediction, "
        f"CAST({TWO_CLASS_SQL} AS DOUBLE) AS label FROM m WHERE k = 2),\n"
        "cand AS (SELECT model_id, line_id, verdict, class_index AS c, margin FROM m WHERE k = 6 "
        "UNION ALL SELECT DISTINCT model_id, line_id, verdict, 0, 0.0 FROM m WHERE k = 6),\n"
        "six AS (SELECT model_id, line_id, CAST(min(c) FILTER (WHERE margin = mx) AS DOUBLE) AS prediction, "
        f"CAST(any_value({SIX_CLASS_SQL}) AS DOUBLE) AS label "
        "FROM (SELECT *, max(margin) OVER (PARTITION BY model_id, line_id) AS mx FROM cand) GROUP BY model_id, line_id),\n"
        "pairs AS (SELECT model_id, line_id, prediction, label FROM two UNION ALL SELECT model_id, line_id, prediction, label FROM six)"
    )


PREDICTION_PAIRS_SQL = f"WITH {_pairs_sql()}\nSELECT model_id, line_id, prediction, label FROM pairs"

_ALL_SPLITS = _pairs_sql("TRUE")

SCORE_SVM_SQL = (
    f"WITH {_ALL_SPLITS}\nSELECT m.model_id, m.line_id, m.margin, t.prediction FROM m "
    "JOIN two t USING (model_id, line_id) WHERE m.kind = 'svm' AND m.k = 2"
)

SCORE_LOGISTIC_BINARY_SQL = (
    f"WITH {_ALL_SPLITS}\nSELECT m.model_id, m.line_id, m.margin, 1.0 / (1.0 + exp(-m.margin)) AS probability, "
    "t.prediction FROM m JOIN two t USING (model_id, line_id) WHERE m.kind = 'logistic' AND m.k = 2"
)

SCORE_LOGISTIC_MULTICLASS_SQL = (
    f"WITH {_ALL_SPLITS}\nSELECT c.model_id, c.line_id, list(c.margin ORDER BY c.c) AS margins, "
    "any_value(s.prediction) AS prediction FROM cand c JOIN six s USING (model_id, line_id) GROUP BY c.model_id, c.line_id"
)


def given_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-metric report of every kept linear model over the test statements."""
    pairs = prediction_pairs_of(spark, folder)
    confusion = metrics.kept_confusion_counts(pairs, run_col="model_id")
    return metrics.metrics_report(confusion, run_col="model_id")


GIVEN_MODEL_REPORT_SQL = (
    f"WITH {_pairs_sql()},\n"
    + report_ctes("(SELECT model_id AS run_id, label, prediction FROM pairs)")
    + "\nSELECT run_id AS model_id, CAST(line_no AS INTEGER) AS line_no, section, metric, CAST(value AS DOUBLE) AS value FROM rep"
)


def party_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of every kept linear model per speaker party on the test statements.

    Shows where speaker metadata predicts well and where it does not.  The
    party is the value as landed (a null party is a group of its own).  The
    pairs are reduced to one confusion table per (model, party), at most
    models x parties x classes x classes rows, before any metric step.
    """
    pairs = prediction_pairs_of(spark, folder, raw_copies={"party_value": "party"})
    segment = F.struct("model_id", F.col("party_value").alias("party")).alias("segment")
    confusion = metrics.kept_confusion_counts(pairs.select(segment, "label", "prediction"), run_col="segment")
    weighted = metrics.weighted_metrics(confusion, run_col="segment")
    totals = confusion.groupBy("segment").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(F.lit(0))).cast("bigint").alias("correct"),
    )
    joined = totals.join(weighted, totals["segment"].eqNullSafe(weighted["segment"]))
    return joined.select(
        totals["segment.model_id"].alias("model_id"),
        totals["segment.party"].alias("party"),
        "rows",
        "correct",
        "accuracy",
        "weighted_f1",
    )


PARTY_ACCURACY_REPORT_SQL = (
    f"WITH {_pairs_sql()},\n"
    "seg AS (SELECT p.model_id, r.party, p.label, p.prediction FROM pairs p JOIN rows r USING (line_id)),\n"
    "cc AS (SELECT model_id, party, label, prediction, count(*) AS n FROM seg GROUP BY ALL),\n"
    "tot AS (SELECT model_id, party, sum(n) AS total, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS correct "
    "FROM cc GROUP BY ALL),\n"
    "lab AS (SELECT model_id, party, label AS c, sum(n) AS n_c, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp_c "
    "FROM cc GROUP BY ALL),\n"
    "prd AS (SELECT model_id, party, prediction AS c, sum(n) AS q_c FROM cc GROUP BY ALL),\n"
    "f1 AS (SELECT l.model_id, l.party, sum((l.n_c / t.total) * 2 * l.tp_c / (l.n_c + coalesce(p.q_c, 0))) AS weighted_f1 "
    "FROM lab l JOIN tot t ON t.model_id = l.model_id AND t.party IS NOT DISTINCT FROM l.party "
    "LEFT JOIN prd p ON p.model_id = l.model_id AND p.party IS NOT DISTINCT FROM l.party AND p.c = l.c "
    "GROUP BY l.model_id, l.party)\n"
    "SELECT t.model_id, t.party, CAST(t.total AS BIGINT) AS rows, CAST(t.correct AS BIGINT) AS correct, "
    "t.correct / t.total AS accuracy, f.weighted_f1 FROM tot t "
    "JOIN f1 f ON f.model_id = t.model_id AND f.party IS NOT DISTINCT FROM t.party"
)


def preview_rows(spark: SparkSession, folder: str, model_id: str = "forest6-a", limit: int = 25) -> DataFrame:
    """The first test statements in file order with the kept forest's votes, probability and class."""
    forests = scoring.load_forests(tables.forest_nodes(spark, folder).where(F.col("model_id") == model_id))
    rows = unique_statements(spark, folder, ["split", "verdict", *CATEGORY_COLUMNS, *COUNT_COLUMNS])
    book = upsert_code_book(tables.code_book(spark, folder), rows.select("line_id", "split", *CATEGORY_COLUMNS))
    first = rows.where((F.col("split") == "test") & all_counts_valid()).orderBy("line_id").limit(limit)
    coded = _features(apply_codes(first, kept(book)))
    scored = scoring.score_forests(coded, forests, keep=["line_id", "verdict"])
    return scored.select("line_id", L.label_ordinal("verdict").alias("label_six"), "votes", "probability", "prediction")
