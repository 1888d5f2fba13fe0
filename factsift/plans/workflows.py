"""End-to-end classification jobs: clean, fit on train, score test, report.

Each job takes the landed ``statements`` table, an output folder and
:class:`JobOptions`:

* :func:`linear_report_job` fits a linear SVM (subgradient recurrence) or a
  logistic regression, scores the test statements and writes the 13-line
  quality report to a new folder, refusing an existing one.  It returns the
  ten metric rows.
* :func:`forest_score_job` fits a random forest on frequency-indexed train
  labels, shows the first scored test rows, overwrites a two-line summary
  (weighted F1 and its complement) and returns weighted F1, accuracy and
  their complements.

Plan shape: the statements are deduplicated and cleaned once, the examples
(label and ten-number feature array) are checkpointed so the fit's many
passes read a short lineage, and everything after scoring is reduced to the
confusion table (at most classes x classes rows) before any metric step.
Only model parameters and that table reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.functions.report_text import SUMMARY_CAPTIONS
from factsift.operators import metrics, models, scoring, sinks, svm
from factsift.operators.cleaning import clean_records, feature_array, model_rows
from factsift.session import checkpoint_dir, path_exists


@dataclass(frozen=True)
class JobOptions:
    """Options shared by the jobs.

    ``skip_invalid`` leaves out rows whose history counts do not parse
    (otherwise such a row fails the job); ``seed`` drives the forest's
    bootstrap and feature sampling; ``preview_rows`` test rows are shown by
    the forest jobs when ``show_preview`` is set.
    """

    skip_invalid: bool = False
    seed: int = models.DEFAULT_SEED
    preview_rows: int = 25
    show_preview: bool = True


@dataclass
class ForestRun:
    scores: DataFrame  # line_no, metric, value
    preview: DataFrame  # line_id, label_index, votes, probability, prediction


def statement_examples(statements: DataFrame, num_classes: int, skip_invalid: bool) -> DataFrame:
    """``(line_id, split, label, features)`` of the cleaned statements, checkpointed.

    One row per line_id; category codes are fitted first-seen on train and
    extended by test; ``label`` is the two- or six-class code as a double.
    """
    checkpoint_dir(statements.sparkSession)
    rows = model_rows(statements, skip_invalid=skip_invalid)
    clean = clean_records(rows)
    label = F.col("label_two") if num_classes == 2 else F.col("label_six")
    return clean.select(
        "line_id", "split", label.cast("double").alias("label"), feature_array().alias("features")
    ).checkpoint()


def _refuse_existing(spark: SparkSession, output: str) -> None:
    if path_exists(spark, output):
        raise sinks.ExistingOutputError(f"output folder {output} already exists; it was left unchanged")


def fit_linear(train: DataFrame, kind: str, num_classes: int, run_id: str) -> scoring.LinearModel:
    """Fit a linear model on ``(label, features)`` rows and return its weights per class."""
    if kind == "svm":
        if num_classes != 2:
            raise ValueError("the subgradient SVM is a two-class model")
        fit = svm.fit_svm_subgradient(train, label_col="label")
        return scoring.LinearModel(run_id, "svm", 2, {1: fit.weights})
    if kind == "logistic":
        data = train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = models.fit_logistic(data, "label", num_classes)
        finally:
            data.unpersist()
        weights = models.logistic_pivot_weights(model, num_classes)
        return scoring.LinearModel(run_id, "logistic", max(weights) + 1, weights)
    raise ValueError(f"unknown linear model kind {kind!r}")


def linear_report_of_examples(
    examples: DataFrame, output: str, kind: str, num_classes: int, run_id: str = "run"
) -> DataFrame:
    """Fit on the train examples, score the test examples, write and return the report.

    ``examples`` holds ``split`` ('train' or 'test'), a class code ``label``
    and an ``array<double>`` ``features`` of any length.  Returns ``(line_no,
    section, metric, value)``; the formatted lines go to ``output``.
    """
    _refuse_existing(examples.sparkSession, output)
    model = fit_linear(examples.where(F.col("split") == "train"), kind, num_classes, run_id)
    test = examples.where(F.col("split") == "test")
    scored = scoring.score_linear(test, [model], keep=["label"])
    confusion = metrics.confusion_counts(scored.select(F.lit(run_id).alias("run_id"), "label", "prediction"))
    # The confusion table has at most classes x classes rows.
    confusion = _local(confusion)
    report = metrics.metrics_report(confusion)
    sinks.write_lines(metrics.format_report(report), output)
    return report.select("line_no", "section", "metric", "value")


def _local(df: DataFrame) -> DataFrame:
    """A small, already aggregated result materialised once, so later steps do not rescan."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def linear_report_job(
    statements: DataFrame, output: str, kind: str, num_classes: int, options: JobOptions = JobOptions()
) -> DataFrame:
    """Two-class SVM, two-class or six-class logistic regression on speaker metadata.

    Reads train and test statements, fails on an invalid count unless
    ``options.skip_invalid``, writes the 13 report lines to the new folder
    ``output`` and returns the ten metric rows.
    """
    _refuse_existing(statements.sparkSession, output)
    examples = statement_examples(statements, num_classes, options.skip_invalid)
    return linear_report_of_examples(examples, output, kind, num_classes, run_id=f"{kind}{num_classes}")


def _vector_column(col: str) -> Column:
    return vector_to_array(F.col(col), "float64")


def forest_score_job(
    statements: DataFrame, output: str, num_classes: int, options: JobOptions = JobOptions()
) -> ForestRun:
    """Two- or six-class random forest on speaker metadata.

    Labels are indexed by descending train frequency (fitted on train only,
    applied to both splits; a test label unseen in train gets the next index
    and can never be predicted).  The forest has 20 bootstrapped Gini trees of
    depth at most 5 with 32 bins, 4 of the 10 features tried per split and a
    fixed seed.  The summary folder ``output`` is overwritten with
    ``Accuracy = <weighted F1>`` and ``Test Error = <1 - weighted F1>``.
    """
    spark = statements.sparkSession
    examples = statement_examples(statements, num_classes, options.skip_invalid)
    train = examples.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = models.fit_forest(train, "label", seed=options.seed)
    finally:
        train.unpersist()
    indexer = fit.indexer.setHandleInvalid("keep")
    test = models.with_vector(indexer.transform(examples.where(F.col("split") == "test")))
    scored = fit.model.transform(test).select(
        "line_id",
        F.col("label_index"),
        _vector_column("rawPrediction").alias("votes"),
        _vector_column("probability").alias("probability"),
        F.col("prediction"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        confusion = _local(
            metrics.confusion_counts(
                scored.select(F.lit("forest").alias("run_id"), F.col("label_index").alias("label"), "prediction")
            )
        )
        preview = _local(scored.orderBy("line_id").limit(options.preview_rows))
    finally:
        scored.unpersist()
    if options.show_preview:
        preview.show(options.preview_rows, truncate=False)
    scores = _local(metrics.forest_summary_metrics(confusion).select("line_no", "metric", "value"))
    f1 = scores.where(F.col("metric") == "weighted_f1").first()["value"]
    lines = spark.createDataFrame(
        [(no, f"{caption} = {v!r}") for no, (caption, v) in enumerate(zip(SUMMARY_CAPTIONS, (f1, 1.0 - f1)), start=1)],
        "line_no int, line string",
    )
    sinks.write_lines(lines, output, mode="overwrite")
    return ForestRun(scores, preview)

