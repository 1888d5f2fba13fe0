"""The end-to-end jobs as queries over a data folder.

Each query runs one job of :mod:`factsift.plans.workflows` on the folder's
``statements`` table, skipping rows with an invalid count, and writes its
report or summary to a new folder under the checkpoint folder.  It returns
the job's metric rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factsift.plans.workflows import JobOptions, forest_score_job, linear_report_job
from factsift.session import scratch_path
from factsift.sources import tables

QUERY_OPTIONS = JobOptions(skip_invalid=True)


def svm_binary_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ten quality metrics of the two-class subgradient SVM on the test statements."""
    out = output or scratch_path(spark, "svm-binary-report")
    return linear_report_job(tables.statements(spark, folder), out, "svm", 2, QUERY_OPTIONS)


def logistic_binary_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ten quality metrics of two-class logistic regression on the test statements."""
    out = output or scratch_path(spark, "logistic-binary-report")
    return linear_report_job(tables.statements(spark, folder), out, "logistic", 2, QUERY_OPTIONS)


def logistic_multiclass_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ten quality metrics of six-class logistic regression on the test statements."""
    out = output or scratch_path(spark, "logistic-multiclass-report")
    return linear_report_job(tables.statements(spark, folder), out, "logistic", 6, QUERY_OPTIONS)


def forest_binary_score(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Weighted F1, accuracy and their complements of the two-class forest."""
    out = output or scratch_path(spark, "forest-binary-summary")
    return forest_score_job(tables.statements(spark, folder), out, 2, QUERY_OPTIONS).scores


def forest_multiclass_score(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Weighted F1, accuracy and their complements of the six-class forest."""
    out = output or scratch_path(spark, "forest-multiclass-summary")
    return forest_score_job(tables.statements(spark, folder), out, 6, QUERY_OPTIONS).scores
