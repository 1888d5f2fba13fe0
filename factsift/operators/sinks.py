"""Text sinks for evaluation reports and forest score summaries.

Each run gets its own folder under an output folder, written by one Spark job
for all runs with ``partitionBy('run_id')``: the lines are shuffled so that
every run lands in one task (a run has 13 or 2 lines), sorted by line number
and written as one text file per run.  Reading back uses partition discovery
for ``run_id`` and the file's row order for the line number.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factsift.functions.report_text import SUMMARY_CAPTIONS
from factsift.session import list_dirs, path_exists


class ExistingOutputError(FileExistsError):
    """Raised when a run's output folder already exists and may not be replaced."""


def run_folder(run_id: str) -> str:
    return f"run_id={run_id}"


def _write_runs(lines: DataFrame, output: str, mode: str, run_col: str = "run_id") -> None:
    (
        lines.repartition(run_col)
        .sortWithinPartitions(run_col, "line_no")
        .select(F.col(run_col).alias("run_id"), "line")
        .write.partitionBy("run_id")
        .mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .text(output)
    )


def write_report_lines(lines: DataFrame, output: str, run_col: str = "run_id") -> list[str]:
    """Writes each run's ``(line_no, line)`` rows as a text folder ``<output>/run_id=<run>``.

    A run whose folder already exists is not written and its folder is left
    as it is; the other runs are written, then :class:`ExistingOutputError`
    names the runs that were refused.  Returns the runs written.
    """
    spark = lines.sparkSession
    # Spark escapes some characters of a run id in its folder name.
    existing = {unquote(d.removeprefix("run_id=")) for d in list_dirs(spark, output) if d.startswith("run_id=")}
    runs = [r[0] for r in lines.select(run_col).distinct().collect()]
    refused = sorted(r for r in runs if r in existing)
    fresh = sorted(r for r in runs if r not in existing)
    if fresh:
        _write_runs(lines.where(~F.col(run_col).isin(refused)) if refused else lines, output, "append", run_col)
    if refused:
        raise ExistingOutputError(f"report folders already exist for runs {refused} under {output}; they were left unchanged")
    return fresh


def read_run_lines(spark: SparkSession, output: str) -> DataFrame:
    """``(run_id, line_no, line)`` of the run folders under ``output``, line_no from 1."""
    raw = spark.read.schema("value string, run_id string").option("basePath", output).text(f"{output.rstrip('/')}/run_id=*").select(
        F.col("run_id").cast("string").alias("run_id"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # A run folder holds one small file; order within it is the written order.
    order = Window.partitionBy("run_id").orderBy("_file", "_row")
    return raw.select("run_id", F.row_number().over(order).cast("int").alias("line_no"), "line")


def summary_lines(spark: SparkSession, scores: DataFrame, run_col: str = "run_id", value_col: str = "weighted_f1") -> DataFrame:
    """Two lines per run: ``Accuracy = <f1>`` and ``Test Error = <1 - f1>``.

    Numbers are printed as the shortest decimal that reads back as the same
    double.  ``scores`` holds one row per run, so the formatting runs on the
    driver over one value per run.
    """
    rows = []
    for r in scores.select(run_col, value_col).collect():
        value = float(r[value_col])
        for no, (caption, v) in enumerate(zip(SUMMARY_CAPTIONS, (value, 1.0 - value)), start=1):
            rows.append((r[run_col], no, f"{caption} = {v!r}"))
    return spark.createDataFrame(rows, "run_id string, line_no int, line string")


def write_summaries(lines: DataFrame, output: str) -> None:
    """Writes each run's summary to ``<output>/run_id=<run>``, replacing only those runs' folders."""
    _write_runs(lines, output, "overwrite")


def read_summaries(spark: SparkSession, output: str) -> DataFrame:
    """``(run_id, line_no, caption, value)`` parsed from the summary files."""
    lines = read_run_lines(spark, output)
    parts = F.split(F.col("line"), " = ", 2)
    return lines.select(
        "run_id", "line_no", parts.getItem(0).alias("caption"), parts.getItem(1).cast("double").alias("value")
    )


def write_lines(lines: DataFrame, output: str, mode: str = "errorifexists") -> None:
    """Writes one job's ``(line_no, line)`` rows as a single text file in ``output``.

    Meant for reports of a few lines: they are gathered into one task and
    sorted by line number.  ``errorifexists`` refuses an existing folder,
    ``overwrite`` replaces it.
    """
    if mode == "errorifexists" and path_exists(lines.sparkSession, output):
        raise ExistingOutputError(f"output folder {output} already exists; it was left unchanged")
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode(mode).text(output)


def read_lines(spark: SparkSession, output: str) -> DataFrame:
    """``(line_no, line)`` of a folder written by :func:`write_lines`, line_no from 1."""
    raw = spark.read.text(output).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # The folder holds one small file; order within it is the written order.
    order = Window.orderBy("_file", "_row")
    return raw.select(F.row_number().over(order).cast("int").alias("line_no"), "line")
