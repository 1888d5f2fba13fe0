"""Reading the named Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads are lazy and column-pruned: only the columns a job selects reach the
scan, and filters on plain columns are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_COLUMNS = [
    "line_id",
    "split",
    "file_name",
    "landed_at",
    "statement_id",
    "verdict",
    "statement",
    "subject",
    "speaker",
    "speaker_job",
    "state",
    "party",
    "barely_true_count",
    "false_count",
    "half_true_count",
    "mostly_true_count",
    "pants_on_fire_count",
    "context",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def statements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statements")


def statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_lines")


def scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_pairs")


def model_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_weights")


def forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forest_nodes")


def code_book(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "code_book")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings")
