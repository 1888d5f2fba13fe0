"""Queries that clean statement rows: labels, counts, copies, validation, features.

Each query takes a SparkSession and a data folder and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.functions import labels as L
from factsift.functions.counts import COUNT_COLUMNS
from factsift.operators import cleaning
from factsift.operators.dedup import drop_redelivered
from factsift.operators.dictionary import CATEGORY_COLUMNS, fit_first_seen
from factsift.plans.common import (
    SIX_CLASS_SQL,
    TWO_CLASS_SQL,
    UNIQUE_STATEMENTS_CTE,
    VALID_ROWS_CTE,
    count_sql,
    unique_statements,
    valid_statements,
)
from factsift.session import scratch_path
from factsift.sources import tables


def label_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Six-class code of every statement's verdict."""
    rows = unique_statements(spark, folder, ["verdict"])
    return rows.select("line_id", "verdict", L.label_ordinal("verdict").alias("label"))


LABEL_ORDINAL_SQL = f"WITH {UNIQUE_STATEMENTS_CTE} SELECT line_id, verdict, {SIX_CLASS_SQL} AS label FROM rows"


def label_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Two-class code of every statement's verdict: 0 mostly true, 1 false."""
    rows = unique_statements(spark, folder, ["verdict"])
    return rows.select("line_id", "verdict", L.label_binary("verdict").alias("label"))


LABEL_BINARY_SQL = f"WITH {UNIQUE_STATEMENTS_CTE} SELECT line_id, verdict, {TWO_CLASS_SQL} AS label FROM rows"


def cast_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The five history counts parsed as bigint, with ``valid`` when all parse."""
    return cleaning.cast_counts(unique_statements(spark, folder, COUNT_COLUMNS))


CAST_COUNTS_SQL = (
    f"WITH {UNIQUE_STATEMENTS_CTE} SELECT line_id, "
    + ", ".join(f"{count_sql(c)} AS {c}" for c in COUNT_COLUMNS)
    + ", ("
    + " AND ".join(f"{count_sql(c)} IS NOT NULL" for c in COUNT_COLUMNS)
    + ") AS valid FROM rows"
)


def drop_redelivered_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per line_id with its number of copies; written as a Parquet table.

    The deduplicated table is written to ``output`` (a new folder under the
    checkpoint folder when not given) and the query returns it read back.
    """
    deduped = drop_redelivered(tables.statements(spark, folder))
    target = output or scratch_path(spark, "statements-deduplicated")
    deduped.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


DROP_REDELIVERED_ROWS_SQL = (
    "SELECT line_id, any_value(split) AS split, any_value(file_name) AS file_name, any_value(landed_at) AS landed_at, "
    "any_value(statement_id) AS statement_id, any_value(verdict) AS verdict, any_value(statement) AS statement, "
    "any_value(subject) AS subject, any_value(speaker) AS speaker, any_value(speaker_job) AS speaker_job, "
    "any_value(state) AS state, any_value(party) AS party, any_value(barely_true_count) AS barely_true_count, "
    "any_value(false_count) AS false_count, any_value(half_true_count) AS half_true_count, "
    "any_value(mostly_true_count) AS mostly_true_count, any_value(pants_on_fire_count) AS pants_on_fire_count, "
    "any_value(context) AS context, CAST(count(*) AS INTEGER) AS copies FROM statements GROUP BY line_id"
)


def quarantine_bad_statements(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rows failing validation with every reason; written as a quarantine table."""
    rows = unique_statements(spark, folder, ["split", "verdict", *COUNT_COLUMNS])
    bad = cleaning.quarantine_rows(rows).select("line_id", "split", "verdict", "reasons")
    target = output or scratch_path(spark, "statements-quarantine")
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


QUARANTINE_BAD_STATEMENTS_SQL = (
    f"WITH {UNIQUE_STATEMENTS_CTE}, r AS (SELECT line_id, split, verdict, list_sort(list_filter([ "
    + ", ".join(f"CASE WHEN {count_sql(c)} IS NULL THEN 'bad_count:{c}' END" for c in COUNT_COLUMNS)
    + ", CASE WHEN verdict IS NULL OR verdict NOT IN ('true', 'mostly-true', 'half-true', 'barely-true', 'false', "
    "'pants-fire') THEN 'unknown_verdict' END], lambda x: x IS NOT NULL)) AS reasons FROM rows) "
    "SELECT * FROM r WHERE len(reasons) > 0"
)


def clean_statement_rows(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """Model-ready rows of the valid statements (shared by several queries), with the ``extra`` columns."""
    rows = valid_statements(spark, folder, extra=extra)
    dictionary = fit_first_seen(rows.select("line_id", "split", *CATEGORY_COLUMNS))
    return cleaning.clean_records(rows, dictionary)


def clean_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Both label codes, five first-seen category codes and five integer counts per row."""
    c = clean_statement_rows(spark, folder, extra=["statement"])
    return c.select(
        "line_id", "split", "label_six", "label_two", "statement", *CATEGORY_COLUMNS, *COUNT_COLUMNS
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten model inputs of each clean row as ``array<double>``."""
    c = clean_statement_rows(spark, folder)
    return c.select("line_id", "split", cleaning.feature_array().alias("features"))


def labeled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Both label schemes as doubles beside the ten-feature vector."""
    c = clean_statement_rows(spark, folder)
    return c.select(
        "line_id",
        "split",
        F.col("label_two").cast("double").alias("label_two"),
        F.col("label_six").cast("double").alias("label_six"),
        cleaning.feature_array().alias("features"),
    )


def _codes_sql() -> str:
    values = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS value, split, line_id FROM valid" for c in CATEGORY_COLUMNS
    )
    return (
        f"vals AS ({values}),\n"
        "firsts AS (SELECT feature, value, min(line_id) FILTER (WHERE split = 'train') AS ft, "
        "min(line_id) FILTER (WHERE split <> 'train') AS fo FROM vals GROUP BY feature, value),\n"
        "dict AS (SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY ft IS NULL, "
        "coalesce(ft, fo)) - 1 AS BIGINT) AS code, ft, fo FROM firsts)"
    )


def _coded_sql(select: str) -> str:
    joins = " ".join(
        f"LEFT JOIN dict d_{c} ON d_{c}.feature = '{c}' AND d_{c}.value IS NOT DISTINCT FROM v.{c}" for c in CATEGORY_COLUMNS
    )
    return f"WITH {VALID_ROWS_CTE},\n{_codes_sql()}\nSELECT {select} FROM valid v {joins}"


_CODES = ", ".join(f"d_{c}.code AS {c}" for c in CATEGORY_COLUMNS)
_COUNTS = ", ".join(f"{count_sql('v.' + c)} AS {c}" for c in COUNT_COLUMNS)
_FEATURES = "[" + ", ".join(
    [f"CAST(d_{c}.code AS DOUBLE)" for c in CATEGORY_COLUMNS] + [f"CAST({count_sql('v.' + c)} AS DOUBLE)" for c in COUNT_COLUMNS]
) + "]"

CLEAN_STATEMENTS_SQL = _coded_sql(
    f"v.line_id, v.split, {SIX_CLASS_SQL.replace('verdict', 'v.verdict')} AS label_six, "
    f"{TWO_CLASS_SQL.replace('verdict', 'v.verdict')} AS label_two, v.statement, {_CODES}, {_COUNTS}"
)

ASSEMBLE_FEATURES_SQL = _coded_sql(f"v.line_id, v.split, {_FEATURES} AS features")

LABELED_EXAMPLES_SQL = _coded_sql(
    f"v.line_id, v.split, CAST({TWO_CLASS_SQL.replace('verdict', 'v.verdict')} AS DOUBLE) AS label_two, "
    f"CAST({SIX_CLASS_SQL.replace('verdict', 'v.verdict')} AS DOUBLE) AS label_six, {_FEATURES} AS features"
)

DICTIONARY_CODES_SQL_CTE = _codes_sql()
