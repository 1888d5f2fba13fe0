"""Shared row preparation for the statement queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factsift.functions.counts import COUNT_COLUMNS
from factsift.operators.cleaning import model_rows
from factsift.operators.dedup import distinct_rows
from factsift.operators.dictionary import CATEGORY_COLUMNS
from factsift.sources import tables

STATEMENT_FIELDS = ["split", "verdict", *CATEGORY_COLUMNS, *COUNT_COLUMNS]


def unique_statements(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """statements with one row per line_id, projected to ``columns`` (all when None)."""
    return distinct_rows(tables.statements(spark, folder), "line_id", columns)


def valid_statements(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """One row per line_id whose five counts all parse, with the cleaning columns."""
    return model_rows(tables.statements(spark, folder), skip_invalid=True, extra=extra)


# The SQL views below are shared by the reference SQL of the statement queries.
UNIQUE_STATEMENTS_CTE = "rows AS (SELECT DISTINCT * FROM statements)"


def count_sql(column: str) -> str:
    """DuckDB expression parsing one history count by the count rule."""
    t = f"trim({column}, ' ')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END)"


def valid_sql() -> str:
    """DuckDB predicate: all five counts parse."""
    return " AND ".join(f"{count_sql(c)} IS NOT NULL" for c in COUNT_COLUMNS)


SIX_CLASS_SQL = (
    "CAST(CASE verdict WHEN 'true' THEN 0 WHEN 'mostly-true' THEN 1 WHEN 'half-true' THEN 2 "
    "WHEN 'barely-true' THEN 3 WHEN 'false' THEN 4 ELSE 5 END AS INTEGER)"
)
TWO_CLASS_SQL = (
    "CAST(CASE WHEN verdict IN ('true', 'mostly-true', 'half-true', 'barely-true') THEN 0 ELSE 1 END AS INTEGER)"
)

VALID_ROWS_CTE = UNIQUE_STATEMENTS_CTE + ",\nvalid AS (SELECT * FROM rows WHERE " + valid_sql() + ")"
