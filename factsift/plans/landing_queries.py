"""Queries over landed statement lines: records, fields and the typed table.

``statement_lines`` holds the landed TSV lines as text.  The queries cut
them into records and fields exactly as a text reader and a tab split would,
and validate them against the 14-field layout before they become the typed
statement table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.functions.counts import COUNT_COLUMNS
from factsift.operators.dedup import distinct_rows
from factsift.plans.common import count_sql
from factsift.session import scratch_path
from factsift.sources import landing, tables


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of each landed line value."""
    lines = distinct_rows(tables.statement_lines(spark, folder), "line_id", ["line"])
    return landing.split_records(lines)


# Records of the unique lines: the value without one final terminator, cut at
# every terminator, numbered from 0.
_RECORDS_CTE = (
    "lines AS (SELECT DISTINCT line_id, file_path, line FROM statement_lines),\n"
    "recs AS (SELECT line_id, file_path, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS piece_no, "
    "unnest(parts) AS record FROM (SELECT line_id, file_path, "
    "string_split_regex(regexp_replace(line, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts FROM lines))"
)

SPLIT_LINES_SQL = f"WITH {_RECORDS_CTE}\nSELECT line_id, piece_no, record FROM recs"

# CTEs ``lines`` (one row per line_id) and ``recs`` (its records with piece_no).
RECORDS_CTES = _RECORDS_CTE


def parse_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Each record cut at tabs, with its field count and whether it has the 14 fields."""
    return landing.split_fields(split_lines(spark, folder)).select(
        "line_id", "piece_no", "fields", "field_count", "valid"
    )


PARSE_TSV_SQL = (
    f"WITH {_RECORDS_CTE}, f AS (SELECT line_id, piece_no, string_split(record, '\t') AS fields FROM recs)\n"
    "SELECT line_id, piece_no, fields, CAST(len(fields) AS INTEGER) AS field_count, len(fields) = 14 AS valid FROM f"
)


def load_statement_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    quarantine: str | None = None,
    mode: str = "quarantine",
) -> DataFrame:
    """Validates the landed lines and writes the typed statement table; returns it read back.

    Invalid records go to ``quarantine`` with reason ``field_count`` or
    ``bad_count``; with ``mode='fail'`` the first one fails the job instead.
    """
    output = output or scratch_path(spark, "statements-typed")
    if mode == "quarantine":
        quarantine = quarantine or scratch_path(spark, "statements-quarantine")
    typed, _ = landing.load_lines(tables.statement_lines(spark, folder), output, quarantine, mode)
    return typed


_FIELDS_SQL = ", ".join(
    f"CAST({count_sql(f'fields[{i + 1}]')} AS BIGINT) AS {name}" if name in COUNT_COLUMNS else f"fields[{i + 1}] AS {name}"
    for i, name in enumerate(landing.RECORD_FIELDS)
)
_COUNTS_OK_SQL = " AND ".join(
    f"{count_sql(f'fields[{i + 1}]')} IS NOT NULL" for i, name in enumerate(landing.RECORD_FIELDS) if name in COUNT_COLUMNS
)

LOAD_STATEMENT_FILES_SQL = (
    f"WITH {_RECORDS_CTE}, f AS (SELECT line_id, piece_no, file_path, string_split(record, '\t') AS fields FROM recs)\n"
    f"SELECT line_id, piece_no, regexp_extract(file_path, 'landing/([^/]+)/', 1) AS split, {_FIELDS_SQL} "
    f"FROM f WHERE len(fields) = 14 AND {_COUNTS_OK_SQL}"
)


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """The landed records that fail the layout, with their reason (no write)."""
    records = landing.typed_records(
        landing.landed_records(tables.statement_lines(spark, folder)), keep=["line_id", "file_path", "piece_no"]
    )
    return records.where(F.col("reason").isNotNull()).select("line_id", "piece_no", "file_path", "reason", "record")
