"""Cleaning of statement records into model-ready columns.

The cleaning pass keeps one row per ``line_id``, checks the five history
counts, codes both label schemes, replaces the five category columns by
first-seen codes and parses the counts.  Rows with an invalid count fail the
job unless ``skip_invalid`` is set, in which case they are left out of every
later step, code fitting included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.functions.counts import COUNT_COLUMNS, all_counts_valid, parse_count
from factsift.functions.labels import known_verdict, label_binary, label_ordinal
from factsift.operators.dedup import distinct_rows
from factsift.operators.dictionary import CATEGORY_COLUMNS, apply_codes, fit_first_seen


class InvalidRecordsError(ValueError):
    """Raised when a job meets rows it was told not to skip."""


def cast_counts(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The five counts as bigint (null when unparsable) and ``valid`` when all parse."""
    keep = keep if keep is not None else ["line_id"]
    return rows.select(
        *keep,
        *[parse_count(c).alias(c) for c in COUNT_COLUMNS],
        all_counts_valid().alias("valid"),
    )


def failure_reasons(rows: DataFrame) -> DataFrame:
    """Adds ``reasons``: sorted ``bad_count:<column>`` entries and ``unknown_verdict``."""
    checks = [F.when(parse_count(c).isNull(), F.lit(f"bad_count:{c}")) for c in COUNT_COLUMNS]
    checks.append(F.when(~known_verdict("verdict"), F.lit("unknown_verdict")))
    return rows.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Rows that fail validation (a bad count or an unknown verdict), with their reasons."""
    return failure_reasons(rows).where(F.size("reasons") > 0)


def require_valid_counts(rows: DataFrame, skip_invalid: bool, context: str = "statements") -> DataFrame:
    """Keep rows whose counts all parse; without ``skip_invalid`` any other row fails the job."""
    valid = all_counts_valid()
    if not skip_invalid:
        bad = rows.where(~valid).select("line_id").limit(1).collect()
        if bad:
            raise InvalidRecordsError(
                f"{context}: line_id {bad[0]['line_id']} has a history count that is not an integer; "
                "pass skip_invalid=True to leave such rows out"
            )
    return rows.where(valid)


def model_rows(statements: DataFrame, skip_invalid: bool = True, extra: list[str] | None = None) -> DataFrame:
    """One row per line_id with the columns cleaning needs, invalid counts handled."""
    extra = extra or []
    cols = ["split", "verdict", *CATEGORY_COLUMNS, *COUNT_COLUMNS, *extra]
    rows = distinct_rows(statements, "line_id", cols)
    return require_valid_counts(rows, skip_invalid)


def clean_records(rows: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Labels, category codes and counts for rows that passed :func:`model_rows`.

    Codes come from ``dictionary`` when given, else from a first-seen
    dictionary fitted on the rows themselves (train first, extended by test).
    """
    if dictionary is None:
        dictionary = fit_first_seen(rows.select("line_id", "split", *CATEGORY_COLUMNS))
    coded = apply_codes(rows, dictionary)
    passthrough = [c for c in rows.columns if c not in {"verdict", *CATEGORY_COLUMNS, *COUNT_COLUMNS}]
    return coded.select(
        *passthrough,
        label_ordinal("verdict").alias("label_six"),
        label_binary("verdict").alias("label_two"),
        *[F.col(c).cast("bigint").alias(c) for c in CATEGORY_COLUMNS],
        *[parse_count(c).alias(c) for c in COUNT_COLUMNS],
    )


FEATURE_COLUMNS = CATEGORY_COLUMNS + COUNT_COLUMNS


def feature_array(columns: list[str] = FEATURE_COLUMNS):
    """The model inputs as ``array<double>`` in feature order."""
    return F.array(*[F.col(c).cast("double") for c in columns])
