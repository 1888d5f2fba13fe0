"""Landed TSV statement files: records, fields, validation and the typed table.

A landing folder holds ``<split>/<file>.tsv`` files of headerless,
tab-separated records in the 14-field statement layout.  Lines are kept as
text exactly as landed: no trimming, unquoting or byte-order-mark removal, so
a quote never protects a tab and a blank field stays ``''``.

Everything here is a narrow projection (``split``, ``posexplode``, casts), so
a landing of any size is parsed in one pass with no shuffle; only the
de-duplication of re-delivered lines groups by ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factsift.functions.counts import COUNT_COLUMNS, parse_count
from factsift.operators.dedup import distinct_rows
from factsift.session import scratch_path

# Names of the 14 tab-separated fields of a statement record, in file order.
RECORD_FIELDS = [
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
FIELD_COUNT = len(RECORD_FIELDS)

# Line terminators a text reader recognises, longest first.
_TERMINATOR = r"\r\n|\r|\n"


class MalformedRecordError(ValueError):
    """Raised when a landed record does not fit the layout and quarantine is off."""


def split_records(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per record of each line value, with its 0-based ``piece_no``.

    A value is cut at every ``\\n``, ``\\r\\n`` or ``\\r``.  A terminator at
    the very end closes the last record without starting an empty one; an
    empty value is one empty record.
    """
    keep = keep if keep is not None else ["line_id"]
    body = F.regexp_replace(F.col(line_col), r"(" + _TERMINATOR + r")\z", "")
    return lines.select(*keep, F.posexplode(F.split(body, _TERMINATOR, -1)).alias("piece_no", "record")).withColumn(
        "piece_no", F.col("piece_no").cast("int")
    )


def split_fields(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Adds ``fields`` (cut at every tab, empty fields kept), ``field_count`` and ``valid``."""
    fields = F.split(F.col(record_col), "\t", -1)
    return (
        records.withColumn("fields", fields)
        .withColumn("field_count", F.size("fields").cast("int"))
        .withColumn("valid", F.col("field_count") == F.lit(FIELD_COUNT))
    )


def split_of(path_col: str = "file_path") -> F.Column:
    """The split that a file belongs to: the name of its folder."""
    return F.regexp_extract(F.col(path_col), r"([^/]+)/[^/]+$", 1)


def typed_records(records: DataFrame, keep: list[str]) -> DataFrame:
    """Checks each record and names its fields.

    Adds ``reason``: ``field_count`` when the record does not have 14 fields,
    ``bad_count`` when one of its five counts does not parse, else null.  The
    fields are named as in the statement table and the counts parsed.
    """
    parsed = split_fields(records)
    named = [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(RECORD_FIELDS)]
    shaped = parsed.select(*keep, "record", "valid", *named)
    counts_ok = F.lit(True)
    for c in COUNT_COLUMNS:
        counts_ok = counts_ok & parse_count(c).isNotNull()
    reason = F.when(~F.col("valid"), F.lit("field_count")).when(~counts_ok, F.lit("bad_count"))
    typed = [parse_count(c).alias(c) if c in COUNT_COLUMNS else F.col(c) for c in RECORD_FIELDS]
    return shaped.select(*keep, "record", reason.alias("reason"), *typed)


def landed_records(lines: DataFrame) -> DataFrame:
    """Records of landed lines ``(line_id, file_path, line)``, copies of a line_id read once."""
    unique = distinct_rows(lines, "line_id", ["file_path", "line"])
    return split_records(unique, keep=["line_id", "file_path"])


def load_lines(
    lines: DataFrame,
    output: str,
    quarantine: str | None = None,
    mode: str = "fail",
) -> tuple[DataFrame, DataFrame | None]:
    """Validates landed lines and writes the typed statement table to ``output``.

    ``mode='fail'`` raises :class:`MalformedRecordError` naming the first bad
    record's file; ``mode='quarantine'`` writes bad records with their reason
    to ``quarantine`` instead.  Both outputs are new folders: writing fails if
    one exists.  Returns the written tables read back.
    """
    if mode not in ("fail", "quarantine"):
        raise ValueError(f"mode must be 'fail' or 'quarantine', not {mode!r}")
    if mode == "quarantine" and quarantine is None:
        raise ValueError("quarantine mode needs a quarantine folder")
    records = typed_records(landed_records(lines), keep=["line_id", "file_path", "piece_no"])
    records = records.withColumn("split", split_of("file_path"))
    spark = lines.sparkSession
    if mode == "fail":
        bad = records.where(F.col("reason").isNotNull()).select("file_path", "line_id", "piece_no", "reason").limit(1).collect()
        if bad:
            b = bad[0]
            raise MalformedRecordError(
                f"{b['file_path']}: line_id {b['line_id']} record {b['piece_no']} fails the 14-field layout ({b['reason']})"
            )
    good = records.where(F.col("reason").isNull()).select("line_id", "piece_no", "split", *RECORD_FIELDS)
    good.write.mode("errorifexists").parquet(output)
    kept_bad = None
    if mode == "quarantine":
        bad_rows = records.where(F.col("reason").isNotNull()).select(
            "line_id", "piece_no", "split", "file_path", "reason", "record"
        )
        bad_rows.write.mode("errorifexists").parquet(quarantine)
        kept_bad = spark.read.parquet(quarantine)
    return spark.read.parquet(output), kept_bad


# Largest number of file splits whose first row ids are broadcast to the scan.
BROADCAST_SPLITS_MAX = 200_000


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Reads the TSV files under ``<landing>/<split>/`` as ``(line_id, file_path, line)``.

    Spark's text reader ends records at ``\\n``, ``\\r\\n`` or ``\\r``, like
    :func:`split_records`, except that it drops a UTF-8 byte-order mark at the
    very start of a file.  ``line_id`` follows file order: files are numbered
    by path and take disjoint ranges of 2**40 ids, and a line's id within its
    file is its split's byte offset plus its position in that split.  A line
    takes at least one byte, so ids never collide and need no global sort:
    only the first row id of each split is aggregated, a table as small as
    the number of splits.

    Spark may cut files differently each time it scans them, so the lines are
    read once, into a table in the checkpoint folder, and numbered from that.
    """
    root = landing.rstrip("/")
    copy = scratch_path(spark, "landed-lines")
    spark.read.text(f"{root}/*/*.tsv").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    ).write.parquet(copy)
    raw = spark.read.parquet(copy)
    splits = raw.groupBy("file_path", "block_start").agg(F.min("row_id").alias("first_row"))
    files = splits.select("file_path").distinct()
    files = files.withColumn("file_no", F.row_number().over(Window.orderBy("file_path")) - 1)
    splits = splits.join(files, "file_path")
    if splits.count() <= BROADCAST_SPLITS_MAX:
        splits = F.broadcast(splits)
    ranked = raw.join(splits, ["file_path", "block_start"])
    position = F.col("block_start") + F.col("row_id") - F.col("first_row")
    return ranked.select(
        (F.col("file_no") * F.lit(1 << 40) + position).cast("bigint").alias("line_id"),
        F.regexp_extract("file_path", r"[^/]+/[^/]+/[^/]+$", 0).alias("file_path"),
        "line",
    )


def load_landing(
    spark: SparkSession, landing: str, output: str, quarantine: str | None = None, mode: str = "fail"
) -> tuple[DataFrame, DataFrame | None]:
    """Loads a folder of ``<split>/<file>.tsv`` files into the typed statement table, as :func:`load_lines` does."""
    return load_lines(read_landing(spark, landing), output, quarantine, mode)
