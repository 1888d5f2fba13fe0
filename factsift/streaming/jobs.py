"""Structured Streaming jobs over landed lines, statements and scored pairs.

Every job reads a folder of Parquet files as a file stream.  Jobs that only add
rows write them with Spark's file sink; those that aggregate or grow a code book
write each micro-batch from ``foreachBatch`` into
:class:`~factsift.streaming.parts.PartTable` folders.  Either way results survive
stops, crashes and restarts without loss or double counting:

* the stream's checkpoint records which files each batch read, so a restart
  resumes after the last recorded batch and replays an unfinished one with
  the same files;
* re-delivered rows (a ``line_id`` seen before, in any earlier batch) are
  dropped by Spark's stateful de-duplication, whose state is checkpointed
  with the stream (in RocksDB unless the session chose another state
  store), so no earlier output has to be re-read;
* aggregates are written per batch as partial counts (already combined
  inside the batch) and summed when read, so late rows, however old, are
  simply added to their key and no state is kept for them.

``trigger`` defaults to ``availableNow``: process everything that has landed,
in as many batches as the source options give, then stop.  A long-running
service passes ``{"processingTime": "1 minute"}`` instead.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factsift.functions.counts import COUNT_COLUMNS, all_counts_valid, parse_count
from factsift.functions.labels import label_binary, label_ordinal
from factsift.operators import metrics
from factsift.operators.cleaning import feature_array
from factsift.operators.dictionary import CATEGORY_COLUMNS, apply_codes
from factsift.operators.scoring import load_linear_models, score_linear
from factsift.session import is_directory, list_dirs, path_exists
from factsift.sources.code_book_store import CODE_BOOK_SCHEMA, CodeBookStore
from factsift.sources.landing import RECORD_FIELDS, split_of, split_records, typed_records
from factsift.streaming.parts import PartTable

_GLOB_CHARS = re.compile(r"([\[\]{}*?\\])")


def file_stream(
    spark: SparkSession, path: str, schema: StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reads Parquet files as a stream: every file of a folder, or one file.

    New files landing in the folder are picked up by later batches.  The
    schema is taken from the files present now unless given.
    """
    schema = schema or spark.read.parquet(path).schema
    source = path
    if not is_directory(spark, path):
        # A file stream lists a folder or a glob; a glob matching exactly this file.
        escaped = _GLOB_CHARS.sub(r"\\\1", path)
        source = f"{escaped[:-1]}[{escaped[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a state store.

    The de-duplicating jobs remember every line_id they have seen; the
    default provider would hold all of them in executor memory, RocksDB keeps
    them on local disk and checkpoints them with the stream.  The provider
    is recorded in a stream's checkpoint at its first start.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def run_stream(stream: DataFrame, checkpoint: str, process, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Starts ``stream`` with ``process(batch, batch_id)`` as its sink."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def append_stream(
    rows: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, partition_by: tuple[str, ...] = ()
) -> StreamingQuery:
    """Starts ``rows`` with the Parquet folder ``output`` as its sink.

    Spark's file sink records each batch with the files it wrote, so a restart neither
    loses nor repeats rows, and the folder reads as one plain table.
    """
    writer = rows.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return writer.partitionBy(*partition_by).trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- scored pairs

CONFUSION_PART_SCHEMA = "run_id string, label double, prediction double, rows bigint"


def confusion_counts_stream(
    pairs: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps each batch's confusion counts of ``(run_id, label, prediction)`` pairs."""
    parts = PartTable(pairs.sparkSession, table_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        parts.write(metrics.confusion_counts(batch), batch_id)

    return run_stream(pairs.select("run_id", "label", "prediction"), checkpoint, process, trigger)


def confusion_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The running confusion counts: batch counts summed per key."""
    parts = PartTable(spark, table_root).read(CONFUSION_PART_SCHEMA)
    return parts.groupBy("run_id", "label", "prediction").agg(F.sum("rows").cast("bigint").alias("rows"))


WINDOW_PART_SCHEMA = "run_id string, window_start timestamp, window_end timestamp, rows bigint, correct bigint"


def windowed_accuracy_stream(
    pairs: DataFrame,
    table_root: str,
    checkpoint: str,
    window: str = "1 hour",
    time_col: str = "scored_at",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps each batch's rows and correct rows per run and tumbling window of ``time_col``.

    Windows are aligned to the epoch, so hourly windows follow UTC hours.
    """
    parts = PartTable(pairs.sparkSession, table_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        w = F.window(time_col, window)
        counts = batch.groupBy("run_id", w.alias("w")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("prediction") == F.col("label"), 1).otherwise(0)).cast("bigint").alias("correct"),
        )
        parts.write(
            counts.select("run_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "correct"),
            batch_id,
        )

    return run_stream(pairs.select("run_id", "label", "prediction", time_col), checkpoint, process, trigger)


def windowed_accuracy_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Rows, correct rows and accuracy per run and window, over every batch so far."""
    parts = PartTable(spark, table_root).read(WINDOW_PART_SCHEMA)
    totals = parts.groupBy("run_id", "window_start", "window_end").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("correct").cast("bigint").alias("correct")
    )
    return totals.withColumn("accuracy", F.col("correct") / F.col("rows"))


# ---------------------------------------------------------------- landed lines

TYPED_COLUMNS = ["line_id", "piece_no", "split", *RECORD_FIELDS]
TYPED_SCHEMA = "line_id bigint, piece_no int, split string, " + ", ".join(
    f"{c} bigint" if c in COUNT_COLUMNS else f"{c} string" for c in RECORD_FIELDS
)
QUARANTINE_COLUMNS = ["line_id", "piece_no", "split", "file_path", "reason", "record"]
RECORD_SCHEMA = f"{TYPED_SCHEMA}, file_path string, reason string, record string, accepted boolean"


def ingest_lines_stream(lines: DataFrame, output_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validates landed ``(line_id, file_path, line)`` rows into the typed and quarantine tables.

    A line_id is processed the first time it arrives; its records are cut, checked
    against the 14-field layout and written once to ``<output_root>/records``.  That
    table is partitioned by ``accepted``: valid records are read by
    :func:`ingested_statements`, the rest with their reason by :func:`ingested_quarantine`.
    """
    use_disk_state_store(lines.sparkSession)
    unique = lines.select("line_id", "file_path", "line").dropDuplicates(["line_id"])
    records = typed_records(split_records(unique, keep=["line_id", "file_path"]), keep=["line_id", "file_path", "piece_no"])
    records = records.withColumn("split", split_of("file_path")).withColumn("accepted", F.col("reason").isNull())
    # An accepted record is kept by its fields alone.
    records = records.withColumn("record", F.when(~F.col("accepted"), F.col("record")))
    rows = records.select(*TYPED_COLUMNS, "file_path", "reason", "record", "accepted")
    return append_stream(rows, f"{output_root}/records", checkpoint, trigger, partition_by=("accepted",))


def _ingested(spark: SparkSession, output_root: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{output_root}/records")


def ingested_statements(spark: SparkSession, output_root: str) -> DataFrame:
    """The typed statement table written by :func:`ingest_lines_stream`."""
    return _ingested(spark, output_root).where("accepted").select(*TYPED_COLUMNS)


def quarantine_summary(spark: SparkSession, output_root: str) -> DataFrame:
    """Per landed file and reason: the quarantined records and the lines they came from.

    Read from the quarantine table of :func:`ingest_lines_stream`, so it
    counts every record once however often its line was delivered.
    """
    bad = ingested_quarantine(spark, output_root)
    return bad.groupBy("split", "file_path", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("line_id").alias("lines")
    )


def ingested_quarantine(spark: SparkSession, output_root: str) -> DataFrame:
    """The quarantined records written by :func:`ingest_lines_stream`."""
    return _ingested(spark, output_root).where("not accepted").select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- statements


def _unique_statements(statements: DataFrame, extra: list[str]) -> DataFrame:
    cols = ["line_id", *extra, *CATEGORY_COLUMNS, *COUNT_COLUMNS]
    return statements.select(*cols).dropDuplicates(["line_id"])


def _with_features(coded: DataFrame) -> DataFrame:
    return coded.select("*", *[parse_count(c).alias(f"_{c}") for c in COUNT_COLUMNS]).select(
        "*", feature_array([*CATEGORY_COLUMNS, *[f"_{c}" for c in COUNT_COLUMNS]]).alias("features")
    )


def frozen_copy(book: DataFrame, path: str) -> DataFrame:
    """The code book as first saved under ``path``; saved now if no earlier start completed that.

    Each start saves to a folder of its own, so one that died while saving
    does not stand in the way of the next.
    """
    spark = book.sparkSession

    def complete() -> list[str]:
        return sorted(n for n in list_dirs(spark, path) if path_exists(spark, f"{path}/{n}/_SUCCESS"))

    if not complete():
        target = f"{path}/copy-{uuid.uuid4().hex}"
        book.select("feature", "value", F.col("code").cast("bigint")).write.mode("errorifexists").parquet(target)
    return spark.read.schema(CODE_BOOK_SCHEMA).parquet(f"{path}/{complete()[0]}")


SCORE_COLUMNS = ["model_id", "line_id", "margin", "prediction", "landed_at"]
SCORE_SCHEMA = "model_id string, line_id bigint, margin double, prediction double, landed_at timestamp"


def score_statements_stream(
    statements: DataFrame,
    code_book: DataFrame,
    model_weights: DataFrame,
    output_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Scores each newly landed statement with every kept SVM model, once per line_id.

    The code book is frozen at the first start (a copy is kept under
    ``output_root``); a value missing from it gets its feature's unknown code,
    the number of the feature's entries.  Rows with an invalid count are
    skipped.
    """
    use_disk_state_store(statements.sparkSession)
    book = frozen_copy(code_book, f"{output_root}/code_book")
    svms = [m for m in load_linear_models(model_weights) if m.kind == "svm"]
    unique = _unique_statements(statements, ["landed_at"])
    coded = apply_codes(unique.where(all_counts_valid()), book, unknown="size")
    scored = score_linear(_with_features(coded), svms, keep=["line_id", "landed_at"])
    return append_stream(scored.select(*SCORE_COLUMNS), f"{output_root}/scores", checkpoint, trigger)


def streamed_scores(spark: SparkSession, output_root: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{output_root}/scores").select(*SCORE_COLUMNS)


ENCODED_COLUMNS = ["line_id", "split", "landed_at", "label_six", "label_two", *CATEGORY_COLUMNS, *COUNT_COLUMNS]
ENCODED_SCHEMA = (
    "line_id bigint, split string, landed_at timestamp, label_six int, label_two int, "
    + ", ".join(f"{c} bigint" for c in [*CATEGORY_COLUMNS, *COUNT_COLUMNS])
)


def encode_statements_stream(
    statements: DataFrame, initial_book: DataFrame, output_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Encodes newly landed statements while the code book grows.

    The code book lives as versions under ``<output_root>/code_book``, seeded
    with ``initial_book``.  Each batch appends codes for its unseen values
    (train rows first, then by line_id, after every existing code) as a new
    version, then writes its rows with both label codes, the five category
    codes and the parsed counts.  Rows with an invalid count are skipped and
    add no codes.  Replaying a batch finds its values already coded, so codes
    never change once given.
    """
    spark = statements.sparkSession
    use_disk_state_store(spark)
    store = CodeBookStore(spark, f"{output_root}/code_book")
    if not store.versions():
        store.commit(initial_book)
    parts = PartTable(spark, f"{output_root}/encoded")

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(all_counts_valid()).persist()
        try:
            store.upsert(valid.select("line_id", "split", *CATEGORY_COLUMNS))
            coded = apply_codes(valid, store.latest())
            out = coded.select(
                "line_id",
                "split",
                "landed_at",
                label_ordinal("verdict").alias("label_six"),
                label_binary("verdict").alias("label_two"),
                *[F.col(c).cast("bigint").alias(c) for c in CATEGORY_COLUMNS],
                *[parse_count(c).alias(c) for c in COUNT_COLUMNS],
            )
            parts.write(out, batch_id)
        finally:
            valid.unpersist()

    return run_stream(_unique_statements(statements, ["split", "verdict", "landed_at"]), checkpoint, process, trigger)


def encoded_statements(spark: SparkSession, output_root: str) -> DataFrame:
    return PartTable(spark, f"{output_root}/encoded").read(ENCODED_SCHEMA).drop("batch_id").select(*ENCODED_COLUMNS)


# ------------------------------------------------------- drift of categories

DRIFT_SCHEMA = "line_id bigint, day date, " + ", ".join(f"{c} string" for c in CATEGORY_COLUMNS)


def category_values_stream(statements: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Lands the category values of valid test statements, once a line, for :func:`category_drift`."""
    use_disk_state_store(statements.sparkSession)
    day = F.date_from_unix_date(F.floor(F.unix_timestamp("landed_at") / 86400).cast("int"))
    rows = statements.where((F.col("split") == "test") & all_counts_valid()).select("line_id", day.alias("day"), *CATEGORY_COLUMNS)
    return append_stream(rows.dropDuplicates(["line_id"]), output, checkpoint, trigger)


def category_drift(landed: DataFrame, baseline: DataFrame) -> DataFrame:
    """``(day, feature, rows, unseen_rows, distance)``: how far each day's category values are from the training data's.

    ``landed`` is the table that :func:`category_values_stream` writes and ``baseline`` holds the
    training rows' categories, one row a line.  ``distance`` is half the sum of the
    differences between each value's shares of the day and of the baseline; null without a baseline.

    Values are counted first.  Only those a day has are matched to the baseline: a
    value that the day lacks adds its baseline share, which is what the matched
    values leave of the whole.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS))).alias("pair")
    days = landed.select("day", pairs).groupBy("day", "pair.feature", "pair.value").agg(F.count(F.lit(1)).alias("n"))
    known = baseline.select(pairs).groupBy("pair.feature", "pair.value").agg(F.count(F.lit(1)).alias("known"))
    known = known.select(F.col("feature").alias("_feature"), F.col("value").alias("_value"), "known")
    total = baseline.count()
    met = days.join(known, (days["feature"] == known["_feature"]) & days["value"].eqNullSafe(known["_value"]), "left").fillna(0, ["known"])
    sizes = days.groupBy("day", "feature").agg(F.sum("n").alias("rows"))
    share = F.col("known") / F.lit(total or None).cast("double")
    return met.join(sizes, ["day", "feature"]).groupBy("day", "feature", "rows").agg(
        F.sum(F.when(F.col("known") == 0, F.col("n")).otherwise(0)).alias("unseen_rows"),
        ((F.sum(F.abs(F.col("n") / F.col("rows") - share)) + 1 - F.sum(share)) / 2).alias("distance"),
    )
