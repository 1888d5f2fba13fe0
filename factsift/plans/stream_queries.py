"""The streaming jobs as queries over a data folder.

Each query reads its table as a stream, processes everything that has landed
(``availableNow``) with a checkpoint and output folders under the checkpoint
folder, then returns the job's result table.  The ``*_SQL`` constants state
the same results in DuckDB SQL over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factsift.functions.counts import COUNT_COLUMNS
from factsift.operators.dictionary import CATEGORY_COLUMNS
from factsift.plans.common import VALID_ROWS_CTE, count_sql, valid_sql, valid_statements
from factsift.plans.evaluation_queries import CONFUSION_COUNTS_SQL
from factsift.plans.landing_queries import LOAD_STATEMENT_FILES_SQL, RECORDS_CTES
from factsift.session import scratch_path
from factsift.sources import tables
from factsift.streaming import jobs


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per run kept over scored pairs read as a stream."""
    root = scratch_path(spark, "stream-confusion")
    pairs = jobs.file_stream(spark, tables.table_path(folder, "scored_pairs"))
    _await(jobs.confusion_counts_stream(pairs, f"{root}/counts", f"{root}/checkpoint"))
    return jobs.confusion_table(spark, f"{root}/counts")


STREAM_CONFUSION_COUNTS_SQL = CONFUSION_COUNTS_SQL


def stream_windowed_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, correct rows and accuracy per run and UTC hour of scoring, late rows included."""
    root = scratch_path(spark, "stream-hourly-accuracy")
    pairs = jobs.file_stream(spark, tables.table_path(folder, "scored_pairs"))
    _await(jobs.windowed_accuracy_stream(pairs, f"{root}/windows", f"{root}/checkpoint"))
    return jobs.windowed_accuracy_table(spark, f"{root}/windows")


STREAM_WINDOWED_ACCURACY_SQL = (
    "SELECT run_id, time_bucket(INTERVAL 1 HOUR, scored_at) AS window_start, "
    "time_bucket(INTERVAL 1 HOUR, scored_at) + INTERVAL 1 HOUR AS window_end, count(*) AS rows, "
    "CAST(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS BIGINT) AS correct, "
    "sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy "
    "FROM scored_pairs GROUP BY ALL"
)


def stream_ingest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The typed statement table ingested from landed lines read as a stream."""
    root = scratch_path(spark, "stream-ingest")
    lines = jobs.file_stream(spark, tables.table_path(folder, "statement_lines"))
    _await(jobs.ingest_lines_stream(lines, f"{root}/tables", f"{root}/checkpoint"))
    return jobs.ingested_statements(spark, f"{root}/tables")


STREAM_INGEST_LINES_SQL = LOAD_STATEMENT_FILES_SQL


def stream_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records per landed file and reason, from landed lines read as a stream."""
    root = scratch_path(spark, "stream-quarantine")
    lines = jobs.file_stream(spark, tables.table_path(folder, "statement_lines"))
    _await(jobs.ingest_lines_stream(lines, f"{root}/tables", f"{root}/checkpoint"))
    return jobs.quarantine_summary(spark, f"{root}/tables")


_COUNTS_OK = " AND ".join(
    f"{count_sql(f'fields[{i}]')} IS NOT NULL" for i in range(9, 14)
)

STREAM_QUARANTINE_SUMMARY_SQL = (
    f"WITH {RECORDS_CTES},\n"
    "f AS (SELECT line_id, piece_no, file_path, string_split(record, '\t') AS fields FROM recs),\n"
    "r AS (SELECT line_id, file_path, regexp_extract(file_path, 'landing/([^/]+)/', 1) AS split, "
    f"CASE WHEN len(fields) <> 14 THEN 'field_count' WHEN NOT ({_COUNTS_OK}) THEN 'bad_count' END AS reason FROM f)\n"
    "SELECT split, file_path, reason, count(*) AS records, count(DISTINCT line_id) AS lines "
    "FROM r WHERE reason IS NOT NULL GROUP BY ALL"
)


def stream_score_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and class of each landed statement under every kept SVM model, frozen code book."""
    root = scratch_path(spark, "stream-score")
    rows = jobs.file_stream(spark, tables.table_path(folder, "statements"))
    query = jobs.score_statements_stream(
        rows, tables.code_book(spark, folder), tables.model_weights(spark, folder), f"{root}/tables", f"{root}/checkpoint"
    )
    _await(query)
    return jobs.streamed_scores(spark, f"{root}/tables")


def _frozen_codes_sql() -> str:
    joins = " ".join(
        f"LEFT JOIN code_book b_{c} ON b_{c}.feature = '{c}' AND b_{c}.value IS NOT DISTINCT FROM r.{c}"
        for c in CATEGORY_COLUMNS
    )
    sizes = " ".join(
        f"CROSS JOIN (SELECT count(*) AS n_{c} FROM code_book WHERE feature = '{c}')" for c in CATEGORY_COLUMNS
    )
    xs = [f"CAST(coalesce(b_{c}.code, n_{c}) AS DOUBLE)" for c in CATEGORY_COLUMNS] + [
        f"CAST({count_sql('r.' + c)} AS DOUBLE)" for c in COUNT_COLUMNS
    ]
    return (
        "rows AS (SELECT DISTINCT line_id, landed_at, " + ", ".join(CATEGORY_COLUMNS + COUNT_COLUMNS) + " FROM statements),\n"
        f"valid AS (SELECT * FROM rows WHERE {valid_sql()}),\n"
        f"x AS (SELECT r.line_id, r.landed_at, [{', '.join(xs)}] AS features FROM valid r {joins} {sizes}),\n"
        "w AS (SELECT model_id, list(weight ORDER BY feature_index) AS weights FROM (SELECT DISTINCT * FROM model_weights) "
        "WHERE model_kind = 'svm' GROUP BY model_id)"
    )


STREAM_SCORE_STATEMENTS_SQL = (
    f"WITH {_frozen_codes_sql()},\n"
    "m AS (SELECT w.model_id, x.line_id, x.landed_at, list_sum(list_transform(list_zip(x.features, w.weights), "
    "lambda p: p[1] * p[2])) AS margin FROM x CROSS JOIN w)\n"
    "SELECT model_id, line_id, margin, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction, landed_at FROM m"
)


def stream_encode_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Landed statements encoded as they arrive, the kept code book growing with new values."""
    root = scratch_path(spark, "stream-encode")
    rows = jobs.file_stream(spark, tables.table_path(folder, "statements"))
    _await(jobs.encode_statements_stream(rows, tables.code_book(spark, folder), f"{root}/tables", f"{root}/checkpoint"))
    return jobs.encoded_statements(spark, f"{root}/tables")


def stream_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the categories of test statements, read as a stream, drift from the training data, by day."""
    root = scratch_path(spark, "stream-drift")
    _await(jobs.category_values_stream(jobs.file_stream(spark, tables.table_path(folder, "statements")), f"{root}/values", f"{root}/checkpoint"))
    landed = spark.read.schema(jobs.DRIFT_SCHEMA).parquet(f"{root}/values")
    return jobs.category_drift(landed, valid_statements(spark, folder).where("split = 'train'"))


STREAM_CATEGORY_DRIFT_SQL = (
    f"WITH {VALID_ROWS_CTE},\nlong AS ("
    + " UNION ALL ".join(f"SELECT split, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, '{c}' AS feature, {c} AS value FROM valid" for c in CATEGORY_COLUMNS)
    + "),\nknown AS (SELECT feature, value, count(*) AS k, sum(count(*)) OVER (PARTITION BY feature) AS total FROM long WHERE split = 'train' GROUP BY feature, value),\n"
    "days AS (SELECT day, feature, count(*) AS rows FROM long WHERE split = 'test' GROUP BY ALL),\n"
    "seen AS (SELECT day, feature, value, count(*) AS n FROM long WHERE split = 'test' GROUP BY ALL),\n"
    "every AS (SELECT d.day, d.feature, d.rows, v.value FROM days d JOIN (SELECT DISTINCT feature, value FROM long) v USING (feature))\n"
    "SELECT e.day, e.feature, e.rows, CAST(sum(CASE WHEN k.k IS NULL THEN coalesce(s.n, 0) ELSE 0 END) AS BIGINT) AS unseen_rows, "
    "CASE WHEN (SELECT count(*) FROM known) > 0 THEN sum(abs(coalesce(s.n, 0) / e.rows - coalesce(k.k / k.total, 0))) / 2 END AS distance FROM every e "
    "LEFT JOIN seen s ON s.day = e.day AND s.feature = e.feature AND s.value IS NOT DISTINCT FROM e.value "
    "LEFT JOIN known k ON k.feature = e.feature AND k.value IS NOT DISTINCT FROM e.value GROUP BY e.day, e.feature, e.rows"
)
