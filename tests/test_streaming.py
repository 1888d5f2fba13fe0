"""Streaming jobs: several batches, a stop and restart, replays, late and re-delivered rows."""

import tempfile

from oracle import assert_same, duck
from pyspark.sql import functions as F

from factsift.plans import stream_queries as sq
from factsift.plans.common import valid_sql
from factsift.sources.code_book_store import CodeBookStore
from factsift.sources import tables
from factsift.streaming import jobs
from factsift.streaming.parts import PartTable


def new_dir(tag: str) -> str:
    return tempfile.mkdtemp(prefix=f"factsift-{tag}-")


def land(df, folder: str, files: int, key: str, mode: str = "append") -> None:
    """Writes ``df`` into ``folder`` as ``files`` Parquet files, split by a hash of ``key``."""
    df.repartition(files, F.xxhash64(key)).write.mode(mode).parquet(folder)


def two_landings(spark, df, key: str, folder: str):
    """The rows split in two: the second half lands after the stream's first run."""
    first = df.where(F.xxhash64(key) % 3 != 0)
    second = df.where(F.xxhash64(key) % 3 == 0)
    land(first, folder, 3, key)
    return lambda: land(second, folder, 2, key)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_confusion_counts_survive_restart(spark, mid_dir):
    root = new_dir("stream-confusion")
    src = f"{root}/landing"
    land_rest = two_landings(spark, tables.scored_pairs(spark, mid_dir), "pair_id", src)
    schema = spark.read.parquet(src).schema

    def stream():
        return jobs.file_stream(spark, src, schema, max_files_per_trigger=1)

    run(jobs.confusion_counts_stream(stream(), f"{root}/counts", f"{root}/ck"))
    assert len(PartTable(spark, f"{root}/counts").complete_parts()) == 3
    land_rest()
    run(jobs.confusion_counts_stream(stream(), f"{root}/counts", f"{root}/ck"))
    assert len(PartTable(spark, f"{root}/counts").complete_parts()) == 5
    # A third start with nothing new adds nothing.
    run(jobs.confusion_counts_stream(stream(), f"{root}/counts", f"{root}/ck"))
    assert_same(jobs.confusion_table(spark, f"{root}/counts"), mid_dir, sq.STREAM_CONFUSION_COUNTS_SQL)


def test_replayed_batch_is_read_once(spark):
    parts = PartTable(spark, f"{new_dir('parts')}/t")
    rows = spark.createDataFrame([("r", 1.0, 1.0, 3)], "run_id string, label double, prediction double, rows bigint")
    parts.write(rows, 0)
    parts.write(rows, 0)  # the same batch written again after a restart
    parts.write(rows, 1)
    assert parts.read(jobs.CONFUSION_PART_SCHEMA).count() == 2


def test_hourly_accuracy_counts_late_rows(spark, mid_dir):
    root = new_dir("stream-hourly")
    src = f"{root}/landing"
    pairs = tables.scored_pairs(spark, mid_dir)
    # The oldest rows land last, after newer ones were already counted.
    cut = pairs.approxQuantile("pair_id", [0.5], 0.0)[0]
    land(pairs.where(F.col("pair_id") > cut), src, 2, "pair_id")
    schema = spark.read.parquet(src).schema

    def stream():
        return jobs.file_stream(spark, src, schema, max_files_per_trigger=1)

    run(jobs.windowed_accuracy_stream(stream(), f"{root}/w", f"{root}/ck"))
    land(pairs.where(F.col("pair_id") <= cut), src, 2, "pair_id")
    run(jobs.windowed_accuracy_stream(stream(), f"{root}/w", f"{root}/ck"))
    assert_same(jobs.windowed_accuracy_table(spark, f"{root}/w"), mid_dir, sq.STREAM_WINDOWED_ACCURACY_SQL)


def test_ingest_lines_once_with_redeliveries(spark, odd_dir):
    root = new_dir("stream-ingest")
    src = f"{root}/landing"
    lines = tables.statement_lines(spark, odd_dir)
    # Copies of a line share its line_id; splitting by a row hash lands copies in different files.
    hashed = lines.withColumn("_h", F.xxhash64("line_id", "landed_at", F.monotonically_increasing_id()))
    first = hashed.where(F.col("_h") % 2 == 0).drop("_h")
    second = hashed.where(F.col("_h") % 2 != 0).drop("_h")
    first.repartition(2).write.parquet(src)
    schema = spark.read.parquet(src).schema

    def stream():
        return jobs.file_stream(spark, src, schema, max_files_per_trigger=1)

    run(jobs.ingest_lines_stream(stream(), f"{root}/out", f"{root}/ck"))
    second.repartition(2).write.mode("append").parquet(src)
    run(jobs.ingest_lines_stream(stream(), f"{root}/out", f"{root}/ck"))
    assert_same(jobs.ingested_statements(spark, f"{root}/out"), odd_dir, sq.STREAM_INGEST_LINES_SQL)
    quarantined = jobs.ingested_quarantine(spark, f"{root}/out")
    assert quarantined.count() == quarantined.select("line_id", "piece_no").distinct().count()
    con = duck(odd_dir)
    typed = con.execute(f"SELECT count(*) FROM ({sq.STREAM_INGEST_LINES_SQL})").fetchone()[0]
    records = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT line_id, line FROM statement_lines), "
        "unnest(string_split_regex(regexp_replace(line, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n'))"
    ).fetchone()[0]
    assert quarantined.count() == records - typed
    assert_same(jobs.quarantine_summary(spark, f"{root}/out"), odd_dir, sq.STREAM_QUARANTINE_SUMMARY_SQL)


def test_score_statements_with_frozen_code_book(spark, odd_dir):
    root = new_dir("stream-score")
    src = f"{root}/landing"
    land_rest = two_landings(spark, tables.statements(spark, odd_dir), "line_id", src)
    schema = spark.read.parquet(src).schema
    book = tables.code_book(spark, odd_dir)
    weights = tables.model_weights(spark, odd_dir)

    def stream():
        return jobs.file_stream(spark, src, schema, max_files_per_trigger=1)

    run(jobs.score_statements_stream(stream(), book, weights, f"{root}/out", f"{root}/ck"))
    land_rest()
    # A restart reuses the book frozen at the first start, whatever is passed now.
    changed = book.withColumn("code", F.col("code") + 1000)
    run(jobs.score_statements_stream(stream(), changed, weights, f"{root}/out", f"{root}/ck"))
    assert_same(jobs.streamed_scores(spark, f"{root}/out"), odd_dir, sq.STREAM_SCORE_STATEMENTS_SQL)


def test_encoded_codes_grow_and_never_change(spark, mid_dir):
    root = new_dir("stream-encode")
    src = f"{root}/landing"
    statements = tables.statements(spark, mid_dir)
    land_rest = two_landings(spark, statements, "line_id", src)
    schema = spark.read.parquet(src).schema
    book = tables.code_book(spark, mid_dir)

    def stream():
        return jobs.file_stream(spark, src, schema, max_files_per_trigger=2)

    run(jobs.encode_statements_stream(stream(), book, f"{root}/out", f"{root}/ck"))
    before = jobs.encoded_statements(spark, f"{root}/out").collect()
    land_rest()
    run(jobs.encode_statements_stream(stream(), book, f"{root}/out", f"{root}/ck"))
    after = jobs.encoded_statements(spark, f"{root}/out")
    rows = after.collect()
    assert len(rows) == len({r["line_id"] for r in rows})
    kept = {r["line_id"]: r for r in rows}
    assert all(kept[r["line_id"]] == r for r in before)
    # Every valid statement is encoded.
    valid = duck(mid_dir).execute(
        f"SELECT count(DISTINCT line_id) FROM statements WHERE {valid_sql()}"
    ).fetchone()[0]
    assert len(rows) == valid
    # Kept codes are unchanged; each feature's codes stay dense.
    final = CodeBookStore(spark, f"{root}/out/code_book").latest()
    kept_entries = {tuple(r) for r in book.select("feature", "value", "code").collect()}
    assert kept_entries <= {tuple(r) for r in final.collect()}
    for r in final.groupBy("feature").agg(F.count("*").alias("n"), F.max("code").alias("top")).collect():
        assert r["top"] == r["n"] - 1
    # A value keeps one code on every row.
    for c in ["speaker", "party"]:
        codes = after.join(
            statements.select("line_id", c).withColumnRenamed(c, "_v").dropDuplicates(["line_id"]), "line_id"
        )
        assert codes.groupBy("_v").agg(F.countDistinct(c).alias("k")).where("k > 1").count() == 0
