"""Odd names and values, large lookup tables, and restarts after a failed write."""

import os

import pytest
from pyspark.sql import functions as F

from factsift.functions.counts import parse_count
from factsift.operators import dictionary, sinks
from factsift.operators.dedup import drop_redelivered
from factsift.operators.ranking import running_sums
from factsift.sources import landing
from factsift.sources.code_book_store import CodeBookStore
from factsift.streaming.jobs import frozen_copy

RECORD = ["1.json", "true", "s", "a", "b", "c", "d", "e", "0", "1", "2", "3", "4", "ctx"]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_with_a_final_line_end_is_invalid(spark):
    rows = spark.createDataFrame([("7\n",), ("7",), (" +7 ",)], "c string")
    assert [r[0] for r in rows.select(parse_count("c")).collect()] == [None, 7, 7]


def test_report_folders_keep_run_ids(spark, tmp_path):
    out = str(tmp_path / "reports")
    lines = spark.createDataFrame([("m:1", 1, "x"), ("007", 1, "y")], "run_id string, line_no int, line string")
    assert sinks.write_report_lines(lines, out) == ["007", "m:1"]
    with pytest.raises(sinks.ExistingOutputError):
        sinks.write_report_lines(lines, out)
    assert sorted(tuple(r) for r in sinks.read_run_lines(spark, out).collect()) == [("007", 1, "y"), ("m:1", 1, "x")]


def test_landing_is_read_whole_when_splits_change(spark, tmp_path):
    for split, name in (("train", "a"), ("test", "b")):
        os.makedirs(tmp_path / "inbox" / split)
        lines = ["\t".join([f"{n}.json", *RECORD[1:]]) for n in range(3000)]
        (tmp_path / "inbox" / split / f"{name}.tsv").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    read = landing.read_landing(spark, str(tmp_path / "inbox"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert read.select("line_id").distinct().count() == 6000
        typed, _ = landing.load_landing(spark, str(tmp_path / "inbox"), str(tmp_path / "typed"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r["split"]: r["count"] for r in typed.groupBy("split").count().collect()} == {"train": 3000, "test": 3000}


def test_large_dictionaries_give_the_same_codes(spark):
    # One speaker holds most rows; nulls are a value of their own.
    rows = [(n, "train", None if n % 7 == 0 else f"s{n % 5}", "hot" if n % 10 else f"p{n}", "j", None, "x") for n in range(400)]
    facts = spark.createDataFrame(rows, "line_id bigint, split string, subject string, speaker string, speaker_job string, state string, party string")
    book = dictionary.fit_first_seen(facts)
    small, large = dictionary.apply_codes(facts, book), dictionary.apply_codes(facts, book, broadcast_bytes=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    assert large._jdf.queryExecution().optimizedPlan().toString().count("Join") == 5


def test_running_sums_agree_on_both_sides_of_the_limit(spark):
    rows = spark.createDataFrame([(n % 3 or None, n, n * n % 17) for n in range(500)], "g int, k bigint, v bigint")
    small = running_sums(rows, ["g"], ["k"], ["v"])
    large = running_sums(rows, ["g"], ["k"], ["v"], window_limit=10, rows_per_range=60)
    assert set(map(tuple, small.collect())) == set(map(tuple, large.collect()))


def test_first_values_and_copies_need_no_sort(spark):
    rows = spark.createDataFrame([(1, "train", "a", "b", "c", "d", "e")] * 2, "line_id bigint, split string, subject string, speaker string, speaker_job string, state string, party string")
    assert "SortAggregate" not in physical_plan(dictionary.first_appearances(rows))
    assert "SortAggregate" not in physical_plan(drop_redelivered(rows))
    assert drop_redelivered(rows).select("copies").first()[0] == 2


def test_unfinished_folders_do_not_block_later_writes(spark, tmp_path):
    book = spark.createDataFrame([("party", "x", 0)], "feature string, value string, code bigint")
    os.makedirs(tmp_path / "book" / "version=00000001")
    store = CodeBookStore(spark, str(tmp_path / "book"))
    assert store.commit(book) == 2 and store.latest().count() == 1
    os.makedirs(tmp_path / "frozen" / "copy-0")
    assert frozen_copy(book, str(tmp_path / "frozen")).count() == 1
    later = book.withColumn("code", F.lit(5).cast("bigint"))
    assert frozen_copy(later, str(tmp_path / "frozen")).first()["code"] == 0
