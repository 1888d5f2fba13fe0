"""Landed lines: records, fields, typed table and the TSV file reader."""

import os
import tempfile

import pytest
from oracle import assert_same

from factsift.plans import landing_queries as lq
from factsift.sources import landing

CASES = [
    ("split_lines", lq.split_lines, lq.SPLIT_LINES_SQL),
    ("parse_tsv", lq.parse_tsv, lq.PARSE_TSV_SQL),
    ("load_statement_files", lq.load_statement_files, lq.LOAD_STATEMENT_FILES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_landing_matches_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_landing_matches_sql_small(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


def test_records_cut_like_a_text_reader(spark):
    values = [
        (0, ""),
        (1, "\r"),
        (2, "a\n\n"),
        (3, "a\r\nb"),
        (4, "a\rb\r\n"),
        (5, '﻿x\t"y\tz"\t '),
    ]
    df = spark.createDataFrame(values, "line_id bigint, line string")
    got = sorted((r.line_id, r.piece_no, r.record) for r in landing.split_records(df).collect())
    assert got == [
        (0, 0, ""),
        (1, 0, ""),
        (2, 0, "a"),
        (2, 1, ""),
        (3, 0, "a"),
        (3, 1, "b"),
        (4, 0, "a"),
        (4, 1, "b"),
        (5, 0, '﻿x\t"y\tz"\t '),
    ]
    fields = {r.line_id: r.fields for r in landing.split_fields(landing.split_records(df)).collect()}
    assert fields[5] == ["﻿x", '"y', 'z"', " "]
    assert fields[0] == [""]


def _line(fields):
    return "\t".join(fields)


GOOD = ["1.json", "true", "s", "a", "b", "c", "d", "e", "0", " +1", "2", "3", "4", "ctx"]


def test_fail_mode_names_the_file(spark):
    bad = list(GOOD)
    bad[9] = "1.0"
    rows = [
        (0, "landing/train/a.tsv", _line(GOOD)),
        (1, "landing/test/b.tsv", _line(bad)),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line string")
    out = tempfile.mkdtemp(prefix="landing-test-")
    with pytest.raises(landing.MalformedRecordError, match="landing/test/b.tsv"):
        landing.load_lines(df, os.path.join(out, "typed"), mode="fail")
    typed, bad_rows = landing.load_lines(df, os.path.join(out, "typed2"), os.path.join(out, "bad"), mode="quarantine")
    t = typed.collect()
    assert len(t) == 1 and t[0].false_count == 1 and t[0].split == "train"
    b = bad_rows.collect()
    assert [(r.line_id, r.reason) for r in b] == [(1, "bad_count")]
    with pytest.raises(Exception):
        landing.load_lines(df, os.path.join(out, "typed2"), os.path.join(out, "bad3"), mode="quarantine")


def test_read_landing_keeps_file_order(spark, odd_dir):
    records = lq.split_lines(spark, odd_dir).join(
        spark.read.parquet(f"{odd_dir}/statement_lines.parquet").select("line_id", "file_path").distinct(), "line_id"
    )
    by_file: dict[str, list[str]] = {}
    for r in records.orderBy("line_id", "piece_no").collect():
        by_file.setdefault(r.file_path, []).append(r.record)
    root = tempfile.mkdtemp(prefix="landing-files-")
    for path, recs in by_file.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(r + "\n" for r in recs))
    # Small splits, so each file is read by several tasks.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        read = landing.read_landing(spark, os.path.join(root, "landing"))
        assert read.rdd.getNumPartitions() > len(by_file)
        back: dict[str, list[str]] = {}
        for r in read.orderBy("line_id").collect():
            back.setdefault(r.file_path, []).append(r.line)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    # The file reader drops a byte-order mark at the start of a file.
    assert back == {p: [recs[0].removeprefix("\ufeff"), *recs[1:]] for p, recs in by_file.items()}
    ids = [r.line_id for r in read.collect()]
    assert len(ids) == len(set(ids))
