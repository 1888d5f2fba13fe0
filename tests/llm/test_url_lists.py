import datetime as dt

import duckdb
import pytest

from factsift.llm import queries, url_lists


def day(n):
    return dt.datetime(2025, 1, n)


def test_captures_meet_the_entries_of_their_time(spark):
    entries = [
        ("spam", "domain", "Example.com", day(5), day(10)),
        ("spam", "domain", "example.com", day(8), day(9)),
        ("ads", "prefix", "a.org/x/", day(1), None),
        ("none", "domain", "b.org", day(3), day(3)),
        ("one", "host", "c.org", day(1), None),
        ("old", "domain", "a.org", dt.datetime(2020, 1, 1), day(2)),
        (None, "domain", "a.org", day(1), None),
        ("x", "domain", None, day(1), None),
        ("x", "domain", "a.org", None, None),
    ]
    entries = spark.createDataFrame(entries, "list_name string, kind string, value string, listed_at timestamp, removed_at timestamp")
    captures = [
        (1, "http://www.example.com/", day(4), ""),
        (2, "https://u@www.EXAMPLE.com:8/q", day(5), "spam"),
        (2, "https://u@www.EXAMPLE.com:8/q", day(5), "spam"),
        (3, "http://example.com", day(10), ""),
        (4, "http://a.org./X/1?y", day(2), "ads"),
        (5, "a.org/y", day(1), "old"),
        (6, None, day(2), ""),
        (7, "no url", day(2), ""),
        (8, "http://example.com/", None, ""),
        (9, "http://b.org/", day(4), ""),
        (10, "http://c.org#x", day(30), "one"),
        (11, "http://www.c.org/", day(30), ""),
        (12, "http://notexample.com/", day(6), ""),
    ]
    table = spark.createDataFrame([(n, u, t, w, 1, 2) for n, u, t, w in captures], "week int, url string, fetched_at timestamp, want string, lists int, _url int")
    got = url_lists.listed_captures(table, entries)
    assert got.columns == ["week", "url", "fetched_at", "want", "_url", "lists", "listed"]
    rows = got.collect()
    assert len(rows) == len(captures) and all(r["lists"] == [x for x in [r["want"]] if x] and r["listed"] == bool(r["want"]) for r in rows)
    assert url_lists.listed_captures(table, entries.limit(0)).where("listed").count() == 0
    assert url_lists.listed_captures(table.limit(0), entries).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_capture_against_every_entry(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("captures", "block_entries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.execute(f"SELECT capture_id, lists, listed FROM ({url_lists.LISTED_CAPTURES_SQL})").fetchall()
    got = queries.listed_captures(spark, folder).select("capture_id", "lists", "listed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str) and any(r["listed"] for r in got)
