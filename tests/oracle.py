"""Comparison of a Spark query with its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["statements", "statement_lines", "scored_pairs", "model_weights", "forest_nodes", "code_book", "embeddings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, places: int = 6):
    """A value made comparable across engines: rounded floats, NaN as text, naive UTC times."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "__fields__") or isinstance(v, dict):
        d = v.asDict() if hasattr(v, "asDict") else v
        return tuple(norm(x, places) for x in d.values())
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, places: int = 6):
    return _sorted(tuple(norm(v, places) for v in r) for r in sdf.collect()), list(sdf.columns)


def duck_rows(folder: str, sql: str, places: int = 6):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return _sorted(tuple(norm(v, places) for v in r) for r in cur.fetchall()), cols


def assert_same(sdf, folder: str, sql: str, places: int = 6):
    got, got_cols = spark_rows(sdf, places)
    want, want_cols = duck_rows(folder, sql, places)
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first differing row:\n spark {a}\n sql   {b}"
