"""Removal of re-delivered rows.

Landed tables may hold exact copies of a row, recognised by a repeated
``line_id``: rows that share a line_id are copies.  Copies are therefore
collapsed by a plain ``distinct`` over the projected columns, which Spark
runs as a hash aggregation whose partial (map-side) step already merges
copies that share a partition.  Keeping the first value per key instead
would need a sort-based aggregation over every row, since "first" of a
string column cannot use the hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, key: str = "line_id", columns: list[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are copies.

    ``columns`` projects first so the scan reads only them.
    """
    if columns is not None:
        wanted = [key] + [c for c in columns if c != key]
        df = df.select(*wanted)
    return df.distinct()


def drop_redelivered(df: DataFrame, key: str = "line_id", copies_col: str = "copies") -> DataFrame:
    """One row per key with all columns unchanged and the number of copies seen.

    Rows sharing a key are copies, so grouping by every column gives one row
    per key and stays a hash aggregation.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("int").alias(copies_col))
    return counted.select(key, *[c for c in df.columns if c != key], copies_col)
