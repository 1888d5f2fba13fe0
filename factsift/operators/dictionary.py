"""First-seen category dictionaries.

Each of the five category columns is encoded by a dictionary
``(feature, value, code)``.  Values are compared exactly (case, spaces and
Unicode as stored; null is a value of its own, distinct from ``''``), and
codes are dense per feature, given in order of first appearance in file
order: train rows before test rows, then ascending ``line_id``.  A value first
seen in test therefore continues the numbering after all train values, and
train codes never change when a dictionary is extended.

Plan shape: the rows are unpivoted to ``(feature, value, order)``, reduced to
one row per distinct value by a hash aggregation with map-side combine (a
speaker holding a large share of rows costs one row per partition), and the
distinct values are ranked with :func:`factsift.operators.ranking.dense_rank_in_groups`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.operators.joins import BROADCAST_BYTES, lookup_join, table_bytes
from factsift.operators.ranking import dense_rank_in_groups
from factsift.session import kept

CATEGORY_COLUMNS = ["subject", "speaker", "speaker_job", "state", "party"]


def split_rank(split: str = "split"):
    """0 for train rows, 1 for any other split: train comes first in file order."""
    return F.when(F.col(split) == F.lit("train"), F.lit(0)).otherwise(F.lit(1))


def category_values(rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS, keep: list[str] | None = None) -> DataFrame:
    """Unpivot the category columns to ``(*keep, feature, value)``."""
    keep = keep or []
    return rows.select(*keep, *columns).unpivot(keep, columns, "feature", "value")


def first_appearances(rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row per (feature, value): its first (split_rank, line_id) and its row count."""
    pairs = category_values(rows.withColumn("_split_rank", split_rank()), columns, ["_split_rank", "line_id"])
    return pairs.groupBy("feature", "value").agg(
        F.min(F.when(F.col("_split_rank") == 0, F.col("line_id"))).alias("_train"),
        F.min(F.when(F.col("_split_rank") != 0, F.col("line_id"))).alias("_other"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "feature",
        "value",
        F.when(F.col("_train").isNotNull(), 0).otherwise(1).alias("first_split_rank"),
        F.coalesce("_train", "_other").alias("first_line_id"),
        "rows",
    )


def fit_first_seen(rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Dictionary of every value in ``rows``: feature, value, code, first_line_id, first_split_rank, rows.

    ``rows`` carries ``line_id``, ``split`` and the category columns, one row
    per line_id.  Train values are numbered first, then values seen only in
    other splits.  The distinct-value table is checkpointed because it is
    counted, ranked and joined.
    """
    firsts = kept(first_appearances(rows, columns))
    coded = dense_rank_in_groups(firsts, ["feature"], ["first_split_rank", "first_line_id"], "code")
    return kept(coded.select("feature", "value", "code", "first_line_id", "first_split_rank", "rows"))


def extend_code_book(book: DataFrame, rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Values of ``rows`` missing from ``book``, coded after the feature's largest code.

    ``book`` is ``(feature, value, code)``.  New values get ``m+1, m+2, ...``
    (``m`` the largest code of the feature, -1 when it has none) in file order.
    Returns only the new entries: feature, value, code, first_line_id.
    """
    firsts = first_appearances(rows, columns)
    known = book.select(F.col("feature").alias("_bf"), F.col("value").alias("_bv"))
    unseen = firsts.join(
        known,
        (firsts["feature"] == known["_bf"]) & firsts["value"].eqNullSafe(known["_bv"]),
        "left_anti",
    )
    new = kept(unseen)
    ranked = dense_rank_in_groups(new, ["feature"], ["first_split_rank", "first_line_id"], "_new_rank")
    tops = book.groupBy("feature").agg(F.max("code").alias("_top"))
    # One row per feature: broadcast.
    return ranked.join(F.broadcast(tops), "feature", "left").select(
        "feature",
        "value",
        (F.coalesce(F.col("_top"), F.lit(-1)) + 1 + F.col("_new_rank")).cast("bigint").alias("code"),
        "first_line_id",
    )


def upsert_code_book(book: DataFrame, rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """The whole updated dictionary: every ``book`` row unchanged plus codes for unseen values."""
    new = extend_code_book(book, rows, columns).select("feature", "value", "code")
    return book.select("feature", "value", F.col("code").cast("bigint")).unionByName(new)


def apply_codes(
    rows: DataFrame,
    dictionary: DataFrame,
    columns: list[str] = CATEGORY_COLUMNS,
    broadcast_bytes: int = BROADCAST_BYTES,
    unknown: str = "null",
) -> DataFrame:
    """Replace each category column by its code (bigint).

    ``dictionary`` is ``(feature, value, code)``.  Each feature's entries are
    measured once; features of up to ``broadcast_bytes`` are joined by
    broadcast, larger ones by shuffling.
    ``unknown="size"`` codes values missing from the dictionary as the
    feature's entry count (one shared unknown code); the default leaves null.
    """
    book = dictionary.select("feature", "value", F.col("code").cast("bigint").alias("code"))
    measured = book.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), table_bytes("value").alias("size")).collect()
    sizes = {r["feature"]: r["n"] for r in measured}
    weights = {r["feature"]: r["size"] for r in measured}
    out = rows
    for col in columns:
        entries = book.where(F.col("feature") == F.lit(col)).select(
            F.col("value").alias("_value"), F.col("code").alias("_code")
        )
        out = lookup_join(out, entries, col, "_value", weights.get(col, 0), broadcast_bytes)
        code = F.col("_code")
        if unknown == "size":
            code = F.coalesce(code, F.lit(sizes.get(col, 0)).cast("bigint"))
        out = out.withColumn(col, code.cast("bigint")).drop("_code")
    return out
