"""Topics that statements often share, alone and in combination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.session import kept


def frequent_topics(rows: DataFrame, least_share: float = 0.01) -> DataFrame:
    """``(topics, size, rows, false_rows)`` of ``rows (subject, label)``: sets held by at least ``least_share`` of all rows.

    ``subject`` lists topics between commas; ``label`` is 1 for false statements.

    Sets grow by one topic a pass.  Only frequent topics are looked at, and only a
    frequent set is extended, since no set is more frequent than its parts.  Rows
    with equal topics are counted first and then treated as one.
    """
    topics = F.array_sort(F.array_distinct(F.array_remove(F.split(F.coalesce("subject", F.lit("")), ","), "")))
    counted = [F.sum("rows").alias("rows"), F.sum("false_rows").alias("false_rows")]
    subjects = kept(rows.groupBy(topics.alias("topics")).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("label").cast("bigint")).alias("false_rows")))
    total = subjects.agg(F.sum("rows")).first()[0] or 0
    # Each subject with the sets it holds that are frequent so far, and where in it each set ends.
    held = subjects.select("topics", "rows", "false_rows", F.array().cast("array<string>").alias("members"), F.lit(0).alias("last"))
    found, size = None, 0
    while True:
        size += 1
        further = F.posexplode(F.slice("topics", F.col("last") + 1, F.size("topics"))).alias("place", "topic")
        grown = held.select("*", further).select(
            "topics", "rows", "false_rows", F.array_append("members", F.col("topic")).alias("members"), (F.col("last") + F.col("place") + 1).alias("last")
        )
        sets = kept(grown.groupBy("members").agg(*counted).where(F.col("rows") >= F.lit(least_share) * total))
        part = sets.select(F.array_join("members", ",").alias("topics"), F.lit(size).alias("size"), "rows", "false_rows")
        found = part if found is None else found.unionByName(part)
        if sets.isEmpty():
            return found
        held = kept(grown.join(sets.select("members"), "members", "left_semi"))
