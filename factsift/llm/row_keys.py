"""A key of its own for every document row, where doc_ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.session import kept

#: Longest list of repeated doc_ids that is broadcast; a longer one is joined by shuffling.
BROADCAST_ROWS = 2_000_000
_PLACE_BITS = 33


def keyed(docs: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` with the bigint column ``key``, which no two rows share and which is never null.

    One row of each doc_id has the doc_id as its key.  Further rows of a doc_id, and
    rows without one, get keys above the largest doc_id, so they come after all
    other documents.  The second result lists these rows' ``(key, doc_id)``; it is
    None if there are none.

    Only rows whose doc_id repeats or is null are written to the checkpoint folder,
    so that their keys stay the same however often the result is read.
    """
    repeated = kept(docs.groupBy(F.col("doc_id").alias(key)).agg(F.count(F.lit(1)).alias("n")).where(f"n > 1 or {key} is null").select(key))
    count = repeated.count()
    own = F.col("doc_id").cast("bigint")
    if not count:
        return docs.withColumn(key, own), None

    def listed(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids) if count <= BROADCAST_ROWS else ids

    same = docs["doc_id"].eqNullSafe(repeated[key])
    single = docs.join(listed(repeated), same, "left_anti").withColumn(key, own)
    rows = kept(docs.join(listed(repeated), same, "left_semi").withColumn(key, F.monotonically_increasing_id()))
    # The row that keeps its doc_id is chosen by its text, not by where it happened to stand.
    first = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct(F.xxhash64("text"), F.col(key).alias("row"))).alias("first"))
    first = kept(first.select(F.col("first.row").alias(key)))
    # Spark's ids leave wide gaps between partitions; without them the keys fit above any doc_ids.
    part = F.shiftright(key, _PLACE_BITS)
    sizes = dict(rows.groupBy(part).count().collect())
    following = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0)).cast("bigint")).first()[0] + 1
    offsets = []
    for n in range(max(sizes) + 1):
        offsets.append(f"{following - (n << _PLACE_BITS)}L")
        following += sizes.get(n, 0)
    above = F.col(key) + F.get(F.expr(f"array({', '.join(offsets)})"), part.cast("int"))
    heads = rows.join(listed(first), key, "left_semi").withColumn(key, own)
    others = rows.join(listed(first), key, "left_anti").withColumn(key, above)
    return single.unionByName(heads).unionByName(others), others.select(key, "doc_id")
