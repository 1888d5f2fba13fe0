"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are held as integers, ``floor(scale * x)``.  Each vector's score for a
query is the sum of one part per list, a list being a range of dimensions.

1. Every task gathers the best scores among its own vectors.  The k-th best of
   all of them can only rise, so it is a safe cutoff for the query.
2. The cutoffs are broadcast.  A vector that reaches the cutoff must reach an equal
   share of it in at least one list, so each task collects just those entries.
3. The other lists' parts are added for the collected entries, which makes their
   scores exact, and the best k remain.

Queries are worked off in blocks of bounded size, so neither the driver nor a
task holds more than one block of them.

Defined results: vectors that are null, empty, or hold a null or non-finite
component take no part, as query or as candidate; nor do candidates of another
length than the query.  Nor do rows without a vec_id, and of rows that share one, one counts.
A vector is never its own result.  Ties go to the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factsift.session import kept

LISTS = 2
#: Queries per block, and vectors scored at once.
QUERY_BLOCK = 4096
ROWS = 1024


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with integer components, of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite).select("vec_id", parts.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T in exact integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part.column("vec_id").to_numpy(), _matrix(part.column("vector"))


def _search_block(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, lists: int) -> DataFrame:
    """``(query_id, vec_id, score)``: every vector that reaches its query's cutoff."""
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((ids, queries))
    length = queries.shape[1]
    rows = rows.where(F.size("vector") == length)

    def local_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        lowest = np.iinfo(np.int64).min
        best = np.full((len(ids), k), lowest)
        for vec_ids, vectors in _blocks(batches, length):
            score = _product(queries, vectors)
            score[ids[:, None] == vec_ids] = lowest
            best = np.sort(np.concatenate([best, score], axis=1), axis=1)[:, -k:] if score.shape[1] <= k else np.sort(
                np.concatenate([best, np.partition(score, -k, axis=1)[:, -k:]], axis=1), axis=1
            )[:, -k:]
        query, place = np.nonzero(best > lowest)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[query, place])], names=["query", "score"])

    ranked = F.sort_array(F.collect_list("score"), asc=False)
    cutoffs = rows.mapInArrow(local_best, "query bigint, score bigint").groupBy("query").agg(F.get(ranked, F.lit(k - 1)).alias("cutoff"))
    cutoff = np.full(len(ids), np.iinfo(np.int64).min)
    for row in cutoffs.where("cutoff is not null").collect():
        cutoff[row["query"]] = row["cutoff"]
    safe = context.broadcast(cutoff)

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        ranges = np.array_split(np.arange(length), min(lists, length))
        share = np.floor_divide(safe.value, len(ranges))[:, None]
        for vec_ids, vectors in _blocks(batches, length):
            enough = np.zeros((len(ids), len(vec_ids)), bool)
            for r in ranges:
                enough |= _product(queries[:, r], vectors[:, r]) >= share
            query, row = np.nonzero(enough & (ids[:, None] != vec_ids))
            score = np.concatenate(
                [(queries[query[a : a + 65536]] * vectors[row[a : a + 65536]]).sum(1) for a in range(0, len(query), 65536)] or [np.zeros(0, np.int64)]
            )
            keep = score >= safe.value[query]
            columns = [ids[query[keep]], vec_ids[row[keep]], score[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(resolved, "query_id bigint, vec_id bigint, score bigint")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, lists: int = LISTS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k best vectors for each row of ``(vec_id, embedding)`` that is a query."""
    rows = kept(usable(vectors, scale))
    if not rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        # The smallest of the vectors, so that the choice is the same on every run.
        rows = kept(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    queries = rows.where(is_query)
    sizes = queries.groupBy(F.size("vector").alias("length")).count().collect()
    found = rows.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    for size in sizes:
        blocks = -(-size["count"] // QUERY_BLOCK)
        for n in range(blocks):
            block = queries.where((F.size("vector") == size["length"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n)).toArrow()
            if block.num_rows:
                part = _search_block(rows, block["vec_id"].to_numpy(), _matrix(block["vector"].combine_chunks()), k, lists)
                found = found.unionByName(part)
    # A query has k rows here, and more only where scores tie with the cutoff.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
