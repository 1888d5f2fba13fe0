"""How text filters interact: what each removes after others, alone, and in every order.

Each filter has a posting list of the documents that fail it.  What a filter removes
after others is its list less the union of theirs, so every order of the filters
is known from the sizes of a few differences, without filtering again.

Lists are kept per range of documents, an Arrow batch each, and hold the documents
in ascending order, those of each part in one stretch.  Unions and differences
look the shorter list's entries up in the longer one, each search starting where the
last one ended.  Sizes are counted per part and summed over all ranges.  No list
outlives its range, so a part may hold any share of all documents.

Defined results: a null text is empty, and a null part is the empty string.  Rows
that share a doc_id count one by one.  Only a smaller doc_id makes a text a copy, and a
row without a doc_id comes after all others.  Without labels a document is neither
good nor toxic; with several, one of them is enough.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factsift.session import kept

MIN_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITAL_PERCENT = 2
MARKS = "[#$%&*|]"
_LAST = 2**63 - 1


def text_failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, A, B, C, D, E)`` of ``(doc_id, text, source)``: whether each row fails each filter.

    A: too few words.  B: too many repeated words.  C: too many capitals.  D: holds
    one of certain marks.  E: the text of a smaller doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    rows = kept(
        docs.select("doc_id", "source", text.alias("text")).select(
            "doc_id",
            "source",
            (F.size(words) < MIN_WORDS).alias("A"),
            (100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words)).alias("B"),
            (100 * capitals > MOST_CAPITAL_PERCENT * F.length(text)).alias("C"),
            text.rlike(MARKS).alias("D"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.coalesce("doc_id", F.lit(_LAST)).alias("place"),
        )
    )
    # Joined by text and place, so copies of one text do not meet in one task.
    firsts = rows.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    return rows.join(firsts, ["digest", "place"], "left").select("doc_id", "source", "A", "B", "C", "D", F.col("first").isNull().alias("E"))


def _found(few: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, whether it is there) in ``many`` of each entry of ``few``."""
    at = np.searchsorted(many, few)
    there = np.zeros(len(few), bool)
    inside = at < len(many)
    there[inside] = many[at[inside]] == few[inside]
    return at, there


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The entries of either of two sorted lists."""
    few, many = (a, b) if len(a) <= len(b) else (b, a)
    at, there = _found(few, many)
    return np.insert(many, at[~there], few[~there])


def split(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of the sorted list ``a`` that ``b`` lacks, and those that it has."""
    if len(a) <= len(b):
        _, there = _found(a, b)
    else:
        at, found = _found(b, a)
        there = np.zeros(len(a), bool)
        there[at[found]] = True
    return a[~there], a[there]


def _range_sizes(batch: pa.RecordBatch, filters: Sequence[str], marks: Sequence[str]) -> pa.RecordBatch:
    """``(part, filter, earlier, removed, one column a mark)`` of one range, nothing removed left out; rows without a filter count documents."""
    part = batch.column("part").dictionary_encode()
    owner = part.indices.to_numpy()
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(len(part.dictionary) + 1))
    lists = {c: np.flatnonzero(batch.column(c).to_numpy(zero_copy_only=False)[order]) for c in (*filters, *marks)}

    def sizes(ids: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(ids, bounds))

    unions = [np.zeros(0, np.int64)]
    for mask in range(1, 1 << len(filters)):
        last = mask.bit_length() - 1
        unions.append(union(unions[mask - (1 << last)], lists[filters[last]]))
    tables = [np.stack([np.arange(len(bounds) - 1), np.full(len(bounds) - 1, -1), np.zeros(len(bounds) - 1, np.int64), np.diff(bounds), *(sizes(lists[m]) for m in marks)])]
    for f, name in enumerate(filters):
        for mask in range(1 << len(filters)):
            if mask >> f & 1 or not len(lists[name]):
                continue
            removed, _ = split(lists[name], unions[mask])
            count = sizes(removed)
            own = np.flatnonzero(count)
            lost = [sizes(split(removed, lists[m])[1])[own] for m in marks]
            tables.append(np.stack([own, np.full(len(own), f), np.full(len(own), mask), count[own], *lost]))
    table = np.concatenate(tables, axis=1)
    columns = [part.dictionary.take(pa.array(table[0])), *map(pa.array, table[1:])]
    return pa.RecordBatch.from_arrays(columns, names=["part", "filter", "earlier", "removed", *(f"{m}_lost" for m in marks)])


def interactions(rows: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """Every order of ``filters``, step by step, for each value of ``part``.

    ``rows`` has one boolean column per filter, true where a document fails it, and
    one per mark.  Returns ``(part, filter_order, step, kept, removed, redundant,
    unique_fails, one column "<mark>_lost" a mark, shapley)``: documents left after the step
    and removed by it, those failing its filter that were gone before, those failing no
    other filter, removed ones that bear a mark, and the filter's removals summed over all orders.
    """
    count = len(filters)
    lost = [f"{m}_lost" for m in marks]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            if batch.num_rows:
                yield _range_sizes(batch, filters, marks)

    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in (*filters, *marks)]
    schema = ", ".join(["part string", *(f"{c} bigint" for c in ("filter", "earlier", "removed", *lost))])
    sizes = rows.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), *flags).mapInArrow(batches, schema)
    sizes = kept(sizes.groupBy("part", "filter", "earlier").agg(*(F.sum(c).alias(c) for c in ("removed", *lost))))

    steps = []
    for order in permutations(range(count)):
        for step, f in enumerate(order):
            steps.append((len(steps), "".join(filters[g] for g in order), step + 1, f, sum(1 << g for g in order[:step])))
    orders = rows.sparkSession.createDataFrame(steps, "place int, filter_order string, step int, filter bigint, earlier bigint")
    parts = sizes.where("filter < 0").select("part", F.col("removed").alias("documents"))
    grid = parts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(orders), "place")
    grid = grid.join(sizes, ["part", "filter", "earlier"], "left").fillna(0, ["removed", *lost])

    own, so_far = Window.partitionBy("part", "filter"), Window.partitionBy("part", "filter_order").orderBy("step")
    return grid.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.max(F.when(F.col("step") == 1, F.col("removed"))).over(own) - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("step") == count, F.col("removed"))).over(own).alias("unique_fails"),
        *lost,
        F.sum("removed").over(own).alias("shapley"),
    )


def labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with ``good`` and ``toxic``, from the ``quality`` and ``toxic`` of ``labels (doc_id, quality, toxic)``."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return rows.join(marks, "doc_id", "left")
