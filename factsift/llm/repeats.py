"""Windows of fixed length that occur more than once in a corpus, found exactly.

A window is ``length`` successive elements (bytes or words) of one text.  Each
window is filed under its anchor, the gram in it with the smallest hash, so
equal windows always share an anchor at the same place.  Successive windows of
one text with the same anchor form a run, described by one short row: the hashes
of its anchor and of its whole content.

* A run whose anchor occurs nowhere else cannot hold a repeated window.
* Of runs with equal content, the first and the last are examples.  The examples
  of all contents are fetched from their texts and compared window by window, in
  cells, so every distinct repeat is confirmed on the texts themselves.
* The copies between the first and the last example are repeated as a whole.

Runs are shuffled once.  The runs of an anchor that holds a large share of all
runs are dealt over several tasks, each with examples of its own.

A cell holds the examples of many anchors, up to a bounded number.  The examples
of an anchor that has more than that are cut into blocks, and each pair of blocks
is a cell.  So a passage found in a third of all texts never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factsift.llm.text_arrays import mixed, runs, slices, stretch_hashes
from factsift.session import kept, scratch_path

#: Runs that one cell holds, and that one block of a frequent anchor holds.
CELL_RUNS = 8192
BLOCK_RUNS = 4096
#: Runs looked at to find frequent anchors, and how many of them make an anchor frequent.
SEEN_RUNS = 1_000_000
FREQUENT_RUNS = 1000
#: Longest list of anchors with several blocks that is broadcast; a longer one is joined by shuffling.
BROADCAST_ROWS = 1_000_000
_PLACE = np.uint64((1 << 27) - 1)

RUN = "key bigint, start bigint, windows bigint"


@dataclass
class Elements:
    """Elements of several texts: their prefix hashes, and each text's first element."""

    sums: np.ndarray
    first: np.ndarray


def anchored_runs(e: Elements, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor hash, content hash) of every run; ``start`` counts from the text's start."""
    starts, bounds = runs(e.first, length)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    grams = np.arange(len(e.sums) - gram)
    hashes = mixed(stretch_hashes(e.sums, grams, grams + gram))
    # The hash's upper bits above the place: the smallest key names the leftmost smallest gram.
    least = hashes & ~_PLACE | grams.astype(np.uint64) & _PLACE
    wide, span = length - gram + 1, 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wide > span:
        least = np.minimum(least[: len(least) - (wide - span)], least[wide - span :])
    anchor = (least[starts] & _PLACE).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(begin, len(starts)))
    start, anchor = starts[begin], anchor[begin]
    text = np.searchsorted(bounds, begin, "right") - 1
    content = stretch_hashes(e.sums, start, start + windows - 1 + length)
    content = mixed(content + mixed((anchor - start).astype(np.uint64) << np.uint64(32) | windows.astype(np.uint64)))
    return text, start - e.first[text], windows, hashes[anchor], content


def _saved(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to the checkpoint folder, compressed."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _all_runs(rows: DataFrame, read: Callable[[pa.Array], Elements], length: int, gram: int) -> DataFrame:
    """Every run of every text."""

    def batches(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(texts):
            text, start, windows, anchor, content = anchored_runs(read(batch.column("text")), length, gram)
            columns = [
                batch.column("key").take(pa.array(text)),
                *(pa.array(x.view(np.int64)) for x in (start, windows, anchor, content)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "windows", "anchor", "content"])

    return _saved(rows.select("key", "text").mapInArrow(batches, f"{RUN}, anchor bigint, content bigint"), "runs")


def _repeated_runs(found: DataFrame) -> DataFrame:
    """Runs whose anchor occurs again, with ``example`` for the first and last of each content.

    Which anchors are frequent is judged by a sample.  It only decides how many
    tasks share an anchor's runs: each then has its own examples, and none is dropped.
    """
    share = min(1.0, SEEN_RUNS / max(found.count(), 1))
    seen = found.sample(share, seed=1).groupBy("anchor").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= FREQUENT_RUNS)
    frequent = kept(seen.select("anchor", F.ceil(F.col("seen") / FREQUENT_RUNS).alias("parts")))
    part = F.pmod(F.xxhash64("key", "start"), "parts").alias("part")
    dealt = found.join(F.broadcast(frequent), "anchor", "left").select("key", "start", "windows", "anchor", "content", part)
    near = Window.partitionBy("anchor", "part").orderBy("content", "key", "start")
    dealt = dealt.select("*", F.lag("content").over(near).alias("before"), F.lead("content").over(near).alias("after"))
    example = F.coalesce(F.col("before") != F.col("content"), F.lit(True)) | F.coalesce(F.col("after") != F.col("content"), F.lit(True))
    again = dealt.where("before is not null or after is not null or part is not null")
    return _saved(again.select("key", "start", "windows", "anchor", example.alias("example")), "repeated-runs")


def repeated_windows(
    rows: DataFrame,
    read: Callable[[pa.Array], Elements],
    cut: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Array],
    compare: Callable[[pa.Table], np.ndarray],
    length: int,
    gram: int,
) -> DataFrame:
    """``(key, start, windows)``: stretches of successive windows that are repeated.

    ``rows`` holds ``(key, doc_id, text)``; its keys are neither null nor repeated.
    ``cut`` takes the contents of runs out of texts.  ``compare`` takes a cell's
    ``(key, start, windows, content)``, sorted by key and start, and marks its
    repeated windows.  It may leave out the first of equal windows, by that order.
    """
    met = _repeated_runs(_all_runs(rows, read, length, gram))
    examples = met.where("example")
    count = examples.count()
    crowded = examples.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / BLOCK_RUNS).cast("int").alias("blocks")).where("blocks > 1")
    crowded = kept(crowded)
    if crowded.count() <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    common = F.col("blocks").isNotNull()
    cells = examples.join(crowded, "anchor", "left").select(
        "key",
        F.struct(
            "start",
            "windows",
            F.when(common, F.col("anchor")).otherwise(F.pmod("anchor", F.lit(count // CELL_RUNS + 1))).alias("cell"),
            F.coalesce("blocks", F.lit(0)).alias("blocks"),
            F.when(common, F.pmod(F.xxhash64("key", "start"), "blocks")).otherwise(0).cast("int").alias("block"),
        ).alias("run"),
    ).groupBy("key").agg(F.collect_list("run").alias("runs"))

    def contents_of(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(texts):
            lists = batch.column("runs")
            text = lists.value_parent_indices().to_numpy()
            own = lists.flatten()
            start, windows = own.field("start").to_numpy(), own.field("windows").to_numpy()
            columns = [batch.column("key").take(pa.array(text)), *own.flatten(), cut(batch.column("text"), text, start, start + windows - 1 + length)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "windows", "cell", "blocks", "block", "content"])

    spans = rows.join(cells, "key").mapInArrow(contents_of, f"{RUN}, cell bigint, blocks int, block int, content binary")
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)).alias("other")
    spans = spans.select("*", other).select(
        "key", "start", "windows", "content", "cell", "blocks", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compared(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("key", "ascending"), ("start", "ascending")])
        marks = compare(cell)
        windows = cell.column("windows").to_numpy()
        ends = np.cumsum(windows)
        edge = np.zeros(len(marks) + 1, bool)
        edge[ends - windows] = True
        begin = np.flatnonzero(marks & (edge[:-1] | ~np.concatenate([[False], marks[:-1]])))
        stop = np.flatnonzero(marks & (np.append(edge[1:-1], True) | ~np.concatenate([marks[1:], [False]])))
        run = np.searchsorted(ends, begin, "right")
        start = cell.column("start").to_numpy()[run] + begin - (ends - windows)[run]
        return pa.table({"key": cell.column("key").take(pa.array(run)), "start": start, "windows": stop - begin + 1})

    return met.where("not example").select("key", "start", "windows").unionByName(
        spans.groupBy("cell", "blocks", "low", "high").applyInArrow(compared, RUN)
    )


def covered(lists: pa.Array, first: np.ndarray, length: int) -> np.ndarray:
    """Marks the elements that lie in a repeated window; ``lists`` has each text's stretches, null for none."""
    text = lists.value_parent_indices().to_numpy()
    own = lists.flatten()
    start = first[text] + own.field("start").to_numpy()
    depth = np.zeros(first[-1] + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + own.field("windows").to_numpy() - 1 + length, -1)
    return np.cumsum(depth[:-1]) > 0


def with_stretches(rows: DataFrame, stretches: DataFrame) -> DataFrame:
    """``rows`` with the list of each row's ``stretches``, null for none."""
    lists = stretches.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))
    return rows.join(lists, "key", "left")
