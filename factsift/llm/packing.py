"""Packing of tokenised documents into training sequences of fixed length.

A document longer than a sequence fills whole sequences of its own.  What is
left of each document, its tail, is packed with other tails by solving a
cutting-stock problem: a linear program over patterns (combinations of tail
lengths that fit one sequence) decides how often each pattern is used, and a
knapsack over the program's prices finds the next pattern worth adding.  The
program sees only the histogram of tail lengths in steps of ``STEP`` tokens, so
its size does not depend on the corpus.

Pattern counts are rounded down.  The tails left over by the rounding, at most
a few per pattern, are laid end to end and cut at sequence bounds, so padding
comes from unfilled patterns and the last sequence only.

Tails are numbered within their length, and a tail's length and number alone
decide its sequence and its offset there.  Documents are tokenised once, into a
table in the checkpoint folder, and never shuffled.

Defined results: a null or empty text is the end mark alone.  Repeated rows are
packed as often as they occur.  An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factsift.llm.text_arrays import slices
from factsift.session import scratch_path

LENGTH = 1024
END_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer cuts a text before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Tokens to which the linear program rounds tails up.
STEP = 8
#: The linear program stops once no solution can save more than this share of the sequences.
TOLERANCE = 0.001
#: Largest table of tail numbers that is broadcast; a larger one is joined by shuffling.
BROADCAST_BYTES = 64 << 20


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the tokenizer; ``folder`` defaults to the TOKENIZER_DIR setting."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def tokenizer(vocabulary: bytes):
    """The byte-level BPE tokenizer of a rank file."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenised(docs: DataFrame, vocabulary: bytes, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, ids, doc_tokens, task, number, whole)``, written once to the checkpoint folder.

    ``ids`` are little-endian unsigned 16-bit ids, the end mark last.  Within a
    task, ``number`` counts the earlier tails of equal length and ``whole`` the
    whole sequences that earlier documents fill.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(shared.value).encode_to_numpy
        task, seen, whole = TaskContext.get().partitionId(), np.zeros(length, np.int64), 0
        for batch in slices(rows):
            ids, sizes, numbers, wholes = [], [], [], []
            for text in batch.column("text").to_pylist():
                tokens = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u2")
                tail = len(tokens) % length
                ids.append(tokens.tobytes())
                sizes.append(len(tokens))
                numbers.append(seen[tail])
                wholes.append(whole)
                seen[tail] += 1
                whole += len(tokens) // length
            counts = [pa.array(x, pa.int64()) for x in (sizes, [task] * len(ids), numbers, wholes)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), *counts], names=names)

    names = ["doc_id", "ids", "doc_tokens", "task", "number", "whole"]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "binary", *["bigint"] * 4]
    path = scratch_path(docs.sparkSession, "tokens")
    docs.select("doc_id", "text").mapInArrow(
        batches, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
    ).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable combination of sizes 1, 2, ... that fits ``len(prices)``, by dynamic programming: (value, counts)."""
    room = len(prices)
    value, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for k in range(1, room + 1):
        gains = value[k - 1 :: -1] + prices[:k]
        best = int(gains.argmax())
        value[k], taken[k] = (gains[best], best + 1) if gains[best] > value[k - 1] + 1e-12 else (value[k - 1], 0)
    counts = np.zeros(room)
    while room > 0:
        if taken[room]:
            counts[taken[room] - 1] += 1
        room -= max(taken[room], 1)
    return float(value[-1]), counts


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse, by row elimination.

    numpy's own inverse runs on library threads, which can wait forever in a
    process that has forked, as starting Spark does.
    """
    size = len(matrix)
    rows = np.concatenate([matrix, np.eye(size)], axis=1)
    for k in range(size):
        pivot = k + int(np.abs(rows[k:, k]).argmax())
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k] /= rows[k, k]
        factors = rows[:, k].copy()
        factors[k] = 0
        rows -= factors[:, None] * rows[k]
    return rows[:, size:]


def solve_patterns(demand: np.ndarray, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """(patterns, uses) that cover ``demand`` of the sizes 1, 2, ... ``len(demand)`` with few sequences, by column generation.

    Each column of ``patterns`` counts the sizes of one pattern.  Each step
    prices the sizes by the current basis, asks the knapsack for a better
    pattern and exchanges it for the one that runs out first.
    """
    room = len(demand)
    basis = np.diag(room // np.arange(1, room + 1)).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    # Sizes without demand get a little, which keeps the steps from standing still.
    wanted = demand + 1e-3 + 1e-6 * np.arange(room)
    uses = inverse @ wanted
    least = (np.arange(1, room + 1) * wanted).sum() / room
    for step in range(1, 50 * room):
        value, pattern = best_pattern(inverse.sum(0))
        if value <= 1 + tolerance or uses.sum() <= least * (1 + tolerance):
            break
        direction = inverse @ pattern
        ratio = np.where(direction > 1e-9, uses / np.maximum(direction, 1e-9), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        if step % 100:
            row = inverse[out] / direction[out]
            inverse -= np.outer(direction, row)
            inverse[out] = row
        else:
            inverse = inverted(basis)
        uses = np.maximum(inverse @ wanted, 0)
    return basis.astype(np.int64), uses


@dataclass
class PackingPlan:
    """Where the tails of each size go.

    Row ``r`` holds the tails of ``sizes[r]`` tokens numbered from ``start[r]``
    on.  If ``spread[r]`` is 1 they stand at ``offset[r]`` of successive
    sequences from ``sequence[r]`` on; if it is 0 they lie end to end from
    ``offset[r]`` on, counted from the start of ``sequence[r]``.  Rows are
    sorted by size and start.
    """

    length: int
    sizes: np.ndarray
    start: np.ndarray
    spread: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def make_plan(histogram: dict[int, int], length: int = LENGTH, step: int = STEP) -> PackingPlan:
    """Plan for tails of the sizes and counts in ``histogram``.

    The program works in steps of ``step`` tokens, each tail rounded up.  Within
    a step tails are ranked by exact size, so along the uses of a pattern the
    exact sizes, and with them the offsets, change only a few times.
    """
    counts = np.zeros(length, np.int64)
    for size, n in histogram.items():
        counts[int(size)] += int(n)
    counts[0] = 0
    before = np.concatenate([[0], np.cumsum(counts)])
    first = before[np.minimum(np.arange(length // step + 1) * step + 1, length)]
    demand, used = np.diff(first), first[:-1].copy()
    rows, sequence = [], 0
    if demand.any():
        patterns, uses = solve_patterns(demand)
        for pattern, wish in zip(patterns.T, np.floor(uses + 1e-6).astype(np.int64), strict=True):
            inside = np.flatnonzero(pattern)
            times = min(int(wish), *((first[1:] - used)[inside] // pattern[inside]))
            if times <= 0:
                continue
            # Each slot takes the next ``times`` tails of its class.
            slots = []
            for k in inside:
                slots += [used[k] + n * times for n in range(pattern[k])]
                used[k] += pattern[k] * times
            slots = np.array(slots)
            turns = np.unique(np.concatenate([[0], *[before[(before > s) & (before < s + times)] - s for s in slots]]))
            for turn in turns:
                sizes = np.searchsorted(before, slots + turn, "right") - 1
                offsets = np.cumsum(sizes) - sizes
                rows += [(size, s + turn - before[size], 1, sequence + turn, o) for size, s, o in zip(sizes, slots, offsets, strict=True)]
            sequence += times
    offset = 0
    for k in np.flatnonzero(first[1:] > used):
        for size in range(k * step + 1, min((k + 1) * step, length - 1) + 1):
            start = max(used[k], before[size])
            if before[size + 1] > start:
                rows.append((size, start - before[size], 0, sequence, offset))
                offset += (before[size + 1] - start) * size
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(length, *table.T, int(sequence - (-offset // length)))


def place_tails(plan: PackingPlan, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of the tails of the given sizes and numbers; an offset past the length runs on into later sequences."""
    scale = np.int64(1 << 50)
    row = np.searchsorted(plan.sizes * scale + plan.start, size * scale + number, "right") - 1
    rank, spread = number - plan.start[row], plan.spread[row]
    return plan.sequence[row] + rank * spread, plan.offset[row] + rank * size * (1 - spread)


def numbered_tails(tokens: DataFrame, length: int) -> tuple[dict[int, int], DataFrame]:
    """The number of tails of each size, and ``(doc_id, ids, number, whole)`` of the :func:`tokenised` documents.

    ``number`` counts the earlier tails of equal size over all tasks, and
    ``whole`` the whole sequences that earlier documents fill.
    """
    tail = (F.col("doc_tokens") % length).alias("tail")
    filled = F.col("whole") + F.floor(F.col("doc_tokens") / length)
    counts = tokens.groupBy("task", tail).agg(F.count(F.lit(1)).alias("n"), F.max(filled).alias("filled")).checkpoint()
    histogram = {r["tail"]: r["n"] for r in counts.groupBy("tail").agg(F.sum("n").alias("n")).collect()}

    # One row per task: how many tails of each length, and how many whole sequences, earlier tasks hold.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "tail", F.coalesce(F.sum("n").over(before.partitionBy("tail")), F.lit(0)).alias("n"))
    earlier = earlier.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("tail", "n"))).alias("tails_before"))
    wholes = counts.groupBy("task").agg(F.max("filled").alias("filled"))
    wholes = wholes.select("task", F.coalesce(F.sum("filled").over(before), F.lit(0)).alias("whole_before"))
    firsts = earlier.join(wholes, "task").checkpoint()
    if firsts.count() * length * 16 <= BROADCAST_BYTES:
        firsts = F.broadcast(firsts)
    return histogram, tokens.join(firsts, "task").select(
        "doc_id",
        "ids",
        (F.col("number") + F.element_at("tails_before", tail)).alias("number"),
        (F.col("whole") + F.col("whole_before")).alias("whole"),
    )


def pack(docs: DataFrame, vocabulary: bytes, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents in their sequences.

    Returns ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``:
    tokens ``start`` to ``start + length`` of the document stand at ``offset`` of
    the sequence; ``ids`` are little-endian unsigned 32-bit ids.
    """
    spark = docs.sparkSession
    histogram, numbered = numbered_tails(tokenised(docs, vocabulary, length, end_id), length)
    plan = make_plan(histogram, length)
    numbered = numbered.withColumn("whole", F.col("whole") + plan.sequences)
    shared = spark.sparkContext.broadcast(plan)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "ids"):
            yield pieces(shared.value, batch)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(
        batches, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    )


def pieces(plan: PackingPlan, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cuts the documents of ``(doc_id, ids, number, whole)`` into pieces and places each."""
    length = plan.length
    tokens = [np.frombuffer(x, "<u2").astype("<u4") for x in batch.column("ids").to_pylist()]
    sizes = np.array([len(t) for t in tokens], np.int64)
    whole = batch.column("whole").to_numpy()
    tailed = np.flatnonzero(sizes % length)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    if len(tailed):
        sequence[tailed], offset[tailed] = place_tails(plan, sizes[tailed] % length, batch.column("number").to_numpy()[tailed])
    rows = []
    for doc, size in enumerate(sizes):
        rows += [(doc, k * length, length, whole[doc] + k, 0) for k in range(size // length)]
        start, at, place = size // length * length, sequence[doc] + offset[doc] // length, offset[doc] % length
        while start < size:
            span = min(size - start, length - place)
            rows.append((doc, start, span, at, place))
            start, at, place = start + span, at + 1, 0
    table = np.array(rows, np.int64).reshape(-1, 5)
    cut = [tokens[d][s : s + n].tobytes() for d, s, n in table[:, :3]]
    columns = [batch.column("doc_id").take(pa.array(table[:, 0])), *map(pa.array, (table[:, 1], table[:, 2], sizes[table[:, 0]], table[:, 3], table[:, 4])), pa.array(cut, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
