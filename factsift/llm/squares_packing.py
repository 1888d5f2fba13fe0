"""Best-fit packing of tokenised documents by the sum-of-squares rule.

Documents are kept whole unless they are longer than a sequence.  A longer one
is cut from its end into full sequences, and what is left, its head, is packed
like a short document.

A document goes where the squared counts of open sequences per remaining gap
become smallest: into an open sequence that fits it, or into a new one.  The rule
evens out the gaps, so that nearly every later document finds one of its size.

Only sizes matter to the rule, so it runs on the histogram of sizes, not on the
documents.  Where there are very many documents, equal sizes are placed in bundles:
a bundle of n documents goes into n sequences that look alike.  What the largest
bundles leave over is placed in bundles of half the size, and so on down to single
documents, which find the sequences still open.  So the number of steps hardly
depends on the size of the corpus, and every document is placed by the rule.

Documents are numbered within their size; size and number alone decide a
document's place.  They are tokenised once and never shuffled.

Defined results: a null or empty text is the end mark alone.  Repeated rows are
packed as often as they occur.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.llm.packing import END_ID, PackingPlan, numbered_tails, place_tails, tokenised
from factsift.llm.text_arrays import slices

LENGTH = 2048
#: Bundles that the largest bundle size makes; smaller sizes add one per size of document at most.
BUNDLES = 1 << 16
_NEVER = np.int64(1) << np.int64(62)


class OpenSequences:
    """Sequences that still have room, by remaining gap."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.sequences = 0
        self.counts = np.zeros(length + 1, np.int64)
        #: Runs (first sequence, how many) of each gap.
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(length + 1)]

    def best_gap(self, size: int, times: int) -> int:
        """The gap for ``times`` documents of ``size`` that leaves the smallest sum of squared counts; ``length`` is a new sequence."""
        before, after = self.counts[size:], self.counts[: self.length + 1 - size]
        # The sum's change, divided by ``times`` and less what all choices share.
        change = 2 * (after - before)
        # A sequence that gets full leaves no gap, and a new one had none.
        change[0] = -2 * before[0] - times
        change[before < times] = _NEVER
        change[-1] = 2 * after[-1] - times
        return size + int(change.argmin())

    def place(self, size: int, times: int) -> list[tuple[int, int, int]]:
        """Puts ``times`` documents of ``size`` into as many sequences: runs (offset, first sequence, how many)."""
        gap = self.best_gap(size, times)
        if gap == self.length:
            taken = [(self.sequences, times)]
            self.sequences += times
        else:
            taken, missing = [], times
            while missing:
                first, count = self.runs[gap].pop()
                used = min(count, missing)
                if used < count:
                    self.runs[gap].append((first + used, count - used))
                taken.append((first, used))
                missing -= used
            self.counts[gap] -= times
        if gap > size:
            self.counts[gap - size] += times
            self.runs[gap - size] += taken
        return [(self.length - gap, *run) for run in taken]


def squares_plan(histogram: dict[int, int], length: int = LENGTH, bundles: int = BUNDLES, seed: int = 13) -> PackingPlan:
    """Places for the documents of the sizes and counts in ``histogram``, all below ``length``."""
    left = np.zeros(length, np.int64)
    for size, count in histogram.items():
        left[int(size)] += int(count)
    left[0] = 0
    number = np.zeros(length, np.int64)
    rng, opened, rows = np.random.default_rng(seed), OpenSequences(length), []
    times = 1
    while left.sum() > times * bundles:
        times *= 2
    while times:
        # Mixed sizes suit the rule best; the order is the same on every run.
        for size in rng.permutation(np.repeat(np.arange(length), left // times)).tolist():
            for offset, first, count in opened.place(size, times):
                rows.append((size, number[size], 1, first, offset))
                number[size] += count
        left %= times
        times //= 2
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return PackingPlan(length, *table.T, opened.sequences)


def _pieces(plan: PackingPlan, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cuts the documents of ``(doc_id, ids, number, whole)`` into pieces, the head first, and places each."""
    length = plan.length
    ids = batch.column("ids").to_pylist()
    sizes = np.array([len(x) // 2 for x in ids], np.int64)
    head, whole = sizes % length, sizes // length
    headed = np.flatnonzero(head)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    if len(headed):
        sequence[headed], offset[headed] = place_tails(plan, head[headed], batch.column("number").to_numpy()[headed])
    counts = whole + (head > 0)
    doc = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    full = piece - (head[doc] > 0)
    is_head = full < 0
    start = np.where(is_head, 0, head[doc] + full * length)
    span = np.where(is_head, head[doc], length)
    sequence_id = np.where(is_head, sequence[doc], batch.column("whole").to_numpy()[doc] + full)
    cut = [np.frombuffer(ids[d], "<u2", n, 2 * s).astype("<u4").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), span.tolist(), strict=True)]
    columns = [piece, start, span, sequence_id, np.where(is_head, offset[doc], 0)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, columns), pa.array(cut, pa.binary())],
        names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"],
    )


def pack_whole(docs: DataFrame, vocabulary: bytes, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents in their sequences, documents of up to ``length`` tokens in one piece.

    Returns ``(doc_id, piece, start, length, sequence_id, offset, ids)``: tokens
    ``start`` to ``start + length`` of the document stand at ``offset`` of the
    sequence; ``ids`` are little-endian unsigned 32-bit ids.
    """
    histogram, numbered = numbered_tails(tokenised(docs, vocabulary, length, end_id), length)
    plan = squares_plan(histogram, length)
    numbered = numbered.withColumn("whole", F.col("whole") + plan.sequences)
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "ids"):
            yield _pieces(shared.value, batch)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(
        batches, f"doc_id {kind}, piece bigint, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
    )
