"""Removal of byte strings that occur more than once, by a hash-compared suffix sort.

Every byte covered by a ``length``-byte string that also starts anywhere else in
the corpus is removed, all occurrences alike; overlapping occurrences count, and
strings never cross texts.

:mod:`factsift.llm.repeats` gathers the suffixes that may repeat in cells.  A cell
merge-sorts its suffixes.  Two suffixes are compared by their common extension,
which a binary search over polynomial prefix hashes finds in a logarithmic number
of steps.  Suffixes that share ``length`` bytes then stand side by side, and such
neighbours are compared byte by byte, so a hash collision between them removes
nothing.  Of a passage with more than two copies, the first and the last are
sorted; the others equal them by two 64-bit hashes.

Defined results: null and empty texts have no bytes and lose none.  Texts
shorter than ``length`` are kept whole.  Repeated rows remove each other,
whether or not they share a doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factsift.llm.repeats import Elements, covered, repeated_windows, with_stretches
from factsift.llm.row_keys import keyed
from factsift.llm.text_arrays import BASE_INVERSE, mixed, powers, prefix_sums, runs, slices, stretch_hashes, text_bytes

LENGTH = 400
#: Bytes of an anchor gram.
GRAM = 32
_CHECKED = 1 << 16
#: Leading bytes that suffixes are grouped by before they are merged.
_LEAD = 8


def read(texts: pa.Array) -> Elements:
    data, offsets = text_bytes(texts)
    return Elements(prefix_sums(data), offsets)


def cut(texts: pa.Array, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes [start, end) of the given texts."""
    data, offsets = text_bytes(texts)
    return pa.array([data[a:b].tobytes() for a, b in zip(offsets[text] + start, offsets[text] + end, strict=True)], pa.binary())


def common_extensions(sums: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` share, by binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    back = powers(BASE_INVERSE, len(sums))
    sum_a, sum_b, back_a, back_b = sums[a], sums[b], back[a], back[b]
    for _ in range(length.bit_length()):
        middle = (low + high + 1) // 2
        same = (sums[a + middle] - sum_a) * back_a == (sums[b + middle] - sum_b) * back_b
        low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
    return low


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, same): suffixes sorted by their first ``length`` bytes, and whether each shares them with the one before.

    Suffixes with equal leading bytes form a group, and each group is merge-sorted.
    All groups merge their blocks at once: a suffix's new place is its place in its own
    block plus its rank in the neighbouring one, found by binary search.
    """
    sums = prefix_sums(data)
    lead = np.zeros(len(starts), np.uint64)
    for n in range(min(_LEAD, length)):
        lead = lead << np.uint64(8) | data[starts + n]
    order = np.argsort(lead, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = lead[order[1:]] != lead[order[:-1]]
    begin = np.flatnonzero(new)
    sizes = np.diff(np.append(begin, len(order)))
    first, size = np.repeat(begin, sizes), np.repeat(sizes, sizes)
    width, live = 1, np.flatnonzero(size > 1)
    while len(live):
        place = live - first[live]
        block = place // width
        other = (block ^ 1) * width
        low, high = np.minimum(other, size[live]), np.minimum(other + width, size[live])
        met = low.copy()
        while len(at := np.flatnonzero(low < high)):
            middle = (low[at] + high[at]) // 2
            a, b = starts[order[live[at]]], starts[order[first[live[at]] + middle]]
            shared = common_extensions(sums, a, b, length)
            step = np.minimum(shared, length - 1)
            # Of equal suffixes, those of the left block come first.
            before = np.where(shared == length, block[at] % 2 == 1, data[b + step] < data[a + step])
            low[at], high[at] = np.where(before, middle + 1, low[at]), np.where(before, high[at], middle)
        order[first[live] + (block & ~1) * width + place % width + low - met] = order[live]
        width *= 2
        live = live[size[live] > width]
    same = np.zeros(len(order), bool)
    pairs = np.flatnonzero(~new)
    same[pairs] = common_extensions(sums, starts[order[pairs]], starts[order[pairs - 1]], length) == length
    pairs = np.flatnonzero(same)
    same[pairs] = _equal(data, starts[order[pairs]], starts[order[pairs - 1]], length)
    return order, same


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at ``a`` and at ``b`` are equal, byte by byte."""
    views = np.lib.stride_tricks.sliding_window_view(data, length)

    def compared(at: np.ndarray) -> np.ndarray:
        parts = [at[n : n + _CHECKED] for n in range(0, len(at), _CHECKED)]
        return np.concatenate([np.zeros(0, bool), *((views[a[p]] == views[b[p]]).all(1) for p in parts)])

    # Where a pair lies one byte after another pair, only its last byte is new.
    order = np.lexsort((a, a - b))
    follows = (np.diff(a[order]) == 1) & (np.diff(b[order]) == 1)
    heads = order[np.append(True, ~follows)] if len(order) else order
    if (data[a + length - 1] == data[b + length - 1]).all() and compared(heads).all():
        return np.ones(len(a), bool)
    return compared(np.arange(len(a)))


def removed_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: the removed stretches ``(start, end)`` and the bytes that stay."""

    def compare(cell: pa.Table) -> np.ndarray:
        data, offsets = text_bytes(cell.column("content").combine_chunks())
        starts, _ = runs(offsets, length)
        hashes = mixed(stretch_hashes(prefix_sums(data), starts, starts + length))
        by_hash = np.argsort(hashes)
        near = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
        # A hash of its own means a string of its own; only the others need sorting.
        shared = np.sort(by_hash[np.append(near, False) | np.append(False, near)])
        order, same = sorted_suffixes(data, starts[shared], length)
        marks = np.zeros(len(starts), bool)
        marks[shared[order]] = same | np.append(same[1:], False)
        return marks

    rows = keyed(docs.select("doc_id", "text"), "key")[0].where("key is not null")
    stretches = repeated_windows(rows, read, cut, compare, length, min(GRAM, length))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            data, offsets = text_bytes(batch.column("text"))
            gone = covered(batch.column("stretches"), offsets, length)
            spans, kept = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                spans.append([{"start": int(s), "end": int(e)} for s, e in turns.reshape(-1, 2)])
                kept.append(data[a:b][~gone[a:b]].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    return with_stretches(rows, stretches).mapInArrow(
        batches, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
