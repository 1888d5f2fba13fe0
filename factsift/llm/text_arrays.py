"""Arrow text columns as byte and word arrays.

The corpus operators read texts inside Spark tasks as Arrow batches.  The
functions here turn a batch into flat numpy arrays: the UTF-8 bytes of all its
texts, the bounds of each word and one 64-bit hash per word, without making a
Python object per word.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  They never cross texts.  Hashes are polynomial
hashes modulo 2**64 over random byte values, so the hash of any stretch of the
buffer follows from two prefix sums.  They are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20

_rng = np.random.Generator(np.random.PCG64(20260108))
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.arange(256)
LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[LOWER]

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count-1) modulo 2**64."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes; a bijection."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts of each slice hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, or binary values, and the n + 1 offsets that bound them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """n + 1 prefix hashes of a byte buffer, for :func:`stretch_hashes`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the elements [start, end) for each pair; equal contents hash alike wherever they stand."""
    return (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts]


@dataclass
class Words:
    """Words of several texts: ``first[d]`` to ``first[d + 1]`` are those of text ``d``."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, starts, ends) of the words of the texts bounded by ``offsets``."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside & edge[:-1]
    begins[1:] |= inside[1:] & ~inside[:-1]
    stops = inside & edge[1:]
    stops[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(begins)
    return np.searchsorted(starts, offsets), starts, np.flatnonzero(stops) + 1


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Bounds and hashes of all words; ``lower`` makes A-Z equal to a-z."""
    first, starts, ends = word_bounds(data, offsets)
    sums = prefix_sums(data, LOWER_VALUES if lower else BYTE_VALUES)
    return Words(first, starts, ends, mixed(stretch_hashes(sums, starts, ends)), sums)


def runs(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all stretches of ``length`` elements that stay within one text, and each text's first one."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    return starts, bounds
