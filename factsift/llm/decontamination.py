"""Search of benchmark passages in documents, tolerating small edits.

Texts are compared as normalised UTF-8 bytes: A-Z lowered, and each run of
ASCII marks and white space one space.  Every benchmark item is cut into
overlapping passages.  A document holds a passage if some region of it aligns
with the whole passage within the edit budget.

Candidates come from the q-gram lemma: a region within ``e`` edits of a passage
of ``m`` bytes shares at least ``m + 1 - q - q * e`` q-grams with it, all on
``e + 1`` neighbouring diagonals.  Shared q-grams are counted in overlapping
diagonal bands, bands below the bound are dropped, and the others are verified
by an alignment within the band.

Documents are read once, in place, with no shuffle.  The index of the benchmark
goes to every executor, so a benchmark above ``BLOCK_BYTES`` is searched in
blocks of about that size.

Defined results: null and empty documents and items match nothing, nor do items
shorter than ``Q`` bytes.  Repeated items match alike, under their own item_id; a null
item_id is reported as null.  Repeated documents are reported as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from factsift.llm.text_arrays import IS_SPACE, LOWER, mixed, prefix_sums, runs, slices, stretch_hashes, text_bytes

Q = 10
#: Bytes of a passage, and of the step from one passage of an item to the next.
PASSAGE = 80
STEP = 40
#: Edits allowed for each byte of a passage.
EDIT_RATE = 0.075
#: Benchmark text searched at once.
BLOCK_BYTES = 8 << 20
_MASK = (1 << 22) - 1
#: Regions aligned at once.
_ALIGNED = 4096

_plain = LOWER.astype(np.uint8)
_marks = np.arange(256) < 128
_marks &= ~(((_plain >= 97) & (_plain <= 122)) | ((_plain >= 48) & (_plain <= 57)))
_plain[_marks | IS_SPACE] = 32


def normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the texts in the form that is compared."""
    data, offsets = text_bytes(texts)
    data = _plain[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


@dataclass
class PassageIndex:
    """Passages of a benchmark block and their q-grams, sorted by hash."""

    items: list
    item_of: np.ndarray
    letters: np.ndarray
    sizes: np.ndarray
    budgets: np.ndarray
    grams: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    known: np.ndarray


def build_index(items: list, texts: list[str | None], edit_rate: float = EDIT_RATE) -> PassageIndex:
    """Index of the passages of ``texts``; ``items`` are their ids."""
    data, offsets = normalised(pa.array(texts, pa.string()))
    item_of, starts, ends = [], [], []
    for n, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a < Q:
            continue
        for s in sorted({*range(a, max(a, b - PASSAGE) + 1, STEP), max(a, b - PASSAGE)}):
            item_of.append(n)
            starts.append(s)
            ends.append(min(b, s + PASSAGE))
    starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
    sizes = ends - starts
    # A budget above this would let the lemma's bound fall below one shared q-gram.
    budgets = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q)
    letters = np.full((len(sizes), PASSAGE), -1, np.int16)
    for n, (a, b) in enumerate(zip(starts, ends, strict=True)):
        letters[n, : b - a] = data[a:b]
    counts = sizes - Q + 1
    passage = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[passage] + place
    grams = mixed(stretch_hashes(prefix_sums(data), at, at + Q))
    order = np.argsort(grams, kind="stable")
    known = np.zeros(_MASK + 1, bool)
    known[grams & np.uint64(_MASK)] = True
    return PassageIndex(items, np.array(item_of, np.int64), letters, sizes, budgets, grams[order], passage[order], place[order], known)


def shared_grams(index: PassageIndex, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, passage, diagonal) of each pair of equal q-grams; the diagonal is measured in the whole buffer."""
    starts, bounds = runs(offsets, Q)
    grams = mixed(stretch_hashes(prefix_sums(data), starts, starts + Q))
    hits = np.flatnonzero(index.known[(grams & np.uint64(_MASK)).astype(np.int64)])
    low, high = (np.searchsorted(index.grams, grams[hits], side) for side in ("left", "right"))
    counts = high - low
    hit = np.repeat(hits, counts)
    entry = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)
    text = np.searchsorted(bounds, hit, "right") - 1
    return text, index.passage[entry], starts[hit] - index.place[entry]


def align(index: PassageIndex, data: np.ndarray, offsets: np.ndarray, text: np.ndarray, passage: np.ndarray, base: np.ndarray, width: int) -> np.ndarray:
    """Least edits between each passage and any region of its text on the diagonals ``base`` to ``base + width``."""
    columns = np.arange(width)
    cost = np.zeros((len(text), width), np.int32)
    best = np.full(len(text), PASSAGE, np.int64)
    first, last = offsets[text][:, None], offsets[text + 1][:, None]
    for i in range(1, PASSAGE + 1):
        at = base[:, None] + columns + i - 1
        there = (at >= first) & (at < last)
        letter = np.where(there, data[np.clip(at, 0, len(data) - 1)], -2)
        step = cost + (letter != index.letters[passage, i - 1][:, None])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - columns, axis=1) + columns
        done = index.sizes[passage] == i
        best[done] = cost[done].min(1)
    return best


def search(index: PassageIndex, texts: pa.Array) -> dict[tuple[int, int], list[int]]:
    """Edits of each passage found, by (text, item)."""
    found: dict[tuple[int, int], list[int]] = {}
    if len(index.sizes) == 0:
        return found
    data, offsets = normalised(texts)
    text, passage, diagonal = shared_grams(index, data, offsets)
    stride = int(index.budgets.max()) + 1
    # Each diagonal lies in two bands of twice the stride, so that any stride of neighbours shares one.
    band = (diagonal + PASSAGE) // stride
    keys = np.stack([np.tile(text, 2), np.tile(passage, 2), np.concatenate([band, band - 1])])
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    new = np.ones(keys.shape[1], bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(0)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, keys.shape[1]))
    text, passage, band = keys[:, begin]
    enough = count >= index.sizes[passage] + 1 - Q - Q * index.budgets[passage]
    text, passage, band = text[enough], passage[enough], band[enough]
    for a in range(0, len(text), _ALIGNED):
        t, p, b = text[a : a + _ALIGNED], passage[a : a + _ALIGNED], band[a : a + _ALIGNED]
        edits = align(index, data, offsets, t, p, b * stride - PASSAGE - stride, 4 * stride)
        for n in np.flatnonzero(edits <= index.budgets[p]):
            found.setdefault((int(t[n]), int(index.item_of[p[n]])), []).append((int(p[n]), int(edits[n])))
    return {k: list({p: e for p, e in sorted(v, key=lambda x: -x[1])}.values()) for k, v in found.items()}


def _blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes of blocks of the benchmark, each of about ``BLOCK_BYTES``."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    for n in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == n).toPandas()
        yield build_index(rows["item_id"].tolist(), rows["text"].tolist())


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, passages, edits)``: the benchmark items found in each document.

    ``passages`` counts the item's passages found, ``edits`` is the least
    number of edits of one of them.
    """
    spark = docs.sparkSession
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    schema = f"doc_id {kinds[0]}, item_id {kinds[1].simpleString()}, passages int, edits int"
    item_type = to_arrow_type(kinds[1])
    out = spark.createDataFrame([], schema)
    for index in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def batches(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in slices(rows):
                found = search(index, batch.column("text"))
                columns = [
                    batch.column("doc_id").take(pa.array([t for t, _ in found], pa.int64())),
                    pa.array([index.items[i] for _, i in found], item_type),
                    pa.array([len(e) for e in found.values()], pa.int32()),
                    pa.array([min(e) for e in found.values()], pa.int32()),
                ]
                if found:
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "passages", "edits"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(batches, schema))
    return out


def without_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, that hold no benchmark passage."""
    for index in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def batches(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(rows):
                clean = np.ones(batch.num_rows, bool)
                clean[[t for t, _ in search(shared.value, batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(batches, docs.schema)
    return docs
