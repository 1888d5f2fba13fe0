"""Near-duplicate documents by SetSketch registers, confirmed on their full shingle sets.

A document's set holds its distinct shingles of ``words_each`` successive words,
A-Z lowered; a document with fewer words has its whole word sequence as its one
shingle.  Two documents are linked if their sets' Jaccard similarity reaches the
threshold, and linked documents form classes.

1. Documents with equal sets are one set from here on, named by the smallest doc_id.
2. Each set gets a SetSketch: truncated exponentially spaced minima, here with a
   base near 1, which makes registers of similar sets equal about as often as
   the sets' similarity says.  Sets that agree in all registers of a band fall
   into one family.  At a similarity of 0.8 a pair misses all bands once in 40,000.
3. Within a family a search from document to document finds the links.  A joint
   maximum-likelihood estimate from both sketches rules out pairs that are far below
   the threshold; every other pair is decided on the full sets.

Families are confirmed in cells of bounded size: a large family is cut into
blocks, and each pair of blocks is a cell.  No link is lost by that, and no task
or driver ever holds a whole large family.

Defined results: null, empty and blank texts have no shingles and are linked with
nothing, not even each other.  Repeated texts are one class.  Further rows of a
doc_id, and rows without one, come after all other documents.  Extra columns are ignored by :func:`classes` and kept by
:func:`without_copies`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.llm.components import connected
from factsift.llm.row_keys import keyed
from factsift.llm.text_arrays import mixed, runs, slices, text_bytes, words
from factsift.session import checkpoint_dir

BANDS = 20
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of successive register levels, and the rate of the exponential variables.
BASE = 1.001
RATE = 20.0
#: A pair is ruled out if its best estimate is this much likelier (natural logarithm) than the threshold.
RULED_OUT = 20.0
#: Documents of a family that one block holds.
BLOCK = 4096
#: Largest list of candidates that is broadcast; a longer one is joined by shuffling.
BROADCAST_ROWS = 2_000_000

_rng = np.random.Generator(np.random.PCG64(9))
_SEEDS = _rng.integers(0, 2**63, REGISTERS, dtype=np.uint64)
_FACTORS = _rng.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the sorted distinct shingle hashes of each text, those of text d from first[d] to first[d + 1]."""
    w = words(*text_bytes(texts), lower=True)
    starts, bounds = runs(w.first, words_each)
    h = np.zeros(len(starts), np.uint64)
    for k in range(words_each):
        h += w.hashes[starts + k] * _PLACES[k]
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    short = np.flatnonzero((w.counts > 0) & (w.counts < words_each))
    alone = [(w.hashes[w.first[d] : w.first[d + 1]] * _PLACES[: w.counts[d]]).sum(dtype=np.uint64) + np.uint64(w.counts[d]) for d in short]
    h = mixed(np.concatenate([h, np.array(alone, np.uint64)]))
    owner = np.concatenate([owner, short])
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers (sets, REGISTERS) of non-empty sets."""
    least = np.empty((len(first) - 1, REGISTERS), np.uint64)
    for k in range(REGISTERS):
        least[:, k] = np.minimum.reduceat((hashes ^ _SEEDS[k]) * _FACTORS[k], first[:-1])
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.001) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, 65535).astype(np.uint16)


def _sketched(docs: DataFrame, words_each: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, bands)``; set_a and set_b are two sums that name the set."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            hashes, first = shingle_sets(batch.column("text"), words_each)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            names, bands = np.zeros((2, len(sizes)), np.uint64), np.zeros((len(sizes), BANDS), np.uint64)
            if len(full):
                begin = np.append(first[full], len(hashes))
                names[0, full] = np.add.reduceat(hashes, begin[:-1])
                names[1, full] = np.add.reduceat(mixed(hashes + np.uint64(1)), begin[:-1])
                levels = sketches(hashes, begin).astype(np.uint64).reshape(len(full), BANDS, BAND_REGISTERS)
                bands[full] = mixed((levels * _PLACES[:BAND_REGISTERS]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            flat = pa.array(bands[full].ravel().view(np.int64))
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(x.view(np.int64)) for x in names), pa.ListArray.from_arrays(pa.array(ends), flat)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    )


def _level_chance(x: np.ndarray) -> np.ndarray:
    """Chance that one sketch's register exceeds the other's, for a share x of elements that only it has."""
    return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE), 1e-9, 1)


def may_reach(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the joint likelihood leaves room for a similarity of ``threshold`` between one sketch and others."""
    more, less = (own > others).sum(1)[:, None], (own < others).sum(1)[:, None]
    u = (size / (size + sizes))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)
    similarity = np.concatenate([np.full((len(sizes), 1), threshold), np.linspace(0, 1, 41) * most], axis=1)
    above, below = _level_chance(u - (1 - u) * similarity), _level_chance(1 - u - u * similarity)
    equal = np.clip(1 - above - below, 1e-9, 1)
    likelihood = more * np.log(above) + less * np.log(below) + (REGISTERS - more - less) * np.log(equal)
    best = likelihood[:, 1:].argmax(1)
    estimate = similarity[np.arange(len(sizes)), 1 + best]
    ruled_out = (estimate < threshold) & (likelihood[:, 1:].max(1) - likelihood[:, 0] > RULED_OUT)
    return (most[:, 0] >= threshold - 1e-9) & ~ruled_out


def linked_sets(hashes: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (a, b) that connect each class of the given sets.

    Each set reached is compared with all sets not reached yet, so a dense class
    is settled after a few comparisons and only outsiders are compared further.
    """
    sizes = np.diff(first)
    levels = sketches(hashes, first)
    _, number = np.unique(hashes, return_inverse=True)
    marked = np.zeros(number.max() + 1, np.int64)
    waiting, links = np.arange(len(sizes)), []
    while len(waiting) > 1:
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            a = queue.pop()
            able = waiting[may_reach(levels[a], sizes[a], levels[waiting], sizes[waiting], percent / 100)]
            if not len(able):
                continue
            own = number[first[a] : first[a + 1]]
            marked[own] = 1
            spans = np.cumsum(sizes[able]) - sizes[able]
            at = np.arange(sizes[able].sum()) + np.repeat(first[able] - spans, sizes[able])
            shared = np.add.reduceat(marked[number[at]], spans)
            marked[own] = 0
            near = able[100 * shared >= percent * (sizes[a] + sizes[able] - shared)]
            links += [(a, int(b)) for b in near]
            queue += near.tolist()
            waiting = waiting[~np.isin(waiting, near)]
    return links


def _confirmed(docs: DataFrame, families: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``(node, component)`` of the linked documents of ``families (node, component)``."""
    # At most one family in BLOCK documents is larger than a block.
    large = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")).where("parts > 1")
    members = families.join(F.broadcast(large), "component", "left").select(
        F.col("node").alias("doc_id"), "component", F.coalesce("parts", F.lit(1)).alias("blocks")
    )
    members = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).checkpoint()
    count, largest = members.agg(F.count(F.lit(1)), F.coalesce(F.max("blocks"), F.lit(0))).first()
    if count <= BROADCAST_ROWS:
        members = F.broadcast(members)
    # A cell is a pair of blocks; a family of one block has the one cell (0, 0).
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = docs.select("doc_id", "text").join(members, "doc_id").select("doc_id", "text", "component", "block", other)
    placed = placed.select("doc_id", "text", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def confirm(cell: pa.Table) -> pa.Table:
        ids = cell.column("doc_id").to_numpy()
        hashes, first = shingle_sets(cell.column("text").combine_chunks(), words_each)
        # Links lead away from where a class was entered, so each follows the one that reached its first end.
        entry = np.arange(len(ids))
        for a, b in linked_sets(hashes, first, percent):
            entry[b] = entry[a]
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, entry, ids)
        linked = np.bincount(entry, minlength=len(ids))[entry] > 1
        return pa.table({"a": ids[linked], "b": smallest[entry][linked]})

    links = placed.groupBy("component", "low", "high").applyInArrow(confirm, "a bigint, b bigint")
    if largest > 1:
        return connected(links)
    # Every family had one cell, which has seen its classes whole.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _classes(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """:func:`classes` of documents whose doc_ids are neither null nor repeated."""
    checkpoint_dir(docs.sparkSession)
    sketched = _sketched(docs, words_each).checkpoint()
    sets = sketched.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    named = sketched.join(sets, ["set_a", "set_b", "n_shingles"], "left").select("doc_id", "n_shingles", "first_id", "bands").checkpoint()
    keys = named.where("doc_id = first_id").select("doc_id", F.posexplode("bands").alias("band", "key"))
    hubs = keys.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A document and its hubs, at most one a band, all link to the smallest hub: large families share
    # their hubs, so few links besides one a document remain.
    met = keys.join(hubs, ["band", "key"]).where("doc_id != hub").groupBy("doc_id").agg(F.collect_set("hub").alias("hubs"))
    near = met.select(F.explode(F.array_append("hubs", F.col("doc_id"))).alias("a"), F.array_min("hubs").alias("b")).where("a != b")
    found = _confirmed(docs, connected(near), words_each, percent).withColumnRenamed("node", "first_id")
    return named.join(found, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")
    )


def classes(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every row.

    ``component_id`` is the doc_id of the first row of the row's class, and ``kept``
    marks that row.  Documents are linked from a similarity of ``percent``
    hundredths on.
    """
    rows, others = keyed(docs.select("doc_id", "text"), "key")
    found = _classes(rows.select(F.col("key").alias("doc_id"), "text"), words_each, percent)
    found = found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
    if others is None:
        return found
    for name in ("doc_id", "component_id"):
        own = others.select(F.col("key").alias(name), F.col("doc_id").alias("own"), F.lit(True).alias("other"))
        found = found.join(own, name, "left").withColumn(name, F.when(F.col("other"), F.col("own")).otherwise(F.col(name))).drop("own", "other")
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def without_copies(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns unchanged, that are the first of their class."""
    key = "key"
    while key in map(str.lower, docs.columns):
        key += "_"
    rows, _ = keyed(docs, key)
    found = _classes(rows.select(F.col(key).alias("doc_id"), "text"), words_each, percent)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return rows.join(first, key, "left_semi").drop(key)
