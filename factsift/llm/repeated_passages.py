"""Removal of repeated word passages, by suffix trees over groups of suffixes.

Every word covered by a window of ``length`` words that also starts earlier in
the corpus (in a document of smaller doc_id, or earlier in the same document) is
removed, so the first occurrence of each passage stays.  Words are runs of
characters other than ASCII white space and are compared unchanged.

:mod:`factsift.llm.repeats` splits the suffixes that may repeat into groups that
fit a task, by content they have in common.  Each group grows a suffix tree level
by level: the suffixes of a node are told apart by their next word, and suffixes
alone in their node are dropped, for they repeat nothing.  Inner nodes as deep as
a window are the repeated passages.

Defined results: null, empty and blank texts have no words and lose none.
Documents shorter than a window are kept whole.  Of repeated rows the one with the
smallest doc_id stays; further rows of a doc_id, and rows without one, come after
all other documents.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factsift.llm.repeats import Elements, covered, repeated_windows, with_stretches
from factsift.llm.row_keys import keyed
from factsift.llm.text_arrays import BASE, powers, runs, slices, text_bytes, word_bounds, words

LENGTH = 20
#: Words of an anchor gram.
GRAM = 4


def read(texts: pa.Array) -> Elements:
    w = words(*text_bytes(texts))
    sums = np.zeros(len(w.hashes) + 1, np.uint64)
    np.cumsum(w.hashes * powers(BASE, len(w.hashes)), out=sums[1:])
    return Elements(sums, w.first)


def cut(texts: pa.Array, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words [start, end) of the given texts, with the white space between them."""
    data, offsets = text_bytes(texts)
    first, starts, ends = word_bounds(data, offsets)
    begin, stop = starts[first[text] + start], ends[first[text] + end - 1]
    return pa.array([data[a:b].tobytes() for a, b in zip(begin, stop, strict=True)], pa.binary())


def deep_nodes(letters: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffix, node) of the suffixes that share a node of the suffix tree at ``depth`` with others."""
    suffix, node = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for level in range(depth):
        branch = node * len(letters) + letters[starts[suffix] + level]
        order = np.argsort(branch)
        suffix, branch = suffix[order], branch[order]
        new = np.ones(len(suffix), bool)
        new[1:] = branch[1:] != branch[:-1]
        node = np.cumsum(new) - 1
        shared = np.bincount(node, minlength=1)[node] > 1
        suffix, node = suffix[shared], node[shared]
    return suffix, node


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: the words that stay, joined by single spaces."""

    def compare(cell: pa.Table) -> np.ndarray:
        w = words(*text_bytes(cell.column("content").combine_chunks()))
        _, letters = np.unique(w.hashes, return_inverse=True)
        starts, _ = runs(w.first, length)
        suffix, node = deep_nodes(letters, starts, length)
        marks = np.zeros(len(starts), bool)
        if len(suffix):
            # Rows come in the order of doc_id and start, so a node's smallest suffix is its first occurrence.
            first = np.full(node.max() + 1, len(starts))
            np.minimum.at(first, node, suffix)
            marks[suffix] = suffix != first[node]
        return marks

    rows = keyed(docs.select("doc_id", "text"), "key")[0].where("key is not null")
    stretches = repeated_windows(rows, read, cut, compare, length, min(GRAM, length))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            data, offsets = text_bytes(batch.column("text"))
            w = words(data, offsets)
            gone = covered(batch.column("stretches"), w.first, length)
            kept, raw = [], data.tobytes()
            for a, b in zip(w.first[:-1], w.first[1:], strict=True):
                stay = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([raw[s:e] for s, e in zip(w.starts[stay].tolist(), w.ends[stay].tolist(), strict=True)]))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first])
            columns = [batch.column("doc_id"), pa.array(w.counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    return with_stretches(rows, stretches).mapInArrow(batches, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
