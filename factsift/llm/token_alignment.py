"""Alignment of two tokenizers over a corpus: where their tokens overlap and where both end.

Both tokenizers cut the same bytes, so a text's tokens are two ascending lists of
ends.  Merging the lists gives every pair of overlapping tokens and every offset at which
both end, which cuts the text into groups.

The merge is divided by its merge path: the n-th of evenly spaced diagonals says how
many ends come from either list among the first ends, found by binary search.
The pieces between diagonals have equal work and do not depend on each other, so all
of them advance together, one end at a time.  Pieces emit their overlaps; groups that
cross from one piece to the next come together as common ends are counted through.

Texts are tokenised once, into a table in the checkpoint folder.  How many documents
link two ids is summed in each task before it is shuffled.  The sums are broadcast
if there are few enough of them; otherwise each document's links are joined to them.

Defined results: null and empty texts have no tokens, nor do texts that one of the
tokenizers does not give back byte for byte.  Repeated rows count one by one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factsift.llm.packing import VOCABULARY, tokenizer
from factsift.llm.text_arrays import slices
from factsift.session import kept, scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
#: Ends that one piece of a merge handles.
PIECE = 128
#: Most linked id pairs that are broadcast, at 17 bytes each.
BROADCAST_PAIRS = 4_000_000
#: Linked pairs that a task gathers before it sums them.
GATHERED_PAIRS = 1 << 21
_FAR = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabularies:
    """The rank file of the byte-level tokenizer (A) and the model file of the piece tokenizer (B)."""

    ranks: bytes
    pieces: bytes


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """Both tokenizers' files; ``folder`` defaults to the TOKENIZER_DIR setting."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), "rb") as ranks, open(os.path.join(folder, PIECE_MODEL), "rb") as pieces:
        return Vocabularies(ranks.read(), pieces.read())


@lru_cache(maxsize=1)
def _piece_tokenizer(model: bytes):
    """The piece tokenizer and its entries."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(n) for n in range(pieces.get_piece_size())]
    return pieces, Entries([bytes([int(x[3:5], 16)]) if pieces.is_byte(n) else x.replace("▁", " ").encode() for n, x in enumerate(names)])


@lru_cache(maxsize=1)
def _rank_entries(ranks: bytes) -> Entries:
    """The entries of a rank file."""
    found = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines())}
    return Entries([found[n] for n in range(len(found))])


@dataclass
class Entries:
    """The bytes of each id of a tokenizer."""

    names: list[bytes]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(x) for x in self.names], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(self.names), np.uint8)

    def give_back(self, ids: list[np.ndarray], texts: list[bytes]) -> np.ndarray:
        """Whether the ids of each text join to its bytes."""
        sizes = [self.sizes[x] for x in ids]
        same = np.array([int(n.sum()) == len(t) for n, t in zip(sizes, texts, strict=True)], bool)
        own = np.flatnonzero(same)
        if len(own):
            flat, size = np.concatenate([ids[n] for n in own]), np.concatenate([sizes[n] for n in own])
            at = np.arange(size.sum()) + np.repeat(self.starts[flat] - (np.cumsum(size) - size), size)
            wrong = np.flatnonzero(self.data[at] != np.frombuffer(b"".join([texts[n] for n in own]), np.uint8))
            same[own[np.searchsorted(np.cumsum([len(texts[n]) for n in own]), wrong, "right")]] = False
        return same


def encoded(texts: list[str | None], vocabularies: Vocabularies) -> list[list[bytes]]:
    """Ids by A and ids by B of each text, with a space before it; none if either does not give its bytes back."""
    byte_level, (pieces, piece_entries) = tokenizer(vocabularies.ranks), _piece_tokenizer(vocabularies.pieces)
    a = [byte_level.encode_to_numpy(" " + t if t else "", disallowed_special=()) for t in texts]
    b = [np.array(x, np.uint32) for x in pieces.encode([t or "" for t in texts], num_threads=1)]
    whole = [b" " + t.encode() if t else b"" for t in texts]
    same = _rank_entries(vocabularies.ranks).give_back(a, whole) & piece_entries.give_back(b, whole)
    return [[x.astype("<u4").tobytes() if s else b"" for x, s in zip(ids, same, strict=True)] for ids in (a, b)]


def merged_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """(link_a, link_b, last_a, last_b) of two ascending lists of ends with an equal last one.

    Tokens link_a[n] and link_b[n] overlap; tokens last_a[n] and last_b[n] end together.
    """
    total = len(a) + len(b)
    if not total:
        return (np.zeros(0, np.int64),) * 4
    # Of equal ends, the one of ``a`` comes first.
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        earlier = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    # No end of ``a`` is taken once all are; the last piece may then run past the end of ``b``.
    ahead, behind, b = np.append(a, _FAR), np.insert(a, 0, -1), np.append(b, np.full(piece, _FAR - 1))
    i = low
    link_a, common = np.zeros((piece, len(diagonal)), np.int64), np.zeros((piece, len(diagonal)), bool)
    for step in range(piece):
        end = b[diagonal + step - i]
        link_a[step] = i
        # After the first of two equal ends, the second one only closes the group.
        common[step] = behind[i] == end
        i = i + (ahead[i] <= end)
    link_a, common = link_a.T.ravel()[:total], common.T.ravel()[:total]
    link_b = np.arange(total) - link_a
    return link_a[~common], link_b[~common], link_a[common] - 1, link_b[common]


def _digits(count: int) -> np.ndarray:
    """The decimal digits of 0 to count - 1 as bytes, right-aligned; 0 stands for no digit."""
    places = 10 ** np.arange(len(str(max(count - 1, 0))))[::-1]
    n = np.arange(count)[:, None]
    return np.where((n >= places) | (places == 1), 48 + n // places % 10, 0).astype(np.uint8)


def group_texts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """``a1,a2|b1;a3|b2`` of each text; ``groups`` bounds the texts' groups."""
    if not len(last_a):
        return [b""] * (len(groups) - 1)
    digits = _digits(int(max(a.max(), b.max())) + 1)
    signs = np.zeros((len(a) + len(b), digits.shape[1] + 1), np.uint8)
    # Tokens stand group by group, those of ``a`` first.
    before_a = np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))
    before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    at_a, at_b = np.arange(len(a)) + before_a, np.arange(len(b)) + before_b
    signs[at_a, :-1], signs[at_b, :-1] = digits[a], digits[b]
    signs[:, -1] = ord(",")
    signs[at_a[last_a], -1], signs[at_b[last_b], -1] = ord("|"), ord(";")
    ends = np.concatenate([[0], np.cumsum((signs > 0).sum(1))])
    text = signs[signs > 0].tobytes()
    bounds = ends[np.append(0, at_b[last_b] + 1)[groups]]
    return [text[s : max(s, e - 1)] for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


@dataclass
class Alignment:
    """Links and groups of several texts; ``links`` and ``groups`` bound each text's share."""

    a: np.ndarray
    b: np.ndarray
    count_a: np.ndarray
    count_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    links: np.ndarray
    groups: np.ndarray


def aligned(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> Alignment:
    """Aligns the texts of ``(ids_a, ids_b)``; ``sizes`` are the bytes of each tokenizer's ids."""
    ids, counts, ends = [], [], []
    for name, size in zip(("ids_a", "ids_b"), sizes, strict=True):
        values = batch.column(name).to_pylist()
        ids.append(np.frombuffer(b"".join(values), "<u4").astype(np.int64))
        counts.append(np.array([len(x) // 4 for x in values], np.int64))
        ends.append(np.cumsum(size[ids[-1]]))
    link_a, link_b, last_a, last_b = merged_ends(*ends)
    first_a = np.append(0, np.cumsum(counts[0]))
    return Alignment(*ids, *counts, link_a, link_b, last_a, last_b, np.searchsorted(link_a, first_a), np.searchsorted(last_a, first_a))


def _tokenised(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``(doc_id, ids_a, ids_b)``, little-endian unsigned 32-bit ids, written once to the checkpoint folder."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            columns = [pa.array(ids, pa.binary()) for ids in encoded(batch.column("text").to_pylist(), shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "ids_a", "ids_b"])

    path = scratch_path(docs.sparkSession, "token-pairs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, ids_a binary, ids_b binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _distinct_links(found: Alignment, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, times) of the id pairs that each text links; a pair is ``a * width + b``."""
    texts = len(found.links) - 1
    # Few texts meet in a slice, so text and pair fit one number.
    key = (found.a[found.link_a] * width + found.b[found.link_b]) * texts + np.repeat(np.arange(texts), np.diff(found.links))
    key, times = np.unique(key, return_counts=True)
    return key % texts, key // texts, times


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(pair, count) with one entry a pair."""
    pair, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(pair, kind="stable")
    pair, count = pair[order], count[order]
    at = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    return pair[at], np.add.reduceat(count, at) if len(at) else count


def _pair_counts(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(pair, documents, best)``: how many documents link two ids, and whether no other pair of its A id has more."""
    width = len(sizes[1])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        for batch in slices(rows, "ids_a"):
            _, pair, _ = _distinct_links(aligned(batch, sizes), width)
            parts.append(_summed([(pair, np.ones(len(pair), np.int64))]))
            gathered += len(parts[-1][0])
            if gathered > GATHERED_PAIRS:
                parts, gathered = [_summed(parts)], 0
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(parts)], names=["pair", "documents"])

    counts = tokens.select("ids_a", "ids_b").mapInArrow(batches, "pair bigint, documents bigint").groupBy("pair").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    return kept(counts.select("pair", "documents", (F.col("documents") == most).alias("best")))


def align(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of every row.

    Counts of tokens, groups and links (overlapping pairs of token occurrences);
    ``n_best`` counts the links to the id that most documents link to the A id, and
    ``count_sum`` adds up how many documents link each link's ids.  ``groups`` lists
    the ids, as in ``a1,a2|b1;a3|b2,b3``.
    """
    sizes = (_rank_entries(vocabularies.ranks).sizes, _piece_tokenizer(vocabularies.pieces)[1].sizes)
    width = len(sizes[1])
    tokens = _tokenised(docs, vocabularies)
    counts = _pair_counts(tokens, sizes)
    few = counts.count() <= BROADCAST_PAIRS
    # Rows of the written table keep their numbers, whatever their doc_ids.
    tokens = tokens.withColumn("row", F.monotonically_increasing_id())
    shared = None
    if few:
        table = counts.orderBy("pair").toArrow()
        shared = docs.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "documents", "best")])

    def described(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "ids_a"):
            found = aligned(batch, sizes)
            best = total = np.zeros(batch.num_rows, np.int64)
            if shared is not None:
                pairs, documents, is_best = shared.value
                at = np.searchsorted(pairs, found.a[found.link_a] * width + found.b[found.link_b])
                best, total = (np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[found.links]) for x in (is_best, documents))
            texts = group_texts(found.a, found.b, found.last_a, found.last_b, found.groups)
            columns = [found.count_a, found.count_b, np.diff(found.groups), np.diff(found.links), best, total]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), *map(pa.array, columns), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    def links(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "ids_a"):
            text, pair, times = _distinct_links(aligned(batch, sizes), width)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(text)), pa.array(pair), pa.array(times)], names=["row", "pair", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = tokens.mapInArrow(
        described, f"doc_id {kind}, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    )
    if few:
        return found.drop("row")
    sums = tokens.mapInArrow(links, "row bigint, pair bigint, times bigint").join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    return found.drop("n_best", "count_sum").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )
