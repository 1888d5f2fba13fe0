"""Text quality classification by a factorisation machine.

A text is described by its hashed words, by statistics of its structure
(shares of letters, capitals, digits, marks and line ends, word lengths,
repeated words) and by its stored length.  The machine adds a weight per
feature and a low-rank interaction of every pair of features.  The sum over all
pairs is taken in linear time from the identity

    sum over i < j of <v_i, v_j> x_i x_j  =  1/2 ((sum v_i x_i)^2 - sum (v_i x_i)^2)

Training runs in numpy in one task over a bounded sample of labelled
texts; scoring runs in all tasks over Arrow batches, whole texts at a time.

Defined results: a null or empty text has no words and all-zero statistics, and
gets the score of those.  A null stored length counts as the training average.  Repeated rows get
equal scores.  A training sample without both labels raises :class:`MissingLabels`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factsift.llm.text_arrays import slices, text_bytes, words
from factsift.llm.training_sample import MissingLabels, fitted, sampled_rows

WORD_BUCKETS = 1 << 15
RANK = 4
#: Most labelled texts that one fit reads.
TRAINING_ROWS = 8000

_byte = np.arange(256)
_letter = ((_byte | 32) >= 97) & ((_byte | 32) <= 122)
#: Shares of a text's bytes that serve as statistics.
BYTE_CLASSES = {
    "letters": _letter,
    "capitals": _letter & (_byte < 97),
    "digits": (_byte >= 48) & (_byte <= 57),
    "line ends": _byte == 10,
    "full stops and commas": (_byte == 46) | (_byte == 44),
    "other marks": (_byte > 32) & (_byte < 127) & ~_letter & ~((_byte >= 48) & (_byte <= 57)) & (_byte != 46) & (_byte != 44),
    "beyond ASCII": _byte >= 128,
}
STATISTICS = len(BYTE_CLASSES) + 6


@dataclass
class QualityModel:
    """Weights and factors: word rows first, then one row per statistic."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray


@dataclass
class Features:
    """Word rows with their texts' bounds, the value that each word carries, and the statistics."""

    rows: np.ndarray
    first: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def _sums(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of x over the stretches bounded by ``first``; 0 for an empty stretch."""
    total = np.concatenate([np.zeros((1, *x.shape[1:])), np.cumsum(x, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def features(texts: pa.Array, lengths: np.ndarray) -> Features:
    """Features of each text; ``lengths`` are the stored lengths."""
    data, offsets = text_bytes(texts)
    w = words(data, offsets, lower=True)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(w.counts, 1)
    shares = [_sums(table[data].astype(np.int8), offsets) / size for table in BYTE_CLASSES.values()]
    span = (w.ends - w.starts).astype(float)
    owner = np.repeat(np.arange(len(texts)), w.counts)
    # A text's distinct words: equal (text, word) keys stand together once sorted.
    keys = np.sort(w.hashes >> np.uint64(20) | owner.astype(np.uint64) << np.uint64(44))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=len(texts))
    again = np.zeros(len(owner))
    again[1:] = (w.hashes[1:] == w.hashes[:-1]) & (owner[1:] == owner[:-1])
    mean = _sums(span, w.first) / count
    more = [
        mean / 10,
        np.sqrt(np.maximum(_sums(span**2, w.first) / count - mean**2, 0)) / 10,
        distinct / count,
        _sums(again, w.first) / count,
        np.log1p(w.counts) / 10,
        np.log1p(np.maximum(lengths, 0)) / 10,
    ]
    statistics = np.stack([*shares, *more], axis=1)
    return Features((w.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), w.first, 1 / np.sqrt(count), statistics)


def standardised(statistics: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Statistics around 0, within 5 spreads; a missing one is average."""
    return np.nan_to_num(np.clip((statistics - centre) / spread, -5, 5))


def raw_scores(model: QualityModel, f: Features) -> np.ndarray:
    """Log-odds of good quality, in time linear in the number of features."""
    s = standardised(f.statistics, model.centre, model.spread)
    x = f.value[:, None]
    linear = _sums(model.weights[f.rows], f.first) * f.value + s @ model.weights[WORD_BUCKETS:]
    v, t = model.factors[f.rows], model.factors[WORD_BUCKETS:]
    total = _sums(v, f.first) * x + s @ t
    squares = _sums(v**2, f.first) * x**2 + s**2 @ t**2
    return model.bias + linear + 0.5 * (total**2 - squares).sum(1)


def scores(model: QualityModel, texts: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Probability of good quality of each text."""
    if len(texts) == 0:
        return np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(raw_scores(model, features(texts, lengths)), -40, 40)))


def fit(texts: list[str | None], lengths: list[float | None], labels: list[int], epochs: int = 8, seed: int = 11) -> QualityModel:
    """Trains by Adagrad, one text at a time."""
    y = np.asarray(labels, np.int64)
    if len(np.unique(y)) < 2:
        raise MissingLabels("quality training needs texts of both labels")
    rng = np.random.default_rng(seed)
    stored = np.asarray([np.nan if x is None else x for x in lengths], float)
    each = [features(pa.array([t], pa.string()), stored[i : i + 1]) for i, t in enumerate(texts)]
    statistics = np.concatenate([f.statistics for f in each])
    known = np.where(np.isnan(statistics), np.nan_to_num(statistics).mean(0), statistics)
    centre, spread = known.mean(0), known.std(0) + 1e-2
    size = WORD_BUCKETS + STATISTICS
    weights, factors = np.zeros(size), rng.normal(0, 0.02, (size, RANK))
    w_squares, v_squares = np.full(size, 0.1), np.full((size, RANK), 0.1)
    bias = float(np.log(y.mean() / (1 - y.mean())))
    extra = np.arange(WORD_BUCKETS, size)
    for epoch in range(epochs):
        rate = 0.1 / (1 + 0.5 * epoch)
        for i in rng.permutation(len(y)):
            rows, inverse = np.unique(each[i].rows, return_inverse=True)
            counts = np.bincount(inverse, minlength=len(rows))
            rows = np.concatenate([rows, extra])
            s = standardised(statistics[i], centre, spread)
            x = np.concatenate([counts * each[i].value[0], s])
            own = np.concatenate([counts * each[i].value[0] ** 2, s**2])
            v = factors[rows]
            total = x @ v
            raw = bias + x @ weights[rows] + 0.5 * (total**2 - own @ v**2).sum()
            error = 1 / (1 + np.exp(-np.clip(raw, -40, 40))) - y[i]
            g = error * x + 1e-5 * weights[rows]
            w_squares[rows] += g**2
            weights[rows] -= rate * g / np.sqrt(w_squares[rows])
            g = error * (x[:, None] * total - own[:, None] * v) + 1e-4 * v
            v_squares[rows] += g**2
            factors[rows] -= rate * g / np.sqrt(v_squares[rows])
            bias -= 0.01 * rate * error
    return QualityModel(bias, weights, factors, centre, spread)


def fit_on(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Trains on at most ``training_rows`` rows of ``docs (doc_id, text, n_chars)`` that ``labels (doc_id, quality)`` marks."""
    sample = sampled_rows(docs.select("doc_id", "text", "n_chars"), labels, "quality", training_rows)
    return fitted(sample, "quality", lambda rows: fit(rows["text"].tolist(), rows["n_chars"].tolist(), rows["quality"].tolist()))


def untrained() -> QualityModel:
    """A model that knows nothing: every text scores 0.5."""
    size = WORD_BUCKETS + STATISTICS
    return QualityModel(0.0, np.zeros(size), np.zeros((size, RANK)), np.zeros(STATISTICS), np.ones(STATISTICS))


def score_texts(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``(key, score)`` of every row of ``(key, text, n_chars)``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            lengths = batch.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)
            score = scores(shared.value, batch.column("text"), lengths)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(score, pa.float64())], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text", "n_chars").mapInArrow(batches, f"`{key}` {kind}, score double")
