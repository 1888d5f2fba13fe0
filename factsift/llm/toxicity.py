"""Toxicity classification of texts by a small convolutional network.

Each word is embedded as the sum of two rows of a hashed table, one for the
whole word and one for its first bytes, so that inflected and compound forms
share what their stem taught.  Filters of several widths slide over the words
of the whole text, the maximum of each filter feeds a logistic output, and
Platt scaling turns that into a probability.

Training reads every labelled text.  The texts are dealt over tasks by their
hashed doc_id; in each round, every task trains the network on its own texts,
and Spark averages what the tasks learned.  A word's row is averaged over the
tasks that met the word.  Scoring runs in all tasks over Arrow batches, whole
texts at a time.

The score sees nothing but the text.  A fifth of the labelled rows is held back
from the network; the probabilities and a decision threshold for each language
are calibrated on all of them.  Languages with few such rows use the common
threshold.

Defined results: a null or empty text gets the score of no words at all, which
is the network's answer to padding.  Repeated rows get equal scores.  Rows with
a null language use the common threshold.  Labelled texts of only one kind
raise :class:`MissingLabels`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.llm.text_arrays import mixed, slices, stretch_hashes, text_bytes, words
from factsift.llm.training_sample import MissingLabels
from factsift.session import kept

#: Rows of the embedding table; one more row stands for padding.
BUCKETS = 1 << 15
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEM_BYTES = 4
#: Labelled texts, about, that one task trains on in a round.
TASK_ROWS = 8192
#: Bits for each labelled text, and at most, in the bitmap that tells labelled texts from others, and in one row of it.
MARKS_EACH_TEXT = 16
MOST_MARKS = 1 << 27
MARKS_EACH_ROW = 1 << 15
#: Times that the tasks' networks are averaged, and passes over the texts before each.
ROUNDS = 3
PASSES = 2
#: Raw scores are counted in steps of this size for calibration.
STEP = 1 / 1024
#: Labelled rows that a language needs for a threshold of its own.
LANGUAGE_ROWS = 200


@dataclass
class ToxicityModel:
    """Network weights, the scaling of its output and the decision thresholds."""

    table: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    by_language: dict[str, float] = field(default_factory=dict)


def token_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word rows, stem rows, text starts) with padding after each text, so no filter crosses two texts."""
    data, offsets = text_bytes(texts)
    w = words(data, offsets, lower=True)
    stems = mixed(stretch_hashes(w.sums, w.starts, np.minimum(w.starts + STEM_BYTES, w.ends)) + np.uint64(1))
    pad = max(WIDTHS)
    places = np.arange(len(w.hashes)) + np.repeat(np.arange(len(texts)) * pad, w.counts)
    whole = np.full(len(w.hashes) + len(texts) * pad, BUCKETS, np.int64)
    stem = whole.copy()
    whole[places] = (w.hashes % np.uint64(BUCKETS)).astype(np.int64)
    stem[places] = (stems % np.uint64(BUCKETS)).astype(np.int64)
    return whole, stem, w.first[:-1] + np.arange(len(texts)) * pad


def convolved(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Answers of filters (width, dimensions, filters) at every position; past the end lies padding."""
    out = x @ weights[0]
    for k in range(1, len(weights)):
        out[:-k] += x[k:] @ weights[k]
    return out


def raw_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Log-odds of toxicity before scaling."""
    return _raw(model, *token_rows(texts)) if len(texts) else np.zeros(0)


def _raw(model: ToxicityModel, whole: np.ndarray, stem: np.ndarray, starts: np.ndarray) -> np.ndarray:
    x = model.table[whole] + model.table[stem]
    pooled = np.concatenate([np.maximum.reduceat(convolved(x, f), starts) for f in model.filters], axis=1)
    return np.tanh(pooled) @ model.output + model.bias


def scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability of toxicity of each text."""
    return _scaled(model, raw_scores(model, texts))


def _scaled(model: ToxicityModel, raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.scale * raw + model.shift, -40, 40)))


def _document_counts(tokens: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """In how many texts of each label every row of the table occurs."""
    seen = np.zeros((2, BUCKETS + 1))
    for rows, label in zip(tokens, labels, strict=True):
        seen[label, np.unique(np.concatenate(rows))] += 1
    return seen


def _initial(seen: np.ndarray, share: float, rng: np.random.Generator) -> ToxicityModel:
    """A network of small random weights, where the first value of a word's row says how far it leans to toxic texts."""
    expected = seen.sum(0) * share
    table = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS))
    table[:, 0] = np.tanh((seen[1] - expected) / np.sqrt(expected + 1) / 6)
    table[BUCKETS] = 0
    filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0] = np.abs(f[0, 0]) + 0.5
    return ToxicityModel(table.astype(np.float32), filters, np.full(FILTERS * len(WIDTHS), 0.2, np.float32), float(np.log(share / (1 - share))))


def _first_squares() -> ToxicityModel:
    """Adagrad's sums of squared gradients before the first step, in the shape of the network."""
    filters = [np.full((w, DIMENSIONS, FILTERS), 1e-3, np.float32) for w in WIDTHS]
    return ToxicityModel(np.full((BUCKETS + 1, DIMENSIONS), 1e-3, np.float32), filters, np.full(FILTERS * len(WIDTHS), 1e-3, np.float32), 1e-3)


def _train(
    model: ToxicityModel,
    squares: ToxicityModel,
    tokens: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    share: float,
    epoch: int,
    rng: np.random.Generator,
) -> None:
    """One pass of Adagrad over the texts, one at a time; both labels weigh the same if ``share`` of all texts is toxic."""
    table, rate = model.table, 0.05 / (1 + epoch)
    for i in rng.permutation(len(labels)):
        whole, stem = tokens[i]
        x = table[whole] + table[stem]
        answers = [convolved(x, f) for f in model.filters]
        peaks = [a.argmax(0) for a in answers]
        pooled = np.tanh(np.concatenate([a[p, np.arange(FILTERS)] for a, p in zip(answers, peaks, strict=True)]))
        weight = 0.5 / share if labels[i] else 0.5 / (1 - share)
        error = weight * (1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -40, 40))) - labels[i])
        back = error * model.output * (1 - pooled**2)
        _adagrad(model.output, error * pooled, squares.output, rate)
        squares.bias += error**2
        model.bias -= rate * error / np.sqrt(squares.bias)
        for n, (f, p) in enumerate(zip(model.filters, peaks, strict=True)):
            g = back[n * FILTERS : (n + 1) * FILTERS]
            change = np.zeros_like(f)
            for k in range(len(f)):
                at = np.minimum(p + k, len(whole) - 1)
                live = (p + k < len(whole)) & (whole[at] < BUCKETS)
                change[k] = (x[at] * (g * live)[:, None]).T
                down = (f[k] * (g * live)).T
                for rows in (whole[at], stem[at]):
                    _adagrad_rows(table, rows[live], down[live], squares.table, rate)
            _adagrad(f, change, squares.filters[n], rate)


def _adagrad(a: np.ndarray, gradient: np.ndarray, squares: np.ndarray, rate: float) -> None:
    squares += gradient**2
    a -= rate * gradient / np.sqrt(squares)


def _adagrad_rows(a: np.ndarray, rows: np.ndarray, gradient: np.ndarray, squares: np.ndarray, rate: float) -> None:
    np.add.at(squares, rows, gradient**2)
    np.add.at(a, rows, -rate * gradient / np.sqrt(squares[rows]))


def _platt(raw: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic curve through raw scores, each of so many ``texts``, by damped Newton steps."""
    x = np.stack([raw, np.ones_like(raw)], 1)
    w = np.array([1.0, 0.0])
    clean = texts - toxic
    target = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        hessian = (x * (texts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (texts * p - target) + 1e-3 * (w - [1.0, 0.0]))
        w -= np.clip(step, -1, 1)
    return max(float(w[0]), 1e-3), float(w[1])


def best_threshold(score: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The middle of the gap between neighbouring scores where F1 is largest; 0.5 if no text is toxic."""
    if not toxic.any():
        return 0.5
    order = np.argsort(-score)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())
    ranked = np.append(score[order], 0.0)
    f1[ranked[:-1] == ranked[1:]] = -1
    k = int(np.argmax(f1))
    return float((ranked[k] + ranked[k + 1]) / 2)


def _calibrate(model: ToxicityModel, raw: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> None:
    """Sets the scaling and the common threshold from raw scores, each of ``texts`` texts of which ``toxic`` are toxic."""
    model.scale, model.shift = _platt(raw, toxic, texts)
    model.threshold = best_threshold(_scaled(model, raw), toxic, texts)


def _language_threshold(model: ToxicityModel, raw: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float | None:
    """The threshold of one language's texts; None if they are too few for one."""
    if texts.sum() < LANGUAGE_ROWS or toxic.sum() < LANGUAGE_ROWS // 20:
        return None
    return best_threshold(_scaled(model, raw), toxic, texts)


def fit(texts: list[str | None], labels: list[int], languages: list[str | None], epochs: int = ROUNDS * PASSES, seed: int = 7) -> ToxicityModel:
    """Trains the network on four fifths of texts in memory and calibrates it on the rest."""
    y = np.asarray(labels, np.int64)
    if len(np.unique(y)) < 2:
        raise MissingLabels("toxicity training needs texts of both labels")
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, learn = order[: len(y) // 5], order[len(y) // 5 :]
    if len(np.unique(y[held])) < 2 or len(np.unique(y[learn])) < 2:
        held = learn = order
    tokens = [token_rows(pa.array([texts[i]], pa.string()))[:2] for i in learn]
    share = float(y[learn].mean())
    model, squares = _initial(_document_counts(tokens, y[learn]), share, rng), _first_squares()
    for epoch in range(epochs):
        _train(model, squares, tokens, y[learn], share, epoch, rng)
    raw, one = raw_scores(model, pa.array([texts[i] for i in held], pa.string())), np.ones(len(held))
    _calibrate(model, raw, y[held], one)
    spoken = np.array([languages[i] or "" for i in held])
    for language in np.unique(spoken[spoken != ""]):
        own = spoken == language
        threshold = _language_threshold(model, raw[own], y[held][own], one[own])
        if threshold is not None:
            model.by_language[str(language)] = threshold
    return model


def _as_rows(model: ToxicityModel) -> np.ndarray:
    """All weights in rows of ``DIMENSIONS`` values, those of the table first."""
    flat = np.concatenate([model.table.ravel(), *(f.ravel() for f in model.filters), model.output, [model.bias]])
    return np.append(flat, np.zeros(-len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def _from_rows(rows: np.ndarray) -> ToxicityModel:
    """The inverse of :func:`_as_rows`."""
    sizes = [(BUCKETS + 1) * DIMENSIONS, *(w * DIMENSIONS * FILTERS for w in WIDTHS), FILTERS * len(WIDTHS), 1]
    table, *filters, output, bias, _ = np.split(rows.astype(np.float32).ravel(), np.cumsum(sizes))
    shaped = [f.reshape(w, DIMENSIONS, FILTERS) for f, w in zip(filters, WIDTHS, strict=True)]
    return ToxicityModel(table.reshape(-1, DIMENSIONS), shaped, output, float(bias[0]))


def _summed(parts: DataFrame, rows: int) -> np.ndarray:
    """Sums of the tasks' ``(row, v0, v1, ...)`` for each of ``rows`` rows, and last how many tasks gave the row."""
    values = [c for c in parts.columns if c != "row"]
    found = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in values), F.count(F.lit(1)).alias("tasks")).toPandas()
    total = np.zeros((rows, len(values) + 1))
    total[found["row"].to_numpy()] = found[[*values, "tasks"]].to_numpy(float)
    return total


def _row_schema(values: int) -> str:
    return ", ".join(["row int", *(f"v{n} double" for n in range(values))])


def _changed_rows(values: np.ndarray) -> pa.RecordBatch:
    """The rows that are not all zero, with their numbers.

    Values are rounded to multiples of a power of two, so that their sums are
    exact and do not depend on the order of the tasks.
    """
    values = np.rint(values * 2.0**20) / 2.0**20
    rows = np.flatnonzero(values.any(1))
    columns = [pa.array(rows, pa.int32()), *(pa.array(v) for v in values[rows].T)]
    return pa.RecordBatch.from_arrays(columns, names=["row", *(f"v{n}" for n in range(values.shape[1]))])


def _tokens(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    pairs = zip(batch.column("words").to_pylist(), batch.column("stems").to_pylist(), strict=True)
    return [(np.frombuffer(a, np.uint16).astype(np.int64), np.frombuffer(b, np.uint16).astype(np.int64)) for a, b in pairs]


def _labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)


def _marks(known: DataFrame, rows: int) -> np.ndarray:
    """A bitmap in which the doc_id of each of about ``rows`` labelled texts sets the bit that its hash picks."""
    bits = min(MOST_MARKS, max(MARKS_EACH_ROW, 1 << (MARKS_EACH_TEXT * rows).bit_length()))
    at = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    found = known.groupBy(F.floor(at / MARKS_EACH_ROW).alias("row")).agg(F.bitmap_construct_agg(at % MARKS_EACH_ROW).alias("marks"))
    marks = np.zeros((bits // MARKS_EACH_ROW, MARKS_EACH_ROW // 8), np.uint8)
    for r in found.collect():
        marks[r["row"]] = np.frombuffer(r["marks"], np.uint8)
    return marks.ravel()


def _marked(batch: pa.RecordBatch, marks: np.ndarray) -> pa.RecordBatch:
    """The rows whose bit is set: all labelled ones, and the few others that share a bit with one."""
    at = batch.column("place").to_numpy() & (8 * len(marks) - 1)
    return batch.filter(pa.array((marks[at >> 3] >> (at & 7) & 1).astype(bool)))


def _tokenised(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(held, toxic, lang, words, stems)`` of every labelled text, dealt over tasks by hashed doc_id and saved once.

    Texts become tokens where they are read, those without a label are dropped
    there, and the rest moves once: the shuffle that joins the labels also deals
    the texts.
    """
    kind = docs.schema["doc_id"].dataType
    known = labels.where("toxic is not null").select(F.col("doc_id").try_cast(kind).alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    texts = known.count()
    shared = docs.sparkSession.sparkContext.broadcast(_marks(known, texts))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(_marked(batch, shared.value) for batch in rows):
            whole, stem, starts = token_rows(batch.column("text"))
            parts = [pa.array([t.tobytes() for t in np.split(x.astype(np.uint16), starts[1:])], pa.binary()) for x in (whole, stem)]
            columns = [batch.column("doc_id"), batch.column("place"), batch.column("lang"), *parts]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "lang", "words", "stems"])

    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("place"), "lang", "text")
    tokens = rows.mapInArrow(batches, f"doc_id {kind.simpleString()}, place bigint, lang string, words binary, stems binary")
    tasks = max(1, ceil(texts / TASK_ROWS))
    dealt = tokens.repartition(tasks, "doc_id").join(known.repartition(tasks, "doc_id"), "doc_id").sortWithinPartitions("place")
    return kept(dealt.select((F.pmod("place", F.lit(5)) == 0).alias("held"), "toxic", "lang", "words", "stems"))


def _counted(learn: DataFrame) -> np.ndarray:
    """:func:`_document_counts` over all tasks."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS + 1))
        for batch in slices(rows, "words"):
            seen += _document_counts(_tokens(batch), _labels(batch))
        yield _changed_rows(seen.T)

    return _summed(learn.mapInArrow(count, _row_schema(2)), BUCKETS + 1)[:, :2].T


def _averaged(learn: DataFrame, model: ToxicityModel, squares: ToxicityModel, share: float, turn: int, seed: int) -> tuple[ToxicityModel, ToxicityModel]:
    """The network and its squares after every task has trained them on its own texts."""
    start = np.concatenate([_as_rows(model), _as_rows(squares)], 1)
    shared = learn.sparkSession.sparkContext.broadcast(start.astype(np.float32))

    def train(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value
        own, own_squares = _from_rows(before[:, :DIMENSIONS]), _from_rows(before[:, DIMENSIONS:])
        rng = np.random.default_rng([seed, turn, TaskContext.get().partitionId()])
        for batch in slices(rows, "words"):
            tokens, labels = _tokens(batch), _labels(batch)
            for n in range(PASSES):
                _train(own, own_squares, tokens, labels, share, turn * PASSES + n, rng)
        yield _changed_rows(np.concatenate([_as_rows(own), _as_rows(own_squares)], 1) - before)

    total = _summed(learn.mapInArrow(train, _row_schema(2 * DIMENSIONS)), len(start))
    end = start + total[:, :-1] / np.maximum(total[:, -1:], 1)
    return _from_rows(end[:, :DIMENSIONS]), _from_rows(end[:, DIMENSIONS:])


def _calibrate_on(model: ToxicityModel, held: DataFrame) -> None:
    """Sets scaling and thresholds from all rows of ``held``, counted by language and raw score."""
    shared = held.sparkSession.sparkContext.broadcast(model)

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "words"):
            words, stems = zip(*_tokens(batch), strict=True)
            starts = np.cumsum([0, *map(len, words[:-1])])
            steps = np.rint(_raw(shared.value, np.concatenate(words), np.concatenate(stems), starts) / STEP)
            columns = [batch.column("lang"), batch.column("toxic"), pa.array(steps.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "toxic", "step"])

    sums = F.sum("toxic").cast("double").alias("toxic"), F.count(F.lit(1)).cast("double").alias("texts")
    counts = kept(held.mapInArrow(score, "lang string, toxic int, step bigint").groupBy("lang", "step").agg(*sums))
    common = counts.groupBy("step").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).orderBy("step").toPandas()
    _calibrate(model, common["step"].to_numpy() * STEP, common["toxic"].to_numpy(), common["texts"].to_numpy())
    scaled = ToxicityModel(np.zeros(0), [], np.zeros(0), 0.0, model.scale, model.shift)

    def threshold(rows: pd.DataFrame) -> pd.DataFrame:
        best = _language_threshold(scaled, rows["step"].to_numpy() * STEP, rows["toxic"].to_numpy(), rows["texts"].to_numpy())
        return pd.DataFrame({"lang": rows["lang"][:1], "threshold": [best]}).dropna()

    found = counts.where("lang != ''").groupBy("lang").applyInPandas(threshold, "lang string, threshold double")
    model.by_language = {r["lang"]: r["threshold"] for r in found.collect()}


def fit_on(docs: DataFrame, labels: DataFrame, seed: int = 7) -> ToxicityModel:
    """Trains and calibrates on every row of ``docs (doc_id, text, lang)`` that ``labels (doc_id, toxic)`` marks."""
    rows = _tokenised(docs, labels)
    sizes = {(r["held"], r["toxic"]): r["count"] for r in rows.groupBy("held", "toxic").count().collect()}
    if len({toxic for _, toxic in sizes}) < 2:
        raise MissingLabels("toxicity training needs texts of both labels")
    held, learn = rows.where("held"), rows.where("not held")
    if len(sizes) < 4:
        held = learn = rows
        sizes = {(False, toxic): sum(n for (_, t), n in sizes.items() if t == toxic) for toxic in (0, 1)}
    texts = sizes[False, 0] + sizes[False, 1]
    share = sizes[False, 1] / texts
    learn = learn.coalesce(ceil(texts / TASK_ROWS))
    model, squares = _initial(_counted(learn), share, np.random.default_rng(seed)), _first_squares()
    for turn in range(ROUNDS):
        model, squares = _averaged(learn, model, squares, share, turn, seed)
    _calibrate_on(model, held)
    return model


def untrained() -> ToxicityModel:
    """A model that knows nothing: every text scores 0.5 and none is toxic."""
    table = np.zeros((BUCKETS + 1, DIMENSIONS), np.float32)
    filters = [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS]
    return ToxicityModel(table, filters, np.zeros(FILTERS * len(WIDTHS), np.float32), 0.0, threshold=np.inf)


def _rejected(model: ToxicityModel, batch: pa.RecordBatch, score: np.ndarray) -> np.ndarray:
    """Whether each row's score reaches the threshold of its language."""
    limits = [model.by_language.get(x, model.threshold) for x in batch.column("lang").to_pylist()]
    return score >= np.array(limits, float)


def score_texts(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """``(key, lang, score, toxic)`` of every row: its probability, and whether that reaches its language's threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(rows):
            score = scores(m, batch.column("text"))
            columns = [batch.column(key), batch.column("lang"), pa.array(score, pa.float64()), pa.array(_rejected(m, batch, score))]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "lang", "score", "toxic"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "lang", "text").mapInArrow(batches, f"`{key}` {kind}, lang string, score double, toxic boolean")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, all columns unchanged, that stay below their language's threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows):
            yield batch.filter(pa.array(~_rejected(shared.value, batch, scores(shared.value, batch.column("text")))))

    return docs.mapInArrow(batches, docs.schema)
