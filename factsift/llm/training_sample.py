"""The bounded sample of labelled texts that a classifier learns from."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


class MissingLabels(ValueError):
    """The training sample does not hold texts of both labels."""


def sampled_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``docs`` with their integer ``label``, those of smallest hashed doc_id, in that order.

    The sample is the same on every run and spread over sources.  It is chosen
    by doc_id alone, so texts outside it are never moved.  Documents without a
    label, or with a null one, are left out; a repeated document counts each time.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias(label))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(*order).limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id").orderBy(*order).limit(rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """:func:`sampled_rows` on the driver."""
    return sampled_rows(docs, labels, label, rows).toPandas()


def fitted(sample: DataFrame, label: str, fit: Callable[[pd.DataFrame], Model]) -> Model:
    """What ``fit`` makes of a bounded sample, in one task, so that the driver never holds its texts."""

    def train(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [part for part in parts if part[label].notna().any()]
        if len({value for part in held for value in part[label]}) > 1:
            yield pd.DataFrame({"model": [pickle.dumps(fit(pd.concat(held, ignore_index=True)))]})

    found = sample.coalesce(1).mapInPandas(train, "model binary").first()
    if found is None:
        raise MissingLabels(f"training needs texts of both kinds of {label}")
    return pickle.loads(found["model"])

