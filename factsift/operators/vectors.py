"""Examples from generic vector tables.

The linear jobs accept any ``(split, label, features)`` rows.  This module
turns a table of labelled numeric vectors into such rows, leaving out what a
model cannot learn from: a null or out-of-range label, a null vector, a
vector of the wrong length, or one holding a null, NaN or infinite entry.
All checks are column expressions, evaluated where the rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vector(vector: Column, dims: int) -> Column:
    """True when ``vector`` holds exactly ``dims`` entries, all non-null and finite."""
    return (
        vector.isNotNull()
        & (F.size(vector) == dims)
        & F.forall(
            vector,
            lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
        )
    )


def vector_examples(
    rows: DataFrame,
    split: Column,
    label_col: str,
    vector_col: str,
    dims: int,
    num_classes: int,
    keep: list[str] | None = None,
) -> DataFrame:
    """``(*keep, split, label double, features array<double>)`` of the valid rows.

    ``split`` is an expression giving 'train' or 'test' per row; the label
    must be an integer class in ``0 .. num_classes - 1``.
    """
    keep = keep or []
    label = F.col(label_col)
    vector = F.col(vector_col).cast("array<double>")
    valid = label.isNotNull() & (label >= 0) & (label < num_classes) & finite_vector(vector, dims)
    return rows.where(valid).select(
        *keep,
        split.alias("split"),
        label.cast("double").alias("label"),
        vector.alias("features"),
    )
