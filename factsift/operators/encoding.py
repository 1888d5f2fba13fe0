"""Category values as rates of false statements, learned without a row's own fold."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.operators.dictionary import CATEGORY_COLUMNS, category_values
from factsift.operators.joins import lookup_join, table_bytes
from factsift.session import kept

FOLDS = 5


def out_of_fold_rates(rows: DataFrame, columns: list[str] = CATEGORY_COLUMNS, folds: int = FOLDS) -> DataFrame:
    """``rows`` with a column ``<column>_rate`` for each category column.

    ``rows`` holds ``line_id``, ``split``, a 0/1 ``label`` and the category columns.  A train
    row learns from the train rows of the other folds (``line_id`` modulo ``folds``), a test row
    from all train rows: the mean label of those that share its value, or of all
    of them if none does.  Values are compared exactly, and null is one value.
    """
    rows = rows.withColumn("fold", F.when(F.col("split") == "train", F.pmod("line_id", F.lit(folds)).cast("int")).otherwise(folds))
    # Rows and false rows of each value in each fold, for all columns in one pass.
    values = category_values(rows.where(F.col("split") == "train"), columns, ["fold", "label"])
    sums = [(F.count(F.when(F.col("fold") == k, 1)).alias(f"n{k}"), F.coalesce(F.sum(F.when(F.col("fold") == k, F.col("label"))), F.lit(0)).alias(f"k{k}")) for k in range(folds)]
    found = kept(values.groupBy("feature", "value").agg(*(s for pair in sums for s in pair)))
    count, false = (reduce(add, [F.col(f"{x}{k}") for k in range(folds)]) for x in "nk")
    # The mean without each fold, and last, for test rows, the mean of all folds; null without rows.
    means = F.array(*((false - F.col(f"k{k}")) / F.nullif(count - F.col(f"n{k}"), F.lit(0)) for k in range(folds)), false / F.nullif(count, F.lit(0)))

    # Every row has one value in a column, so one column's values sum to all rows.
    whole = found.where(F.col("feature") == columns[0]).agg(*(F.sum(f"{x}{k}").alias(f"{x}{k}") for x in "nk" for k in range(folds)))
    overall = F.array(*(F.lit(v).cast("double") for v in whole.select(means).first()[0]))
    sizes = {r["feature"]: r["size"] for r in found.groupBy("feature").agg(table_bytes("value").alias("size")).collect()}
    for column in columns:
        learned = found.where(F.col("feature") == column).select(F.col("value").alias("_value"), means.alias("_means"))
        rate = F.coalesce(F.col("_means")[F.col("fold")], overall[F.col("fold")])
        rows = lookup_join(rows, learned, column, "_value", sizes.get(column, 0)).withColumn(f"{column}_rate", rate).drop("_means")
    return rows.drop("fold")
