"""Classification of statements by their words, with word rates learned per class.

Words are counted before anything is joined or gathered: training needs one row per
word, and a test statement one row per different word it holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.operators.joins import lookup_join
from factsift.session import kept

WORD = r"[\p{L}\p{M}\p{N}]+"


def counted_words(rows: DataFrame, text: str, *keys: str) -> DataFrame:
    """``(keys, word, times)``: runs of letters, marks and digits, each lower-cased."""
    words = F.explode(F.regexp_extract_all(text, F.lit(WORD), 0)).alias("word")
    return rows.select(*keys, words).groupBy(*keys, F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("times"))


def predicted_by_words(rows: DataFrame, classes: int, text: str = "statement") -> DataFrame:
    """``(line_id, label, prediction)`` of the test rows of ``rows (line_id, split, label, text)``.

    A class scores the logarithm of its training rows plus one, and for each occurrence of
    a word that of the word's rate among the class's words, one added to every
    count.  Words unseen in training are ignored.  The largest score wins, the lowest class
    of equals, among the classes seen in training; without any the prediction is 0.
    """
    rows = kept(rows.select("line_id", "split", "label", text))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    by_class = [F.coalesce(F.sum(F.when(F.col("label") == c, F.col("times"))), F.lit(0)).alias(f"m{c}") for c in range(classes)]
    words = kept(counted_words(train, text, "label").groupBy("word").agg(*by_class))
    sums = words.agg(F.count(F.lit(1)), *(F.coalesce(F.sum(f"m{c}"), F.lit(0)) for c in range(classes))).first()
    seen = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    # Without any training word there is nothing to divide by, and nothing is looked up.
    rates = [F.log((F.col(f"m{c}") + 1) / F.lit(max(sums[1 + c] + sums[0], 1))).alias(f"m{c}") for c in range(classes)]
    met = lookup_join(counted_words(test, text, "line_id"), words.select(F.col("word").alias("_word"), *rates), "word", "_word")
    scores = met.groupBy("line_id").agg(*(F.sum(F.col("times") * F.col(f"m{c}")).alias(f"m{c}") for c in range(classes)))
    each = F.array(*(F.coalesce(f"m{c}", F.lit(0.0)) + math.log(seen[c] + 1) if c in seen else F.lit(-math.inf) for c in range(classes)))
    return test.select("line_id", "label").join(scores, "line_id", "left").select(
        "line_id", "label", (F.array_position(each, F.array_max(each)) - 1).cast("double").alias("prediction")
    )
