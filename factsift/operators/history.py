"""Speakers' verdict histories as they were known before each statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.functions.labels import label_ordinal
from factsift.operators.ranking import running_sums
from factsift.session import kept

#: Six-class code that each count collects; code 0 (true) is not counted.
COUNTED_CODES = {
    "barely_true_before": 3,
    "false_before": 4,
    "half_true_before": 2,
    "mostly_true_before": 1,
    "pants_on_fire_before": 5,
}


def history_before(rows: DataFrame) -> DataFrame:
    """``(line_id, split, five counts)`` of ``rows (line_id, split, verdict, speaker, landed_at)``.

    A count holds the speaker's train verdicts of its kind that landed strictly earlier,
    so neither a row's own verdict nor a test verdict is ever part of it.  Speakers
    are compared exactly; null is one speaker.

    Rows are summed per speaker and moment before any running sum, so a
    speaker with a third of all rows is no larger than the moments it has.
    They are summed and then joined to their sums, so they are computed once and saved.
    """
    rows = kept(rows.select("line_id", "split", "speaker", F.unix_micros("landed_at").alias("moment"), label_ordinal("verdict").alias("code")))
    counted = [F.count(F.when((F.col("split") == "train") & (F.col("code") == code), 1)).alias(name) for name, code in COUNTED_CODES.items()]
    moments = kept(rows.groupBy("speaker", "moment").agg(*counted))
    sums = running_sums(moments, ["speaker"], ["moment"], list(COUNTED_CODES), prefix="upto_")
    before = sums.select(
        F.col("speaker").alias("_speaker"), F.col("moment").alias("_moment"), *((F.col(f"upto_{c}") - F.col(c)).alias(c) for c in COUNTED_CODES)
    )
    same = rows["speaker"].eqNullSafe(before["_speaker"]) & (rows["moment"] == before["_moment"])
    return rows.join(before, same).select("line_id", "split", *COUNTED_CODES)
