"""Profiling queries over landed statements.

They answer the questions asked before a model is trained: how large each
category dictionary will be, how labels are spread, what a trivial model
scores, whether ids leak between splits and whether speakers' stated
histories agree with the data.  Every query first reduces the statements to
small grouped tables with map-side combine, so a speaker holding a large
share of all rows costs one partial row per partition, never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factsift.functions import labels as L
from factsift.functions.counts import COUNT_COLUMNS, parse_count
from factsift.operators.dictionary import CATEGORY_COLUMNS, category_values
from factsift.plans.common import (
    SIX_CLASS_SQL,
    TWO_CLASS_SQL,
    UNIQUE_STATEMENTS_CTE,
    VALID_ROWS_CTE,
    count_sql,
    unique_statements,
    valid_statements,
)
from factsift.sources import tables

# Relative standard deviation asked of the distinct-count sketch.
APPROX_DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
COUNT_QUANTILES = [0.5, 0.9, 0.99]


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature and split: rows, distinct values, nulls, blanks and test values unseen in train."""
    rows = unique_statements(spark, folder, ["split", *CATEGORY_COLUMNS])
    per_value = (
        category_values(rows, CATEGORY_COLUMNS, ["split"])
        .groupBy("feature", "split", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # At most one row per split inside each (feature, value) window.
    in_train = F.max((F.col("split") == F.lit("train")).cast("int")).over(Window.partitionBy("feature", "value"))
    flagged = per_value.withColumn("in_train", F.coalesce(in_train, F.lit(0)))
    present = F.col("value").isNotNull()
    return flagged.groupBy("feature", "split").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.when(present, F.lit(1))).cast("bigint").alias("distinct_values"),
        F.coalesce(F.sum(F.when(~present, F.col("rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("value") == F.lit(""), F.col("rows"))), F.lit(0)).cast("bigint").alias("blank_rows"),
        F.count(
            F.when(present & (F.col("split") != F.lit("train")) & (F.col("in_train") == 0), F.lit(1))
        ).cast("bigint").alias("unseen_values"),
    )


def _values_sql() -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, split, {c} AS value FROM rows" for c in CATEGORY_COLUMNS)


CATEGORY_CARDINALITY_SQL = (
    f"WITH {UNIQUE_STATEMENTS_CTE}, vals AS ({_values_sql()}),\n"
    "tr AS (SELECT DISTINCT feature, value FROM vals WHERE split = 'train' AND value IS NOT NULL)\n"
    "SELECT v.feature, v.split, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT v.value) AS BIGINT) AS distinct_values, "
    "CAST(count(*) FILTER (WHERE v.value IS NULL) AS BIGINT) AS null_rows, "
    "CAST(count(*) FILTER (WHERE v.value = '') AS BIGINT) AS blank_rows, "
    "CAST(count(DISTINCT v.value) FILTER (WHERE v.split <> 'train' AND NOT EXISTS (SELECT 1 FROM tr WHERE tr.feature = v.feature "
    "AND tr.value = v.value)) AS BIGINT) AS unseen_values FROM vals v GROUP BY v.feature, v.split"
)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per split and raw verdict, both label codes and the verdict's share of its split."""
    rows = unique_statements(spark, folder, ["split", "verdict"])
    counts = rows.groupBy("split", "verdict").agg(F.count(F.lit(1)).alias("rows"))
    # One row per (split, verdict) after the aggregation.
    split_rows = F.sum("rows").over(Window.partitionBy("split"))
    return counts.select(
        "split",
        "verdict",
        F.col("rows").cast("bigint").alias("rows"),
        L.label_ordinal("verdict").alias("label_six"),
        L.label_binary("verdict").alias("label_two"),
        (F.col("rows") / split_rows).cast("double").alias("share"),
    )


LABEL_DISTRIBUTION_SQL = (
    f"WITH {UNIQUE_STATEMENTS_CTE}, c AS (SELECT split, verdict, count(*) AS rows FROM rows GROUP BY ALL)\n"
    f"SELECT split, verdict, CAST(rows AS BIGINT) AS rows, {SIX_CLASS_SQL} AS label_six, {TWO_CLASS_SQL} AS label_two, "
    "CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY split) AS share FROM c"
)


def majority_class_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of predicting the most frequent train label, for both label schemes."""
    rows = valid_statements(spark, folder).select(
        "split", L.label_binary("verdict").alias("two"), L.label_ordinal("verdict").alias("six")
    )
    counts = (
        rows.unpivot(["split"], ["two", "six"], "scheme", "label")
        .groupBy("scheme", "split", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The table has at most schemes x splits x classes rows.
    train = counts.where(F.col("split") == "train")
    w = Window.partitionBy("scheme").orderBy(F.col("rows").desc(), F.col("label").asc())
    majority = train.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(
        "scheme", F.col("label").alias("majority_label")
    )
    totals = counts.groupBy("scheme").agg(
        F.sum(F.when(F.col("split") == "train", F.col("rows"))).alias("train_rows"),
        F.coalesce(F.sum(F.when(F.col("split") == "test", F.col("rows"))), F.lit(0)).alias("test_rows"),
    )
    hits = counts.where(F.col("split") == "test").select(
        "scheme", F.col("label").alias("majority_label"), F.col("rows").alias("hits")
    )
    joined = majority.join(totals, "scheme").join(hits, ["scheme", "majority_label"], "left")
    return joined.select(
        "scheme",
        F.col("majority_label").cast("int").alias("majority_label"),
        F.col("train_rows").cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint").alias("test_rows"),
        F.try_divide(F.coalesce(F.col("hits"), F.lit(0)).cast("double"), F.col("test_rows").cast("double")).alias(
            "test_accuracy"
        ),
    )


MAJORITY_CLASS_BASELINE_SQL = (
    f"WITH {VALID_ROWS_CTE},\n"
    f"lab AS (SELECT split, 'two' AS scheme, {TWO_CLASS_SQL} AS label FROM valid UNION ALL "
    f"SELECT split, 'six' AS scheme, {SIX_CLASS_SQL} AS label FROM valid),\n"
    "c AS (SELECT scheme, split, label, count(*) AS rows FROM lab GROUP BY ALL),\n"
    "m AS (SELECT scheme, label AS majority_label FROM (SELECT *, row_number() OVER (PARTITION BY scheme ORDER BY rows DESC, "
    "label) AS rk FROM c WHERE split = 'train') WHERE rk = 1),\n"
    "t AS (SELECT scheme, sum(rows) FILTER (WHERE split = 'train') AS train_rows, "
    "coalesce(sum(rows) FILTER (WHERE split = 'test'), 0) AS test_rows FROM c GROUP BY scheme)\n"
    "SELECT m.scheme, CAST(m.majority_label AS INTEGER) AS majority_label, CAST(t.train_rows AS BIGINT) AS train_rows, "
    "CAST(t.test_rows AS BIGINT) AS test_rows, CASE WHEN t.test_rows > 0 THEN CAST(coalesce(h.rows, 0) AS DOUBLE) / t.test_rows "
    "END AS test_accuracy FROM m JOIN t USING (scheme) LEFT JOIN c h ON h.scheme = m.scheme AND h.split = 'test' "
    "AND h.label = m.majority_label"
)


def train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Statement ids held by two or more records, with their train and test rows."""
    rows = unique_statements(spark, folder, ["split", "statement_id"])
    per_id = rows.groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("split") == "train", F.lit(1))).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", F.lit(1))).alias("test_rows"),
    )
    return per_id.where(F.col("records") >= 2).select(
        "statement_id",
        F.col("records").cast("bigint").alias("records"),
        F.col("train_rows").cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint").alias("test_rows"),
        ((F.col("train_rows") > 0) & (F.col("test_rows") > 0)).alias("in_both"),
    )


TRAIN_TEST_OVERLAP_SQL = (
    f"WITH {UNIQUE_STATEMENTS_CTE}, g AS (SELECT statement_id, count(*) AS records, "
    "count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows "
    "FROM rows GROUP BY statement_id)\n"
    "SELECT statement_id, CAST(records AS BIGINT) AS records, CAST(train_rows AS BIGINT) AS train_rows, "
    "CAST(test_rows AS BIGINT) AS test_rows, train_rows > 0 AND test_rows > 0 AS in_both FROM g WHERE records >= 2"
)


def speaker_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per speaker: rows, versions of the stated counts, observed and largest stated false verdicts.

    Two aggregations: first per (speaker, stated count tuple), which collapses
    a prolific speaker's rows map-side, then per speaker over those few
    versions.
    """
    rows = unique_statements(spark, folder, ["speaker", "verdict", *COUNT_COLUMNS])
    versions = rows.groupBy("speaker", *COUNT_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("verdict") == "false", F.lit(1))).alias("observed_false"),
        F.count(F.when(F.col("verdict") == "pants-fire", F.lit(1))).alias("observed_pants_fire"),
    )
    return versions.groupBy("speaker").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("count_versions"),
        F.sum("observed_false").cast("bigint").alias("observed_false"),
        F.max(parse_count("false_count")).cast("bigint").alias("max_stated_false"),
        F.sum("observed_pants_fire").cast("bigint").alias("observed_pants_fire"),
        F.max(parse_count("pants_on_fire_count")).cast("bigint").alias("max_stated_pants_fire"),
    )


SPEAKER_HISTORY_AUDIT_SQL = (
    f"WITH {UNIQUE_STATEMENTS_CTE}\n"
    "SELECT speaker, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT [" + ", ".join(COUNT_COLUMNS) + "]) AS BIGINT) "
    "AS count_versions, CAST(count(*) FILTER (WHERE verdict = 'false') AS BIGINT) AS observed_false, "
    f"max({count_sql('false_count')}) AS max_stated_false, "
    "CAST(count(*) FILTER (WHERE verdict = 'pants-fire') AS BIGINT) AS observed_pants_fire, "
    f"max({count_sql('pants_on_fire_count')}) AS max_stated_pants_fire FROM rows GROUP BY speaker"
)


def approx_category_cardinality(spark: SparkSession, folder: str, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Sketch estimate of distinct non-null values per feature and split.

    Copies of a row carry the same values, so they cannot change a distinct
    count; the estimate therefore reads the rows as landed, with no
    de-duplication shuffle, and merges one sketch per partition and group.
    """
    rows = tables.statements(spark, folder).select("split", *CATEGORY_COLUMNS)
    return (
        category_values(rows, CATEGORY_COLUMNS, ["split"])
        .groupBy("feature", "split")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    )


def approx_count_quantiles(
    spark: SparkSession, folder: str, quantiles: list[float] = COUNT_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of each parsable history count, one sketch per column."""
    rows = unique_statements(spark, folder, COUNT_COLUMNS)
    parsed = rows.select(*[parse_count(c).alias(c) for c in COUNT_COLUMNS])
    values = parsed.unpivot([], COUNT_COLUMNS, "count_column", "value").where(F.col("value").isNotNull())
    sketches = values.groupBy("count_column").agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return sketches.select(
        "count_column", F.explode(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("value"))).alias("q")
    ).select("count_column", F.col("q.quantile").alias("quantile"), F.col("q.value").cast("bigint").alias("value"))
