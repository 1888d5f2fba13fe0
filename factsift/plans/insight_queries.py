"""What carries the models' quality, and better inputs for them.

Queries over a data folder: which features the forests use, what speakers' histories
were known in time, category values as learned rates, topics that go together,
a fit that knows the order of the verdicts, and how sure scores and metrics are.
Queries that refit a model write its metric report to a new folder, by default
under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.functions.counts import COUNT_COLUMNS, parse_count
from factsift.functions.labels import label_binary, label_ordinal
from factsift.operators import bootstrap, encoding, history, importance, isotonic, metrics, models, ordinal, sinks, topics, words
from factsift.operators.cleaning import FEATURE_COLUMNS, clean_records, feature_array, model_rows
from factsift.operators.dictionary import CATEGORY_COLUMNS
from factsift.plans.common import SIX_CLASS_SQL, TWO_CLASS_SQL, UNIQUE_STATEMENTS_CTE, VALID_ROWS_CTE, unique_statements, valid_statements
from factsift.plans.evaluation_queries import report_ctes
from factsift.plans.model_queries import training_examples
from factsift.plans.workflows import linear_report_of_examples, statement_examples
from factsift.session import kept, scratch_path
from factsift.sources import tables


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each feature in every kept forest, beside that in a forest newly fitted for as many classes."""
    nodes = tables.forest_nodes(spark, folder)
    forests = nodes.select("model_id", "num_classes").distinct()
    examples = training_examples(spark, folder)
    fitted = []
    for classes in sorted(r["num_classes"] for r in forests.select("num_classes").distinct().collect()):
        label = "label_two" if classes == 2 else "label_six"
        model = models.fit_forest(examples.select(F.col(label).cast("int").alias("label"), "features"), "label").model
        fitted.append(models.forest_node_rows(spark, model).withColumn("model_id", F.lit(str(classes))))
    features = len(FEATURE_COLUMNS)
    given = importance.feature_importance(nodes, features).join(F.broadcast(forests), "model_id")
    if fitted:
        own = fitted[0]
        for more in fitted[1:]:
            own = own.unionByName(more)
        own = importance.feature_importance(own, features)
        own = own.select(F.col("model_id").cast("int").alias("num_classes"), "feature_index", F.col("importance").alias("fitted_importance"))
        given = given.join(own, ["num_classes", "feature_index"], "left")
    else:
        given = given.withColumn("fitted_importance", F.lit(0.0))
    names = F.array(*map(F.lit, FEATURE_COLUMNS))
    return given.select("model_id", "feature_index", names[F.col("feature_index")].alias("feature"), "importance", "fitted_importance")


#: The importance of the kept forests.  Every leaf passes its counts to all nodes above it.
KEPT_IMPORTANCE_SQL = """WITH RECURSIVE above AS (
    SELECT model_id, tree_id, node_id, node_id AS top FROM forest_nodes WHERE class_counts IS NOT NULL
    UNION ALL
    SELECT a.model_id, a.tree_id, a.node_id, n.node_id FROM above a JOIN forest_nodes n
    ON n.model_id = a.model_id AND n.tree_id = a.tree_id AND a.top IN (n.left_node, n.right_node)),
counts AS (SELECT a.model_id, a.tree_id, a.top, c.i, sum(l.class_counts[c.i]) AS n FROM above a
    JOIN forest_nodes l USING (model_id, tree_id, node_id), range(1, l.num_classes + 1) c(i) GROUP BY ALL),
impurity AS (SELECT model_id, tree_id, top AS node_id, sum(n) - sum(n * n) / sum(n) AS value FROM counts GROUP BY ALL HAVING sum(n) > 0),
gains AS (SELECT n.model_id, n.tree_id, n.feature_index, sum(i.value - coalesce(l.value, 0) - coalesce(r.value, 0)) AS gain
    FROM forest_nodes n JOIN impurity i USING (model_id, tree_id, node_id)
    LEFT JOIN impurity l ON l.model_id = n.model_id AND l.tree_id = n.tree_id AND l.node_id = n.left_node
    LEFT JOIN impurity r ON r.model_id = n.model_id AND r.tree_id = n.tree_id AND r.node_id = n.right_node
    WHERE n.feature_index IS NOT NULL GROUP BY ALL),
shares AS (SELECT model_id, feature_index, gain / sum(gain) OVER (PARTITION BY model_id, tree_id) AS share FROM gains),
places AS (SELECT DISTINCT model_id, CAST(f AS INTEGER) AS feature_index FROM forest_nodes, range(10) t(f)),
summed AS (SELECT model_id, feature_index, coalesce(sum(share), 0) AS share FROM places LEFT JOIN shares USING (model_id, feature_index) GROUP BY ALL)
SELECT model_id, feature_index, coalesce(share / nullif(sum(share) OVER (PARTITION BY model_id), 0), 0) AS importance FROM summed"""


def speaker_history_as_of(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every statement's speaker history as known before it landed.

    Two-class logistic regression is fitted once with these counts and once with
    the stated ones, which include each statement's own verdict.  The reports over the same
    test rows, in ``<output>/known-before`` and ``<output>/as-stated``, differ by that leak.
    """
    output = output or scratch_path(spark, "speaker-history")
    known = kept(history.history_before(unique_statements(spark, folder, ["split", "verdict", "speaker", "landed_at"])))
    # The category codes are fitted on these rows, then applied to them.
    clean = clean_records(kept(model_rows(tables.statements(spark, folder)))).join(known.drop("split"), "line_id")
    before = [c.replace("_count", "_before") for c in COUNT_COLUMNS]
    examples = kept(clean.select(
        "split",
        F.col("label_two").cast("double").alias("label"),
        feature_array([*CATEGORY_COLUMNS, *before]).alias("known-before"),
        feature_array().alias("as-stated"),
    ))
    for name in ("known-before", "as-stated"):
        linear_report_of_examples(examples.select("split", "label", F.col(f"`{name}`").alias("features")), f"{output}/{name}", "logistic", 2)
    return known


SPEAKER_HISTORY_AS_OF_SQL = (
    f"WITH {UNIQUE_STATEMENTS_CTE},\ncoded AS (SELECT *, {SIX_CLASS_SQL} AS code FROM rows)\n"
    "SELECT r.line_id, r.split, "
    + ", ".join(f"count(*) FILTER (h.code = {code}) AS {name}" for name, code in history.COUNTED_CODES.items())
    + " FROM coded r LEFT JOIN coded h ON h.split = 'train' AND h.speaker IS NOT DISTINCT FROM r.speaker AND h.landed_at < r.landed_at GROUP BY ALL"
)


def out_of_fold_encoding(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each category value of every valid statement as the rate of false statements among others that hold it.

    Two-class logistic regression is refitted on these rates and the stated
    counts; its report over the test rows goes to ``output``.
    """
    rows = valid_statements(spark, folder).select("line_id", "split", label_binary("verdict").alias("label"), *CATEGORY_COLUMNS, *(parse_count(c).alias(c) for c in COUNT_COLUMNS))
    encoded = kept(encoding.out_of_fold_rates(kept(rows)).drop(*CATEGORY_COLUMNS))
    rates = [f"{c}_rate" for c in CATEGORY_COLUMNS]
    examples = encoded.na.drop(subset=rates).select("split", F.col("label").cast("double").alias("label"), feature_array([*rates, *COUNT_COLUMNS]).alias("features"))
    if not examples.where("split = 'train'").isEmpty():
        linear_report_of_examples(examples, output or scratch_path(spark, "rate-report"), "logistic", 2)
    return encoded.select("line_id", "split", *rates)


OUT_OF_FOLD_ENCODING_SQL = (
    f"WITH {VALID_ROWS_CTE},\ncoded AS (SELECT *, {TWO_CLASS_SQL} AS label, CASE WHEN split = 'train' THEN line_id % 5 END AS fold FROM valid),\n"
    "train AS (SELECT * FROM coded WHERE split = 'train')\nSELECT line_id, split, "
    + ", ".join(
        f"coalesce((SELECT avg(t.label) FROM train t WHERE t.fold IS DISTINCT FROM c.fold AND t.{x} IS NOT DISTINCT FROM c.{x}), "
        f"(SELECT avg(t.label) FROM train t WHERE t.fold IS DISTINCT FROM c.fold)) AS {x}_rate"
        for x in CATEGORY_COLUMNS
    )
    + " FROM coded c"
)


def subject_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Topics, alone and together, that at least one statement in a hundred holds, and how many of those are false."""
    rows = unique_statements(spark, folder, ["subject", "verdict"])
    return topics.frequent_topics(rows.select("subject", label_binary("verdict").alias("label")))


#: Builds all combinations of topics of every statement, frequent or not.
SUBJECT_PATTERNS_SQL = f"""WITH RECURSIVE {UNIQUE_STATEMENTS_CTE},
held AS (SELECT line_id, {TWO_CLASS_SQL} AS label,
    list_sort(list_distinct(list_filter(string_split(coalesce(subject, ''), ','), lambda x: x <> ''))) AS topics FROM rows),
sets AS (
    SELECT line_id, label, topics, [t.topic] AS members FROM held, unnest(topics) t(topic)
    UNION ALL
    SELECT line_id, label, topics, list_append(members, t.topic) FROM sets, unnest(topics) t(topic) WHERE t.topic > members[-1])
SELECT array_to_string(members, ',') AS topics, CAST(len(members) AS INTEGER) AS size, count(*) AS rows, CAST(sum(label) AS BIGINT) AS false_rows
FROM sets GROUP BY members HAVING count(*) >= 0.01 * (SELECT count(*) FROM held)"""


def ordinal_regression(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Weights and thresholds of a fit that knows the order of the six verdicts; its report over the test rows goes to ``output``."""
    examples = statement_examples(tables.statements(spark, folder), 6, skip_invalid=True)
    model = ordinal.fit_ordinal(examples.where("split = 'train'"), 6)
    scored = examples.where("split = 'test'").select(F.lit("ordinal").alias("run_id"), "label", model.prediction().alias("prediction"))
    report = metrics.metrics_report(kept(metrics.confusion_counts(scored)))
    sinks.write_lines(metrics.format_report(report), output or scratch_path(spark, "ordinal-report"))
    rows = [("weight", n, w) for n, w in enumerate(model.weights)] + [("threshold", n, t) for n, t in enumerate(model.thresholds)]
    return spark.createDataFrame(rows, "parameter string, index int, value double")


def statement_text_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Ten quality metrics of classifying test statements into the six classes by their words alone; also written to ``output``."""
    rows = valid_statements(spark, folder, extra=["statement"]).withColumn("label", label_ordinal("verdict"))
    pairs = words.predicted_by_words(rows, 6).select(F.lit("words").alias("run_id"), "label", "prediction")
    report = metrics.metrics_report(metrics.kept_confusion_counts(pairs))
    sinks.write_lines(metrics.format_report(report), output or scratch_path(spark, "text-report"))
    return report.select("line_no", "section", "metric", "value")


STATEMENT_TEXT_REPORT_SQL = (
    f"WITH {VALID_ROWS_CTE},\ncoded AS (SELECT line_id, split, statement, {SIX_CLASS_SQL} AS label FROM valid),\n"
    "held AS (SELECT line_id, split, label, lower(unnest(regexp_extract_all(statement, '[\\p{L}\\p{M}\\p{N}]+'))) AS word FROM coded),\n"
    "word_counts AS (SELECT label, word, count(*) AS m FROM held WHERE split = 'train' GROUP BY ALL),\n"
    "given_classes AS (SELECT c.label, count(*) AS n, (SELECT coalesce(sum(m), 0) FROM word_counts k WHERE k.label = c.label) AS total, "
    "(SELECT count(DISTINCT word) FROM word_counts) AS v FROM coded c WHERE split = 'train' GROUP BY c.label),\n"
    "known_words AS (SELECT h.line_id, h.word FROM held h WHERE split = 'test' AND word IN (SELECT word FROM word_counts)),\n"
    "class_scores AS (SELECT t.line_id, t.label AS truth, c.label, ln(c.n + 1) + coalesce(sum(ln((coalesce(k.m, 0) + 1) / (c.total + c.v))) "
    "FILTER (h.word IS NOT NULL), 0) AS score FROM coded t CROSS JOIN given_classes c LEFT JOIN known_words h ON h.line_id = t.line_id "
    "LEFT JOIN word_counts k ON k.word = h.word AND k.label = c.label WHERE t.split = 'test' GROUP BY t.line_id, t.label, c.label, c.n),\n"
    "pairs AS (SELECT 'words' AS run_id, CAST(truth AS DOUBLE) AS label, CAST(arg_max(label, (round(score, 9), -label)) AS DOUBLE) AS prediction "
    "FROM class_scores GROUP BY line_id, truth),\n"
    + report_ctes("pairs")
    + "\nSELECT CAST(line_no AS INTEGER) AS line_no, section, metric, CAST(value AS DOUBLE) AS value FROM rep"
)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's scores as calibrated probabilities that never fall as the score rises."""
    # Adding 0.0 makes the two zeros one score.
    pairs = tables.scored_pairs(spark, folder).where("score is not null and not isnan(score)").select("run_id", (F.col("score") + 0.0).alias("score"), "label")
    points = pairs.groupBy("run_id", "score").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("label") > 0.5, 1)).alias("positives"))
    return isotonic.calibrated(points)


#: The value at a score is the largest mean that starts at or before it, of the smallest that end at or after it.
SCORE_CALIBRATION_SQL = """WITH points AS (
    SELECT run_id, score + 0.0 AS score, count(*) AS rows, count(*) FILTER (label > 0.5) AS positives
    FROM scored_pairs WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
sums AS (SELECT *, sum(rows) OVER w AS n, sum(positives) OVER w AS k FROM points WINDOW w AS (PARTITION BY run_id ORDER BY score)),
least AS (SELECT a.run_id, a.score AS low, b.score AS high,
    min((b.k - a.k + a.positives) / (b.n - a.n + a.rows)) OVER (PARTITION BY a.run_id, a.score ORDER BY b.score DESC) AS mean
    FROM sums a JOIN sums b ON a.run_id = b.run_id AND a.score <= b.score),
most AS (SELECT run_id, high AS score, max(mean) AS calibrated FROM least GROUP BY ALL)
SELECT run_id, score, rows, positives, calibrated FROM points JOIN most USING (run_id, score)"""


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's ten metrics with the bounds of their 95 % bootstrap intervals."""
    return bootstrap.metric_bounds(metrics.kept_confusion_counts(tables.scored_pairs(spark, folder)))
