"""Model training with Spark's distributed learners.

Logistic regression, the regularised linear SVM and the random forest are
fitted by ``pyspark.ml`` estimators, whose optimisers aggregate gradients or
split statistics across partitions.  Every hyperparameter is passed
explicitly.  The fitted models are exposed as plain rows (weights, tree
nodes) so they can be stored, compared and scored as expressions by
:mod:`factsift.operators.scoring`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factsift.session import scratch_path

DEFAULT_SEED = 42


def with_vector(df: DataFrame, features_col: str = "features", out: str = "vec") -> DataFrame:
    """Add an ML vector column from an ``array<double>`` column."""
    return df.withColumn(out, array_to_vector(F.col(features_col)))


def fit_logistic(
    train: DataFrame,
    label_col: str,
    num_classes: int,
    features_col: str = "features",
    max_iter: int = 100,
    tol: float = 1e-6,
):
    """Logistic regression without intercept or penalty (binomial for 2 classes, else multinomial)."""
    lr = LogisticRegression(
        featuresCol="vec",
        labelCol="_label",
        family="binomial" if num_classes == 2 else "multinomial",
        fitIntercept=False,
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
    )
    data = with_vector(train.select(F.col(label_col).cast("double").alias("_label"), features_col), features_col)
    return lr.fit(data)


def logistic_pivot_weights(model, num_classes: int) -> dict[int, list[float]]:
    """Weights per class index with class 0 as pivot (margin 0).

    A binomial model already has that form (class 1 only).  A multinomial
    model has one weight vector per class; subtracting class 0's vector from
    every class gives the same probabilities with class 0 fixed at zero.
    """
    if num_classes == 2:
        return {1: [float(v) for v in model.coefficients.toArray()]}
    mat = model.coefficientMatrix.toArray()
    base = mat[0]
    return {c: [float(v) for v in (mat[c] - base)] for c in range(1, mat.shape[0])}


def fit_linear_svc(
    train: DataFrame, label_col: str, features_col: str = "features", max_iter: int = 10, reg_param: float = 0.01
) -> list[float]:
    """Regularised hinge-loss SVM (mean hinge + reg/2 ||w||^2), no intercept, no standardisation."""
    svc = LinearSVC(
        featuresCol="vec",
        labelCol="_label",
        maxIter=max_iter,
        regParam=reg_param,
        fitIntercept=False,
        standardization=False,
        tol=1e-6,
    )
    data = with_vector(train.select(F.col(label_col).cast("double").alias("_label"), features_col), features_col)
    model = svc.fit(data)
    return [float(v) for v in model.coefficients.toArray()]


def label_indexer(train: DataFrame, label_col: str):
    """Index labels by descending train frequency, ties by the label's text (fitted on train only)."""
    indexer = StringIndexer(
        inputCol=label_col, outputCol="label_index", stringOrderType="frequencyDesc", handleInvalid="error"
    )
    return indexer.fit(train.select(label_col))


@dataclass
class ForestFit:
    model: object
    indexer: object
    num_classes: int


def fit_forest(
    train: DataFrame,
    label_col: str,
    features_col: str = "features",
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
    feature_subset: str = "sqrt",
    seed: int = DEFAULT_SEED,
) -> ForestFit:
    """Random forest of bootstrapped Gini trees on frequency-indexed labels."""
    indexer = label_indexer(train, label_col)
    indexed = indexer.transform(train.select(label_col, features_col))
    data = with_vector(indexed, features_col)
    rf = RandomForestClassifier(
        featuresCol="vec",
        labelCol="label_index",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy=feature_subset,
        subsamplingRate=1.0,
        bootstrap=True,
        seed=seed,
    )
    # A fitted two-class model holds a summary that ties it to the session, and with it
    # whatever the session observes.  The stored model has none and can always be sent to tasks.
    path = scratch_path(train.sparkSession, "forest")
    rf.fit(data).write().save(path)
    return ForestFit(RandomForestClassificationModel.load(path), indexer, len(indexer.labels))


def forest_node_rows(spark: SparkSession, model) -> DataFrame:
    """The fitted trees as node rows, read from the model's saved form.

    Columns: tree_id, node_id (root 0), feature_index and threshold at inner
    nodes (value <= threshold goes left), left_node, right_node, and
    class_counts (training rows per label index, bootstrap-weighted) at leaves.
    """
    path = scratch_path(spark, "forest-model")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    inner = F.col("nodeData.leftChild") >= 0
    return data.select(
        F.col("treeID").cast("int").alias("tree_id"),
        F.col("nodeData.id").cast("int").alias("node_id"),
        F.when(inner, F.col("nodeData.split.featureIndex")).cast("int").alias("feature_index"),
        F.when(inner, F.col("nodeData.split.leftCategoriesOrThreshold").getItem(0)).cast("double").alias("threshold"),
        F.when(inner, F.col("nodeData.leftChild")).cast("int").alias("left_node"),
        F.when(inner, F.col("nodeData.rightChild")).cast("int").alias("right_node"),
        F.when(~inner, F.col("nodeData.impurityStats")).cast("array<double>").alias("class_counts"),
    )
