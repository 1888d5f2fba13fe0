"""Connected components of a table of links, for links of any number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsift.session import checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node that can be reached.

    In each pass every node takes the smallest label among its neighbours and
    itself, and then that label's label, so chains shorten by more than half.
    Passes end when the labels' total stands still, as labels only fall.  Labels
    are aggregated before they are shuffled, so a node with very many links
    costs one row per task.
    """
    checkpoint_dir(links.sparkSession)
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")), F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))
    both = links.select("a", "b").distinct().select(F.explode(ends).alias("way")).select("way.a", "way.b").checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).checkpoint()
    total, before = F.sum(F.col("component").cast("decimal(38,0)")), None
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        near = near.join(further, "component").select("node", F.least("component", "further").alias("component"))
        labels = near.checkpoint()
        after = labels.agg(total).first()[0]
        if after == before:
            return labels
        before = after
