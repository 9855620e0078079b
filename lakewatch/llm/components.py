"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.storage import remove, saved_at


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it reaches.

    Each round takes the smallest label among a node and its neighbours and then the label's own
    label, so the rounds grow with the logarithm of a component's width. Labels are written after
    every round; nothing is collected but the number of changes. Returns ``node``, ``component``.
    """
    spark = edges.sparkSession
    there, back = edges.select("a", "b"), edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both, both_path = saved_at(there.union(back).distinct(), "edges")
    labels, path = saved_at(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels"
    )
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        step, before = step.join(jump, "via").select("node", "old", F.least("via", "far").alias("component")), path
        step, path = saved_at(step, "labels")
        remove(spark, before)
        labels = step.select("node", "component")
        if step.where(F.col("old") != F.col("component")).isEmpty():
            remove(spark, both_path)
            return labels
