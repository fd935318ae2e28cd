"""Connected components of a large graph, computed as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``edges`` (``a``, ``b``).

    Every round, a node takes the smallest label among its own and its neighbours' and then the label of that label, so
    long chains shrink quickly.  Labels are written to the shared checkpoint folder after each round.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        after = (
            lower.join(jump, "component", "left")
            .select("node", "before", F.least("component", F.coalesce("beyond", "component")).alias("component")).checkpoint()
        )
        labels = after.select("node", "component")
        if after.where("component < before").isEmpty():
            return labels
