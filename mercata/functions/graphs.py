"""Groups of nodes that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.session import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (columns a, b): the smallest node reachable from it.

    Each pass gives a node the smallest label of its neighbours and then that
    label's own, so chains shorten by half. Every pass is checkpointed, which
    keeps the plan short and spares its recomputation when an executor is lost.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label"))
    changed = True
    while changed:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        further = labels.select(F.col("node").alias("low"), F.col("label").alias("lower"))
        passed = checkpointed(labels.join(near, "node").select("node", "label", F.least("label", "near").alias("low"))
                              .join(further, "low", "left").select("node", F.least("low", "lower").alias("new"), "label"))
        changed = not passed.where("new != label").isEmpty()
        labels = passed.select("node", F.col("new").alias("label"))
    return labels
