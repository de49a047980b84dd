"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``links`` (columns a, b).

    Each round gives a node the least label among its neighbours and then that
    label's own label, so distances halve. Every round is a saved table of one
    row per node; the rounds end when no label changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                 F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        fresh = saved(lower.join(jump, "label", "left")
                      .select("node", F.least("label", "further").alias("label"),
                              (F.least("label", "further") != F.col("old")).alias("changed")), "labels")
        labels = fresh.select("node", "label")
        if fresh.where("changed").isEmpty():
            return labels
