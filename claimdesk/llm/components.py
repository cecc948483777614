"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimdesk.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns a and b (long); repeats, loops and both directions
    are allowed. Returns node and component; nodes without links are left
    out. In each round the component of a node takes over the smallest one
    found beside any of its nodes, and chains of references are halved, so the
    number of rounds grows with the logarithm of a component's size.
    """
    both = stored(links.filter("a <> b").select("a", "b").union(links.filter("a <> b").select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        beside = (both.join(labels.toDF("a", "own"), "a").join(labels.toDF("b", "other"), "b")
                  .filter("other < own"))
        better = stored(beside.select(F.explode(F.array("a", "own")).alias("node"), "other")
                        .groupBy("node").agg(F.min("other").alias("other")), "better")
        if better.isEmpty():
            return labels
        lower = labels.join(better, "node", "left").select("node", F.least("component", "other").alias("component"))
        lower = stored(lower, "lower")
        labels = stored(lower.join(lower.toDF("component", "next"), "component")
                        .select("node", F.col("next").alias("component")), "labels")
