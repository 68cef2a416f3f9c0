"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of each node's component.

    ``links`` has columns ``a`` and ``b`` (bigint, not null), in any direction, repeats
    allowed. Returns ``node`` and ``component`` for every node of a link. Each step takes
    the least label among a node and its neighbours and then that label's own label, so
    the reach doubles; it ends when no label changes. A node with very many links is
    summed up before the shuffle and never gathered."""
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        own = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        step = stored(
            lower.join(own, "next").select("node", "old", F.least("next", "jump").alias("component")), "labels"
        )
        labels = step.select("node", "component")
        if step.where("component < old").isEmpty():
            return labels
