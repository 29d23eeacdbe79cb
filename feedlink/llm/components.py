"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links(a, b)``; the label is the component's least node.

    Each pass gives a node the least label among its neighbours and then follows
    that label once more, which roughly doubles the distance covered. The tables
    stay distributed; only the number of changed labels reaches the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")),
                    "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        hooked = stored(labels.join(near, "node").select(
            "node", F.least("label", "near").alias("label"), F.col("label").alias("old")), "labels")
        up = hooked.select(F.col("node").alias("label"), F.col("label").alias("up"))
        jumped = stored(hooked.join(up, "label", "left").select(
            "node", F.least("label", F.coalesce("up", "label")).alias("label"), "old"), "labels")
        changed = jumped.where("label <> old").limit(1).count()
        labels = jumped.select("node", "label")
        if not changed:
            return labels
