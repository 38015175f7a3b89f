"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.tables import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """The smallest node each node can reach, from pairs ``a, b``: columns ``node, root``.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so the distance covered doubles; chains of n nodes need
    about log(n) rounds.  Labels are written to the shared checkpoint folder every
    round, which keeps the plan short and the work safe from lost executors.
    """
    links = stored(pairs.select("a", "b").union(pairs.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = stored(links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("root")), "labels")
    while True:
        near = links.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", "root", F.least("root", "near").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("root").alias("beyond"))
        moved = stored(
            lower.join(jump, "step").select("node", F.least("step", "beyond").alias("root"), (F.least("step", "beyond") < F.col("root")).alias("moved")),
            "labels",
        )
        labels = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return labels
