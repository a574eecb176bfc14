"""Connected components of an undirected graph held as an edge DataFrame.

Nodes are any orderable Spark value (a bigint, or a struct such as a slot);
each component is labelled by its smallest node. Every round, the smallest label
among a node's neighbours, one jump ahead, goes to the node and also to the node
that labels it, so whole trees of labels hang onto each other and the number of
rounds stays near the logarithm of the component's size. Each round is a few joins and aggregations with partial
aggregation, so a hub node (a vehicle in many packages) costs one partial row
per task; rounds are cut from their lineage with reliable checkpoints so a
lost executor only repeats the current round. Rounds continue until no label
changes; there is no cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node of its component).

    Every endpoint of ``edges`` is a node; self-links make single-node
    components. Links are undirected and may repeat.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    undirected = (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct())
    links = undirected.where(F.col("a") != F.col("b")).checkpoint()
    nodes = undirected.select(F.col("a").alias("node")).distinct()
    first = links.groupBy("a").agg(F.min("b").alias("nearest"))
    labels = (nodes.join(first, nodes["node"] == first["a"], "left")
              .select("node", F.least(F.col("node"), F.coalesce("nearest", "node")).alias("label"))
              .checkpoint())
    while True:
        ahead = labels.join(labels.select(F.col("node").alias("label"), F.col("label")
                                          .alias("next")), "label").select("node", "label", "next")
        nearby = (links.join(ahead.select(F.col("node").alias("b"), "next"), "b")
                  .groupBy("a").agg(F.min("next").alias("nearby")))
        heard = ahead.join(nearby, ahead["node"] == nearby["a"], "left").select(
            "node", "label", F.least("next", F.coalesce("nearby", "next")).alias("best"))
        spread = (heard.select("node", F.least("label", "best").alias("label"))
                  .unionByName(heard.select(F.col("label").alias("node"),
                                            F.col("best").alias("label")))
                  .groupBy("node").agg(F.min("label").alias("label")).checkpoint())
        changed = (spread.join(labels.select("node", F.col("label").alias("_old")), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = spread
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
