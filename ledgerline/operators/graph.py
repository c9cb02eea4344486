"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later plans start from it and a lost executor costs no recomputation."""
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph given as ``src``,
    ``dst`` columns: ``node`` and ``component`` (its smallest node id).

    Each round gives every node the smallest label among itself and its
    neighbours (a join and a grouped minimum), then lets every node take the
    label of its label (pointer jumping), which shortens long chains
    geometrically instead of one hop per round. It runs until no label
    changes; labels only ever fall, so it ends. Each round starts from the
    last one's checkpoint, so plans stay small however many rounds it takes.
    """
    turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = checkpointed(edges.select("src", "dst").unionByName(turned).distinct())
    labels = checkpointed(both.groupBy(F.col("src").alias("node")).agg(F.least("src", F.min("dst")).alias("component")))
    changed = True
    while changed:
        offers = both.join(labels, both["dst"] == labels["node"]).groupBy("src").agg(F.min("component").alias("offer"))
        lower = labels.join(offers, labels["node"] == offers["src"]).select(
            "node", F.col("component").alias("previous"), F.least("component", "offer").alias("component")
        )
        grand = labels.select(F.col("node").alias("_parent"), F.col("component").alias("_grand"))
        updated = checkpointed(
            lower.join(grand, lower["component"] == grand["_parent"]).select("node", "previous", F.least("component", "_grand").alias("component"))
        )
        changed = not updated.filter("component != previous").isEmpty()
        labels = updated.select("node", "component")
    return labels
