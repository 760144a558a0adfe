"""Graph traversals over who-added-whom edges, as iterated DataFrame joins.

Each round is one distributed join and aggregate; the driver only counts
how many labels changed.  State is checkpointed every round to the
session's checkpoint folder, so lineage stays one round deep and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultforge.context import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label, until a round changes nothing.  The number of rounds grows with
    the logarithm of the component diameter rather than the diameter itself.
    Returns ``node, component``.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label", F.lit(None).cast("long").alias("own"))
        own = labels.select("node", "label", F.col("label").alias("own"))
        near = own.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"), F.max("own").alias("own")).checkpoint()
        target = near.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = near.join(target, "label").select("node", F.col("next").alias("label"), (F.col("next") < F.col("own")).alias("moved")).checkpoint()
        if new.where("moved").isEmpty():
            return new.select("node", F.col("label").alias("component"))
        labels = new.select("node", "label")


def bfs_depths(edges: DataFrame, roots: DataFrame, key: str = "group_id") -> DataFrame:
    """Fewest hops from each root, per ``key``, over directed edges.

    ``edges`` has ``key, src, dst``; ``roots`` has ``key, node``.  Returns
    ``key, node, depth`` for every node reachable with depth 1 or more;
    roots are depth 0 and are not returned.  Each round joins the frontier
    to the edges and removes nodes already reached.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(key, "src", "dst").distinct().checkpoint()
    frontier = roots.select(key, "node").distinct()
    reached = frontier.withColumn("depth", F.lit(0)).checkpoint()
    depth = 0
    while True:
        depth += 1
        step = frontier.join(e.withColumnRenamed("src", "node"), [key, "node"]).select(key, F.col("dst").alias("node"))
        new = step.distinct().join(reached.select(key, "node"), [key, "node"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new.withColumn("depth", F.lit(depth))).checkpoint()
        frontier = new
    return reached.where(F.col("depth") >= 1)
