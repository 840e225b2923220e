"""Graph jobs over edge DataFrames: reachability with hop counts and connected components.

Both iterate a frontier with joins.  Each round is materialised in the
shared checkpoint folder so lineage stays short, and the loop ends when a
round adds nothing (cycles therefore end too).  The number of rounds is the
graph's depth, not its size.  Results are materialised before the scratch
folder of the run is removed, so the returned DataFrame stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.storage.scratch import Scratch


def reachability(edges: DataFrame, max_hops: int | None = None, keep_self: bool = True) -> DataFrame:
    """Every (src, dst) pair joined by a path of one or more edges, with the shortest length.

    ``edges`` has columns ``src`` and ``dst``.  Only nodes with outgoing
    edges are followed, so a target without edges ends its path.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark)
    e = scratch.cut(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    reach = scratch.cut(e.withColumn("hops", F.lit(1)))
    frontier = reach
    hops = 1
    while max_hops is None or hops < max_hops:
        step = frontier.alias("f").join(e.alias("e"), F.col("f.dst") == F.col("e.src")).select(
            F.col("f.src").alias("src"), F.col("e.dst").alias("dst")
        ).distinct()
        new = scratch.cut(step.join(reach, ["src", "dst"], "left_anti").withColumn("hops", F.lit(hops + 1)))
        if new.isEmpty():
            break
        reach = scratch.cut(reach.unionByName(new))
        frontier = new
        hops += 1
    if not keep_self:
        reach = reach.where(F.col("src") != F.col("dst"))
    out = reach.select("src", "dst", F.col("hops").cast("int").alias("hops"))
    return _keep(spark, out, scratch)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its connected component (edges undirected).

    Min-label propagation: each round a node takes the least label among
    itself and its neighbours; rounds stop when no label changes.
    """
    spark = nodes.sparkSession
    scratch = Scratch(spark)
    n = nodes.select(F.col("node")).distinct()
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = scratch.cut(both.where(F.col("src") != F.col("dst")).distinct())
    labels = scratch.cut(n.select("node", F.col("node").alias("label")))
    while True:
        offered = labels.alias("l").join(both.alias("b"), F.col("l.node") == F.col("b.src")).select(
            F.col("b.dst").alias("node"), F.col("l.label").alias("label")
        )
        nxt = scratch.cut(labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        changed = nxt.alias("a").join(labels.alias("b"), "node").where(F.col("a.label") != F.col("b.label"))
        labels = nxt
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
    return _keep(spark, out, scratch)


def layers_of(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, layer_number``: 1 without a target among the nodes, else one more than the greatest of its targets.

    Nodes in a cycle, and those that lead to one, are left out.  Every round takes the
    nodes away whose targets are all gone.
    """
    spark = nodes.sparkSession
    scratch = Scratch(spark)
    rest = scratch.cut(nodes.select("node").distinct())
    among = edges.join(rest.select(F.col("node").alias("src")), "src", "left_semi").join(rest.select(F.col("node").alias("dst")), "dst", "left_semi")
    open_edges = scratch.cut(among.select("src", "dst").distinct())
    done, number = [], 0
    while True:
        number += 1
        ready = scratch.cut(rest.join(open_edges.select(F.col("src").alias("node")), "node", "left_anti"))
        if ready.isEmpty():
            break
        done.append(ready.withColumn("layer_number", F.lit(number)))
        rest = scratch.cut(rest.join(ready, "node", "left_anti"))
        open_edges = scratch.cut(open_edges.join(ready.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst"))
    out = spark.createDataFrame([], nodes.select("node").schema.add("layer_number", "integer"))
    for layer in done:
        out = out.unionByName(layer)
    return _keep(spark, out, scratch)


def _keep(spark, out: DataFrame, scratch: Scratch) -> DataFrame:
    """Checkpoint the result reliably, then drop the run's scratch rounds."""
    kept = out.checkpoint()
    scratch.close()
    return kept
