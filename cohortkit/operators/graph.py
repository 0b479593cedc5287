"""Connected components of a graph, computed with joins and aggregates.

Each round contracts the graph.  Nodes get a fresh random order, every node
takes the first node within two steps of itself as its representative, and
the edges are redrawn between representatives.  Whatever the shape of the
graph and the order of its ids, a constant share of the nodes disappears in
each round on average, so the number of rounds grows with the logarithm of
the largest component and the total work stays proportional to the edges.  A
hub with all its neighbours contracts in a single round.

The rounds' representatives are then followed from the last round back to the
first.  Every round is written as Parquet under the session's checkpoint
folder and read back, which cuts the lineage: a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.runtime import work_dir


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of a link between two different nodes.

    ``links`` holds one row per link, in either direction, repeated or not;
    links with a null end or from a node to itself are ignored.  ``component``
    is the smallest node that can be reached.
    """
    spark = links.sparkSession
    root = work_dir(spark, "components")
    ends = F.array(F.struct(F.col(a).alias("v"), F.col(b).alias("w")), F.struct(F.col(b).alias("v"), F.col(a).alias("w")))
    edges = _stored(links.where(F.col(a) != F.col(b)).select(F.inline(ends)).distinct(), f"{root}/edges-000")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        number = len(rounds)
        first = _stored(_representatives(edges, number), f"{root}/round-{number:03d}")
        rounds.append(first)
        left, right = first.toDF("v", "new_v"), first.toDF("w", "new_w")
        redrawn = edges.join(left, "v").join(right, "w").where(F.col("new_v") != F.col("new_w"))
        edges = _stored(redrawn.select(F.col("new_v").alias("v"), F.col("new_w").alias("w")).distinct(), f"{root}/edges-{number + 1:03d}")
    if not rounds:
        return edges.select(F.col("v").alias("node"), F.col("w").alias("component"))
    labels = rounds.pop()
    while rounds:
        later = labels.toDF("rep", "last")
        labels = rounds.pop().join(later, "rep", "left").select("v", F.coalesce("last", "rep").alias("rep"))
    labels = _stored(labels, f"{root}/labels")
    smallest = labels.groupBy("rep").agg(F.min("v").alias("component"))
    return labels.join(smallest, "rep").select(F.col("v").alias("node"), "component")


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node with a key; nodes that share a key are linked.

    Each key links its nodes to the smallest of them, so a busy key gives one
    link per node and never all pairs.  Rows with a null node or key are ignored.
    """
    usable = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where(F.col("n").isNotNull() & F.col("k").isNotNull())
    usable = _stored(usable.distinct(), f"{work_dir(edges.sparkSession, 'links')}/links")
    hubs = usable.groupBy("k").agg(F.min("n").alias("hub"), F.count(F.lit(1)).alias("nodes")).where(F.col("nodes") > 1)
    found = linked_components(usable.join(hubs, "k"), "n", "hub")
    nodes = usable.select(F.col("n").alias("node")).distinct()
    return nodes.join(found, "node", "left").select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _representatives(edges: DataFrame, number: int) -> DataFrame:
    """``(v, rep)``: the node that comes first, in this round's order, among v and all within two steps."""

    def order(column: str) -> Column:
        return F.xxhash64(F.lit(number), column)

    near = edges.unionByName(edges.select("v", F.col("v").alias("w")).distinct())
    nearest = near.groupBy("v").agg(F.min_by("w", order("w")).alias("rep"))
    through = nearest.select(F.col("v").alias("w"), "rep")
    return near.join(through, "w").groupBy("v").agg(F.min_by("rep", order("rep")).alias("rep"))
