"""Exact connected groups of alike items, from groups of items that may be alike."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.scratch import Scratch
from cohortkit.operators.graph import linked_components
from cohortkit.operators.ranking import top_k_per_group

#: Pivots of each hub: one in the first round, then so many times as many in each round, up to a limit.
PIVOTS, MOST_PIVOTS = 64, 4096


def link_groups(members: DataFrame, links: DataFrame, alike: Callable[[DataFrame, DataFrame], DataFrame], scratch: Scratch) -> DataFrame:
    """`(node, component)` for all items that are linked, over any chain.

    `members` has `(hub, id)` and any columns that `alike` needs: only items that share a hub can be
    alike. `links` has the links `(a, b)` known so far.

    In each round some items of every hub are its pivots, the best linked first. `alike(pivots, others)`
    compares them with the hub's items that are in another component, and returns new links `(a, b)`;
    both tables have the columns of `members` and `component`. It ends when all items of hubs that are
    still apart have been pivots, so no link is lost, and groups that are alike are never expanded into
    all their pairs.
    """
    tried, number, components = None, 0, linked_components(links)
    while True:
        groups = members.join(components.withColumnRenamed("node", "id"), "id", "left").select(*members.columns, F.coalesce("component", "id").alias("component"))
        apart = groups.groupBy("hub").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
        groups = scratch.store(groups.join(apart.select("hub"), "hub", "left_semi").select(groups.columns), f"apart-{number}")
        degrees = links.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("links"))
        waiting = groups.join(degrees, "id", "left").withColumn("links", F.coalesce("links", F.lit(0)))
        waiting = waiting if tried is None else waiting.join(tried, ["hub", "id"], "left_anti")
        most = min(PIVOTS**number, MOST_PIVOTS)
        pivots = scratch.store(top_k_per_group(waiting, ["hub"], [F.desc("links"), F.asc("id")], most, "rank", bucket_by="id").select(groups.columns), f"pivots-{number}")
        if pivots.isEmpty():
            return components
        found = scratch.store(alike(pivots, groups.join(pivots.select("hub").distinct(), "hub", "left_semi").select(groups.columns)), f"links-{number}")
        done = pivots.select("hub", "id")
        tried, number = done if tried is None else tried.unionByName(done), number + 1
        if not found.isEmpty():
            links = links.unionByName(found).unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
            components = linked_components(links)
