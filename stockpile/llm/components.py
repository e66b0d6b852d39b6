"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.workspace import Workspace


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of ``links (a, b)``; the id is the smallest node reachable.

    Every turn each node joins the neighbour, or itself, that comes first in a
    random order of the turn, and the links are redrawn between the joined
    nodes, until none are left. The number of turns grows with the logarithm
    of the longest chain. All steps are joins and partial aggregations of
    written tables, so a node with very many links is split across tasks.
    """
    links = work.keep(ordered(links), "links")
    labels, turn = None, 0
    while labels is None or not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("node")))
        nearest = both.groupBy("a").agg(first.alias("near"))
        stays = F.xxhash64("a", F.lit(turn)) < F.col("near.rank")
        joins = work.keep(
            nearest.select(F.col("a").alias("old"), F.when(stays, F.col("a")).otherwise(F.col("near.node")).alias("new")),
            "joined-nodes",
        )
        if labels is None:
            labels = joins.select(F.col("old").alias("node"), F.col("new").alias("root"))
        else:
            moved = labels.join(joins, labels.root == joins.old, "left")
            labels = moved.select("node", F.coalesce("new", "root").alias("root"))
        redrawn = links.join(joins.select(F.col("old").alias("a"), F.col("new").alias("x")), "a")
        redrawn = redrawn.join(joins.select(F.col("old").alias("b"), F.col("new").alias("y")), "b")
        links = work.keep(ordered(redrawn.select(F.col("x").alias("a"), F.col("y").alias("b"))), "links")
        turn += 1
    labels = labels if turn == 1 else work.keep(labels, "labels")
    smallest = work.keep(labels.groupBy("root").agg(F.min("node").alias("component_id")), "smallest")
    return work.keep(labels.join(smallest, "root").select("node", "component_id"), "components")


def ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller node first, without loops."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
