"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (``node``, ``component``) from links (``a``, ``b``).

    Each step joins every node to the neighbour (or itself) that comes first in a
    fresh random order and replaces links by links between the joined nodes.  That
    removes a constant share of the nodes, whatever the shape of the graph, and a
    node with very many links is reduced before the shuffle.  Ends when no link
    is left; ``component`` is one of the component's nodes.
    """
    edges = stage(links.select("a", "b").filter("a <> b").distinct(), "links")
    found, step = None, 0
    while edges.limit(1).count():
        order = F.xxhash64("b", F.lit(step))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min(F.struct(order.alias("rank"), "b")).alias("near"))
        own = F.struct(F.xxhash64("a", F.lit(step)).alias("rank"), F.col("a").alias("b"))
        joined = stage(near.select(F.col("a").alias("node"),
                                   F.least("near", own)["b"].alias("component")), "joined")
        to = joined.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = joined if found is None else stage(
            found.join(to, "component", "left")
            .select("node", F.coalesce("next", "component").alias("component")), "components")
        for end in ("a", "b"):
            edges = (edges.join(joined.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("component", end))
        edges = stage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .filter("a <> b").distinct(), "links")
        step += 1
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    return found
