"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; the component is its smallest node.

    Alternates two rewrites until nothing changes: link every larger neighbour of a node
    to the smallest of its neighbours, then every smaller one.  Both keep components as
    they are and shorten paths, so few rounds suffice even for long chains.  Each round
    needs only minima per node, so a node with very many links is pre-aggregated.
    """
    links = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v")
    links = stored(_oriented(links).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        links = stored(_link_smaller(_link_larger(links)), "links")


def _oriented(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link all larger neighbours of each node to its smallest neighbour (or itself)."""
    smallest = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
    # In an oriented link (u, v), u is a larger neighbour of v.
    moved = links.join(smallest, links.v == smallest.node, "left").select(
        "u", F.coalesce("low", "v").alias("v")
    )
    return moved.distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
    joined = links.join(smallest, links.u == smallest.node)
    moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
    return moved.unionByName(smallest.select(F.col("node").alias("u"), F.col("low").alias("v"))).distinct()
