"""Connected components by alternating large-star and small-star steps.

Each step is a group-by for the smallest neighbour and a join back to the links, so a node
with very many links is combined in parts and never gathered in one task. Links turn into
stars around the smallest member in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them. Links have u > v."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _oriented(links: DataFrame) -> DataFrame:
    a, b = links.columns[:2]
    return links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))


def _labels(stars: DataFrame) -> DataFrame:
    """Each node with the smallest node that it is tied to; a node may come more than once."""
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))


def partial_components(links: DataFrame, rounds: int = 2) -> DataFrame:
    """`node` and `component` after a fixed number of rounds.

    Nodes with one label are connected, but connected nodes may still have different labels.
    """
    found = _oriented(links)
    for _ in range(rounds):
        found = stored(_small_star(_large_star(found)), "links")
    return _labels(found).groupBy("node").agg(F.min("component").alias("component"))


def connected_components(links: DataFrame) -> DataFrame:
    """Node and smallest node reachable, for every node that is linked to a smaller one.

    `links` has two columns of one orderable type, in any direction and with any repeats.
    Links with a null end and links of a node to itself are ignored. Returns `node` and
    `component`; the smallest node of a component has no row of its own.
    """
    found = stored(_oriented(links), "links")
    state = _state(found)
    while state[0]:
        found = stored(_small_star(_large_star(found)), "links")
        after = _state(found)
        if after == state:
            break
        state = after
    return _labels(found)
