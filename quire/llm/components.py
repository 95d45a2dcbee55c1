"""Connected components of a graph given as a table of links.

Large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014): every round rewires links towards the smallest neighbour until each
component is a star around its smallest node. Only the smallest neighbour of each node
is aggregated, so a node with very many links is never gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (two columns of one comparable type) to ``node, component``.

    ``component`` is the smallest node reachable. Links with a null end and links from
    a node to itself are ignored, repeated links count once; nodes without links are
    not returned, and an empty table gives an empty result.
    """
    a, b = links.columns[:2]
    stars = settled(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    before, now = None, _state(stars)
    while now != before:
        stars = settled(_small_star(_large_star(stars)))
        before, now = now, _state(stars)
    return stars


def _state(stars: DataFrame):
    """Count and order-free checksum of the links; equal after a round only at the fixed point."""
    return stars.agg(
        F.count("*"), F.bit_xor(F.xxhash64("node", "component")), F.sum(F.xxhash64("component", "node") % (1 << 31))
    ).first()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    ways = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = ways.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
    return (
        ways.where("component > node")
        .join(least, "node")
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the smallest of them."""
    least = links.groupBy("node").agg(F.min("component").alias("least"))
    moved = links.join(least, "node").where("component != least")
    return (
        moved.select(F.col("component").alias("node"), F.col("least").alias("component"))
        .unionByName(least.withColumnRenamed("least", "component"))
        .distinct()
    )
