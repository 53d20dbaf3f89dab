"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcube.llm.tables import stored


def _with_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with ``low``, the least of u and all its neighbours."""
    low = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return pairs.join(low, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them. Edges point from larger to smaller."""
    near = _with_least(edges)
    return (
        near.select(F.col("v").alias("u"), F.col("low").alias("v"))
        .union(near.select("u", F.col("low").alias("v")))
        .where("u > v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (two id columns); component is the least id reachable.

    Alternates two steps that replace a node's links by links to the least
    node near it, until every component is a star around its least node. The
    number of rounds grows with the logarithm of the longest path. Each round
    is written to the shared folder, so that lineage and recovery stay short.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    before, seal = None, F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    edges = stored(edges, "links")
    while before != (now := edges.agg(seal).first()[0]):
        before = now
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
