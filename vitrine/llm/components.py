"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import cut_lineage, release


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links`` (``a``, ``b``: long) can reach.

    Returns a staged table with ``node`` and ``component``.  The large-star
    step links every neighbour above a node to the least of its neighbourhood,
    the small-star step does the same for those below.  Alternating both turns
    each component into one star in a logarithmic number of rounds, and no
    task ever holds a node's neighbours together.
    """
    edges = cut_lineage(links.select("a", "b").filter("a != b").distinct())
    before = None
    while True:
        starred = cut_lineage(_star(_star(edges, large=True), large=False))
        release(edges)
        edges = starred
        # Equal edge sets have equal counts and equal sums of edge hashes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Each edge now runs from a node to the least one of its component.
    nodes = cut_lineage(edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
    release(edges)
    return nodes


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step; edges come out as (larger node, smaller node)."""
    if large:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    if large:
        return moved.filter("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()
