"""Connected components of an edge list, by alternating star steps.

A *large-star* step links every larger neighbour of a node to the least node of
its neighbourhood; a *small-star* step does the same for the smaller ones.
Alternating them turns every component into a star around its least node in a
logarithmic number of rounds, however long its chains are.

A neighbourhood is never gathered: its least member is a partial aggregate, and
the edges meet it in a join whose skewed keys Spark may split.  Each round is
saved in the shared folder, so lineage stays short and a lost executor repeats
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.sources.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    return (
        both.filter(F.col("b") > F.col("a"))
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (
        edges.join(least, "a")
        .filter(F.col("b") != F.col("m"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    )
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges: one row for the driver."""
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every linked node: the least node it can reach.

    ``left`` and ``right`` name the two ends of an edge, of one orderable type.
    Edges with a null end and self-loops link nothing and are ignored; a node
    without any other link has no row.
    """
    a, b = F.col(left), F.col(right)
    current = saved(
        edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "components",
    )
    state = _state(current)
    while state[0]:
        current = saved(_small_star(_large_star(current)), "components")
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
