"""Connected components of an undirected edge list in few rounds.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") re-hang every vertex below the smallest
vertex it knows of.  The number of rounds grows with the logarithm of the
size of a component, not with its width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch


def _least_neighbours(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each vertex below its least neighbour."""
    arcs = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        arcs.where("v > u").join(_least_neighbours(arcs), "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each vertex and its smaller neighbours below the least of them."""
    arcs = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _least_neighbours(arcs)
    return (
        arcs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) of every vertex of an edge of two columns, where the
    component is the smallest vertex connected to it.

    Direction is ignored; self-links and edges with a null end are left out,
    so a vertex without another link gets no row.
    """
    first, second = edges.columns[:2]
    stars = edges.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u <> v")
    figures = [F.count("u").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum")]
    current, before, seen = None, None, None
    while current is None or seen != before:
        before = seen
        after, seen = scratch.write(_small_star(_large_star(stars)), "stars", figures)
        scratch.release(current)
        stars = current = after
    # Each vertex now hangs below the smallest one, which itself has no row yet.
    return current.union(current.select("v", "v").distinct()).toDF("id", "component")
