"""The cheapest edges that keep a graph connected (minimum spanning forest)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from .components import connected_components


def spanning_forest(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """``(a, b, weight)``: the cheapest set of edges that joins all vertices that ``edges`` join.

    ``edges`` has the columns ``src``, ``dst`` and ``weight``; direction is
    ignored, and rows with a null or with equal ends are left out.  ``a`` is the
    smaller end.  Edges are ordered by weight, ``a`` and ``b``, which makes the
    result unique.

    In each round (Boruvka's algorithm) every part of the graph picks its first
    edge to another part, the parts joined by picks become one, and edges
    within a part are dropped, as are all but the first between two parts.  The
    number of parts at least halves in each round.  A part's first edge is an
    aggregate that is partly combined before its shuffle, so giant parts are no
    hot keys.
    """
    scratch = Scratch(edges.sparkSession, "spanning")
    ends = edges.where(f"src <> dst AND `{weight}` IS NOT NULL").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), F.col(weight).alias("weight"))
    first = ends.groupBy("a", "b").agg(F.min("weight").alias("weight"))
    count = [F.count(F.lit(1)).alias("n")]
    left, found = scratch.write(
        first.select(F.col("a").alias("u"), F.col("b").alias("v"), F.struct("weight", "a", "b").alias("edge")), "between", count)
    picked = []
    while found["n"]:
        offers = left.select(F.explode(F.array("u", "v")).alias("part"), "u", "v", "edge")
        picks = offers.groupBy("part").agg(F.min(F.struct("edge", "u", "v")).alias("pick")).select("pick.*").distinct()
        picks, _ = scratch.write(picks, "picks")
        picked.append(picks)
        joined = connected_components(picks.select("u", "v"), scratch)
        u, v = (joined.select(F.col("id").alias(end), F.col("component").alias(f"{end}_in")) for end in "uv")
        moved = left.join(u, "u").join(v, "v").where("u_in <> v_in").groupBy(
            F.least("u_in", "v_in").alias("u"), F.greatest("u_in", "v_in").alias("v")).agg(F.min("edge").alias("edge"))
        after, found = scratch.write(moved, "between", count)
        scratch.release(left)
        left = after
    if not picked:
        return left.select("edge.a", "edge.b", "edge.weight")
    kept = picked[0]
    for picks in picked[1:]:
        kept = kept.union(picks)
    return kept.select("edge.a", "edge.b", "edge.weight")
