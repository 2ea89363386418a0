"""Shortest-path trees, and how often each edge is used by shortest paths.

The least-cost paths from one source, with ties broken as in
:mod:`graphloom.operators.paths`, form a tree: the path to a vertex is the path
to its parent and one more edge.  The tree holds one row per vertex, whatever
the length of the paths, and sums over all paths are sums over subtrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import Scratch
from .paths import require_sources, usable_edges, vertex_bound
from .propagation import propagate


def path_trees(graph: Graph, sources: DataFrame, weight: str = "weight", scratch: Scratch | None = None) -> DataFrame:
    """``(origin, id, cost, hops, parent, weight)`` for each origin in ``sources.id`` and
    each vertex it reaches.

    ``parent`` is the vertex before ``id`` on its path and ``weight`` that of the
    edge between them; both are null for the origin itself.

    Costs and hops come first, for all origins in one loop.  An edge that
    explains both of them at its end may be on a path.  Where several such
    edges meet, the path with the smallest ids from the start on wins, so
    vertices are then ranked by their paths, one hop after the other: the
    order of two paths is that of their parents' paths, then of their own ids.
    """
    spark = graph.vertices.sparkSession
    scratch = scratch or Scratch(spark, "path-trees")
    require_sources(graph, sources)
    edges, _ = scratch.write(usable_edges(graph, weight).groupBy("src", "dst").agg(F.min("weight").alias("weight")), "edges")
    zero = F.struct(F.lit(0).cast("bigint").alias("cost"), F.lit(0).alias("hops"))
    seeds = sources.select(F.col("id").alias("origin")).distinct().select("origin", F.col("origin").alias("id"), zero.alias("value"))
    best = propagate(
        edges, seeds, lambda v: F.struct((v["cost"] + F.col("weight")).alias("cost"), (v["hops"] + 1).alias("hops")),
        keys=("origin",), max_rounds=vertex_bound(graph), scratch=scratch, cycle_error="a negative cycle is reachable from an origin",
    ).select("origin", "id", "value.cost", "value.hops")
    start = best.select("origin", F.col("id").alias("src"), F.col("cost").alias("_cost"), F.col("hops").alias("_hops"))
    end = best.withColumnRenamed("id", "dst")
    tight = edges.join(start, "src").join(end, ["origin", "dst"]).where("_cost + weight = cost AND _hops + 1 = hops")
    folder = scratch.new_path("tight")
    tight.select("origin", "src", "dst", "cost", "weight", "hops").write.partitionBy("hops").parquet(folder)
    tight = spark.read.schema("origin {0}, src {0}, dst {0}, cost bigint, weight bigint, hops int".format(
        best.schema["id"].dataType.simpleString())).parquet(folder)

    empty = F.lit(None)
    level, _ = scratch.write(
        seeds.select("origin", "id", F.lit(0).cast("bigint").alias("cost"), F.lit(0).alias("hops"), empty.cast(best.schema["id"].dataType).alias("parent"),
                     empty.cast("bigint").alias("weight"), F.lit(0).cast("bigint").alias("rank")), "level")
    levels, hops = [level], 0
    while True:
        hops += 1
        before = level.select("origin", F.col("id").alias("src"), "rank")
        chosen = tight.where(F.col("hops") == hops).join(before, ["origin", "src"]).groupBy("origin", F.col("dst").alias("id")).agg(
            F.min(F.struct("rank", "src", "cost", "weight")).alias("by"))
        ranked = chosen.orderBy("by.rank", "id").select(
            "origin", "id", "by.cost", F.lit(hops).alias("hops"), F.col("by.src").alias("parent"), "by.weight",
            F.monotonically_increasing_id().alias("rank"))
        level, found = scratch.write(ranked, "level", [F.count(F.lit(1)).alias("n")])
        if not found["n"]:
            break
        levels.append(level)
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.union(level)
    return tree.drop("rank")


def subtree_sizes(tree: DataFrame, scratch: Scratch) -> DataFrame:
    """``(origin, id, parent, weight, size)``: the number of vertices whose path holds ``id``.

    Sums are passed up in doubling steps: a vertex first hands its sum to its
    parent, then to the one two steps up, then four, so the rounds grow with
    the logarithm of the tree's depth.
    """
    count = [F.count("above").alias("n")]
    state, found = scratch.write(
        tree.select("origin", "id", "parent", "weight", F.col("parent").alias("above"), F.lit(1).cast("bigint").alias("size")), "sizes", count)
    while found["n"]:
        given = state.where("above IS NOT NULL").groupBy("origin", F.col("above").alias("id")).agg(F.sum("size").alias("more"))
        # Those directly below an origin have no one further up.
        up = state.where("above IS NOT NULL").select("origin", F.col("id").alias("above"), F.col("above").alias("next"))
        moved = state.join(given, ["origin", "id"], "left").join(up, ["origin", "above"], "left").select(
            "origin", "id", "parent", "weight", F.col("next").alias("above"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"))
        after, found = scratch.write(moved, "sizes", count)
        scratch.release(state)
        state = after
    return state.drop("above")


def edge_usage(graph: Graph, sources: DataFrame, weight: str = "weight") -> DataFrame:
    """``(src, dst, weight, journeys)``: how many shortest paths from the origins in
    ``sources.id`` to all vertices they reach contain each edge.

    Parallel edges are one, with the smallest weight.  Unused edges have no row.
    """
    scratch = Scratch(graph.vertices.sparkSession, "edge-usage")
    sizes = subtree_sizes(path_trees(graph, sources, weight, scratch), scratch)
    return sizes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("src"), F.col("id").alias("dst")).agg(
        F.min("weight").alias("weight"), F.sum("size").alias("journeys"))
