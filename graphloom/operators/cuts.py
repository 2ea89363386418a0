"""Single points of failure: vertices that every path from a source must pass.

A vertex x cuts off y when each path from the source to y passes through x.
The vertices that cut off y form a chain, so all chains together form a tree
below the source.  :func:`cut_tree` finds it by correcting a search tree:

* In the search tree (one shortest path to each vertex), every vertex that cuts
  off y lies above y, and perhaps others too.
* A vertex that can be entered from several places moves up below the last
  vertex that all of these places have above them.  All vertices move at once.
  No vertex that really cuts off another ever leaves its place above it.
* When nothing moves, only real cuts are left above each vertex.

Each vertex holds its way down the tree as an array, so the last common vertex
of many ways is that of the smallest and the largest array, which Spark finds
with two partly combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import Scratch
from .paths import _require_vertex, usable_edges
from .propagation import propagate
from .slicing import SlicedEdges


def _search_tree(edges: DataFrame, source, scratch: Scratch) -> DataFrame:
    """``(id, way)``: the vertices on a path with the fewest edges from the source, both ends included."""
    id_type = edges.schema["src"].dataType
    start = F.lit(source).cast(id_type)
    seeds = scratch.spark.range(1).select(
        start.alias("id"), F.struct(F.lit(0).alias("hops"), F.array(start).alias("way")).alias("value"))

    def offer(v):
        return F.struct((v["hops"] + 1).alias("hops"), F.array_append(v["way"], F.col("dst")).alias("way"))

    return propagate(edges, seeds, offer, scratch=scratch).select("id", F.col("value.way").alias("way"))


def _moves(edges: SlicedEdges, tree: DataFrame) -> DataFrame:
    """``(id, up)``: vertices whose parent is too low, with the place of the right one on their way."""
    entered = edges.join(tree.select(F.col("id").alias("src"), "way")).select(F.col("dst").alias("id"), "way")
    above = tree.where(F.size("way") > 1).select("id", F.slice("way", 1, F.size("way") - 1).alias("way"))
    ends = entered.union(above).groupBy("id").agg(F.min("way").alias("low"), F.max("way").alias("high"))
    apart = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False)
    up = F.when(apart == 0, F.size("low")).otherwise(apart - 1).cast("int")
    return ends.select("id", up.alias("up")).join(tree, "id").where(F.col("up") < F.size("way") - 1).select("id", "up")


def _moved(tree: DataFrame, moves: DataFrame) -> DataFrame:
    """The tree after all moves: each way skips what lies between a moved vertex and its new parent."""
    places = tree.select(F.col("id").alias("below"), F.posexplode("way").alias("at", "id"))
    jumps = places.join(moves, "id").groupBy(F.col("below").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("at") + 1, "up"))).alias("jumps"))
    empty = F.slice("way", 1, 0)

    def step(state, at):
        on_way = F.array_append(state["kept"], F.get("way", at - 1))
        next_up = F.coalesce(F.try_element_at("jumps", at), at - 1)
        return F.struct(F.when(at == state["next"], on_way).otherwise(state["kept"]).alias("kept"),
                        F.when(at == state["next"], next_up).otherwise(state["next"]).alias("next"))

    walked = F.aggregate(F.sequence(F.size("way"), F.lit(1)), F.struct(empty.alias("kept"), F.size("way").alias("next")),
                         step, lambda state: F.reverse(state["kept"]))
    return tree.join(jumps, "id", "left").select("id", F.when(F.col("jumps").isNull(), F.col("way")).otherwise(walked).alias("way"))


def cut_tree(graph: Graph, source) -> DataFrame:
    """``(id, way)`` of every vertex that ``source`` reaches: the source, all vertices
    that cut it off in order, and the vertex itself."""
    _require_vertex(graph, [source])
    scratch = Scratch(graph.vertices.sparkSession, "cuts")
    links, _ = scratch.write(
        usable_edges(graph, None).where((F.col("src") != F.col("dst")) & (F.col("dst") != F.lit(source))).distinct(), "links")
    tree = _search_tree(links, source, scratch)
    edges = SlicedEdges(links, scratch, "links", stored=links)
    try:
        while True:
            moves, found = scratch.write(_moves(edges, tree), "moves", [F.count(F.lit(1)).alias("n")])
            if not found["n"]:
                return tree
            after, _ = scratch.write(_moved(tree, moves), "tree")
            scratch.release(tree)
            scratch.release(moves)
            tree = after
    finally:
        edges.release()


def cut_off_counts(graph: Graph, source) -> DataFrame:
    """``(id, cut_off)``: how many others each vertex cuts off from ``source``.

    Only vertices that cut off at least one other have a row, and the source has none."""
    between = F.slice("way", 2, F.greatest(F.size("way") - 2, F.lit(0)))
    return cut_tree(graph, source).select(F.explode(between).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("cut_off"))
