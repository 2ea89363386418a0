"""Core numbers: how deep each vertex sits in the dense part of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import Scratch
from .numbering import Numbered
from .slicing import SlicedEdges


def core_numbers(graph: Graph) -> DataFrame:
    """``(id, core)`` of every vertex, ignoring edge direction, repeated edges and self-loops.

    ``core`` is the largest k for which some set of vertices holds this one and
    gives each of its members at least k neighbours inside the set.

    Every vertex starts with its number of neighbours and then takes, round
    after round, the largest h for which h neighbours have at least h (Lü et
    al., "The H-index of a network node").  Numbers only fall, so the loop ends
    when their sum stays.  Neighbours are counted by number before they meet,
    which leaves a hub with at most about twice the square root of the edge
    count.  The rounds grow with the length of thin chains, not with the size
    of the dense parts.
    """
    scratch = Scratch(graph.vertices.sparkSession, "cores")
    numbered = Numbered(graph, scratch)
    stored, _ = scratch.write(numbered.neighbours().select("src", "dst"), "neighbours")
    edges = SlicedEdges(stored, scratch, "neighbours", stored=stored)
    total = [F.sum("core").alias("total")]
    higher = Window.partitionBy("dst").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, 0)
    try:
        degrees = stored.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core"))
        cores, now = scratch.write(degrees, "cores", total)
        before = None
        while now != before:
            before = now
            heard = edges.join(cores.withColumnRenamed("id", "src")).groupBy("dst", "core").agg(F.count(F.lit(1)).alias("n"))
            held = heard.select("dst", F.least("core", F.sum("n").over(higher)).alias("h"))
            after, now = scratch.write(held.groupBy(F.col("dst").alias("id")).agg(F.max("h").alias("core")), "cores", total)
            scratch.release(cores)
            cores = after
    finally:
        edges.release()
    every = numbered.vertices.join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
    return numbered.named(every, "id")
