"""Communities by voting: every vertex adopts the commonest label around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import Scratch
from .numbering import Numbered
from .slicing import SlicedEdges


def label_voting(graph: Graph, rounds: int = 5) -> DataFrame:
    """``(id, community)`` after ``rounds`` rounds in which all vertices vote at once.

    Labels start as the vertices' own ids.  In every round a vertex takes the
    label that most edges bring it from its neighbours, ignoring direction;
    parallel edges each have a vote, self-loops none.  Of equally frequent
    labels the smallest wins.  A vertex without neighbours keeps its id.

    Votes are counted per vertex and label before the winner is picked, both
    partly before their shuffles, so a hub's votes never meet in one task
    uncounted.
    """
    scratch = Scratch(graph.vertices.sparkSession, "communities")
    numbered = Numbered(graph, scratch)
    stored, _ = scratch.write(numbered.neighbours(), "neighbours")
    edges = SlicedEdges(stored, scratch, "neighbours", stored=stored)
    labels = numbered.vertices.select("id", F.col("id").alias("community"))
    before = None
    try:
        for _ in range(rounds):
            votes = edges.join(labels.withColumnRenamed("id", "src")).groupBy("dst", "community").agg(F.sum("copies").alias("n"))
            won = votes.groupBy("dst").agg(F.min(F.struct((-F.col("n")).alias("n"), "community")).alias("best"))
            # Vertices without neighbours get no vote and are added at the end.
            labels, _ = scratch.write(won.select(F.col("dst").alias("id"), F.col("best.community").alias("community")), "labels")
            scratch.release(before)
            before = labels
    finally:
        edges.release()
    every = numbered.vertices.join(labels, "id", "left").select("id", F.coalesce("community", "id").alias("community"))
    return numbered.named(every, "id", "community")
