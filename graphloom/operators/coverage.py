"""Choosing few vertices that together are followed by as many others as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import Scratch
from .numbering import Numbered


def widest_reach(graph: Graph, k: int = 50, pool: int = 1000) -> DataFrame:
    """``(position, id, followers, new_followers, reached)`` of ``k`` vertices, chosen one by one.

    Followers of a vertex are the others with an edge to it.  Each choice is the
    vertex with the most followers who follow no earlier choice (``new_followers``;
    of equals the smallest id), and ``reached`` sums these up.  Fewer than
    ``k`` rows come back when nobody is left to reach.

    New followers only become fewer with every choice.  So after one count over
    all edges, the ``pool`` best vertices are looked at alone for as long as their
    best still beats the count of the first one outside.  Their followers are kept
    as sets of pool members with the number of followers who follow just that set.
    Then the next pool is counted.  ``pool`` changes the time taken, never the result.
    """
    spark = graph.vertices.sparkSession
    scratch = Scratch(spark, "coverage")
    numbered = Numbered(graph, scratch)
    links, _ = scratch.write(numbered.links(), "links")
    chosen: list[tuple[int, int]] = []
    while len(chosen) < k:
        ids = [vertex for vertex, _ in chosen]
        informed = links.where(F.col("dst").isin(ids)).select("src").distinct()
        left = links.join(informed, "src", "left_anti") if ids else links
        counts = left.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
        best = [(-r["n"], r["dst"]) for r in counts.orderBy(F.desc("n"), "dst").limit(pool + 1).collect()]
        if not best:
            break
        outside = best[pool] if len(best) > pool else None
        members = spark.createDataFrame([(vertex,) for _, vertex in best[:pool]], "dst long")
        sets = left.join(F.broadcast(members), "dst").groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("follows"))
        sets, _ = scratch.write(sets.groupBy("follows").agg(F.count(F.lit(1)).alias("n")), "sets")
        first, picked = best[0], []
        while first and len(chosen) < k and (outside is None or first < outside):
            chosen.append((first[1], -first[0]))
            picked.append(F.lit(first[1]))
            open_ = sets.where(~F.arrays_overlap("follows", F.array(*picked)))
            gains = open_.select(F.explode("follows").alias("dst"), "n").groupBy("dst").agg(F.sum("n").alias("n"))
            top = gains.orderBy(F.desc("n"), "dst").first()
            first = top and (-top["n"], top["dst"])
        scratch.release(sets)
    rows, reached = [], 0
    for position, (vertex, new) in enumerate(chosen, 1):
        reached += new
        rows.append((position, vertex, new, reached))
    table = spark.createDataFrame(rows, "position int, id long, new_followers long, reached long")
    followers = links.join(F.broadcast(table.select(F.col("id").alias("dst"))), "dst").groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("followers"))
    found = table.join(followers, "id").select("position", "id", "followers", "new_followers", "reached")
    return numbered.named(found, "id").orderBy("position")
