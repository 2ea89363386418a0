"""What the neighbours of a vertex have in common: similar vertices, suggestions, triangles.

All three look at pairs of edges that meet in a vertex.  A vertex with many
edges has far more such pairs than edges, so :func:`pairs_through` spreads the
pairs of a hub over a grid of tasks.  Pairs are counted in an aggregate that
is partly combined before its shuffle, and only the best few per vertex are
kept, again partly before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import Scratch
from .numbering import Numbered

# Pairs that one task may build for one meeting vertex.
GRID_PAIRS = 1 << 24
# Pairs that one task counts on average.
TASK_PAIRS = 1 << 22
# Targets in one list, on average at most.
LISTED = 1 << 10


def pairs_through(left: DataFrame, right: DataFrame, scratch: Scratch, limit: int = GRID_PAIRS) -> DataFrame:
    """``(via, a, c)`` for every row ``(via, a)`` of ``left`` and ``(via, c)`` of ``right``.

    A ``via`` with more than ``limit`` pairs gets a grid of g times g cells:
    each left row is in one line of cells and each right row in one column, so
    a cell builds about ``limit`` pairs.  Only such hubs are listed in the grid
    table, which is written and so has a known size.
    """
    n, m = (df.groupBy("via").agg(F.count(F.lit(1)).alias(c)) for df, c in ((left, "n"), (right, "m")))
    # As a double, since the product of two large counts may leave 64 bits.
    pairs = F.col("n").cast("double") * F.col("m")
    cells = n.join(m, "via").where(pairs > limit).select("via", F.ceil(F.sqrt(pairs / limit)).cast("int").alias("g"))
    grid, found = scratch.write(cells, "grid", [F.count(F.lit(1)).alias("hubs")])
    if not found["hubs"]:
        return left.join(right, "via").select("via", "a", "c")
    g = F.coalesce("g", F.lit(1))
    every = F.explode(F.sequence(F.lit(0), g - 1))
    lines = left.join(grid, "via", "left").select("via", "a", F.pmod(F.xxhash64("a"), g).cast("int").alias("i"), every.alias("j"))
    columns = right.join(grid, "via", "left").select("via", "c", F.pmod(F.xxhash64("c"), g).cast("int").alias("j"), every.alias("i"))
    return lines.join(columns, ["via", "i", "j"]).select("via", "a", "c")


def best_per_vertex(rows: DataFrame, vertex: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each vertex in ``order``, with their ``position`` from 1.

    Spark drops rows beyond ``k`` before it shuffles them."""
    place = F.row_number().over(Window.partitionBy(vertex).orderBy(*order))
    return rows.withColumn("position", place).where(F.col("position") <= k)


def similar_by_inlinks(graph: Graph, k: int = 10, limit: int = GRID_PAIRS) -> DataFrame:
    """``(id, position, related_id, shared, similarity)``: the ``k`` vertices most similar to each.

    ``shared`` counts the vertices that link to both, and ``similarity`` is
    their share of those that link to at least one of them.  Repeated edges
    count once and self-loops never.  Ties are ordered by ``related_id``.

    Each link carries the list of its source's targets to its own target, which so
    gets all that are linked beside it and counts them where they arrive.  Pairs of
    vertices never move as rows.
    """
    scratch = Scratch(graph.vertices.sparkSession, "similar")
    numbered = Numbered(graph, scratch)
    links, _ = scratch.write(numbered.links(), "links")
    size = links.groupBy("dst").agg(F.count(F.lit(1)).cast("int").alias("n"))
    targets, _ = scratch.write(links.join(size, "dst").select(F.col("src").alias("via"), F.struct(F.col("dst").alias("id"), "n").alias("a")), "targets")
    fans = targets.groupBy("via").agg(F.count(F.lit(1)).alias("fan"))
    pairs = fans.agg(F.sum(F.col("fan").cast("double") * F.col("fan"))).first()[0] or 0.0
    # Long lists are cut, so that no row grows with a hub.
    part = F.pmod(F.xxhash64("a.id"), F.ceil(F.col("fan") / LISTED))
    lists = targets.join(fans, "via").groupBy("via", part.alias("part")).agg(F.collect_list("a").alias("all")).select(
        "via", F.struct(F.transform("all", lambda x: x["id"]).alias("ids"), F.transform("all", lambda x: x["n"]).alias("ns")).alias("c"))
    parts = max(int(scratch.spark.conf.get("spark.sql.shuffle.partitions")), int(pairs / TASK_PAIRS) + 1)
    met = pairs_through(targets, lists, scratch, limit).select("a.id", "a.n", "c.ids", "c.ns").repartition(parts, "id")
    beside = met.select("id", "n", F.inline(F.arrays_zip("ids", "ns")).alias("related_id", "m")).where("id <> related_id")
    shared = beside.groupBy("id", "n", "related_id", "m").agg(F.count(F.lit(1)).alias("shared"))
    scored = shared.select("id", "related_id", "shared", (F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))).alias("similarity"))
    best = best_per_vertex(scored, "id", [F.desc("similarity"), F.asc("related_id")], k)
    return numbered.named(best, "id", "related_id").select("id", "position", "related_id", "shared", "similarity")


def suggested_links(graph: Graph, k: int = 10, limit: int = GRID_PAIRS) -> DataFrame:
    """``(id, position, suggested_id, common)``: whom each vertex could link to next.

    Candidates are linked by vertices that ``id`` links to (``common`` of them),
    but not yet by ``id`` itself.  Each vertex gets the ``k`` candidates with the
    highest ``common``; ties are ordered by ``suggested_id``.
    """
    scratch = Scratch(graph.vertices.sparkSession, "suggestions")
    numbered = Numbered(graph, scratch)
    links, _ = scratch.write(numbered.links(), "links")
    first = links.select(F.col("dst").alias("via"), F.col("src").alias("a"))
    second = links.select(F.col("src").alias("via"), F.col("dst").alias("c"))
    met = pairs_through(first, second, scratch, limit).where("a <> c")
    common = met.groupBy("a", "c").agg(F.count(F.lit(1)).alias("common"))
    known = links.select(F.col("src").alias("a"), F.col("dst").alias("c"))
    fresh = common.join(known, ["a", "c"], "left_anti").select(F.col("a").alias("id"), F.col("c").alias("suggested_id"), "common")
    best = best_per_vertex(fresh, "id", [F.desc("common"), F.asc("suggested_id")], k)
    return numbered.named(best, "id", "suggested_id").select("id", "position", "suggested_id", "common")


def triangle_counts(graph: Graph) -> DataFrame:
    """``(id, neighbours, triangles, clustering)`` of every vertex, ignoring edge direction.

    ``triangles`` counts the pairs of neighbours that are neighbours too, and
    ``clustering`` is their share of all pairs (null below two neighbours).

    Every edge points from the end with fewer neighbours to the one with more,
    so that no vertex, however large a hub, has more out-edges than the square
    root of twice the number of edges.  Each triangle is then found once, at
    its vertex with the fewest neighbours.
    """
    scratch = Scratch(graph.vertices.sparkSession, "triangles")
    numbered = Numbered(graph, scratch)
    arcs, _ = scratch.write(numbered.neighbours().select("src", "dst"), "arcs")
    degree, _ = scratch.write(arcs.groupBy("src").agg(F.count(F.lit(1)).alias("n")), "degrees")
    sized = arcs.where("src < dst").join(degree.withColumnRenamed("n", "ns"), "src").join(
        degree.select(F.col("src").alias("dst"), F.col("n").alias("nd")), "dst")
    up = F.col("ns") <= F.col("nd")
    upward, _ = scratch.write(sized.select(
        F.when(up, F.col("src")).otherwise(F.col("dst")).alias("low"), F.when(up, F.col("dst")).otherwise(F.col("src")).alias("high"),
        F.greatest("ns", "nd").alias("n")), "upward")
    one = upward.select("low", F.col("high").alias("a"), F.col("n").alias("na"))
    two = upward.select("low", F.col("high").alias("b"), F.col("n").alias("nb"))
    wedges = one.join(two, "low").where("na < nb OR (na = nb AND a < b)").select("low", "a", "b")
    closing = upward.select(F.col("low").alias("a"), F.col("high").alias("b"))
    corners = wedges.join(closing, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("id"))
    found = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    every = numbered.vertices.join(degree.withColumnRenamed("src", "id"), "id", "left").join(found, "id", "left")
    n, triangles = F.coalesce("n", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return numbered.named(every.select(
        "id", n.alias("neighbours"), triangles.alias("triangles"),
        F.when(n > 1, triangles / (n * (n - 1) / 2)).alias("clustering")), "id")
