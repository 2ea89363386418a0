"""PageRank and its relatives as DataFrame loops.

The rank of a vertex follows the classic static iteration::

    x0(v)   = 1
    xk+1(v) = r + (1 - r) * sum over edges u->v of xk(u) / outdeg(u)
    rank(v) = xn(v) * N / sum of xn          (N = number of vertices)

so ranks sum to N.  Rank that flows into a vertex with no out-edge is not
passed on; the single rescale at the end accounts for it.  Parallel edges and
self-loops count like any other edge, and edges with an end that is not a
vertex are dropped before out-degrees are taken.

Ranks of all vertices are kept in blocks (see :mod:`graphloom.operators.blocks`),
so that a round moves one sum for each vertex and block that links to it.  Every few
rounds they are written to the checkpoint folder to cut the lineage (see
:mod:`graphloom.session`).  Ranks as seen from given sources are sparse rows instead;
a round joins them with a weighted edge table that is cached partitioned by ``src``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..graph import Graph, GraphError
from ..session import Scratch
from .blocks import Blocks, largest_change, listed
from .slicing import SlicedEdges


def _check_reset_prob(r: float) -> None:
    if not (0.0 <= r <= 1.0):
        raise GraphError(f"reset probability must be in [0, 1], got {r}")


def rank_edges(graph: Graph) -> DataFrame:
    """``(src, dst, w)``: one row per distinct edge between vertices.

    ``w`` is the number of parallel copies divided by the source's out-degree,
    so the weights leaving each source sum to 1.
    """
    g = graph.restricted()
    return _weights(g.edges.select("src", "dst"))


def _weights(edges: DataFrame, keep_outdeg: bool = False) -> DataFrame:
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    outdeg = pairs.groupBy("src").agg(F.sum("copies").alias("outdeg"))
    return pairs.join(outdeg, "src").select(
        "src", "dst", (F.col("copies") / F.col("outdeg")).alias("w"),
        *(["outdeg"] if keep_outdeg else []),
    )


def edge_weights(graph: Graph) -> DataFrame:
    """The edges of a ranking result: every edge row between vertices, with
    ``weight = 1 / outdeg(src)``.  Parallel edges stay separate rows.
    No ranking rounds are run."""
    g = graph.restricted()
    outdeg = g.edges.groupBy("src").agg(F.count(F.lit(1)).alias("_outdeg"))
    return g.edges.join(outdeg, "src").select(
        *g.edges.columns, (F.lit(1.0) / F.col("_outdeg")).alias("weight")
    )


_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


class RankGraph:
    """The weighted edge table and vertex ids of a graph, ready for rounds.

    Building it costs the only full pass over the edges; every round after
    that reads the compact ``W``.  Vertex ids that are not integers (text
    ids, say) are replaced by dense 64-bit numbers once, through a written
    index table, so that every round joins and aggregates on a ``bigint``
    key; results are translated back at the end.  Joining the edges to the
    index also drops edges with an end that is not a vertex.
    """

    def __init__(self, graph: Graph, scratch: Scratch):
        self.scratch = scratch
        ids = graph.vertex_ids()
        self.integral = isinstance(ids.schema["id"].dataType, _INTEGRAL)
        if self.integral:
            index = ids.select("id", F.col("id").cast("long").alias("vid"))
        else:
            index = ids.select("id", F.monotonically_increasing_id().alias("vid"))
        # Written once, so the numbering is fixed for the whole job.
        self.index, _ = scratch.write(index, "index")
        self.ids = self.index.select(F.col("vid").alias("id"))
        s = self.index.select(F.col("id").alias("src"), F.col("vid").alias("_s"))
        d = self.index.select(F.col("id").alias("dst"), F.col("vid").alias("_d"))
        edges = graph.edges.select("src", "dst").join(s, "src").join(d, "dst").select(
            F.col("_s").alias("src"), F.col("_d").alias("dst")
        )
        # The largest out-degree, observed during the write, bounds the rows of any one source.
        stored, metrics = scratch.write(_weights(edges, keep_outdeg=True), "weights", [F.max("outdeg").alias("most")])
        most = metrics["most"] or 0
        # W is cached partitioned by src (sources with very many edges are
        # split into slices), so shuffled joins only move the rank table.
        self.edges = SlicedEdges(stored.drop("outdeg"), scratch, "weights", most_edges=most, stored=stored)

    def external(self, df: DataFrame, columns: tuple[str, ...] = ("id",)) -> DataFrame:
        """Translate internal vertex numbers in ``columns`` back to the ids."""
        if self.integral:
            return df.select(*[F.col(c).cast(self.index.schema["id"].dataType).alias(c)
                               if c in columns else F.col(c) for c in df.columns])
        out = df
        for c in columns:
            back = self.index.select(F.col("vid").alias(c), F.col("id").alias(f"_{c}"))
            out = out.join(back, c).drop(c).withColumnRenamed(f"_{c}", c)
        return out.select(*df.columns)

    def internal(self, df: DataFrame, column: str = "id") -> DataFrame:
        """Replace the ids in ``column`` by internal numbers (unknown ids drop)."""
        to = self.index.select(F.col("id").alias(column), F.col("vid").alias("_vid"))
        return df.join(to, column).drop(column).withColumnRenamed("_vid", column)

    def release(self) -> None:
        self.edges.release()


def pagerank_scores(graph: Graph, reset_prob: float = 0.1, max_iter: int = 35,
                    scratch: Scratch | None = None, every: int = 10) -> DataFrame:
    """``(id, pagerank)`` for every vertex; the ranks sum to the vertex count."""
    return rank_snapshots(graph, (max_iter,), reset_prob, scratch, every)[0]


def rank_snapshots(graph: Graph, rounds: tuple[int, ...], reset_prob: float = 0.1,
                   scratch: Scratch | None = None, every: int = 10) -> list[DataFrame]:
    """The ranks after each of the increasing numbers of ``rounds``, from one run."""
    _check_reset_prob(reset_prob)
    if any(b <= a for a, b in zip((0, *rounds), rounds, strict=False)):
        raise GraphError(f"numbers of rounds must be positive and increasing, got {rounds}")
    scratch = scratch or Scratch(graph.vertices.sparkSession, "pagerank")
    blocks = Blocks(graph, scratch)
    rule = {"base": reset_prob, "keep": 1.0 - reset_prob}
    try:
        state, taken = blocks.ones(), []
        for k in range(1, rounds[-1] + 1):
            state = blocks.passed(state, **rule)
            if k in rounds or k % every == 0:
                state, seen = scratch.write(blocks.whole(state, **rule), "ranks", [F.sum("total").alias("total")])
            if k in rounds:
                taken.append(_rescaled(state, blocks.n, seen["total"]))
    finally:
        blocks.release()
    return [blocks.named(ranks) for ranks in taken]


def _rescaled(state: DataFrame, n: int, total: float | None) -> DataFrame:
    """``(id, pagerank)`` of whole blocks, scaled to sum to ``n`` (zero if their sum is 0)."""
    factor = n / total if total else 0.0
    return listed(state, "pagerank").select("id", (F.col("pagerank") * F.lit(factor)).alias("pagerank"))


def pagerank(graph: Graph, reset_prob: float = 0.1, max_iter: int = 35) -> Graph:
    """The graph with a ``pagerank`` vertex column and a ``weight`` edge column.

    Vertex rows keep all their attributes; ``weight`` is ``1 / outdeg(src)``
    on the edges between vertices (see :func:`edge_weights`).
    """
    scores = pagerank_scores(graph, reset_prob, max_iter)
    return Graph(graph.vertices.join(scores, "id", "left"), edge_weights(graph))


def personalized_pagerank(graph: Graph, sources: DataFrame, reset_prob: float = 0.5,
                          max_iter: int = 10, every: int = 5, block: int = 16,
                          scratch: Scratch | None = None) -> DataFrame:
    """``(source, id, pagerank)``: ranks that restart at each source.

    For a source s: x0 = [v = s]; xk+1(v) = r [v = s] + (1 - r) * sum of
    xk(u) / outdeg(u) over edges u -> v; each source's values are then scaled
    to sum to 1.  ``sources`` has an ``id`` column; ids that are not vertices
    are ignored.  Only rows with a rank above zero are returned, so a vertex
    that a source cannot reach within ``max_iter`` edges has no row.

    Sources are hashed into blocks of about ``block`` sources (wider blocks
    make generated code too large to compile well), and the state
    holds one row per (block, reached vertex) with one column per source of
    the block, so a round moves one row per block and edge instead of one per
    source and edge.  Blocks hash evenly over the cluster.

    Every round is a join and an aggregate on (block, vertex), like PageRank.
    """
    _check_reset_prob(reset_prob)
    if max_iter <= 0:
        raise GraphError(f"max_iter must be positive, got {max_iter}")
    spark = graph.vertices.sparkSession
    scratch = scratch or Scratch(spark, "personalized")
    rg = RankGraph(graph, scratch)
    try:
        src = rg.internal(sources.select("id").distinct())
        src, m = scratch.write(src, "sources", [F.count(F.lit(1)).alias("n")])
        n_blocks = max(1, -(-int(m["n"]) // block))
        # Blocks are small groups, so numbering sources inside each is cheap.
        slots = src.select(
            F.col("id").alias("source"),
            F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("blk"),
        ).withColumn(
            "slot", F.row_number().over(Window.partitionBy("blk").orderBy("source")) - 1
        )
        slots, m = scratch.write(slots, "slots", [F.max("slot").alias("w")])
        if m["w"] is None:
            none = rg.ids.where(F.lit(False))
            return rg.external(none.select(F.col("id").alias("source"), "id", F.lit(0.0).alias("pagerank")),
                               ("source", "id"))
        width = int(m["w"]) + 1
        cols = [f"x{j}" for j in range(width)]

        def seeded(value: float) -> DataFrame:
            return slots.select(
                "blk", F.col("source").alias("id"),
                *[F.when(F.col("slot") == j, F.lit(value)).otherwise(F.lit(0.0)).alias(c)
                  for j, c in enumerate(cols)],
            )

        keep = F.lit(1.0 - reset_prob) * F.col("w")
        restart = seeded(reset_prob)
        state = seeded(1.0)
        written = None
        for k in range(1, max_iter + 1):
            msgs = rg.edges.join(state.withColumnRenamed("id", "src")).select(
                "blk", F.col("dst").alias("id"), *[(F.col(c) * keep).alias(c) for c in cols]
            )
            state = msgs.unionByName(restart).groupBy("blk", "id").agg(*[F.sum(c).alias(c) for c in cols])
            if k % every == 0 or k == max_iter:
                state, _ = scratch.write(state, "ppr")
                scratch.release(written)
                written = state
        # One row per block, written so that its size is known before the join.
        totals, _ = scratch.write(state.groupBy("blk").agg(*[F.sum(c).alias(f"t{c}") for c in cols]), "totals")
        scaled = state.join(totals, "blk").select(
            "blk", "id",
            # A slot that no source fills sums to 0 and yields no row.
            *[F.when(F.col(f"t{c}") > 0, F.col(c) / F.col(f"t{c}")).alias(c) for c in cols],
        )
        pairs = ", ".join(f"{j}, {c}" for j, c in enumerate(cols))
        long_form = scaled.selectExpr("blk", "id", f"stack({width}, {pairs}) as (slot, pagerank)")
        result = (
            long_form.where(F.col("pagerank") > 0)
            .join(slots, ["blk", "slot"])
            .select("source", "id", "pagerank")
        )
    finally:
        rg.release()
    return rg.external(result, ("source", "id"))


def l2_distance(a: DataFrame, b: DataFrame, key: str = "id",
                value: str = "pagerank") -> DataFrame:
    """One row ``distance``: the Euclidean distance between two rank vectors.

    Vectors are matched by ``key``; an id missing from one side counts as 0.
    """
    left = a.select(key, F.col(value).alias("_a"))
    right = b.select(key, F.col(value).alias("_b"))
    d = F.coalesce(F.col("_a"), F.lit(0.0)) - F.coalesce(F.col("_b"), F.lit(0.0))
    return left.join(right, key, "full_outer").agg(
        F.sqrt(F.coalesce(F.sum(d * d), F.lit(0.0))).alias("distance")
    )


def top_ranked(ranks: DataFrame, k: int = 20, rank: str = "pagerank", key: str = "id",
               tie_digits: int = 9) -> DataFrame:
    """The ``k`` rows with the highest ``rank``, with a ``position`` column.

    Ties are broken by ``key``.  Ranks are compared after rounding to
    ``tie_digits`` decimals, so values that differ only by floating-point
    summation order count as equal.  Sorting is a top-k (no full sort), and
    the numbering runs over the ``k`` rows only.
    """
    order = [F.desc(F.round(F.col(rank), tie_digits)), F.asc(F.col(key))]
    top = ranks.orderBy(*order).limit(k)
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def pagerank_to_tolerance(graph: Graph, reset_prob: float = 0.1, tolerance: float = 1e-4,
                          check_every: int = 5,
                          scratch: Scratch | None = None) -> DataFrame:
    """``(id, pagerank)`` at the fixed point that more rounds approach.

    Rounds continue until the estimated remaining relative error of every
    rank is below ``tolerance / 4``.  The estimate takes the largest relative
    change of any vertex in the last round and extrapolates the geometric
    decay observed between checks (never slower than allowed by the
    contraction factor ``1 - r``, which also bounds the number of rounds).
    """
    if not (0.0 < reset_prob <= 1.0):
        raise GraphError(f"reset probability must be in (0, 1], got {reset_prob}")
    scratch = scratch or Scratch(graph.vertices.sparkSession, "pagerank-fixpoint")
    blocks = Blocks(graph, scratch)
    rule = {"base": reset_prob, "keep": 1.0 - reset_prob}
    # Rounds after which a relative change of 10**12 has shrunk to the tolerance.
    max_rounds = check_every
    if reset_prob < 1.0:
        max_rounds += math.ceil(math.log(1e-12 * tolerance * reset_prob) / math.log1p(-reset_prob))
    try:
        state, rounds, last_delta = blocks.ones(), 0, None
        while True:
            for _ in range(check_every - 1):
                state = blocks.passed(state, **rule)
            # Without a round before, the ranks are the ones at the start.
            before = scratch.write(blocks.whole(state, **rule), "fixpoint")[0]
            state, seen = scratch.write(
                blocks.whole(blocks.passed(before, **rule), **rule), "fixpoint", [F.sum("total").alias("total")])
            rounds += check_every
            delta = largest_change(before, state)
            scratch.release(before)
            if last_delta and delta > 0:
                ratio = (delta / last_delta) ** (1.0 / check_every)
            else:
                ratio = 1.0 - reset_prob
            ratio = min(ratio, 1.0 - reset_prob)
            remaining = delta * ratio / (1.0 - ratio) if delta > 0 else 0.0
            if remaining <= tolerance / 4 or rounds >= max_rounds:
                if remaining > tolerance / 4:
                    raise GraphError(f"no convergence to {tolerance} within {max_rounds} rounds")
                return blocks.named(_rescaled(state, blocks.n, seen["total"]))
            last_delta = delta
    finally:
        blocks.release()
