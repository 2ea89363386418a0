"""Monotone value propagation along edges, with an active frontier.

Many graph jobs are the same loop: every vertex holds a value, a vertex whose
value just changed offers a candidate to each out-neighbour, each receiver
keeps the best of its candidates and its own value, and the loop ends when no
value changes.  Reachability-style results (the largest value among a
vertex's ancestors, the smallest id that can reach it, connected components,
hop counts, single- and multi-source shortest paths) all fit it.

The state is sparse: a row exists only for vertices that hold a value, so a
single-source search touches only what it has reached.  Optional ``keys``
columns run many independent searches in one loop (for example one per
origin); every join and aggregate then works on ``(keys, id)``.

Plan per round: the frontier (changed rows only) is joined to the edges on
``src`` with a shuffled hash join that builds on the frontier, so the edge
table, cached hash-partitioned by ``src``, never moves.  Offers are reduced per
``(keys, dst)`` before and after their shuffle.  They then meet the state, which
is cached with the same partitioning, in an aggregate that moves nothing more.
So a round moves what changed and what it offers, not the whole state.  Every
``WRITTEN`` rounds the state goes to the checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..graph import GraphError
from ..session import Scratch
from .components import connected_components
from .slicing import SlicedEdges

#: Rounds between two writes of the state.
WRITTEN = 4


def _better(best: str) -> tuple[Callable[..., Column], Callable[[Column, Column], Column]]:
    if best == "min":
        return F.min, lambda a, b: a < b
    if best == "max":
        return F.max, lambda a, b: a > b
    raise GraphError(f"best must be 'min' or 'max', got {best!r}")


def propagate(
    edges: DataFrame,
    seeds: DataFrame,
    candidate: Callable[[Column], Column],
    best: str = "min",
    keys: tuple[str, ...] = (),
    max_rounds: int | None = None,
    scratch: Scratch | None = None,
    cycle_error: str | None = None,
    cost: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Propagate values until nothing changes; returns ``(keys..., id, value)``.

    ``edges`` has ``src``, ``dst`` and any columns that ``candidate`` reads;
    it must already be restricted to usable edges.  ``seeds`` holds the
    starting values as ``(keys..., id, value)``, at most one row per
    ``(keys, id)``.  ``candidate(value)`` builds the value an edge offers its
    destination from the source's ``value`` and the edge's columns; it may
    return null to offer nothing.  Values of any orderable type (numbers,
    structs) are compared with ``best``.

    ``max_rounds`` bounds the loop.  When the bound is reached and values
    still change, an error is raised, with the message ``cycle_error`` if it is
    given (a shortest-path search uses this to report a negative cycle).
    ``cost(value)`` names the sum of edge weights in a value, if it is one: no
    way without a cycle costs less than all negative weights together, so the
    error comes as soon as a cost falls below that sum.
    """
    spark = seeds.sparkSession
    agg, improves = _better(best)
    keys = tuple(keys)
    scratch = scratch or Scratch(spark, "propagate")
    negative = [F.sum(F.least("weight", F.lit(0))).alias("least")] if cost else []
    stored, weights = scratch.write(edges, "edges", negative)
    table = SlicedEdges(stored, scratch, "edges", stored=stored)
    new = F.col("_new")
    seen_now = [F.count_if(new).alias("rows"), *([F.min(F.when(new, cost(F.col("value")))).alias("cost")] if cost else [])]
    state, seen = scratch.write(seeds.select(*keys, "id", "value", F.lit(True).alias("_new")), "state", seen_now)
    vtype, rounds, written, cached = state.schema["value"].dataType, 0, state, []
    try:
        while seen["rows"]:
            if max_rounds is not None and rounds >= max_rounds:
                raise GraphError(cycle_error or f"values still change after {max_rounds} rounds")
            if cost and seen["cost"] is not None and seen["cost"] < (weights["least"] or 0):
                raise GraphError(cycle_error or "a cycle lowers costs forever")
            rounds += 1
            frontier = state.where(new).select(*keys, F.col("id").alias("src"), F.col("value").alias("_v"))
            offers = table.join(frontier).select(
                *keys, F.col("dst").alias("id"), candidate(F.col("_v")).cast(vtype).alias("_c")
            ).where(F.col("_c").isNotNull()).groupBy(*keys, "id").agg(agg("_c").alias("_c"))
            kept = state.select(*keys, "id", F.col("value").alias("_old"), F.lit(None).cast(vtype).alias("_c"))
            offered = offers.select(*keys, "id", F.lit(None).cast(vtype).alias("_old"), "_c")
            merged = kept.union(offered).groupBy(*keys, "id").agg(agg("_old").alias("_old"), agg("_c").alias("_c"))
            gain = F.col("_c").isNotNull() & (F.col("_old").isNull() | improves(F.col("_c"), F.col("_old")))
            after = merged.select(*keys, "id", F.when(gain, F.col("_c")).otherwise(F.col("_old")).alias("value"), gain.alias("_new"))
            if rounds % WRITTEN:
                state = after.persist()
                cached.append(state)
                seen = state.agg(*seen_now).first().asDict()
            else:
                state, seen = scratch.write(after, "state", seen_now)
                scratch.release(written)
                written = state
                while cached:
                    cached.pop().unpersist()
        if cached:
            state = scratch.write(state, "state")[0]
            scratch.release(written)
        # The result is read from the last table, which stays.
        return state.select(*keys, "id", "value")
    finally:
        for old in cached:
            old.unpersist()
        table.release()


def max_value_propagation(vertices: DataFrame, edges: DataFrame, value: str = "value") -> DataFrame:
    """``(id, value)``: the largest non-null value among each vertex and all
    vertices with a directed path to it (null if none has a value)."""
    seeds = vertices.where(F.col(value).isNotNull()).select("id", F.col(value).alias("value"))
    got = propagate(edges.select("src", "dst"), seeds, lambda v: v, "max")
    return vertices.select("id").join(got, "id", "left")


def min_label_propagation(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)``: the smallest id among each vertex and its ancestors."""
    seeds = vertices.select("id", F.col("id").alias("value"))
    got = propagate(edges.select("src", "dst"), seeds, lambda v: v, "min")
    return got.select("id", F.col("value").alias("label"))


def weak_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id joined to each vertex by a chain
    of edges in either direction."""
    scratch = Scratch(vertices.sparkSession, "components")
    parts = connected_components(edges.select("src", "dst"), scratch)
    return vertices.select("id").join(parts, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
