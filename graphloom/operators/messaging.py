"""Message passing with caller-given rules (the Pregel model).

``pregel`` runs synchronous rounds along edge direction:

1. Every vertex starts with ``initial``, an expression over its columns.
2. In the first round every edge may send; afterwards only edges whose
   source received a message in the previous round.  ``send`` is an
   expression over the structs ``src`` and ``dst`` (each ``id`` and
   ``state``) and ``edge`` (the edge's columns); null means no message.
   Senders see the previous round's state.
3. Messages to one vertex are combined with ``merge`` (an aggregate such as
   ``F.min``), and every receiver applies ``update``, an expression over
   ``state`` and ``msg``.  Vertices that receive nothing keep their state.
4. The loop ends when a round sends no message.  If messages are still sent
   after ``max_iter`` rounds, an error is raised.

All three rules are Column expressions, so they run in generated JVM code.
Each round is two equi-joins (active sources, then destinations), one
aggregate and a join with the state.  Only the receivers are written to the
checkpoint folder, and counted in the same job.  When ``send`` never reads ``dst``, pass ``uses_dst=False`` to skip the
destination join.

Vertices with very many edges are hot keys of these joins.  Their edges are
split into slices at either end (see :mod:`graphloom.operators.slicing`), and
messages are partly merged per slice before they meet at the destination.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..graph import Graph, GraphError
from ..session import Scratch
from .slicing import SlicedEdges, hot_keys, once_per_slice, slice_limit, with_slices
from .versions import Versions


def _edge_rows(edges: DataFrame, hot: DataFrame | None) -> DataFrame:
    """``(src, dst, edge)``, and ``dst_slice`` if some destinations are hot."""
    rows = edges.select("src", "dst", F.struct(*edges.columns).alias("edge"))
    return rows if hot is None else with_slices(rows, hot, "dst", "src", "dst_slice")


def _senders(state: DataFrame) -> DataFrame:
    return state.select(F.col("id").alias("src"), F.struct("id", "state").alias("sender"))


def _merged(sent: DataFrame, state: DataFrame, hot: DataFrame | None, send: Column,
            merge: Callable[[Column], Column], uses_dst: bool) -> DataFrame:
    """``(id, msg)`` from edge rows that carry their ``sender``."""
    rows = sent.withColumnRenamed("dst", "_to").withColumn("src", F.col("sender"))
    if uses_dst:
        ends, keys = state.select(F.col("id").alias("_to"), F.struct("id", "state").alias("dst")), ["_to"]
        if hot is not None:
            ends = once_per_slice(ends, hot.withColumnRenamed("dst", "_to"), "_to", "dst_slice")
            keys.append("dst_slice")
        rows = rows.join(ends, keys)
    return (
        rows.select(F.col("_to").alias("id"), send.alias("msg"))
        .where(F.col("msg").isNotNull())
        .groupBy("id")
        .agg(merge(F.col("msg")).alias("msg"))
    )


def aggregate_messages(graph: Graph, state: DataFrame, send: Column,
                       merge: Callable[[Column], Column], uses_dst: bool = True,
                       scratch: Scratch | None = None) -> DataFrame:
    """One round of messages: ``(id, msg)`` for every vertex that receives one.

    ``state`` is ``(id, state)``.  Edges whose ends are not in ``state`` send
    nothing.
    """
    spark = state.sparkSession
    scratch = scratch or Scratch(spark, "messages")
    limit = slice_limit(spark)
    hot_src = hot_keys(graph.edges, "src", limit, scratch, "sources")
    hot_dst = hot_keys(graph.edges, "dst", limit, scratch, "destinations") if uses_dst else None
    edges, senders, keys = _edge_rows(graph.edges, hot_dst), _senders(state), ["src"]
    if hot_src is not None:
        edges = with_slices(edges, hot_src, "src", "dst", "slice")
        senders = once_per_slice(senders, hot_src, "src", "slice")
        keys.append("slice")
    msgs = _merged(edges.join(senders, keys), state, hot_dst, send, merge, uses_dst)
    return msgs if uses_dst else msgs.join(state.select("id"), "id", "left_semi")


def pregel(graph: Graph, initial: Column, send: Column, merge: Callable[[Column], Column],
           update: Column, max_iter: int | None = None, uses_dst: bool = True,
           scratch: Scratch | None = None) -> DataFrame:
    """Run the rules to a fixed point; returns ``(id, state)`` for every vertex."""
    spark = graph.vertices.sparkSession
    scratch = scratch or Scratch(spark, "pregel")
    stored, _ = scratch.write(graph.restricted().edges, "edges")
    hot = hot_keys(stored, "dst", slice_limit(spark), scratch, "destinations") if uses_dst else None
    edges = SlicedEdges(_edge_rows(stored, hot), scratch, "edges", stored=stored)
    try:
        state = Versions(scratch, ("id",), [F.max_by("state", "round").alias("state"), F.max("round").alias("round")])
        start = graph.vertices.select("id", initial.alias("state"))
        first = _merged(edges.join(_senders(start)), start, hot, send, merge, uses_dst)
        # All rounds write the same type, that of a state after an update.
        kind = start.join(first, "id").select(F.coalesce(update, "state").alias("state")).schema["state"].dataType
        state.add(start.select("id", F.col("state").cast(kind), F.lit(0).alias("round")))
        rounds = 0
        while True:
            if max_iter is not None and rounds >= max_iter:
                raise GraphError(f"messages are still sent after {max_iter} rounds")
            rounds += 1
            current = state.current().select("id", "state")
            msgs = _merged(edges.join(_senders(state.latest)), current, hot, send, merge, uses_dst)
            changed = current.join(msgs, "id").select("id", update.cast(kind).alias("state"), F.lit(rounds).alias("round"))
            seen = state.add(changed)
            if not seen["rows"]:
                return state.current().select("id", "state")
    finally:
        edges.release()
