"""Edge tables that spread very high out-degree sources over several tasks.

Every loop in this library joins vertex state to edges on ``src``, with the
edges cached hash-partitioned by ``src`` so that they never move.  That puts
all edges of one source in one task: a source that holds a third of all
edges would make one task hold a third of the graph, every round.

``SlicedEdges`` counts the edges of each source once.  A source with more than
``limit`` edges is *hot*: its edges are split into ``ceil(outdeg / limit)``
slices by a hash of the destination, and every other edge is in slice 0.  The
edges are then cached partitioned by ``(src, slice)``, and :meth:`join`
repeats the state row of a hot source once per slice, so no task receives
more than about ``limit`` edges of any one source.  Only hot sources are
listed in the slice table, so it has at most ``edges / limit`` rows; it is
written once, and Spark broadcasts it only if its measured size is below the
session's broadcast threshold.  A graph without hot sources keeps the plain
``src`` partitioning and pays nothing per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Scratch

# Edges of one source that one task may hold before the source is sliced.
DEFAULT_SLICE_EDGES = 1 << 20

# Session setting that overrides DEFAULT_SLICE_EDGES.
SLICE_EDGES_CONF = "spark.graphloom.sliceEdges"


def slice_limit(spark: SparkSession) -> int:
    value = spark.conf.get(SLICE_EDGES_CONF, None)
    return int(value) if value else DEFAULT_SLICE_EDGES


def hot_keys(edges: DataFrame, key: str, limit: int, scratch: Scratch, name: str) -> DataFrame | None:
    """``(key, slices)`` of every vertex with more than ``limit`` edges at its
    ``key`` end, written once; None when there is no such vertex."""
    counts = edges.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
    slices = F.ceil(F.col("_n") / F.lit(limit)).cast("int").alias("slices")
    hot, metrics = scratch.write(counts.select(key, slices), f"{name}-hot", [F.count(F.lit(1)).alias("n")])
    if metrics["n"]:
        return hot
    scratch.release(hot)
    return None


def with_slices(edges: DataFrame, hot: DataFrame, key: str, other: str, column: str) -> DataFrame:
    """The edges with their slice in ``column``, a hash of the ``other`` end."""
    slice_no = F.when(F.col("slices").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(other), F.col("slices"))
    ).cast("int")
    return edges.join(hot, key, "left").select(*edges.columns, slice_no.alias(column))


def once_per_slice(state: DataFrame, hot: DataFrame, key: str, column: str) -> DataFrame:
    """The state rows, those of hot vertices repeated for each of their slices."""
    slices = F.sequence(F.lit(0), F.coalesce(F.col("slices"), F.lit(1)) - 1)
    return state.join(hot, key, "left").select(*state.columns, F.explode(slices).alias(column))


class SlicedEdges:
    """A written edge table, cached hash-partitioned by ``src`` (and
    ``slice`` when some source is hot)."""

    def __init__(self, edges: DataFrame, scratch: Scratch, name: str = "edges",
                 limit: int | None = None, most_edges: int | None = None,
                 stored: DataFrame | None = None):
        """``most_edges``, when the caller already knows it, bounds the edges
        of any one source; at or below ``limit`` no source is counted.
        ``stored`` is the scratch table behind ``edges``; :meth:`release`
        removes it."""
        spark = scratch.spark
        limit = limit or slice_limit(spark)
        self.scratch = scratch
        self.tables = [stored]
        self.hot = None
        self.keys = ["src"]
        if most_edges is None or most_edges > limit:
            self.hot = hot_keys(edges, "src", limit, scratch, name)
        if self.hot is not None:
            edges, _ = scratch.write(with_slices(edges, self.hot, "src", "dst", "slice"), f"{name}-sliced")
            self.tables += [self.hot, edges]
            self.keys = ["src", "slice"]
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.df = edges.repartition(parts, *self.keys).persist()
        # Fill the cache now: until it is filled the planner does not know
        # its partitioning and would shuffle the edges again in every round
        # planned before that.
        self.rows = self.df.count()

    def join(self, state: DataFrame) -> DataFrame:
        """Join rows keyed by ``src`` to the edges leaving that source.

        The state is the build side of a shuffled hash join, so the cached
        edges stay where they are and are never sorted.
        """
        if self.hot is not None:
            state = once_per_slice(state, self.hot, "src", "slice")
        return self.df.join(state.hint("shuffle_hash"), self.keys)

    def release(self) -> None:
        """Drop the cached edges and the tables behind them."""
        self.df.unpersist()
        for table in self.tables:
            self.scratch.release(table)
