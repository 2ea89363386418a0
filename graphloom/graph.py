"""The graph model: a directed graph held as two DataFrames.

A ``Graph`` is a vertex table with an ``id`` column and an edge table with
``src`` and ``dst`` columns.  Every other column is an attribute.  Vertex ids
may be of any orderable type (the jobs here use ``bigint`` and ``string``);
both tables must use the same id type.  Parallel edges, self-loops and
isolated vertices are all legal, and nothing is removed implicitly: algorithms
that need a clean graph call :meth:`Graph.restricted` themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class GraphError(ValueError):
    """Raised when tables cannot form a graph or a job's input is invalid."""


def _require(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise GraphError(f"{what} table lacks required column(s) {missing}; has {df.columns}")


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        _require(self.vertices, ["id"], "vertex")
        _require(self.edges, ["src", "dst"], "edge")

    # ----------------------------------------------------------- construction
    @classmethod
    def from_tables(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        id: str = "id",
        src: str = "src",
        dst: str = "dst",
        id_type: str | None = None,
        vertex_columns: list[str] | None = None,
        edge_columns: list[str] | None = None,
    ) -> Graph:
        """Shape two arbitrary tables into a graph.

        The caller names the id, source and destination columns; they become
        ``id``, ``src`` and ``dst``.  With ``id_type`` all three are cast to
        that type, so both tables agree.  The remaining columns (or the ones
        listed) are kept as attributes, in order.  No row is dropped, merged
        or added.
        """
        _require(vertices, [id], "vertex")
        _require(edges, [src, dst], "edge")

        def key(c: str, alias: str) -> Column:
            col = F.col(c)
            return (col.cast(id_type) if id_type else col).alias(alias)

        v_attrs = vertex_columns if vertex_columns is not None else [
            c for c in vertices.columns if c != id
        ]
        e_attrs = edge_columns if edge_columns is not None else [
            c for c in edges.columns if c not in (src, dst)
        ]
        v = vertices.select(key(id, "id"), *[F.col(c) for c in v_attrs])
        e = edges.select(key(src, "src"), key(dst, "dst"), *[F.col(c) for c in e_attrs])
        return cls(v, e)

    # ------------------------------------------------------------ projections
    def vertex_ids(self) -> DataFrame:
        """The distinct vertex ids, as a one-column table ``id``."""
        return self.vertices.select("id").distinct()

    def restricted(self, require: list[str] = ()) -> Graph:
        """The same vertices, and only the edges whose two ends are vertices.

        Edges with a null end, or a null value in any column of ``require``,
        are dropped too.  Iterative algorithms call this before their loop, so
        an edge to an unknown id can never create a vertex by accident.
        """
        e = self.edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        for c in require:
            e = e.where(F.col(c).isNotNull())
        ids = self.vertex_ids()
        e = e.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        return Graph(self.vertices, e.select(*self.edges.columns))

    def with_default_vertices(self, defaults: dict[str, object] | None = None,
                              flag: str | None = None) -> Graph:
        """Add every edge endpoint missing from the vertex table.

        Each added vertex gets the attribute values in ``defaults`` (others
        are null).  With ``flag``, a boolean column of that name tells added
        vertices (true) from original ones (false).  Null endpoints add
        nothing.
        """
        defaults = defaults or {}
        ends = self.edges.select(F.explode(F.array("src", "dst")).alias("id")).where(
            F.col("id").isNotNull()
        ).distinct()
        missing = ends.join(self.vertex_ids(), "id", "left_anti")
        fields = {f.name: f.dataType for f in self.vertices.schema.fields}
        added = missing.select(
            "id",
            *[
                F.lit(defaults.get(c)).cast(fields[c]).alias(c)
                for c in self.vertices.columns
                if c != "id"
            ],
        )
        original = self.vertices
        if flag:
            original = original.withColumn(flag, F.lit(False))
            added = added.withColumn(flag, F.lit(True))
        return Graph(original.unionByName(added), self.edges)

    # ------------------------------------------------------------------ joins
    def triplets(self) -> DataFrame:
        """Every edge with the attributes of both ends.

        Returns structs ``src`` (source vertex), ``edge`` (the edge row) and
        ``dst`` (destination vertex).  Edges with an end that is not a vertex
        give no row; repeated edges give repeated triplets.  Vertex ids must
        be unique.
        """
        v_cols = self.vertices.columns
        v = self.vertices.select(F.col("id").alias("_vid"), F.struct(*v_cols).alias("_v"))
        e = self.edges.select(
            F.col("src").alias("_src"), F.col("dst").alias("_dst"),
            F.struct(*self.edges.columns).alias("edge"),
        )
        t = e.join(v.withColumnRenamed("_vid", "_src").withColumnRenamed("_v", "src"), "_src")
        t = t.join(v.withColumnRenamed("_vid", "_dst").withColumnRenamed("_v", "dst"), "_dst")
        return t.select("src", "edge", "dst")
