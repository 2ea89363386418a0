"""Degree statistics of an edge table.

Each function is one aggregation (a shuffle with map-side partial counts), so
a hub that receives a large share of all edges costs one partial row per map
partition, not one row per edge, by the time it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)``: edge rows per non-null source, parallel edges counted."""
    return (
        edges.where(F.col("src").isNotNull())
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("out_degree"))
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)``: edge rows per non-null destination."""
    return (
        edges.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def max_out_degree(edges: DataFrame) -> DataFrame:
    """One row: the largest out-degree, null when there are no edges."""
    return out_degrees(edges).agg(F.max("out_degree").alias("max_out_degree"))


def max_in_degree(edges: DataFrame) -> DataFrame:
    """One row: the largest in-degree and the smallest id holding it.

    A single global aggregate: the minimum of ``(-in_degree, id)`` picks the
    largest count and, among equal counts, the smallest id.
    """
    best = in_degrees(edges).agg(
        F.min(F.struct((-F.col("in_degree")).alias("neg"), F.col("id").alias("id"))).alias("m")
    )
    return best.select(
        F.col("m.id").alias("id"), (-F.col("m.neg")).alias("max_in_degree")
    )


def vertex_count(vertices: DataFrame) -> DataFrame:
    """One row: the number of vertex rows (not distinct ids)."""
    return vertices.agg(F.count(F.lit(1)).alias("vertex_count"))


def vertex_degrees(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree, sink)`` for every vertex, zeros included.

    ``edges`` should hold only edges between vertices; ``vertex_ids`` one row
    per id.
    """
    outs = out_degrees(edges)
    ins = in_degrees(edges)
    return (
        vertex_ids.select("id")
        .join(ins, "id", "left")
        .join(outs, "id", "left")
        .select(
            "id",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        )
        .withColumn("sink", F.col("out_degree") == 0)
    )


def degree_histogram(degrees: DataFrame, column: str = "out_degree") -> DataFrame:
    """How many vertices have each degree value: ``(<column>, articles)``."""
    return degrees.groupBy(column).agg(F.count(F.lit(1)).alias("articles"))
