"""Labels for vertices, paths and report lines.

Labels live in a table ``(id, label)`` that can be as large as the graph, so
lookups are joins (broadcast by the optimizer only when the table is measured
to be small), never a map captured in a closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import bracket_list, or_null_text


def label_vertices(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Every edge row with ``src_label`` and ``dst_label``.

    ``labels`` is ``(id, label)`` with one row per id; an id that is null or
    has no label row gets a null label.  Edge rows are never repeated.
    """
    s = labels.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    d = labels.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    return edges.join(s, "src", "left").join(d, "dst", "left").select(
        *edges.columns, "src_label", "dst_label"
    )


def label_paths(paths: DataFrame, labels: DataFrame, path: str = "path",
                out: str = "labelled_path") -> DataFrame:
    """``(id, <out>)``: each path rendered as ``[A, C, E]`` from its labels.

    The path is exploded with positions, joined to the labels, and put back
    in order per vertex; a group holds one path, so its size is the path
    length.  A null path gives a null rendering.
    """
    lab = labels.select(F.col("id").alias("_el"), F.col("label").alias("_label"))
    parts = (
        paths.where(F.col(path).isNotNull())
        .select("id", F.posexplode(path).alias("_pos", "_el"))
        .join(lab, "_el", "left")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("_pos", "_label"))).alias("_parts"))
        .select("id", bracket_list(F.col("_parts._label")).alias(out))
    )
    return paths.select("id").join(parts, "id", "left")


def cost_sentence(source_label: str | None, label, cost) -> F.Column:
    """'Minimum cost to get from S to L is C' (or 'is unreachable')."""
    return F.concat(
        F.lit(f"Minimum cost to get from {_text(source_label)} to "), or_null_text(label),
        F.lit(" is "),
        F.when(cost.isNull(), F.lit("unreachable")).otherwise(cost.cast("string")),
    )


def path_sentence(source_label: str | None, label, labelled_path, cost) -> F.Column:
    """'Shortest path to get from S to L is P with cost C' (or 'is unreachable')."""
    return F.concat(
        F.lit(f"Shortest path to get from {_text(source_label)} to "), or_null_text(label),
        F.lit(" is "),
        F.when(cost.isNull(), F.lit("unreachable")).otherwise(
            F.concat(labelled_path, F.lit(" with cost "), cost.cast("string"))
        ),
    )


def _text(label: str | None) -> str:
    return "null" if label is None else label


def source_label(labels: DataFrame, source) -> str | None:
    """The label of one vertex (a single-row lookup)."""
    row = labels.where(F.col("id") == F.lit(source)).select("label").first()
    return None if row is None else row["label"]
