"""Readers for headerless tab-separated vertex and edge lines.

A link graph arrives as two text files: ``id<TAB>title`` lines for vertices
and ``src<TAB>dst`` lines for edges.  There is no header, quoting, comment
syntax or trimming.  A line is well formed when it holds at least one tab; the
first field runs to the first tab and the second to the next tab or the end
of the line.  Fields after the second are ignored and an empty field is an
empty string, never null.  A line without a tab (blank lines included) cannot
be split; the readers set such lines aside instead of failing on them.

The functions here work on a table of raw lines ``(line_no, line)``, which is
how lines are stored once ingested; :func:`read_lines` produces such a table
from text files.  All parsing is done with built-in string expressions, so it
runs inside generated code and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TAB = "\t"


def has_tab(line: Column) -> Column:
    return F.instr(line, TAB) > 0


def first_field(line: Column) -> Column:
    """Text before the first tab."""
    return F.substring_index(line, TAB, 1)


def second_field(line: Column) -> Column:
    """Text between the first and second tab, or to the end of the line."""
    rest = F.substr(line, F.instr(line, TAB) + 1)
    return F.substring_index(rest, TAB, 1)


def parse_vertex_lines(lines: DataFrame, id: str = "id", name: str = "title") -> DataFrame:
    """Well-formed vertex lines as ``(line_no, id, title)``, text kept exactly."""
    line = F.col("line")
    return lines.where(has_tab(line)).select(
        "line_no", first_field(line).alias(id), second_field(line).alias(name)
    )


def parse_edge_lines(lines: DataFrame, relationship: str = "links") -> DataFrame:
    """Well-formed edge lines as ``(line_no, src, dst, relationship)``."""
    line = F.col("line")
    return lines.where(has_tab(line)).select(
        "line_no",
        first_field(line).alias("src"),
        second_field(line).alias("dst"),
        F.lit(relationship).alias("relationship"),
    )


def malformed_lines(**files: DataFrame) -> DataFrame:
    """Every line without a tab, as ``(file, line_no, line)``.

    Each keyword names a file and gives its line table, for example
    ``malformed_lines(article_lines=a, link_lines=b)``.
    """
    parts = [
        df.where(~has_tab(F.col("line"))).select(
            F.lit(name).alias("file"), "line_no", "line"
        )
        for name, df in files.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_malformed(lines: DataFrame, file: str) -> DataFrame:
    """The line table, failing the job at the first line without a tab.

    For callers who prefer the strict behaviour to quarantining: the error
    names the file, the line number and the line.
    """
    line = F.col("line")
    return lines.withColumn(
        "line",
        F.when(has_tab(line), line).otherwise(
            F.raise_error(
                F.concat(
                    F.lit(f"{file}: line "), F.col("line_no").cast("string"),
                    F.lit(" has no tab: '"), line, F.lit("'"),
                )
            )
        ),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a raw line table ``(line_no, line)``.

    Lines are numbered from 1, through all files in path order.  They are read
    verbatim: no field splitting, trimming or blank-line skipping, unlike the
    CSV reader.  A first pass counts the lines of each input split, as Spark
    reads splits in an order of its own.
    """
    rows = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
    )
    splits = rows.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    # One row per input split, so numbering them in one task is cheap.
    through = F.sum("n").over(Window.orderBy("file", "block"))
    shifts = splits.select("file", "block", (through - F.col("n") - F.col("first") + 1).alias("shift"))
    return rows.join(shifts, ["file", "block"]).select((F.col("at") + F.col("shift")).alias("line_no"), "line")


def read_vertex_file(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Vertices ``(id, name)`` from headerless ``id<TAB>name`` text files."""
    lines = read_lines(spark, path)
    if strict:
        lines = reject_malformed(lines, path)
    return parse_vertex_lines(lines, name="name").select("id", "name")


def read_edge_file(spark: SparkSession, path: str, relationship: str = "links",
                   strict: bool = False) -> DataFrame:
    """Edges ``(src, dst, relationship)`` from headerless ``src<TAB>dst`` files."""
    lines = read_lines(spark, path)
    if strict:
        lines = reject_malformed(lines, path)
    return parse_edge_lines(lines, relationship).select("src", "dst", "relationship")
