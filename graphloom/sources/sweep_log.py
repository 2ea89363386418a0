"""The sweep log as a headerless tab-separated text file.

One line per snapshot, ordered by ``reset_prob`` descending and ``iter``
ascending, with six fields: ``reset_prob, iter, max_iter, elapsed_ms,
delta_iter, delta_reset``.  Numbers are plain decimals (see
:func:`graphloom.functions.formatting.plain_decimal`).  ``converged`` is not
written.  Writing replaces any earlier file at the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import plain_decimal

FIELDS = ("reset_prob", "iter", "max_iter", "elapsed_ms", "delta_iter", "delta_reset")


def sweep_lines(log: DataFrame) -> DataFrame:
    """The text lines of the log, one column ``value``, in file order."""
    line = F.concat_ws(
        "\t",
        plain_decimal(F.col("reset_prob")),
        F.col("iter").cast("string"),
        F.col("max_iter").cast("string"),
        F.col("elapsed_ms").cast("string"),
        plain_decimal(F.col("delta_iter")),
        plain_decimal(F.col("delta_reset")),
    )
    return log.orderBy(F.desc("reset_prob"), F.asc("iter")).select(line.alias("value"))


def write_sweep_tsv(log: DataFrame, path: str) -> None:
    """Write the log as one text file in folder ``path``, replacing it.

    The log has one row per snapshot of a parameter grid (at most a few
    hundred rows), so it is written by a single task to keep one file in
    order.
    """
    sweep_lines(log).coalesce(1).write.mode("overwrite").text(path)


def read_sweep_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written sweep log back, with typed fields."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        parts.getItem(0).cast("double").alias("reset_prob"),
        parts.getItem(1).cast("int").alias("iter"),
        parts.getItem(2).cast("int").alias("max_iter"),
        parts.getItem(3).cast("bigint").alias("elapsed_ms"),
        parts.getItem(4).cast("double").alias("delta_iter"),
        parts.getItem(5).cast("double").alias("delta_reset"),
    )
