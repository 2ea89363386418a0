"""Combining scalar results into one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def one_row(spark: SparkSession, **columns: DataFrame | Column) -> DataFrame:
    """A one-row table built from scalar results.

    Each keyword gives a one-row, one-column table (typically a global
    aggregate), or a Column built from such scalars with ``DataFrame.scalar``;
    it becomes a column of that name.  The values are scalar subqueries,
    which the optimizer merges when they read the same plan.
    """
    return spark.range(1).select(
        *[
            (v.scalar() if isinstance(v, DataFrame) else v).alias(name)
            for name, v in columns.items()
        ]
    )
