"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors become integers and are cut into equal consecutive parts.  Each part
position has a codebook of its own, improved over a few rounds: every part goes
to its nearest entry, and each entry moves to the mean of its parts.  Blocks of
vectors get a metric tree per part position once (see
:mod:`graphloom.llm.metric_trees`).  They are written to shared storage and
read in every round, in which whole balls go to an entry at once.  Only the
number and the sum of points per entry leave a task, so what is shuffled and
what the driver sees has the size of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.metric_trees import MetricTree
from graphloom.session import Scratch

#: Vectors that share one set of trees.
BLOCK = 4096


@dataclass
class VectorCodes:
    """``rows``: the columns kept, ``code`` and ``error`` of each vector.
    ``codebooks``: the entries by part position, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray

    def sha256(self) -> str:
        """Digest of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.reshape(-1).tolist())).encode()).hexdigest()


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    """A column of equally long vectors as rows of floor(scale * x)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * scale).astype(np.int64).reshape(len(column), -1)


def _plant(parts: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                points = _integers(part.column(1), scale)
                trees = [MetricTree.build(p) for p in np.split(points, parts, axis=1)]
                kept = part.column(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept), pa.array([points.astype("<i8").tobytes()]),
                     pa.array([[t.order.astype("<i4").tobytes() for t in trees]]), pa.array([[t.balls.tobytes() for t in trees]])],
                    names=["kept", "points", "orders", "balls"],
                )

    return run


def _trees(batch: pa.RecordBatch, row: int, parts: int) -> tuple[np.ndarray, list[MetricTree]]:
    """The points of a written block, and its trees."""
    orders, balls = batch.column("orders")[row].as_py(), batch.column("balls")[row].as_py()
    size = len(orders[0]) // 4
    points = np.frombuffer(batch.column("points")[row].as_py(), "<i8").reshape(size, -1)
    return points, [
        MetricTree(p, np.frombuffer(o, "<i4"), np.frombuffer(b, MetricTree.FIELDS))
        for p, o, b in zip(np.split(points, parts, axis=1), orders, balls, strict=True)
    ]


def _improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, many, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, many), np.int64), np.zeros((parts, many, width), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for i, tree in enumerate(_trees(batch, row, parts)[1]):
                    _, number, total = tree.assign(codebooks[i])
                    counts[i] += number
                    sums[i] += total
        place = np.flatnonzero(counts.reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(counts.reshape(-1)[place]), pa.array(list(sums.reshape(-1, width)[place]), pa.list_(pa.int64()))],
            names=["place", "n", "total"],
        )

    found = blocks.select("points", "orders", "balls").mapInArrow(run, "place long, n long, total array<long>")
    # One row for each entry in use, however many vectors there are.
    means = found.groupBy("place").agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"x{i}") for i in range(width)])
    out = codebooks.reshape(-1, width).copy()
    for place, n, *total in means.collect():
        out[place] = [t // n for t in total]
    return out.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> VectorCodes:
    """Codes of all vectors, with the id and the columns ``keep`` of their rows.

    A component x counts as floor(scale * x).  The codebooks start as the parts
    of the vectors with the ``entries`` smallest ids, in ascending order (equal
    ids: the smaller vector first; null ids last).  Of equally near entries the
    first wins, and an entry that no part is nearest to stays as it is.

    ``code`` has two hex digits for the entry of each part, so there may be up
    to 256 entries; ``error`` is the squared distance summed over the parts.  A
    vector that is null, holds null, infinite or NaN components, or has another
    length than the one with the smallest id gets no row.  ``parts`` must divide
    the length.  Scaled components beyond 2**28 in size are an error, as sums of
    their squares would leave 64 bits.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code digit pair tells at most 256 entries apart, not {entries}")
    spark = vectors.sparkSession
    kept = list(dict.fromkeys([id_col, *keep]))
    vector = F.col(vector_col)
    whole = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    usable = vectors.where(whole & (F.size(vector) > 0)).select(
        F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(kept)]).alias("kept"), vector.cast("array<double>").alias("vector")
    )
    most = usable.agg(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()[0] or 0
    if most * scale > 1 << 28:
        raise ValueError(f"vectors hold components whose {scale}-fold is beyond 2**28")
    first = usable.orderBy(F.col("kept.k0").asc_nulls_last(), "vector").limit(1).collect()
    length = len(first[0]["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    same = F.size("vector") == length
    heads = usable.where(same).orderBy(F.col("kept.k0").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.floor(np.array([r["vector"] for r in heads], float).reshape(len(heads), length) * scale)
    codebooks = start.astype(np.int64).reshape(len(heads), parts, length // parts).transpose(1, 0, 2)

    kept_type = usable.schema["kept"].dataType.simpleString()
    planted = usable.where(same).mapInArrow(
        _plant(parts, scale), f"kept array<{kept_type}>, points binary, orders array<binary>, balls array<binary>"
    )
    blocks, _ = Scratch(spark, "vector-trees").write(planted, "trees")
    for _ in range(rounds if len(heads) else 0):
        codebooks = _improved(blocks, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(256)], "S2")
        for batch in batches:
            for row in range(batch.num_rows):
                points, trees = _trees(batch, row, parts)
                which = np.stack([tree.assign(codebooks[i])[0] for i, tree in enumerate(trees)], 1)
                near = codebooks[np.arange(parts), which].reshape(len(points), -1)
                codes = np.ascontiguousarray(digits[which]).view(f"S{2 * parts}").reshape(-1).astype(str)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("kept")[row].values, pa.array(codes, pa.string()), pa.array(((points - near) ** 2).sum(1))],
                    names=["kept", "code", "error"],
                )

    coded = blocks.mapInArrow(run, f"kept {kept_type}, code string, error long")
    columns = [F.col(f"kept.k{i}").alias(c) for i, c in enumerate(kept)]
    return VectorCodes(coded.select(*columns, "code", "error"), codebooks)


def compressed_embeddings(spark, folder: str) -> DataFrame:
    """Codes of all embeddings: vec_id, ``code``, ``error``, ``label_error`` (the error
    summed over all vectors of the same label) and ``codebooks_sha256``."""
    codes = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=("label",))
    rows, _ = Scratch(spark, "vector-codes").write(codes.rows, "codes")
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.sha256()).alias("codebooks_sha256")
    )
