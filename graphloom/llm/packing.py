"""Best-fit packing of token sequences, planned on the histogram of lengths.

Documents are cut into pieces of at most ``capacity`` tokens.  Only the number
of pieces of each length decides how they are packed, and there are at most
``capacity`` lengths however large the corpus is.  The plan places all pieces
of a length at once: the longest first, each into the sequences with the least
room that still holds it.  It says which ranks within a length go to which
run of sequences and where there.  A piece finds its place by joining the plan
on its length and its rank within that length.

Ranks come from two counts instead of one sort: the rank within the piece's
partition of a written table, and the pieces of that length in the partitions
before it.  A length that a third of all pieces share is thus never gathered.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.encoding import encoder, read_definition, tokenizer_file
from graphloom.session import Scratch

CAPACITY = 2048


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, past-the-end rank, first sequence, offset).

    Ranks r of a row go to sequence ``first sequence + r - first rank``.
    """
    # By free room: runs (first sequence, past-the-end sequence) of open sequences.
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            free = next((r for r in range(length, capacity) if room.get(r)), None)
            if free is None:
                free, start, stop = capacity, sequences, sequences + total - rank
                if 2 * length <= capacity:
                    stop = sequences + -(-(total - rank) // (capacity // length))
                sequences = stop
            else:
                start, stop = room[free].pop()
            used = min(stop - start, total - rank)
            rows.append((length, rank, rank + used, start, capacity - free))
            if start + used < stop:
                room[free].append((start + used, stop))
            if free > length:
                room[free - length].append((start, start + used))
            rank += used
    return rows


def _pieces(definition, capacity: int, end: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        ranks = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, ids, offsets in encode(batch.column(1), end):
                counts = np.diff(offsets)
                cut = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), cut)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cut) - cut, cut)
                start = piece * capacity
                length = np.minimum(counts[row] - start, capacity)
                order = np.argsort(length, kind="stable")
                by_length = length[order]
                new = np.flatnonzero(np.r_[True, by_length[1:] != by_length[:-1]])
                within = np.arange(len(row)) - np.repeat(new, np.diff(np.r_[new, len(row)]))
                rank = np.empty(len(row), np.int64)
                rank[order] = within + ranks[by_length]
                ranks += np.bincount(length, minlength=capacity + 1)
                data = memoryview(ids.astype("<u4", copy=False).tobytes())
                at = (offsets[:-1][row] + start) * 4
                stretches = [data[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
                columns = {
                    "id": batch.column(0).take(pa.array(first + row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start), "length": pa.array(length), "rank": pa.array(rank),
                    "ids_crc32": pa.array([zlib.crc32(s) for s in stretches], pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.array([bytes(s) for s in stretches], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def packed_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, end: int = 0, keep_ids: bool = False,
) -> DataFrame:
    """Place every document, followed by the id ``end``, in sequences of ``capacity`` tokens.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` (its
    place there), and with ``keep_ids`` those bytes as ``ids``.  Only documents
    of more than ``capacity`` ids are cut.  A null text counts as empty and is
    packed as its end id.  ``tokenizer`` is the path of a tokenizer's JSON file.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, rank long, ids_crc32 long"
    cut = texts.mapInArrow(_pieces(definition, capacity, end, keep_ids), schema + (", ids binary" if keep_ids else ""))
    pieces, _ = scratch.write(cut.withColumn("part", F.spark_partition_id()), "pieces")

    per_part = pieces.groupBy("part", "length").agg(F.count("rank").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets, _ = scratch.write(per_part.select("part", "length", "n", before.alias("before")), "offsets")
    counts = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan(counts, capacity), "length long, first_rank long, last_rank long, first_sequence long, offset long"
    )
    ranked = pieces.join(offsets.drop("n"), ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    # The plan has a few rows for each of at most ``capacity`` lengths.
    placed = ranked.alias("p").join(
        F.broadcast(slots).alias("s"),
        (F.col("p.length") == F.col("s.length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")),
    )
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "p.length", "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
        *(["ids"] if keep_ids else []),
    )


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
