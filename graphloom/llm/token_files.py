"""Token ids in byte-aligned variable-length coding with separate control bytes.

A file set is a folder of Parquet files whose rows are blocks of consecutive
documents.  In each block the distinct ids are ranked by how often they occur
there, so that the most frequent 256 take one byte each and the next 65,280
two.  The columns of a block are

* ``part``, ``block``: its place in the ascending order of documents,
* ``doc_ids`` and ``lengths``: its documents and their numbers of ids,
* ``ranked``: the ids in order of rank, as little-endian unsigned 32-bit integers,
* ``control``: for every four ids one byte with four 2-bit fields, the first in
  the lowest bits, each the number of bytes of a rank less one,
* ``data``: the bytes of all ranks, lowest first.

Reading looks the control bytes up in a table that says which bytes of four
32-bit numbers are stored, and fills these in at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.encoding import encoder, read_definition, tokenizer_file
from graphloom.session import Scratch

#: Ids after which a block ends with the document at hand.
BLOCK_IDS = 1 << 21

#: By control byte: which of the 16 bytes of four numbers are stored.
STORED = np.array(
    [[(control >> 2 * i & 3) >= byte for i in range(4) for byte in range(4)] for control in range(256)], bool
)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranked ids, control bytes and data bytes of an array of unsigned 32-bit ids."""
    distinct, which, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.lexsort((distinct, -counts))
    rank = np.empty(len(distinct), np.uint32)
    rank[order] = np.arange(len(distinct), dtype=np.uint32)
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank[which]
    size = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = size[:, 0] | size[:, 1] << 2 | size[:, 2] << 4 | size[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 16)[STORED[control]]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` ids of a block."""
    stored = STORED[np.frombuffer(control, np.uint8)]
    ranks = np.zeros(stored.shape, np.uint8)
    ranks[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[ranks.reshape(-1).view("<u4")[:count]] if count else np.zeros(0, "<u4")


def _blocks(definition, end: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        block, ids, lengths, docs, held = 0, [], [], [], 0

        def finish():
            ranked, control, data = encode_ids(np.concatenate(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([pa.concat_arrays(docs).to_pylist()], pa.list_(id_type)),
                 pa.array([np.concatenate(lengths)], pa.list_(pa.int64())), pa.array([held], pa.int64()),
                 *(pa.array([b], pa.binary()) for b in (ranked, control, data))],
                names=["block", "doc_ids", "lengths", "n_ids", "ranked", "control", "data"],
            )

        for batch in batches:
            for first, found, offsets in encode(batch.column(1), end):
                ids.append(found)
                lengths.append(np.diff(offsets))
                docs.append(batch.column(0).slice(first, len(offsets) - 1))
                held += len(found)
                if held >= BLOCK_IDS:
                    yield finish()
                    block, ids, lengths, docs, held = block + 1, [], [], [], 0
        if docs:
            yield finish()

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end: int = 2
) -> None:
    """Write the ids of all documents to ``path`` in ascending order of their id.

    Every document ends with the id ``end``; a null text is an empty one.  Rows
    without an id come first, and rows with the same id stay together.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    arrow_type = texts.select("id").limit(0).toArrow().schema.field(0).type
    schema = (
        f"block long, doc_ids array<{id_type}>, lengths array<long>, n_ids long, ranked binary, control binary, data binary"
    )
    (
        texts.repartitionByRange("id").sortWithinPartitions("id")
        .mapInArrow(_blocks(definition, end, arrow_type), schema)
        .withColumn("part", F.spark_partition_id()).write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, block, count, ranked, control, data = (batch.column(c)[row].as_py() for c in (0, 1, 4, 5, 6, 7))
            docs, lengths = batch.column(2)[row].values, batch.column(3)[row].values.to_numpy()
            ids = decode_ids(ranked, control, data, count)
            ends = np.cumsum(lengths)
            raw = memoryview(ids.astype("<u4", copy=False).tobytes())
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(docs), pa.int32()), pa.array([block] * len(docs), pa.int64()), docs,
                 pa.array(ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                names=["part", "block", "id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files at ``path``: its id, ``start`` (the ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    rows = blocks.select("part", "block", "doc_ids", "lengths", "n_ids", "ranked", "control", "data").mapInArrow(
        _documents, f"part int, block long, id {id_type}, start long, n_tokens long, ids_crc32 long"
    )
    # Ids before a block: those of earlier parts, and of earlier blocks of its part.
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    before = blocks.select("part", "block", "n_ids").withColumn("in_part", in_part).join(parts, "part").select(
        "part", "block", (F.col("in_part") + F.col("earlier")).alias("before")
    )
    return rows.join(before, ["part", "block"]).select(
        F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark, folder: str, path: str | None = None) -> DataFrame:
    """Write the ids of all documents to ``path``, a new shared folder by default, and read them back."""
    path = path or Scratch(spark, "token-files").new_path("ids")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path)
