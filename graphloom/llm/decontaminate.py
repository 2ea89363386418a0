"""Benchmark decontamination: find short test items inside long documents.

A test item counts as leaked into a document when at least ``percent`` per
cent of its distinct word shingles occur anywhere in the document.  Documents
are far longer than items, so their Jaccard similarity is tiny and a MinHash
of the whole document would miss them.  The search is on containment instead:

* Items are partitioned by the number of their shingles.  All items of a
  partition keep as many of their smallest shingle hashes (their MinHash
  sketch) as it takes that a document which holds ``percent`` per cent of the
  largest item must hold one of them.
* A document looks its shingles up in the sketches.  A hit makes a candidate,
  so no leaked item is missed, however long the document is.
* Candidates are verified by exact containment of the shingles.
* An item of fewer words than a shingle has is searched as one run of its own length.

The index of items is cut into blocks of bounded size, and each block is held
against all documents, so a large set of items takes more passes and no more
memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm import shingles as sh

#: Bytes of item text in one block of the index.
INDEX_BYTES = 16 << 20


def sketch_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Smallest hashes to keep of items of these sizes, equal within a partition.

    Partition p holds sizes from 2**p to 2**(p+1) - 1.
    """
    largest = (1 << (np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 1)) - 1
    return np.minimum(sizes, largest * (100 - percent) // 100 + 1)


class ItemIndex:
    """Shingles of ``size`` words of a block of items, with the sketch entries that lead to them."""

    def __init__(self, ids: list, texts: list, percent: int, size: int):
        self.ids, self.percent, self.size = ids, percent, size
        bounds, raw = sh.text_buffers(pa.array(texts, pa.large_string()))
        grams, counts = [], []
        for first, last in sh.blocks(bounds):
            words, at = sh.word_hashes(bounds, raw, first, last)
            part, rows = sh.distinct_sorted(*sh.shingle_hashes(words, at, size, short=False))
            grams.append(part)
            counts.append(np.diff(rows))
        self.grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        self.sizes = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        self.rows = np.concatenate([[0], np.cumsum(self.sizes)])
        rank = np.arange(len(self.grams)) - np.repeat(self.rows[:-1], self.sizes)
        kept = rank < np.repeat(sketch_sizes(self.sizes, percent), self.sizes)
        entry, owner = self.grams[kept], np.repeat(np.arange(len(ids)), self.sizes)[kept]
        order = np.argsort(entry, kind="stable")
        self.entries, self.owners = entry[order], owner[order]
        # One bit per hash prefix turns most lookups away early.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.entries >> np.uint64(42)] = True

    def search(self, grams: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, shared shingles) of each row of a block that holds an item."""
        hits = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        low = np.searchsorted(self.entries, grams[hits])
        high = np.searchsorted(self.entries, grams[hits], "right")
        real = high > low
        owner_row = np.searchsorted(rows, hits[real], "right") - 1
        candidates = set()
        for row, a, b in zip(owner_row.tolist(), low[real].tolist(), high[real].tolist(), strict=True):
            candidates.update((row, item) for item in self.owners[a:b].tolist())
        own, own_row = None, -1
        for row, item in sorted(candidates):
            if row != own_row:
                own, own_row = np.unique(grams[rows[row] : rows[row + 1]]), row
            wanted = self.grams[self.rows[item] : self.rows[item + 1]]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[at] == wanted).sum())
            if 100 * shared >= self.percent * len(wanted):
                yield row, item, shared


def item_indexes(ids: list, texts: list, percent: int, size: int) -> list[ItemIndex]:
    """One index for the items of at least ``size`` words, and one for each smaller number of words."""
    bounds, raw = sh.text_buffers(pa.array(texts, pa.large_string()))
    lengths = np.concatenate([np.diff(sh.word_hashes(bounds, raw, *block)[1]) for block in sh.blocks(bounds)])
    out = []
    for length in range(1, size + 1):
        rows = np.flatnonzero(np.minimum(lengths, size) == length).tolist()
        if rows:
            out.append(ItemIndex([ids[i] for i in rows], [texts[i] for i in rows], percent, length))
    return out


def _scan(indexes, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, raw = sh.text_buffers(batch.column(1))
            rows_found, found = [], []
            for first, last in sh.blocks(bounds):
                words, at = sh.word_hashes(bounds, raw, first, last)
                for items in indexes.value:
                    for row, item, shared in items.search(*sh.shingle_hashes(words, at, items.size, short=False)):
                        rows_found.append(first + row)
                        found.append((items.ids[item], shared, int(items.sizes[item])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows_found, pa.int64())),
                 pa.array([f[0] for f in found], id_type),
                 pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.int64())],
                names=["doc", "item", "shared", "size"],
            )

    return run


def leaked_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    percent: int = 80,
    size: int = 5,
) -> DataFrame:
    """One row per document and test item that it holds.

    Returns the two ids, ``shared_shingles``, ``item_shingles`` and their
    ratio ``containment``.  Words are runs of anything but ASCII white space, A
    to Z in lower case.  An item with fewer than ``size`` words is one shingle,
    which a document holds if the same words stand in it one after the other.
    Items without words, or null, match nothing.  Repeated rows of either table
    give repeated rows.  Items pass through the driver in blocks of at most
    ``INDEX_BYTES``, and each block is sent to all executors.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    doc_type = texts.schema["doc"].dataType.simpleString()
    item_type = wanted.schema["item"].dataType.simpleString()
    schema = f"doc {doc_type}, item {item_type}, shared long, size long"
    arrow_type = wanted.select("item").limit(0).toArrow().schema.field(0).type

    def against(ids: list, block: list) -> DataFrame:
        index = spark.sparkContext.broadcast(item_indexes(ids, block, percent, size))
        return texts.mapInArrow(_scan(index, arrow_type), schema)

    found, ids, block, held = spark.createDataFrame([], schema), [], [], 0
    for row in wanted.toLocalIterator():
        ids.append(row["item"])
        block.append(row["text"])
        held += len(row["text"])
        if held >= INDEX_BYTES:
            found = found.union(against(ids, block))
            ids, block, held = [], [], 0
    if ids:
        found = found.union(against(ids, block))
    return found.select(
        F.col("doc").alias(id_col), F.col("item").alias(item_id_col), F.col("shared").alias("shared_shingles"),
        F.col("size").alias("item_shingles"), (F.col("shared") / F.col("size")).alias("containment"),
    )


def leaked_benchmark_items(spark, folder: str) -> DataFrame:
    """Benchmark items held by any document, over both whole tables."""
    return leaked_items(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
