"""Token counts of documents that keep being edited.

Each document has a segment tree.  Its leaves are stretches of about
``LEAF`` characters that begin where tokens never span the text, and hold the
characters and tokens of their stretch; every inner node holds the sums of its
two children.  An edit finds its leaves by descending the sums of characters.
Only their text is encoded again, with the two characters before the edit as
context since these decide whether a leaf may still begin there, and only the
sums above them change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.encoding import Encoder, encoder, read_definition

LEAF = 512
_CUT = re.compile(r"(?=[ \n]\w)")


def leaves(text: str) -> list[str]:
    """Cut a text into stretches whose tokens, put together, are those of the text."""
    out, start = [], 0
    while cut := _CUT.search(text, start + LEAF):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def token_totals(encode: Encoder, texts: list[str]) -> np.ndarray:
    counts = [np.diff(offsets) for _, _, offsets in encode.encode(pa.array(texts, pa.string()))]
    return np.concatenate(counts) if counts else np.zeros(0, np.int64)


class SegmentTree:
    """Sums of characters and tokens over a document's leaves.

    ``chars`` and ``tokens`` are heaps: node i has the children 2i and 2i + 1,
    node 1 is the whole document, and the second half are the leaves.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def build(cls, chars: list[int], tokens: list[int]) -> SegmentTree:
        width = 1 << max(len(chars) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int64)
        sums[0, width : width + len(chars)] = chars
        sums[1, width : width + len(tokens)] = tokens
        level = width
        while level > 1:
            sums[:, level // 2 : level] = sums[:, level : 2 * level : 2] + sums[:, level + 1 : 2 * level : 2]
            level //= 2
        return cls(*sums)

    def leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character ``at``, and where it begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, changed: dict[int, str]) -> str:
        """Replace the characters from start to end and return the text.

        ``changed`` collects the leaves whose tokens have to be counted again,
        with their texts.
        """
        size = len(text)
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, begin = self.leaf(max(start - 2, 0))
        last, last_begin = self.leaf(max(end - 1, start - 2, 0))
        stop = last_begin + int(self.chars[last + self.width])
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
            changed.pop(leaf, None)
        changed[first] = text[begin:start] + new + text[end:stop]
        self.put(first, len(changed[first]), 0)
        return text[:start] + new + text[end:]


def segment_trees(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, chars, tokens) of every row: its tree, to be stored beside the documents.

    A null text has the tree of an empty one.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                cut = [leaves(text or "") for text in part.column(1).to_pylist()]
                counts = token_totals(encode, [leaf for parts in cut for leaf in parts]).tolist()
                trees, used = [], 0
                for parts in cut:
                    trees.append(SegmentTree.build([len(p) for p in parts], counts[used : used + len(parts)]))
                    used += len(parts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([getattr(t, c) for t in trees], pa.list_(pa.int64())) for c in ("chars", "tokens"))],
                    names=["id", "chars", "tokens"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, chars array<long>, tokens array<long>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def recount(
    docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token counts after edits, from the trees of the texts before them.

    ``edits`` has the columns id, ``start``, ``end`` and ``replacement``, in code
    points of the text before any edit.  Edits of a document are applied from
    its end to its start; one that reaches into the next ends where that
    begins.  A null or negative position counts as 0 and a null replacement as
    nothing.  Edits of unknown documents have no effect.

    Returns the id, ``n_tokens`` before and ``edited_n_tokens`` after the edits,
    ``edited_n_chars``, ``encoded_chars`` (how many characters were encoded
    again) and the new ``chars`` and ``tokens`` of the tree.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    changes = edits.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(
            F.coalesce(F.col("start"), F.lit(0)).cast("long").alias("start"),
            F.coalesce(F.col("end"), F.lit(0)).cast("long").alias("end"),
            F.coalesce("replacement", F.lit("")).alias("replacement"),
        ))).alias("edits")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                yield recounted(encode, batch.slice(at, 512))

    def recounted(encode: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        grown, before, sizes, stretches = [], [], [], []
        for row in range(batch.num_rows):
            text = batch.column(1)[row].as_py() or ""
            tree = SegmentTree(*(np.array(batch.column(c)[row].values) for c in (2, 3)))
            before.append(int(tree.tokens[1]))
            changed, limit = {}, len(text)
            for edit in reversed(batch.column(4)[row].as_py() or []):
                start = min(max(edit["start"], 0), limit)
                text = tree.edit(text, start, min(edit["end"], limit), edit["replacement"], changed)
                limit = start
            grown.append(tree)
            sizes.append(len(text))
            stretches.append(changed)
        # All changed stretches of the batch are encoded in one call.
        counts = iter(token_totals(encode, [text for changed in stretches for text in changed.values()]).tolist())
        for tree, changed in zip(grown, stretches, strict=True):
            for leaf, text in changed.items():
                tree.put(leaf, len(text), next(counts))
        encoded = [sum(map(len, changed.values())) for changed in stretches]
        totals = before, [int(t.tokens[1]) for t in grown], sizes, encoded
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in totals),
             *(pa.array([getattr(t, c) for t in grown], pa.list_(pa.int64())) for c in ("chars", "tokens"))],
            names=["id", "n_tokens", "edited_n_tokens", "edited_n_chars", "encoded_chars", "chars", "tokens"],
        )

    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(trees.select(F.col(id_col).alias("id"), "chars", "tokens"), "id").join(changes, "id", "left")
    )
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, edited_n_tokens long, edited_n_chars long, "
        "encoded_chars long, chars array<long>, tokens array<long>"
    )
    return rows.select("id", "text", "chars", "tokens", "edits").mapInArrow(run, schema).withColumnRenamed("id", id_col)
