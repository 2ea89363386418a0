"""Byte-level BPE encoding and decoding with the tokenizers library.

A rank file lists the tokens of a vocabulary as bytes, in the order in which
they are merged.  It is turned into a tokenizer whose vocabulary spells every
byte as one printable character.  Texts are encoded in Arrow batches.  The
bytes of the tokens, laid end to end, are those of the text, so the offsets of
tokens in characters follow from their lengths and from the bytes that begin a
character.  Decoding looks the bytes of all ids up in one table; a character
that is split over several tokens is whole again once their bytes are joined.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm import shingles as sh
from graphloom.llm.encoding import encoder, gather, read_definition, tokenizer_file

#: How texts are split before their parts are encoded, each on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that spells each byte value: itself where it is printable
    and not a space, otherwise the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(content: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, content.splitlines()))}


def tokenizer_definition(ranks: dict[bytes, int], pattern: str = PATTERN) -> str:
    """The tokenizer of a rank file, as the text of a tokenizers JSON file.

    Two neighbours merge when their bytes together are a token, the lowest rank
    first, so every way to cut a token into two others is a merge of its rank.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    spelled = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:cut]], spelled[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {spelled[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer.to_str()


class ByteTable:
    """The bytes of every id of a tokenizer, one after the other."""

    def __init__(self, definition: str):
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        vocabulary = json.loads(definition)["model"]["vocab"]
        self.lengths = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
        tokens = sorted(vocabulary.items(), key=lambda item: item[1])
        for token, number in tokens:
            self.lengths[number] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(bytes(byte_of[c] for token, _ in tokens for c in token), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, end to end."""
        return self.pool[gather(self.starts[ids], self.lengths[ids])]


@lru_cache(maxsize=1)
def _byte_table(definition: str) -> ByteTable:
    return ByteTable(definition)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value of bytes between each two offsets."""
    raw = np.ascontiguousarray(values).view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(raw.tobytes())]
    )


def character_offsets(text: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end character of each token of texts laid end to end.

    ``lengths`` are the tokens' bytes and ``first`` is the byte at which the
    text of each token begins.  A token that holds a part of a character covers
    that character.
    """
    number = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    ends = np.cumsum(lengths)
    # A character's number is that of its first byte, also seen from its later bytes.
    before = number[first]
    return number[ends - lengths + 1] - 1 - before, number[ends] - before


def encode_texts(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = True
) -> DataFrame:
    """The ids of every text, as little-endian unsigned 32-bit integers.

    Returns one row per row of ``docs``: its id, ``ids`` (binary) and
    ``n_split``, the number of tokens that begin inside a character; with
    ``offsets``, also the arrays ``starts`` and ``ends`` with the first and the
    past-the-end character of each token.  A null text is an empty one and has
    no ids.  Strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, table = encoder(shared.value).encode, _byte_table(shared.value)
        for batch in batches:
            bounds, raw = sh.text_buffers(batch.column(1))
            for first, ids, at in encode(batch.column(1)):
                last, counts = first + len(at) - 1, np.diff(at)
                text = raw[bounds[first] : bounds[last]]
                begins = np.repeat(bounds[first:last] - bounds[first], counts)
                lengths = table.lengths[ids]
                inside = np.concatenate([[0], np.cumsum((text[np.cumsum(lengths) - lengths] & 0xC0) == 0x80)])
                columns = [batch.column(0).slice(first, last - first), _binaries(ids, 4 * at), pa.array(np.diff(inside[at]))]
                if offsets:
                    columns += [_lists(c, at) for c in character_offsets(text, lengths, begins)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "ids", "n_split"] + ["starts", "ends"] * offsets
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary, n_split long"
    schema += ", starts array<int>, ends array<int>" * offsets
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, definition: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """All columns of ``tokens``, with the bytes that the ids in ``ids_col`` stand for in ``out_col``.

    An earlier column ``out_col`` is replaced.  No ids, or null, give no bytes.
    Cut ids may end inside a character, which is why the result is binary; cast
    it to string where it is whole text.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in tokens.columns if c != out_col or c == ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _byte_table(shared.value)
        for batch in batches:
            bounds, raw = sh.text_buffers(batch.column(batch.num_columns - 1).fill_null(b""))
            for first, last in sh.blocks(bounds):
                ids = np.frombuffer(raw[bounds[first] : bounds[last]].tobytes(), "<u4")
                ends = np.concatenate([[0], np.cumsum(table.lengths[ids])])
                decoded = _binaries(table.decode(ids), ends[(bounds[first : last + 1] - bounds[first]) // 4])
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], decoded], names=names)

    rows = tokens.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)], F.col(ids_col).alias("ids"))
    names = [f"c{i}" for i in range(len(kept))] + ["decoded"]
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    found = rows.mapInArrow(run, ", ".join([*fields, "decoded binary"]))
    pairs = [(f"c{i}", c) for i, c in enumerate(kept) if c != out_col]
    return found.select(*[F.col(a).alias(b) for a, b in pairs], F.col("decoded").alias(out_col))


def encoded_documents(spark, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: doc_id, ``n_tokens``, ``ids_sha256`` of
    its ids, ``decoded_sha256`` of the decoded bytes, and ``n_split`` (see :func:`encode_texts`)."""
    definition = tokenizer_definition(read_ranks(read_definition(ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken"))))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = encode_texts(docs, definition, offsets=False)
    return decode_ids(tokens, definition).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "n_split",
    )
