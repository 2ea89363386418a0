"""Byte-level BPE against the tiktoken library, on made-up texts and the data tables."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from graphloom.llm import byte_pairs
from graphloom.llm.encoding import read_definition, tokenizer_file

TEXTS = ["", None, " ", "plain words here", "日本語 and ünïcödé \U0001F600\U0001F469‍\U0001F469", "<|endoftext|> is text", "a" * 30000, "x \r\n\t  y  ",
         "same", "same", "it's I'LL 12345 --- \x00 \x85  end ", "Ελληνικά и русский ไทย हिन्दी"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(read_definition(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


@pytest.fixture(scope="module")
def definition(ranks):
    return byte_pairs.tokenizer_definition(ranks)


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_offsets_and_bytes(spark, ranks, definition, plain):
    rng = random.Random(1)
    parts = ["a", " ", "é", "日", "\U0001F600", "the", "\n", "1", "!", "ing", "  ", "'s"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    tokens = byte_pairs.encode_texts(docs, definition)
    token_bytes = {rank: token for token, rank in ranks.items()}
    rows = byte_pairs.decode_ids(tokens.withColumn("decoded", tokens.n_split), definition).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        raw = text.encode()
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == plain.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
        at, split = 0, 0
        for token, start, end in zip(ids, r["starts"], r["ends"], strict=True):
            stop = at + len(token_bytes[token])
            assert len(text[:start].encode()) <= at < len(text[: start + 1].encode())
            assert len(text[: end - 1].encode()) < stop <= len(text[:end].encode())
            split += raw[at] & 0xC0 == 0x80
            at = stop
        assert r["n_split"] == split


def test_cut_ids_decode_to_partial_characters(spark, definition, plain):
    ids = np.array(plain.encode_ordinary("\U0001F9FF"), "<u4")
    assert len(ids) > 1
    rows = spark.createDataFrame([(1, bytearray(ids[:1].tobytes())), (2, None), (3, bytearray())], "n int, ids binary")
    got = {r["n"]: bytes(r["decoded"]) for r in byte_pairs.decode_ids(rows, definition).collect()}
    assert "\U0001F9FF".encode().startswith(got[1]) and got[1] and got[2] == got[3] == b""


def test_table_without_rows(spark, definition):
    empty = byte_pairs.encode_texts(spark.createDataFrame([], "doc_id long, text string"), definition)
    assert byte_pairs.decode_ids(empty, definition).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_documents(spark, data_dir, plain, scale):
    folder = f"{data_dir}/{scale}"
    want = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = plain.encode_ordinary(r["text"] or "")
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), (r["text"] or "").encode())]
        want[r["doc_id"]] = (len(ids), *digests)
    rows = byte_pairs.encoded_documents(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:4] for r in rows} == want
