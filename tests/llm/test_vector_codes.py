"""Vector codes against plain k-means in whole numbers, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from graphloom.llm.metric_trees import MetricTree
from graphloom.llm.vector_codes import compress_vectors, compressed_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """(codes and errors by id, digest of the codebooks) of (id, vector) rows in ascending order."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    codes, errors, books = {i: "" for i in points}, dict.fromkeys(points, 0), []
    for part in range(parts):
        cut = {i: p[part * width : (part + 1) * width] for i, p in points.items()}
        book = list(cut.values())[:entries]

        def nearest(p):
            return min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            groups = {}
            for p in cut.values():
                groups.setdefault(nearest(p)[1], []).append(p)
            book = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(book)]
        for i, p in cut.items():
            away, k = nearest(p)
            codes[i] += f"{k:02x}"
            errors[i] += away
        books += [x for e in book for x in e]
    return codes, errors, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def test_trees_agree_with_all_distances():
    rng = np.random.default_rng(5)
    for size in (1, 7, 600, 3000):
        for span in (1, 40, 1 << 22):
            points = rng.integers(-span, span + 1, (size, 3))
            entries = points[rng.integers(0, size, 20)]
            nearest, counts, sums = MetricTree.build(points).assign(entries)
            want = ((points[:, None] - entries[None]) ** 2).sum(2).argmin(1)
            assert (nearest == want).all() and (counts == np.bincount(want, minlength=20)).all()
            assert all((sums[k] == points[want == k].sum(0)).all() for k in range(20))


def test_codes_match_plain_version(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.float32(rng.normal(0, 0.2, 32))], i % 3 or None, "x") for i in range(400)]
    rows += [(400 + i, rows[7][1], 2, "x") for i in range(200)]
    odd = [(900, None, 1, "x"), (901, [None] * 32, 1, "x"), (902, [math.nan] * 32, 1, "x"), (903, [math.inf] * 32, 1, "x"),
           (904, [0.5] * 16, 1, "x"), (905, [], 1, "x")]
    got = compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    codes, errors, digest = plain_codes([r[:2] for r in rows])
    assert got.sha256() == digest
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got.rows.collect()} == {i: (codes[i], errors[i]) for i in codes}


def test_empty_and_unsuitable_tables(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).rows.collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 17, 1, "x")], SCHEMA))
    with pytest.raises(ValueError, match="beyond"):
        compress_vectors(spark.createDataFrame([(1, [1e30] * 16, 1, "x")], SCHEMA))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_embeddings(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    table = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
             if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    codes, errors, digest = plain_codes([(r["vec_id"], r["embedding"]) for r in table])
    by_label = {}
    for r in table:
        by_label[r["label"]] = by_label.get(r["label"], 0) + errors[r["vec_id"]]
    want = {(r["vec_id"], codes[r["vec_id"]], errors[r["vec_id"]], by_label[r["label"]], digest) for r in table}
    got = [tuple(r) for r in compressed_embeddings(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
