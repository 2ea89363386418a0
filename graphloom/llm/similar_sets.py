"""Groups of near-copies: a Jaccard join of shingle sets by partition signatures.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``percent`` / 100.  Linked sets of at most M shingles differ in at
most ``k = 2M(1-t)/(1+t)`` of them, so when hashing splits the domain of
shingles into partitions, some partitions hold no difference and both sets
have the same signature there (PartEnum; Arasu, Ganti, Kaushik, "Efficient
Exact Set-Similarity Joins").  Sets sign once for the size band they lie in
and once for the next, as a partner may lie there.

1. Documents with equal sets form a class; only one of each class goes on.
2. Sets that share a signature are compared with the first set of that group.
   The links found join most groups of near-copies into one component.
3. Groups that still hold several components are joined on the signature, the
   documents outside the group's largest component against all others.

An odd sketch removes candidates before any text is read: it has one bit for
each class of shingle hashes and an element flips its bit, so the sketches of
two sets differ in no more bits than the sets do in elements.  It never
removes a linked pair.  What remains is compared by its shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm import shingles as sh
from graphloom.operators.components import connected_components
from graphloom.session import Scratch

#: Longs of an odd sketch.
SKETCH = 16
#: Untouched partitions that a pair at the threshold has on average.
UNTOUCHED = 12
#: Most documents whose ids are sent to all executors, 16 bytes each.
BROADCAST_IDS = 1 << 20


def band_limits(percent: int) -> np.ndarray:
    """Largest set size of each band; linked sets lie in one band or in neighbours."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, math.ceil(limits[-1] * 100 / percent)))
    return np.array(limits)


def partitions(limit: int, percent: int) -> int:
    """Partitions of the shingle domain for sets of up to ``limit`` shingles.

    Sets of a few shingles use each shingle as a partition of its own.
    """
    k = 2 * limit * (100 - percent) // (100 + percent)
    if limit <= 13:
        return 1 << 31
    least = max(5, k // 4)
    for p in range(least, 2 * k + 2):
        filled = 1 - math.exp(-limit * percent / 100 / p)
        if p * math.exp(-k / p) * filled >= UNTOUCHED:
            return p
    return max(least, 2 * k + 2)


def _set_rows(percent: int, size: int):
    limits = band_limits(percent)
    # Beyond 2**26 shingles a text no longer fits a row.
    counts = np.array([partitions(int(m), percent) for m in limits if m < 1 << 26], np.uint64)

    def signatures(grams, rows, sizes, band):
        parts = np.repeat(counts[band], sizes)
        part = ((grams >> np.uint64(32)) * parts) >> np.uint64(32)
        new = np.ones(len(grams), bool)
        new[1:] = part[1:] != part[:-1]
        new[rows[:-1][sizes > 0]] = True
        at = np.flatnonzero(new)
        tag = np.repeat(band, sizes)[at].astype(np.uint64)
        total = np.add.reduceat(sh.mix(grams), at) if len(at) else grams[:0]
        return sh.mix(total + sh.mix(part[at] * np.uint64(64) + tag)), np.searchsorted(at, rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, raw = sh.text_buffers(batch.column(1))
            for first, last in sh.blocks(bounds):
                words, at = sh.word_hashes(bounds, raw, first, last)
                grams, rows = sh.distinct_sorted(*sh.shingle_hashes(words, at, size))
                sizes = np.diff(rows)
                full = sizes > 0
                key = np.zeros(len(sizes), np.uint64)
                if len(grams):
                    key[full] = np.add.reduceat(sh.mix(~grams), rows[:-1][full])
                band = np.searchsorted(limits, np.maximum(sizes, 1))
                own, own_rows = signatures(grams, rows, sizes, band)
                more, more_rows = signatures(grams, rows, sizes, band + 1)
                signed = np.concatenate([own, more])
                of_row = np.concatenate([np.repeat(np.arange(len(sizes)), np.diff(own_rows)),
                                         np.repeat(np.arange(len(sizes)), np.diff(more_rows))])
                signed = signed[np.argsort(of_row, kind="stable")]
                bits = SKETCH * 64
                spot = np.repeat(np.arange(len(sizes)) * bits, sizes) + (grams % np.uint64(bits)).astype(np.int64)
                odd = (np.bincount(spot, minlength=len(sizes) * bits) & 1).astype(np.uint8)
                sketch = np.packbits(odd).view(np.int64).reshape(len(sizes), SKETCH)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes), pa.array(key.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array((own_rows + more_rows).astype(np.int32)),
                                              pa.array(signed.view(np.int64))),
                     *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(SKETCH))],
                    names=["id", "n", "set_key", "signatures", *(f"s{i}" for i in range(SKETCH))],
                )

    return run


def _linked(percent: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [sh.text_buffers(batch.column(c)) for c in (2, 3)]
            keep = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                sets = []
                for bounds, raw in sides:
                    words, at = sh.word_hashes(bounds, raw, row, row + 1)
                    sets.append(sh.distinct_sorted(*sh.shingle_hashes(words, at, size))[0])
                common = len(np.intersect1d(*sets, assume_unique=True))
                keep[row] = common and 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    return run


def _close(percent: int) -> Column:
    """Whether the sketches and sizes of sides ``x`` and ``y`` allow a link."""
    differ = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH)), F.lit(0))
    both = F.col("x.n") + F.col("y.n")
    return (
        (differ * (100 + percent) <= both * (100 - percent))
        & (F.col("x.n") * 100 >= F.col("y.n") * percent) & (F.col("y.n") * 100 >= F.col("x.n") * percent)
    )


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, size: int = 5
) -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    Words are runs of anything but ASCII white space, A to Z in lower case.  A
    text of fewer than ``size`` words is one shingle.  A text without words, or
    a null, has 0 shingles and links with nothing; its component is its own id.
    Repeated rows stay repeated.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "similar-sets")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketch_cols = [f"s{i}" for i in range(SKETCH)]
    sets, _ = scratch.write(
        texts.mapInArrow(
            _set_rows(percent, size),
            f"id {id_type}, n long, set_key long, signatures array<long>, "
            + ", ".join(f"{c} long" for c in sketch_cols),
        ),
        "sets",
    )
    classes, _ = scratch.write(
        sets.where("n > 0").groupBy("set_key", "n").agg(F.min("id").alias("first")), "classes"
    )
    # One document of each class signs for all of them.
    firsts = sets.where("n > 0").join(
        classes.select("set_key", "n", F.col("first").alias("id")), ["set_key", "n", "id"], "left_semi"
    )
    by_signature = firsts.select("id", F.explode("signatures").alias("signature"))
    groups = by_signature.groupBy("signature").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    shared, _ = scratch.write(
        by_signature.join(groups.where("leader < last"), "signature").select("signature", "id", "leader"), "shared"
    )
    sketches, _ = scratch.write(
        firsts.select("id", "n", *sketch_cols).join(shared.select("id").distinct(), "id", "left_semi")
        .dropDuplicates(["id"]), "sketches"
    )

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) whose shingles are similar enough."""
        pairs, found = scratch.write(pairs, f"{name}-candidates", [F.count("a").alias("n")])
        wanted = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
        if found["n"] <= BROADCAST_IDS // 2:
            wanted = F.broadcast(wanted)
        needed, _ = scratch.write(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]), f"{name}-texts")
        compared = (
            pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_linked(percent, size), f"a {id_type}, b {id_type}")
        )
        out, _ = scratch.write(compared, name)
        scratch.release(needed)
        scratch.release(pairs)
        return out

    stars = shared.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    near = (
        stars.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
        .join(sketches.alias("y"), F.col("b") == F.col("y.id")).where(_close(percent)).select("a", "b")
    )
    first_links = links(near, "links")
    parts = connected_components(first_links, scratch)

    # Signature groups that still hold several components.
    placed = shared.join(parts, "id", "left").select(
        "signature", "id", F.coalesce("component", "id").alias("part")
    )
    sizes = placed.groupBy("signature", "part").agg(F.count("id").alias("members"))
    mixed = sizes.groupBy("signature").agg(
        F.max_by("part", F.struct("members", "part")).alias("main"), F.count("part").alias("parts")
    ).where("parts > 1").select("signature", "main")
    left, _ = scratch.write(placed.join(mixed, "signature").join(sketches, "id"), "mixed")
    rest = (
        left.where("part <> main").alias("x").join(left.alias("y"), "signature")
        .where((F.col("x.part") != F.col("y.part"))
               & ((F.col("y.part") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
               & _close(percent))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    )
    more_links = links(rest, "more-links")
    components = connected_components(first_links.union(more_links), scratch)
    for table in (shared, sketches, left, first_links, more_links):
        scratch.release(table)
    members = classes.join(components, F.col("first") == F.col("id"), "left").select(
        "set_key", "n", F.coalesce("component", "first").alias("component")
    )
    return sets.select("id", "n", "set_key").join(members, ["set_key", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def near_copy_groups(spark, folder: str) -> DataFrame:
    """Groups of near-copies among all rows of the documents table."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
