"""Stretches of words in which a text repeats itself, and texts without the repeats.

A *run* is a stretch of words that repeats with a period at least twice and
cannot be made longer.  Runs are found by pattern matching inside the text:

1. A suffix array is built by doubling: after k steps, equal stretches of 2**k
   words have the same rank, and their places are one range of the array.
2. A run with a period of about 2**(k+1) to 2**(k+2) words contains a dyadic
   block, 2**k words from a multiple of 2**k on, that occurs again one period
   later.  A wavelet tree over the suffix array finds the successive places of
   each block's range in the neighbouring windows.
3. A window is so short that the places in it are a progression: the first
   two and their number give them all.  Their distances from the block are the
   candidate periods, and the ranks of step 1 tell how far each one reaches.

All texts of a block of rows are searched at once, with a word of its own
between any two, so that no run leaves its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm import shingles as sh
from graphloom.llm.encoding import gather

#: Candidate periods looked at together.
CANDIDATES = 1 << 20


class SuffixRanks:
    """The suffix array of a sequence, and the ranks after each doubling.

    ``ranks[k][i]`` is where the range of the 2**k items from i on begins in
    the suffix array; ``repeated[k]`` lists the places whose range holds others
    too, with the ends of the ranges.  The last item must occur only once.
    """

    def __init__(self, items: np.ndarray):
        size = len(items)
        _, items = np.unique(items, return_inverse=True)
        counts = np.bincount(items, minlength=1)
        begins = np.cumsum(counts) - counts
        self.order = np.argsort(items, kind="stable")
        rank = begins[items]
        active = self.order[counts[items[self.order]] > 1]
        ends = (begins + counts)[items[active]]
        self.ranks, self.repeated = [rank.astype(np.int32)], [(active, ends)]
        step = 1
        while len(active):
            begins, counts = np.unique(rank[active], return_counts=True)
            slots = gather(begins, counts)
            keys = rank[active] * size + rank[active + step]
            by_key = np.argsort(keys, kind="stable")
            active, keys = active[by_key], keys[by_key]
            self.order[slots] = active
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            many = np.diff(np.append(first, len(keys)))
            rank = rank.copy()
            rank[active] = np.repeat(slots[first], many)
            again = np.repeat(many > 1, many)
            active, ends = active[again], np.repeat(slots[first] + many, many)[again]
            self.ranks.append(rank.astype(np.int32))
            self.repeated.append((active, ends))
            step *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from each place a on equal those from b on."""
        size, reach = len(self.order), np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            i, j = a + reach, b + reach
            inside = np.maximum(i, j) < size
            rank = self.ranks[k]
            reach += (inside & (rank[np.where(inside, i, 0)] == rank[np.where(inside, j, 0)])).astype(np.int64) << k
        return reach

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items before each place a equal those before b."""
        reach = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            i, j = a - reach - (1 << k), b - reach - (1 << k)
            inside = np.minimum(i, j) >= 0
            rank = self.ranks[k]
            reach += (inside & (rank[np.where(inside, i, 0)] == rank[np.where(inside, j, 0)])).astype(np.int64) << k
        return reach


class WaveletTree:
    """Counts and picks values by size within any range of an array of whole numbers."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range are less than its limit."""
        found = np.where(limit >> len(self.levels) > 0, high - low, 0)
        low, high = np.where(found > 0, 0, low), np.where(found > 0, 0, high)
        for bit, zeros in self.levels:
            a, b = zeros[low].astype(np.int64), zeros[high].astype(np.int64)
            one = (limit >> bit & 1).astype(bool)
            found = found + np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def pick(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value of each range that has ``place`` smaller ones in it."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low].astype(np.int64), zeros[high].astype(np.int64)
            one = place >= b - a
            place = place - np.where(one, b - a, 0)
            value += one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _windows(ranks: SuffixRanks) -> np.ndarray:
    """Blocks that occur again, with the windows in which to look, as columns: log of
    the block's length, place, begin and end of its range, nearest and farthest distance."""
    found = [np.zeros((6, 0), np.int64)]
    for k, (places, ends) in enumerate(ranks.repeated[1:], 1):
        block = 1 << k
        dyadic = places % block == 0
        at, high = places[dyadic], ends[dyadic]
        # Periods of up to 6 words belong to the shortest blocks, as runs have 12 words or more.
        for near in range(1 if k == 1 else 2 * block - 1, 4 * block - 1, block):
            far = min(near + block - 1, 4 * block - 2)
            found.append(np.stack(np.broadcast_arrays(k, at, ranks.ranks[k][at], high, near, far)))
    return np.concatenate(found, axis=1)


def find_runs(items: np.ndarray, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of ``least`` (12 or more) items
    and two periods, by start and period.  The last item must occur only once."""
    if least < 12:
        raise ValueError("runs shorter than 12 items are not looked for")
    nothing = np.zeros((0, 3), np.int64)
    if len(items) < least:
        return tuple(nothing.T)
    ranks = SuffixRanks(items)
    size = len(items)
    k, at, low, high, near, far = _windows(ranks)
    tree = WaveletTree(ranks.order)
    before = tree.below(low, high, np.minimum(at + near, size))
    many = tree.below(low, high, np.minimum(at + far + 1, size)) - before
    some = many > 0
    k, at, low, high, before, many = (c[some] for c in (k, at, low, high, before, many))
    first = tree.pick(low, high, before)
    step = np.zeros(len(at), np.int64)
    two = many > 1
    step[two] = tree.pick(low[two], high[two], before[two] + 1) - first[two]
    # A block whose own repetition covers the whole progression only repeats the shorter period.
    three = np.flatnonzero(many > 2)
    last = first[three] + step[three] * (many[three] - 1)
    covered = ranks.ahead(at[three], at[three] + step[three]) >= last + (1 << k[three]) - at[three] - step[three]
    many[three[covered]] = 0
    found = [nothing]
    total = np.cumsum(many)
    cuts = np.searchsorted(total, np.arange(CANDIDATES, int(total[-1]) if len(total) else 0, CANDIDATES))
    for part in np.split(np.arange(len(at)), np.unique(cuts)):
        place = np.repeat(at[part], many[part])
        other = gather(np.zeros(len(part), np.int64), many[part]) * np.repeat(step[part], many[part]) + np.repeat(first[part], many[part])
        period = other - place
        back = ranks.behind(place, other)
        length = period + back + ranks.ahead(place, other)
        run = length >= np.maximum(least, 2 * period)
        found.append(np.unique(np.stack([place - back, length, period], 1)[run], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Of equal stretches, the smallest period comes first.
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[fresh]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _collapsed(text: np.ndarray, start: np.ndarray, end: np.ndarray, rows: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row joined by single spaces; ``rows`` holds where each row's words start."""
    number = np.concatenate([[0], np.cumsum(kept)])[rows]
    lengths = (end - start)[kept] + 1
    out = np.append(text, np.uint8(32))[gather(start[kept], lengths)]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    out[bounds[1:] - 1] = 32
    # The last word of a row has no space behind it.
    filled = np.flatnonzero(np.diff(number))
    out = np.delete(out, bounds[number[filled + 1]] - 1)
    offsets = bounds[number]
    offsets[1:] -= np.cumsum(np.diff(number) > 0)
    return pa.Array.from_buffers(
        pa.string(), len(rows) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(out.tobytes())]
    )


def _search(text: np.ndarray, edges: np.ndarray, least: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the texts without their repeats."""
    rows = len(edges) - 1
    hashes, at, start, end = sh.word_spans(text, edges, lower=False) if len(text) else (np.zeros(0, np.uint64), edges, edges[:0], edges[:0])
    counts = np.diff(at)
    of = np.repeat(np.arange(rows), counts)
    # Words of different texts differ, and a unique item ends each text.
    items = np.zeros(len(hashes) + rows, np.uint64)
    ends = at[1:] + np.arange(rows)
    own = np.ones(len(items), bool)
    own[ends] = False
    _, number = np.unique(hashes ^ sh.mix(of.astype(np.uint64) + np.uint64(1)), return_inverse=True)
    items[own] = number.astype(np.uint64)
    items[ends] = np.arange(len(hashes), len(hashes) + rows, dtype=np.uint64)
    begin, length, period = find_runs(items.astype(np.int64), least)
    row = np.searchsorted(ends, begin)
    word = begin - row
    # Words after the first period of a run are repeats.
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, word + period, 1)
    np.add.at(depth, word + length, -1)
    kept = np.cumsum(depth[:-1]) == 0
    runs = pa.StructArray.from_arrays([pa.array(word - at[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    offsets = np.searchsorted(row, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), _collapsed(text, start, end, at, kept)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """The runs of every text, and the text without its repeats.

    Words are what stands between ASCII white space; they must be equal byte by
    byte.  ``runs`` lists (start, length, period) in words, counted from 0, of
    every stretch of at least ``least`` words and two periods that no
    neighbouring word extends, by start and period; the period is the smallest
    one.  ``collapsed`` has the words that no run contains after its first
    period, joined by single spaces.  A null or empty text has no runs and
    collapses to an empty one.  There is one row per row of ``docs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, raw = sh.text_buffers(batch.column(1))
            for first, last in sh.blocks(bounds):
                found = _search(raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *found], names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text repeats itself, in one row per text.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths
    of length by period, rounded down) of the longest run, of equally long ones
    the first and then the one with the smallest period; ``runs_sha256``, the
    digest of all runs as lines ``start,length,period``; and
    ``collapsed_sha256`` of the text without its repeats.
    """
    found = periodic_runs(docs, id_col, text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
