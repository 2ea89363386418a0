"""Word and shingle hashes of whole columns of text, computed with NumPy.

Words are the runs of bytes other than ASCII white space, and letters A to Z
count as a to z.  Hashes are 64-bit values that do not depend on the process,
so hashes made by different tasks can be compared.

The work runs on the raw buffers of Arrow string columns: no Python object is
made per word.  A prefix sum of ``value(byte) * B**position`` gives the hash of
any stretch of bytes as a difference of two sums, times ``B**-start``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes and rows hashed at once; the working arrays take about 40 times as much memory.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 12

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(_BASE)
    return x ^ (x >> np.uint64(32))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[65:91] = _VALUE[97:123]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(_BASE), table(_INVERSE)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = BLOCK_BYTES
    while size < n + 1:
        size *= 2
    return _powers(size)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than there are rows) and bytes of a string column.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return bounds.astype(np.int64), raw


def blocks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of at most BLOCK_BYTES and BLOCK_ROWS; a longer text is a range of its own."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + BLOCK_ROWS, rows)
        yield row, end
        row = end


def is_space(text: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[text]


def word_spans(
    text: np.ndarray, edges: np.ndarray, cuts: np.ndarray | None = None, lower: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of texts that lie one after the other in ``text``.

    ``edges`` holds where each text starts, and the end.  Words also end at the
    positions ``cuts``.  Returns the hashes, the number of words before each
    edge, and the first and past-the-end byte of each word.
    """
    inside = ~_SPACE[text]
    cut = np.zeros(len(text) + 1, bool)
    cut[edges] = True
    if cuts is not None:
        cut[cuts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _tables(len(text))
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((_LOWER_VALUE if lower else _VALUE)[text] * power[: len(text)], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(start, edges), start, end


def word_hashes(
    bounds: np.ndarray, raw: np.ndarray, first: int, last: int, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of rows first to last, and where each row's words start."""
    text = raw[bounds[first] : bounds[last]]
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)
    return word_spans(text, bounds[first : last + 1] - bounds[first], lower=lower)[:2]


def shingle_hashes(
    words: np.ndarray, rows: np.ndarray, size: int = 5, short: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of ``size`` words in text order, and where each row's start.

    With ``short``, a row of fewer words has its whole sequence as one
    shingle; otherwise it has none.
    """
    count = np.diff(rows)
    grams = np.maximum(count - size + 1, (count > 0).astype(np.int64) if short else 0)
    out_rows = np.zeros(len(rows), np.int64)
    np.cumsum(grams, out=out_rows[1:])
    at = np.arange(out_rows[-1]) + np.repeat(rows[:-1] - out_rows[:-1], grams)
    length = np.repeat(np.minimum(count, size), grams)
    total = length.astype(np.uint64)
    for k in range(size):
        has = length > k
        part = words[np.where(has, at + k, 0)] if len(words) else np.zeros(0, np.uint64)
        total = total * _STEP + np.where(has, part, np.uint64(0))
    return mix(total), out_rows


def distinct_sorted(grams: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row in ascending order, and where each row's start."""
    grams = grams.copy()
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        grams[a:b].sort()
    first = np.ones(len(grams), bool)
    first[1:] = grams[1:] != grams[:-1]
    first[rows[:-1][rows[:-1] < len(grams)]] = True
    kept = np.zeros(len(grams) + 1, np.int64)
    np.cumsum(first, out=kept[1:])
    return grams[first], kept[rows]
