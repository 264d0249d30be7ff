"""Array kernels over the bytes of many texts at once.

Texts arrive as Arrow columns. They are cut into slices of a few megabytes, and
each slice is handled as one byte array with row offsets, so the cost per word is
a few array operations and memory does not depend on the size of a partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 3 << 20
LONG_WORD = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)

#: Bytes outside white space (space and 9 to 13).
NOT_SPACE = np.array([b != 0x20 and not 9 <= b <= 13 for b in range(256)])
#: Bytes of ASCII letters and digits and of every character outside ASCII.
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def lower(buf: np.ndarray) -> np.ndarray:
    """A to Z lower-cased; all other bytes stay."""
    return _LOWER[buf]


def slices(column: pa.ChunkedArray | pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about `limit` bytes; null is the empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    base = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        lo = 0
        while lo < len(chunk):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
            yield base + lo, base + hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
            lo = hi
        base += len(chunk)


def word_spans(buf: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the offsets of each row's words. Words never cross rows."""
    inside = in_word[buf]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    at = offsets[:-1][full]
    first[at] = inside[at]
    at = offsets[1:][full] - 1
    last[at] = inside[at]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate([buf, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * _MIX2
    left, at, rows = length, starts, None
    while len(at):
        part = eight[at] & _MASKS[np.minimum(left, 8)]
        part = ((out if rows is None else out[rows]) ^ part) * _MIX
        part ^= part >> np.uint64(32)
        if rows is None:
            out = part
        else:
            out[rows] = part
        more = np.flatnonzero((left > 8) & (left <= LONG_WORD)) if rows is None else np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        left, at = left[more] - 8, at[more] + 8
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(buf[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * _MIX2
    return x ^ (x >> np.uint64(29))


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _MIX + b
    x ^= x >> np.uint64(31)
    return x


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` neighbours of h, built by doubling; len(h) - size + 1 values."""
    if len(h) < size:
        return np.empty(0, np.uint64)
    span = 1
    while 2 * span <= size:
        h = _join(h[:-span], h[span:])
        span *= 2
    if size > span:
        h = _join(h[: span - size], h[size - span :])
    return mix(h)


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions of the elements at which a run of `size` elements of one row starts."""
    ok = np.zeros(int(offsets[-1]) + 1, np.int32)
    has = np.diff(offsets) >= size
    np.add.at(ok, offsets[:-1][has], 1)
    np.add.at(ok, offsets[1:][has] - size + 1, -1)
    return np.flatnonzero(np.cumsum(ok[:-1]))


def covered(length: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of `length` elements lie in a run of `size` elements that begins at one of the starts."""
    edge = np.bincount(starts, minlength=length + size + 1)[: length + size + 1].astype(np.int32)
    edge[size:] -= edge[:-size].copy() if size else 0
    return np.cumsum(edge)[:length] > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the runs that begin at `starts`."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
