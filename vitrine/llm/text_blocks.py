"""Helpers for operators that work on the UTF-8 bytes of whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text, defined for null and repeated ids.

    Rows equal in both share the key, and share every result that depends on
    it.  Joins on it never multiply rows as long as the other side holds each
    key once.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))


def utf8_views(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its ``n + 1`` offsets; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, max_bytes: int, overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a column of texts into blocks of about ``max_bytes``.

    Yields for each block the row numbers, begins and ends of its pieces (byte
    positions in the column).  Short texts stay whole.  A text longer than
    ``max_bytes`` is cut into pieces that share ``overlap`` bytes with the
    next one, so every stretch of ``overlap + 1`` bytes lies in some piece.
    """
    rows, begins, ends, size = [], [], [], 0
    for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while True:
            stop = min(end, begin + max_bytes)
            if size and size + stop - begin > max_bytes:
                yield np.array(rows), np.array(begins), np.array(ends)
                rows, begins, ends, size = [], [], [], 0
            rows.append(row)
            begins.append(begin)
            ends.append(stop)
            size += stop - begin
            if stop == end:
                break
            begin = stop - overlap
    if rows:
        yield np.array(rows), np.array(begins), np.array(ends)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


#: Lower-case for A-Z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and ``n + 1`` offsets of the texts' words.

    Words are runs of bytes other than the space and U+0009 to U+000D; they
    end where their text ends.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_SPACE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)
