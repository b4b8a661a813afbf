"""Vectorised text primitives over Arrow buffers.

Texts are handled as one byte array with offsets, so splitting and hashing cost
a few numpy passes instead of a Python call per word. Callers feed slices of
about a mebibyte (``slices``), which keeps the arrays small whatever the batch;
only a single longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 1 << 20


def as_text(column) -> pa.Array:
    """An Arrow string column as one large_string array, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each text (one more at the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes each, one row at least."""
    _, offsets = utf8(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def pieces(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bytes of all texts in pieces of ``limit`` at most: the number of a piece's first text, its bytes and offsets.

    A longer text comes in several pieces of its own, cut after white space, or between
    two characters where there is none.
    """
    for a, b in slices(texts, limit):
        data, offsets = utf8(texts.slice(a, b - a))
        if len(data) <= limit:
            yield a, data, offsets
            continue
        start = 0
        while start < len(data):
            stop = min(start + limit, len(data))
            if stop < len(data):
                last = data[start:stop]
                cuts = np.flatnonzero((last == 32) | (last == 10))
                if not len(cuts):
                    cuts = np.flatnonzero((last & 0xC0) != 0x80)[1:] - 1
                stop = start + int(cuts[-1]) + 1
            yield a, data[start:stop], np.array([0, stop - start])
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Spans:
    """64-bit hashes of many spans of one byte array, by a polynomial prefix sum."""

    def __init__(self) -> None:
        self.power = self.inverse = np.zeros(0, np.uint64)

    def hashes(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Equal spans have equal hashes wherever they stand."""
        if len(self.power) < len(data) + 1:
            n = max(len(data) + 1, 2 * len(self.power))  # no longer than the texts need
            ones = np.ones(1, np.uint64)
            self.power = np.concatenate([ones, np.cumprod(np.full(n, BASE))])
            self.inverse = np.concatenate([ones, np.cumprod(np.full(n, INVERSE))])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.power[:len(data)], out=sums[1:])
        return mix((sums[stops] - sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of all runs of bytes ``inside`` a text, and each text's first run."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after[:-1] & (~before[:-1] | cut[:-1]))
    stops = np.flatnonzero(before[1:] & (~after[1:] | cut[1:])) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of all words (runs without ASCII white space), and each text's first word."""
    return runs((data != 32) & ((data < 9) | (data > 13)), offsets)


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated index ranges ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
