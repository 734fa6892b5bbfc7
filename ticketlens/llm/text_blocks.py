"""Whole Arrow text columns as NumPy arrays: bytes, words and word hashes.

Tasks that hash every word of every text work on the concatenated UTF-8 bytes of
a record batch instead of one Python string at a time. Work arrays cover one
piece of the bytes at a time, so their size does not follow the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; each needs about 40 bytes of work arrays.
PIECE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case of A-Z, white space (0x20, 0x09-0x0D) and a random value per byte."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, dtype=bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
    return lower, space, values


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return raw, bounds - bounds[0]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, _U64), np.full(n, inverse, _U64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _pieces(data: np.ndarray, offsets: np.ndarray, space: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about ``size`` bytes that cut no word."""
    at, end = 0, len(data)
    while at < end:
        span = size
        while True:
            stop = min(at + span, end)
            if stop == end:
                break
            blanks = np.flatnonzero(space[data[max(at, stop - 4096) : stop]])
            row = offsets[np.searchsorted(offsets, stop, side="right") - 1]
            cut = max(int(row), max(at, stop - 4096) + int(blanks[-1]) + 1 if len(blanks) else 0)
            if cut > at:
                stop = cut
                break
            span *= 2
        yield at, stop
        at = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, A-Z in lower case, and the offsets of the rows in them.

    Words are maximal runs without white space and never cross rows.
    """
    lower, space, values = _tables()
    up, down = powers(min(PIECE_BYTES, len(data)) + 1)
    hashes, starts = [], []
    for at, stop in _pieces(data, offsets, space, PIECE_BYTES):
        if stop - at >= len(up):
            up, down = powers(stop - at + 1)
        piece = lower[data[at:stop]]
        solid = ~space[piece]
        edge = np.zeros(len(piece) + 1, dtype=bool)
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, stop, side="right")] - at
        edge[inside] = True
        edge[0] = edge[-1] = True
        before = np.concatenate(([False], solid[:-1]))
        first = np.flatnonzero(solid & (edge[:-1] | ~before))
        after = np.concatenate((solid[1:], [False]))
        last = np.flatnonzero(solid & (edge[1:] | ~after)) + 1
        sums = np.zeros(len(piece) + 1, dtype=_U64)
        np.cumsum(values[piece] * up[: len(piece)], out=sums[1:])
        hashes.append(mix64((sums[last] - sums[first]) * down[first] + (last - first).astype(_U64)))
        starts.append(first + at)
    if not hashes:
        return np.zeros(0, _U64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``width`` words of a row, and the offsets of the rows in them.

    A row with fewer words has one shingle, its whole word sequence; one without
    words has none. Shingles may repeat.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(n)))
    total = int(out_bounds[-1])
    if not total:
        return np.zeros(0, _U64), out_bounds
    first = np.arange(total) + np.repeat(bounds[:-1] - out_bounds[:-1], n)
    end = np.repeat(bounds[1:], n)
    out = np.zeros(total, dtype=_U64)
    padded = np.concatenate((words, np.zeros(width, _U64)))
    for k in range(width):
        word = padded[first + k]
        if (counts < width).any():
            word = np.where(first + k < end, word, _U64(k))
        out = (out ^ word) * _U64(0xD6E8FEB86659FD93)
        out ^= out >> _U64(32)
    return mix64(out), out_bounds


def by_bytes(batches: Iterator[pa.RecordBatch], column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts take about ``limit`` bytes."""
    for batch in batches:
        _, bounds = utf8_column(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
            stop = min(stop, batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop
