"""Vectorised word hashing over Arrow string columns.

A word is a run of characters other than space and the ASCII controls 9 to 13, with A-Z in lower
case. Words become 64-bit hashes without creating a Python object for each: a polynomial hash is
read off a running sum over the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # texts hashed together; a longer text is a slice of its own
_BASE = 0x9E3779B97F4A7C15 | 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs (a bijection)."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (null counts as empty) and the n + 1 offsets that part them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding up to ``limit`` bytes, or one longer text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which ``(sums[j] - sums[i]) * down[i]`` hashes the bytes i to j."""
    n = len(data)
    up, down = _powers(SLICE_BYTES if n <= SLICE_BYTES else 1 << int(n - 1).bit_length())
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=sums[1:])
    return sums, down


def word_spans(solid: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses from one text to the next."""
    n = len(solid)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, dtype=bool)
    cut[bounds] = True
    before = np.empty(n, dtype=bool)
    before[0], before[1:] = True, ~solid[:-1]
    after = np.empty(n, dtype=bool)
    after[-1], after[:-1] = True, ~solid[1:]
    starts = np.flatnonzero(solid & (before | cut[:-1]))
    return starts, np.flatnonzero(solid & (after | cut[1:])) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and for each text the index of its first word."""
    starts, ends = word_spans(~IS_SPACE[data], bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    sums, down = prefix_sums(data)
    words = (sums[ends] - sums[starts]) * down[starts]
    return mix(words + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    data, bounds = text_buffers(column)
    weights = mix(np.arange(11, 11 + words, dtype=np.uint64)) | np.uint64(1)
    for first, last in slices(bounds):
        part = bounds[first : last + 1]
        hashes, starts = word_hashes(data[part[0] : part[-1]], part - part[0])
        runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * weights[k]
        runs = mix(runs)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                yield mix(np.array([(hashes[a:b] * weights[: b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
