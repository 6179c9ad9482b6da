"""Vectorised work on the UTF-8 bytes of an Arrow text column.

A task reads texts in slices of a few megabytes, whole texts at a time, and
works on all bytes of a slice at once. Memory follows the slice or, where a
single text is larger, that text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: An odd number above 2**63 and its inverse modulo 2**64, the base of the word codes.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = np.ones((2, 1), dtype=np.uint64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, bytes and text bounds of each slice of ``column``; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, bounds, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    bounds = np.frombuffer(bounds, width)[column.offset : column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit ``codes``, one to one."""
    codes = codes ^ (codes >> np.uint64(30))
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


def powers(size: int) -> np.ndarray:
    """Powers of the base and of its inverse, for exponents below ``size``."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.empty((2, size), dtype=np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = BASE, INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for the bytes of each span of ``data``, equal for equal bytes."""
    ahead, back = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * ahead[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts])


def byte_classes(breaks: str) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it belongs to a word (is not in ``breaks``), and its value with A-Z in lower case."""
    inside = np.ones(256, dtype=bool)
    inside[list(breaks.encode())] = False
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += 32
    return inside, folded + np.uint64(1)


def word_codes(data: np.ndarray, bounds: np.ndarray, classes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """A 64-bit code for each word, equal for equal words, and where each text's words begin (and end, at last)."""
    return measured_words(data, bounds, classes)[:2]


def measured_words(data: np.ndarray, bounds: np.ndarray, classes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """As ``word_codes``, with the length of each word in bytes."""
    size = len(data)
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64), np.empty(0, np.int64)
    inside, folded = classes
    word = np.zeros(size + 2, dtype=bool)
    word[1:-1] = inside[data]
    before, after = word[:-2].copy(), word[2:].copy()
    before[bounds[:-1][bounds[:-1] < size]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(word[1:-1] & ~before)
    ends = np.flatnonzero(word[1:-1] & ~after) + 1
    ahead, back = powers(size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(folded[data] * ahead[:size], out=sums[1:])
    codes = (sums[ends] - sums[starts]) * back[starts]
    return mix(codes), np.searchsorted(starts, bounds), ends - starts
