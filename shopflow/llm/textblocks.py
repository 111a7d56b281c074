"""Texts of an Arrow batch as flat byte arrays, and vectorised scans over them.

A batch is cut into blocks of a few megabytes, so the temporary arrays of a scan
stay small whatever the batch or a single text weighs. NULL counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, offsets) of consecutive blocks; no text is cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


#: Powers of the base and of its inverse, as many as the largest block so far needed.
_TABLES: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """At least ``n`` + 1 powers of each; a worker keeps one table for blocks of all sizes."""
    if not _TABLES or len(_TABLES[0]) <= n:
        size = (n >> 16) + 1 << 16
        _TABLES.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size + 1, base, np.uint64)
            steps[0] = 1
            _TABLES.append(np.multiply.accumulate(steps, out=steps))
    return _TABLES


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (every output bit depends on every input bit)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, from one prefix sum over the block.

    Equal byte strings have equal hashes wherever they stand, in any block.
    """
    up, down = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


#: White space between words: the space and the control characters tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased (A-Z) words separated by white space, each followed by one blank.

    Returns the rewritten bytes, the start and end of every word in them, and
    for each text the index of its first word (one more entry closes the last text).
    """
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] &= True
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = solid[cuts]
    begins = np.flatnonzero(first)
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[cuts - 1] = solid[cuts - 1]
    stops = np.flatnonzero(last) + 1
    lengths = stops - begins
    starts = np.zeros(len(begins), np.int64)
    np.cumsum(lengths[:-1] + 1, out=starts[1:]) if len(begins) else None
    out = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    kept = np.cumsum(solid) - 1
    word = np.cumsum(first) - 1
    where = np.flatnonzero(solid)
    out[kept[where] + word[where]] = _LOWER[data[where]]
    return out, starts, starts + lengths, np.searchsorted(begins, offsets)
