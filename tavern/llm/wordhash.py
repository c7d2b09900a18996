"""Vectorised word and window hashing over Arrow text columns.

Texts stay UTF-8 bytes.  A block of documents is hashed with a handful of numpy
passes instead of a Python step per word.  Hashes are 64-bit polynomials over a
fixed random byte table, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a block's arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_table(*spans: tuple[int, int]) -> np.ndarray:
    """True for the byte values inside any of the inclusive ``spans``."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low:high + 1] = True
    return table


NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n, kept for the worker's life."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", int(BASE)), ("down", pow(int(BASE), -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_blocks(column: pa.Array, lower: bool = True,
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about ``max_bytes``.

    Null counts as empty.  ``lower`` maps A-Z to a-z and nothing else.  A text
    longer than ``max_bytes`` forms a block of its own, whole.
    """
    column = pc.fill_null(column, "")
    if lower:
        column = pc.ascii_lower(column)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray,
          in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document index of each maximal run of ``in_word`` bytes within a document."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:n + 1] = in_word[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    document = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, document


def prefix_sums(data: np.ndarray) -> np.ndarray:
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal spans have equal hashes wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles as (document index, hash), sorted by both.

    A document with fewer than ``n`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    starts, ends, document = words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed = span_hashes(prefix_sums(data), starts, ends)
    count = np.bincount(document, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(count)])
    rolled = np.zeros(max(len(hashed) - n + 1, 0), np.uint64)
    for k in range(n):
        rolled = mix(rolled + hashed[k:k + len(rolled)] + np.uint64(k + 1))
    whole = document[:len(rolled)] == document[n - 1:] if len(rolled) else np.zeros(0, bool)
    of, value = document[:len(rolled)][whole], rolled[whole]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        sequence = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            there = count[short] > k
            sequence[there] = mix(sequence[there] + hashed[first[short[there]] + k] + np.uint64(1000 + k))
        of, value = np.concatenate([of, short]), np.concatenate([value, sequence])
    order = np.lexsort((value, of))
    of, value = of[order], value[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (value[1:] != value[:-1])
    return of[new], value[new]
