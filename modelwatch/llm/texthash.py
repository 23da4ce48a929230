"""Word and shingle hashes of whole text columns, computed on the bytes of an Arrow batch.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. A word's hash is a polynomial over random 64-bit values of its bytes, so all words
of a block come out of one cumulative sum. Blocks are cut between words: memory stays bounded however long a
text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


@cache
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240301).integers(1, 2**64, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for positions below ``n``."""
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets in them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def _word_hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, none of which crosses a cut, and their first bytes' positions."""
    n = len(data)
    up, down = _powers(1 << max(n - 1, BLOCK_BYTES - 1).bit_length())
    word = ~_SPACE[data]
    fresh = np.zeros(n + 1, dtype=bool)
    fresh[cuts] = True
    fresh[0] = fresh[n] = True
    fresh[1:n] |= ~word[:-1]
    starts = np.flatnonzero(word & fresh[:n])
    fresh[1:n] |= ~word[1:]
    ends = np.flatnonzero(word & fresh[1:]) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text beyond the block size, a block at a time."""
    out, at = [], 0
    while at < len(data):
        end, size = at + BLOCK_BYTES, BLOCK_BYTES
        while end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            size *= 2  # one word longer than the block
            end = at + size
        out.append(_word_hashes(data[at:end], np.zeros(0, dtype=np.int64))[0])
        at = end
    return np.concatenate(out)


def words_by_row(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each row, in order; an empty array for a null or a text without words."""
    data, offsets = utf8(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        lo, hi = offsets[row], offsets[last]
        if hi - lo > BLOCK_BYTES:
            yield _long_text(data[lo:hi])
        elif hi == lo:
            yield from (np.zeros(0, dtype=np.uint64) for _ in range(row, last))
        else:
            hashes, starts = _word_hashes(data[lo:hi], offsets[row:last] - lo)
            yield from np.split(hashes, np.searchsorted(starts, offsets[row + 1:last] - lo))
        row = last


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` successive words; with fewer words, of the whole sequence."""
    if not len(words):
        return words
    span, total = min(size, len(words)), len(words) - min(size, len(words)) + 1
    out = np.full(total, span, dtype=np.uint64)
    for k in range(span):
        out = out * np.uint64(_BASE) + words[k:k + total]
    return np.unique(mix(out))
