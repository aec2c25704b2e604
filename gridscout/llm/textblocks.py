"""Whole texts inside a task as flat byte arrays, for vectorised numpy work.

An Arrow string column already keeps its texts back to back in one buffer.
The helpers below cut that buffer into blocks of whole rows of a bounded size
and find and hash all words of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# a fixed random 64-bit value for each byte value, and the same after lower-casing A-Z
PLAIN_CODE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE = PLAIN_CODE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# words split at ASCII white space only
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
# words of letters and digits: every ASCII punctuation mark and control character splits
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The text column as plain strings; null texts count as empty."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) of runs of whole rows.

    A block holds about ``size`` bytes, or one text where that is longer.
    """
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse up to n, kept for blocks of usual size."""
    global _powers, _inverses
    if n <= len(_powers):
        return _powers, _inverses
    made = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if n <= 4 * BLOCK_BYTES:
        _powers, _inverses = made
    return made[0], made[1]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray = _BYTE_CODE) -> np.ndarray:
    """A 64-bit hash of each byte range, taken from running sums over the whole block.

    The sum of a range's byte codes times powers of an odd base is shifted back by the range's start.
    """
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass
class Words:
    """The words of a block: a 64-bit hash, byte range and, per row, the range of its words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_offsets: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Every maximal run of word bytes of each row, hashed with A-Z lower-cased."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = is_word[data]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True  # words never run from one row into the next
    start = inside.copy()
    start[1:] &= ~inside[:-1] | first[1:n]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | first[1:n]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(hash_ranges(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))
