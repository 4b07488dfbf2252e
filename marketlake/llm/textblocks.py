"""Vectorised word and segment handling over Arrow string arrays.

A batch of texts is one UTF-8 byte buffer.  The functions here find words and hash them with a
few NumPy passes over that buffer, in blocks of a few megabytes, so memory follows the block size
(or the longest single text) and not the batch.

Words are maximal runs of bytes other than space and the ASCII control characters 9 to 13.
Hashes have 64 bits and are the same in every process; words are told apart by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _BASE, np.uint64))


def powers(n: int) -> np.ndarray:
    """The first n (or more) powers of the hash base, modulo 2**64."""
    return _powers(max(4096, 1 << int(n - 1).bit_length() if n > 1 else 1))


@dataclass
class Block:
    """Consecutive rows of a batch: their bytes, and where each row's text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Block:
        return Block(self.first_row, LOWER_ASCII[self.data], self.offsets)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of whole rows; null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True that do not cross a row border."""
    before = np.empty(len(mask), bool)
    before[:1] = False
    before[1:] = mask[:-1]
    inner = offsets[:-1][offsets[:-1] < len(mask)]
    before[inner] = False
    starts = np.flatnonzero(mask & ~before)
    after = np.empty(len(mask), bool)
    after[-1:] = False
    after[:-1] = mask[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return starts, np.flatnonzero(mask & ~after) + 1


def rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row, within the block, that each start belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  values_of: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each non-empty segment; segments are ascending and disjoint.

    ``values_of`` maps each symbol of ``data`` to a random number; bytes by default.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = values_of[data[within + np.repeat(starts, lengths)]]
    values *= powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


@dataclass
class Words:
    """The words of a block in order: byte range, row and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def words(block: Block) -> Words:
    starts, ends = runs(~IS_SPACE[block.data], block.offsets)
    return Words(starts, ends, rows_of(starts, block.offsets),
                 hash_segments(block.data, starts, ends))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, the sum of a value per byte."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
