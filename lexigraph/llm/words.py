"""Vectorised word tables over Arrow text columns.

A word is a maximal run of bytes other than the blank and the control characters
0x09 to 0x0D.  All of these are single bytes in UTF-8, so words are found on the raw
bytes of a whole block of texts at once, without building a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 21

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


@dataclass
class Block:
    """Consecutive texts: their bytes and where each text starts (one offset more than texts)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word spans of a block as byte positions; ``first[i]`` is the first word of text ``i``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, null as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts of about ``limit`` bytes; null counts as empty."""
    raw = column.cast(pa.large_binary()).fill_null(b"")
    if not len(raw):
        return
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(raw):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Block(at, data[offsets[at]:offsets[stop]], offsets[at:stop + 1] - offsets[at])
        at = stop


def find_words(block: Block) -> Words:
    """All words of a block; no word spans two texts."""
    inside = np.zeros(len(block.data) + 2, bool)
    np.logical_not(_BLANK[block.data], out=inside[1:-1])
    word, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    filled = np.diff(block.offsets) > 0
    before[block.offsets[:-1][filled]] = False
    after[block.offsets[1:][filled] - 1] = False
    start = np.flatnonzero(word & ~before)
    return Words(start, np.flatnonzero(word & ~after) + 1, np.searchsorted(start, block.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers = np.ones((2, size), np.uint64)
        for row, base in zip(_powers, (_BASE, pow(_BASE, -1, 1 << 64)), strict=True):
            row[1:] = base
            np.multiply.accumulate(row, out=row)
    return _powers


def hash_words(block: Block, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z read as a-z on request."""
    data = _LOWER[block.data] if lower else block.data
    power, inverse = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * inverse[words.start])


def hash_ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word windows inside texts, and the first window of each text."""
    total = max(0, len(hashes) - n + 1)
    combined = np.zeros(total, np.uint64)
    for k in range(n):
        combined = combined * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[k:k + total]
    counts = np.maximum(np.diff(first) - n + 1, 0)
    inside = np.arange(counts.sum()) + np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return mix(combined[inside]), np.concatenate(([0], np.cumsum(counts)))


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with bytes of equal weight side by side."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    if not size:
        return np.zeros(0, np.int64)
    raw = np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view(np.int64).ravel()
