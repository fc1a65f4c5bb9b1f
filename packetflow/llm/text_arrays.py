"""Whole columns of text as numpy byte arrays, for vectorised work inside tasks.

A block is a run of rows whose UTF-8 bytes lie in one array, with the offsets at which
rows start. Blocks are small enough that several 64-bit arrays of their length fit into
a Python worker; only a single longer text makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: (first row, row after the last, bytes, offsets)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, last, data[own[0]:own[-1]], own - own[0]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block, words being runs without white space.

    Returns the 64-bit hashes in text order and, per row, where its words start in them.
    """
    solid = ~SPACES[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    packed = data[solid]
    first = np.cumsum(solid)[starts] - 1
    lengths = np.diff(np.append(first, len(packed)))
    place = np.arange(len(packed)) - np.repeat(first, lengths)
    codes = _BYTE_CODES[packed] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, first)), bounds


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its lower-cased word shingles.

    A row with fewer words has one shingle of all its words; one without words has none.
    """
    scale = powers(size + 1, np.uint64(0xD6E8FEB86659FD93))
    for _, _, data, offsets in text_blocks(texts):
        words, bounds = word_hashes(LOWER[data], offsets)
        rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for j in range(size):
            rolled += words[j:j + len(rolled)] * scale[j]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(rolled[a:b - size + 1])
            else:
                yield mix((words[a:b] * scale[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else rolled[:0]


def run_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs that begin at ``starts`` and end where the next begins."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    codes = _BYTE_CODES[data[starts[0]:]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, starts - starts[0]))


def ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the runs [begin, begin + length), one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(begins - before, lengths)


class IntMap:
    """Values of 64-bit keys, looked up for whole arrays at a time.

    Keys that find their slot taken move to a further, smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            bits = int(4 * len(keys)).bit_length()
            slots = self._slots(keys, bits)
            taken, first = np.unique(slots, return_index=True)
            held, kept = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int64)
            held[taken], kept[taken] = keys[first], values[first]
            self.tables.append((bits, held, kept))
            keys, values = np.delete(keys, first), np.delete(values, first)

    @staticmethod
    def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
        return ((keys.view(np.uint64) * _BASE) >> np.uint64(64 - bits)).view(np.int64)

    def get(self, keys: np.ndarray, missing: int = -1) -> np.ndarray:
        """The values of non-negative keys, ``missing`` for keys that have none."""
        out = np.full(len(keys), missing, np.int64)
        left = None
        for bits, held, kept in self.tables:
            slots = self._slots(keys, bits)
            found = held[slots]
            hit = np.flatnonzero(found == keys)
            out[hit if left is None else left[hit]] = kept[slots[hit]]
            other = np.flatnonzero((found != keys) & (found >= 0))
            left = other if left is None else left[other]
            if not len(left):
                break
            keys = keys[other]
        return out
