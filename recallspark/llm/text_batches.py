"""Vectorised reading of text columns: words, their hashes and n-gram hashes for a whole batch at once.

The functions here run inside tasks on Arrow string arrays.  A batch is cut into
slices of bounded text size, and each slice is handled as one NumPy byte buffer,
so memory does not depend on how many rows or how much text a batch holds (one
document is never split).  Null texts read as empty.

Hashes are 64-bit polynomial hashes modulo 2**64: a prefix sum over the buffer
gives the hash of any span by two look-ups, in the manner of Karp and Rabin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Most bytes of text handled at once, unless one document alone is longer.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM_BASE = np.uint64(0xD1342543DE82EF95)

#: One random odd 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20260506).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space and the control characters tab to carriage return separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64, kept and grown as needed."""
    table = _powers.get(int(base))
    if table is None or len(table) <= n:
        size = 1 << max(12, int(n).bit_length())
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * SLICE_BYTES:
            _powers[int(base)] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection, so it adds no collisions)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` reads the hash of any span of ``data``."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; equal bytes give equal hashes wherever they stand."""
    inverse = _power_table(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` neighbouring values; entry ``i`` covers ``i .. i+n-1``."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for j in range(1, n):
        total *= _GRAM_BASE
        total += hashes[j : j + count]
    return mix(total)


@dataclass
class TextSlice:
    """Some documents of a batch as one byte buffer."""

    first: int  # row of the batch that the slice starts with
    data: np.ndarray  # the UTF-8 bytes of all documents, one after the other
    bounds: np.ndarray  # document i is data[bounds[i]:bounds[i + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> list[bytes]:
        """The documents one by one."""
        data, bounds = self.data.tobytes(), self.bounds.tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def words(self, lower: bool = False) -> Words:
        data = TO_LOWER[self.data] if lower else self.data
        inside = ~IS_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.bounds] = True
        before = np.empty(len(data), bool)
        before[:1] = True
        np.logical_not(inside[:-1], out=before[1:])
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        after = np.empty(len(data), bool)
        after[-1:] = True
        np.logical_not(inside[1:], out=after[:-1])
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        return Words(starts, ends, hashes, np.searchsorted(starts, self.bounds))


@dataclass
class Words:
    """The words of a slice in order; document i has the words bounds[i] .. bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def documents(self) -> np.ndarray:
        """The slice's document number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All n-word windows inside one document: their hashes, first words and document numbers."""
        documents = self.documents()
        if len(documents) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        whole = np.flatnonzero(documents[: len(documents) - n + 1] == documents[n - 1 :])
        return gram_hashes(self.hashes, n)[whole], whole, documents[whole]


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The rows of a string or binary column in slices of about ``limit`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield TextSlice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last
