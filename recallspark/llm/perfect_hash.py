"""A minimal perfect hash over 64-bit keys: n keys map to the slots 0 .. n-1, each to its own.

Keys are hashed into a bit field.  Keys that land alone keep their bit, and the
others go on to the next, smaller field.  A key's slot is the number of set bits
before its own.  About three bits per key are stored, none of the keys.
"""

from __future__ import annotations

import numpy as np

from recallspark.llm.text_batches import mix

_FIELD_PER_KEY = 2


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & 0xFFFFFFFFFFFFFFFF)
    return (mix(keys ^ seed) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits per key that tell a stored key from one that was never stored."""
    return (mix(keys + np.uint64(0x632BE59BD9B4E019)) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> tuple[list[int], bytes]:
    """Field sizes and their bits, one field after the other, for distinct uint64 ``keys``."""
    sizes, fields, level = [], [], 0
    while len(keys):
        size = -(-_FIELD_PER_KEY * len(keys) // 64) * 64
        at = _positions(keys, level, size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        fields.append(np.packbits(alone, bitorder="little"))
        keys = keys[~alone[at]]
        level += 1
    return sizes, b"".join(field.tobytes() for field in fields)


def slots(keys: np.ndarray, sizes: list[int], bits: bytes) -> np.ndarray:
    """The slot of each key, or -1 for some of the keys that were never stored."""
    field = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    before = np.concatenate([[0], np.cumsum(field, dtype=np.int64)])
    found = np.full(len(keys), -1, np.int64)
    left, first = np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = _positions(keys[left], level, size) + first
        hit = field[at] == 1
        found[left[hit]] = before[at[hit]]
        left = left[~hit]
        first += size
    return found
