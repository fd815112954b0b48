"""A minimal perfect hash over a set of 64-bit keys.

Keys are thrown at a bit table; those that land alone keep their bit, the rest
go on to a next, smaller table. A key's slot is the number of set bits before
its own, so n keys get the slots 0 to n - 1, for about three bits a key.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.taken = np.unpackbits(bits, count=int(self.starts[-1])).astype(bool)
        self.slots = np.cumsum(self.taken) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct, unsigned 64-bit."""
        sizes, tables = [], []
        while len(keys):
            size = 2 * len(keys) + 6
            at = _hash(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            tables.append(alone)
            sizes.append(size)
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(np.array(sizes, np.int64), np.packbits(np.concatenate(tables) if tables else np.zeros(0, bool)))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; one that was not in the set gets any slot, or -1."""
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts, self.sizes)):
            at = start + (_hash(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.taken[at]
            found[open_[hit]] = self.slots[at[hit]]
            open_ = open_[~hit]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key, independent of its slot, to tell strangers apart."""
    return (_hash(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys + np.uint64((level + 1) * _STEP % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
