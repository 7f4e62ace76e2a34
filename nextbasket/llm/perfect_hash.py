"""Minimal perfect hash functions over arrays of 128-bit keys, built and probed in whole arrays.

Each level is a bit array twice as long as the keys it gets. Keys that land
alone set their bit; the others go on to the next level. A key's number is the
count of set bits before its own, so ``n`` keys get the numbers 0 to n - 1 for
about four bits each.
"""

from __future__ import annotations

import numpy as np

from nextbasket.llm.words import mix

_U = np.uint64


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The places of ``keys (n, 2)`` in a level; both halves count, so keys that share one part company later."""
    return (mix(keys[:, 0] + mix(keys[:, 1] + _U(level))) % _U(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of the levels and their packed bits, for distinct ``keys`` of shape (n, 2)."""
    sizes, bits = [], []
    while len(keys):
        size = 2 * len(keys)
        slots = _slots(keys, len(sizes), size)
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys = keys[~alone[slots]]
    return np.array(sizes, np.int64), np.packbits(np.concatenate(bits) if bits else np.zeros(0, bool))


class Numbers:
    """Looks up the numbers of keys in levels made by :func:`build`."""

    def __init__(self, sizes: np.ndarray, packed: np.ndarray):
        self.sizes = sizes
        self.bits = np.unpackbits(packed, count=int(sizes.sum())).astype(bool)
        self.before = np.cumsum(self.bits) - self.bits

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, -1 for some and any number for others that were not among those built from."""
        numbers, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _slots(keys[open_], level, size)
            found = self.bits[at]
            numbers[open_[found]] = self.before[at[found]]
            open_, start = open_[~found], start + size
        return numbers
