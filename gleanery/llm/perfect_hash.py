"""Minimal perfect hashing of 128-bit keys, using the cascade of bit arrays from BBHash (Limasset et al., 2017).

At each level the remaining keys are hashed into a bit array. Keys without a collision set their bit; the rest move on
to the next level. A key's slot is the rank of its bit (the number of set bits before it), so n keys map to slots 0 to
n - 1 using about 7 bits per key. Keys are the rows of an array with two unsigned 64-bit columns.
"""

from typing import NamedTuple, Self

import numpy as np

from gleanery.llm.bits import bit_at, mix64, pack_bits, rank

CELLS_PER_KEY = 2
# Each level places about 60% of its keys, so only duplicate keys can reach this limit.
MAX_LEVELS = 200


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(n_cells)
    ).astype(np.int64)


class PerfectHash(NamedTuple):
    """A minimal perfect hash function, stored as the number of cells per level and the packed bits of all levels."""

    level_sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for a set of distinct keys."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_cells = CELLS_PER_KEY * len(keys)
            cells = _hash_to_cells(keys, len(levels), n_cells)
            levels.append(np.bincount(cells, minlength=n_cells) == 1)
            keys = keys[~levels[-1][cells]]
        return cls(
            np.array([len(level) for level in levels], np.int64),
            pack_bits(np.concatenate(levels or [[]])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, n_cells in enumerate(self.level_sizes.tolist()):
            positions = offset + _hash_to_cells(keys[pending], level, n_cells)
            is_set = bit_at(self.bits, positions)
            slots[pending[is_set]] = rank(self.bits, positions[is_set])
            pending = pending[~is_set]
            offset = offset + n_cells
        return slots
