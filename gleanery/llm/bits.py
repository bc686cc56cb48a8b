"""Vectorized bit operations on NumPy arrays."""

import numpy as np

# (shift, multiplier) pairs for the SplitMix64 finalizer.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    for shift, multiplier in MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Build a packed bit vector for `bit_at` and `rank`.

    Each 64-bit block stores 32 data bits in its lower half and the popcount of all preceding data in its upper half.
    """
    padded = np.zeros((len(bits) // 32 + 1) * 32, bool)
    padded[: len(bits)] = bits
    blocks = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
    popcounts = np.bitwise_count(blocks)
    return blocks | (np.cumsum(popcounts, dtype=np.int64) - popcounts) << 32


def bit_at(blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the bit at each position is set."""
    return (blocks.take(positions >> 5) >> (positions & 31) & 1).astype(bool)


def rank(blocks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the set bits before each position."""
    block = blocks.take(positions >> 5)
    return (block >> 32) + np.bitwise_count(block & ((1 << (positions & 31)) - 1))
