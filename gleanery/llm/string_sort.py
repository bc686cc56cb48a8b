"""Multikey quicksort (Bentley and Sedgewick, 1997) for Arrow strings, vectorized in NumPy over all pending partitions."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gleanery.llm.batches import flatten_bytes

KEY_BYTES = 8


class SortedStrings(NamedTuple):
    """Each string's sort rank (``places``) and the longest common prefix (LCP) array in bytes (``shared``)."""

    places: np.ndarray
    shared: np.ndarray

    def classes(self, n_bytes: int) -> np.ndarray:
        """Return an order-preserving class id per string, equal for strings with a common prefix of ``n_bytes``."""
        return np.cumsum(self.shared < n_bytes)[self.places]


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indexes that sort the rows of a matrix lexicographically.

    Each partition is split three ways on one column around a random pivot. Only rows equal to the pivot advance to the
    next column, so a common prefix is never compared twice.
    """
    n_rows, n_cols = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    positions = np.arange(n_rows)
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < n_cols)).any():
        positions = positions[np.repeat(unsorted, sizes)]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        rows = order[positions]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[rows, depths[partition_ids]]
        pivots = values[np.cumsum(sizes) - 1 - rng.integers(sizes)][partition_ids]
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(subpartition_ids, kind="stable")]
        sizes = np.bincount(subpartition_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_strings(strings: pa.Array) -> SortedStrings:
    """Sort a non-empty array of short binary strings, using eight bytes per sort key."""
    data, offsets = flatten_bytes(strings)
    lengths = np.diff(offsets)
    padded = np.zeros(
        (len(lengths), (lengths.max() // KEY_BYTES + 2) * KEY_BYTES), np.uint8
    )
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    keys = padded.view(">u8")
    # Use length as the final key so that a string sorts before the same string with trailing zero bytes.
    keys[:, -1] = lengths
    order = multikey_quicksort(keys)
    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return SortedStrings(np.argsort(order), np.append(0, lcp))
