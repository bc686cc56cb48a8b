"""A compressed FM-index (Ferragina and Manzini, 2000) over integer sequences, with batched search.

The index stores neither the text nor its suffix array. It stores the Burrows-Wheeler transform as an entropy-coded
wavelet tree, plus the prefix boundaries needed to shorten a match from the right (Ohlebusch et al., 2010).
"""

import numpy as np

from gleanery.llm.bits import pack_bits, rank

SEPARATOR = 0


def huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths from positive symbol counts. A single-symbol alphabet gets a one-bit code.

    Each pass pairs up all trees whose weight is at most the sum of the two smallest weights. This is safe because no
    tree created in that pass can sort before them.
    """
    weights, parents = counts.astype(np.int64), []
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        n_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        parents.append((np.maximum(ranks // 2, ranks - n_pairs), ranks < 2 * n_pairs))
        weights = np.concatenate(
            [weights[: 2 * n_pairs].reshape(-1, 2).sum(axis=1), weights[2 * n_pairs :]]
        )
    lengths = np.zeros(len(weights), np.uint8)
    for parent, was_paired in reversed(parents):
        lengths = lengths[parent] + was_paired
    return np.maximum(lengths, 1)


def _assign_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first codes of the given lengths, so that codes ending at a level sort after all longer codes."""
    codes = np.zeros(len(lengths), np.int32 if lengths.max() < 32 else np.int64)
    prefixes = np.zeros(1, np.int64)
    for level in range(lengths.max()):
        leaf_symbols = np.flatnonzero(lengths == level + 1)
        prefixes = np.concatenate([prefixes, prefixes | 1 << level])
        prefixes, codes[leaf_symbols] = np.split(
            prefixes, [len(prefixes) - len(leaf_symbols)]
        )
    return codes


class WaveletTree:
    """A Huffman-shaped, pointerless wavelet tree with one bit vector per level (Claude et al., 2015).

    Each level stably partitions the symbols by one bit of their codes, and a symbol is dropped once its code ends.
    The levels therefore use less than one bit per symbol above the entropy, and frequent symbols are faster to query.
    """

    def __init__(self, symbols: np.ndarray):
        # The extra entry is a sentinel for all symbols above the maximum.
        counts = np.append(np.bincount(symbols), 0)
        self.lengths = np.zeros(len(counts), np.uint8)
        self.lengths[counts > 0] = huffman_code_lengths(counts[counts > 0])
        self.codes = _assign_codes(self.lengths)
        self.levels = []
        codes = self.codes[symbols]
        for level in range(self.lengths.max()):
            codes = codes[: counts[self.lengths > level].sum()]
            is_bit_set = codes & (1 << level) != 0
            zero_bit_codes = codes.compress(~is_bit_set)
            self.levels.append((pack_bits(is_bit_set), len(zero_bit_codes)))
            codes = np.concatenate([zero_bit_codes, codes.compress(is_bit_set)])
        leaf_starts = self._descend(np.arange(len(counts)), np.zeros_like(counts))
        self.shifts = (np.cumsum(counts) - counts - leaf_starts).astype(np.int32)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its offset at the leaf level of its symbol, or to 0 if the symbol does not occur."""
        lengths = self.lengths[symbols]
        order = np.argsort(lengths, kind="stable")
        codes = self.codes[symbols[order]]
        offsets = positions.take(order, axis=-1)
        n_finished = np.cumsum(np.bincount(lengths, minlength=len(self.levels)))
        offsets[..., : n_finished[0]] = 0
        for level, (bits, n_zeros) in enumerate(self.levels):
            active_offsets = offsets[..., n_finished[level] :]
            n_ones = rank(bits, active_offsets)
            active_offsets -= n_ones
            active_offsets += (codes[n_finished[level] :] >> level & 1) * (
                n_zeros + n_ones - active_offsets
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return offsets.take(inverse_order, axis=-1)

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the total count of smaller symbols plus the count of equal ones before the position.

        ``positions`` may have one row per interval endpoint.
        """
        symbols = np.broadcast_to(
            np.minimum(symbols, len(self.codes) - 1), positions.shape[-1]
        )
        return self._descend(symbols, positions) + self.shifts[symbols]


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, by packing the ranks of increasingly long prefixes."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        bit_width = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // bit_width, -(-depth // prefix_length))
        keys = np.zeros_like(ranks)
        for shift in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= bit_width
            keys[: max(len(keys) - shift, 0)] |= ranks[shift:]
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        keys = keys[order]
        ranks[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))


def _compute_lcp_array(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Prefixes stop at ``depth`` symbols or at a separator. The array ends with a sentinel 0.
    """
    lcp = np.zeros(len(order) + 1, np.min_scalar_type(depth))
    rows = np.arange(1, len(order))
    current = order[1:]
    previous = order[:-1]
    for offset in range(depth):
        symbols = text[offset:].take(current)
        matching = np.flatnonzero(
            (symbols == text[offset:].take(previous)) & (symbols != SEPARATOR)
        )
        rows = rows[matching]
        current = current[matching]
        previous = previous[matching]
        lcp[rows] = offset + 1
    return lcp


class _PrefixBoundaries:
    """One bit vector per prefix length marking the rows where the prefix changes, with skip tables for empty blocks."""

    def __init__(self, lcp: np.ndarray, depth: int):
        self.n_rows = len(lcp) - 1
        self.blocks = np.stack(
            [
                pack_bits(lcp < length).astype(np.uint32)
                for length in range(1, depth + 1)
            ]
        )
        indices = np.arange(self.blocks.shape[1], dtype=np.int32)
        self.earlier = np.maximum.accumulate(np.where(self.blocks, indices, 0), axis=1)
        self.later = np.minimum.accumulate(
            np.where(self.blocks, indices, indices[-1])[:, ::-1], axis=1
        )[:, ::-1]

    def widen(self, intervals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand each interval to cover all rows that share its first ``lengths`` symbols."""
        (low, high), level = intervals, np.maximum(lengths - 1, 0)
        bits_below = self.blocks[level, low >> 5] & ((2 << (low & 31)) - 1)
        block = self.earlier[level, (low >> 5) - (bits_below == 0)]
        low = (
            32 * block
            + np.frexp(np.where(bits_below, bits_below, self.blocks[level, block]))[1]
            - 1
        )
        bits_above = self.blocks[level, high >> 5] & (-1 << (high & 31))
        block = self.later[level, (high >> 5) + (bits_above == 0)]
        bits_above = np.where(bits_above, bits_above, self.blocks[level, block])
        high = 32 * block + np.bitwise_count((bits_above & -bits_above) - 1)
        return np.where(lengths, [low, high], [[0], [self.n_rows]])


class FMIndex:
    """An index over `SEPARATOR`-terminated texts of positive symbols, for matches of up to ``depth`` symbols.

    ``owners`` gives an owner id per position. The index stores the minimum id for each distinct full-depth substring.
    """

    def __init__(self, text: np.ndarray, owners: np.ndarray, depth: int):
        order = _sort_suffixes(text, depth)
        lcp = _compute_lcp_array(text, order, depth)
        self.depth = depth
        self.transform = WaveletTree(text[order - 1])
        self.borders = _PrefixBoundaries(lcp, depth)

        ends = np.flatnonzero(text == SEPARATOR)
        is_full_depth = (
            np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text)) >= depth
        )[order]
        is_first = is_full_depth & (lcp[:-1] < depth)
        self.first_rows = pack_bits(is_first)
        self.least_owners = np.minimum.reduceat(
            owners[order[is_full_depth]], np.flatnonzero(is_first[is_full_depth])
        )

    def matching_statistics(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (capped at the depth) and owner id of the longest match starting at each position.

        ``text`` holds separator-terminated texts. The owner id is the minimum for a full-depth match, and 0 for shorter
        matches. Each text is scanned once using backward search: a step either prepends one symbol to the match, or
        drops the match's last symbol and retries.
        """
        match_lengths = np.zeros(len(text), np.int32)
        owners = np.zeros(len(text), self.least_owners.dtype)
        cursors = np.flatnonzero(text == SEPARATOR) - 1
        lengths = np.zeros_like(cursors)
        intervals = np.stack([lengths, lengths + self.borders.n_rows])
        while len(active := np.flatnonzero(text[cursors] != SEPARATOR)):
            cursors = cursors[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            extended = self.transform.sorted_place(
                text[cursors].astype(np.int64), intervals
            )
            is_match = extended[0] < extended[1]
            needs_retry = ~is_match & (lengths > 0)
            intervals = np.where(is_match, extended, intervals)
            lengths = lengths + is_match
            match_lengths[cursors] = lengths
            is_full_depth = lengths == self.depth
            owners[cursors[is_full_depth]] = self.least_owners[
                rank(self.first_rows, intervals[0, is_full_depth])
            ]
            cursors -= ~needs_retry
            to_shorten = np.flatnonzero(needs_retry | is_full_depth)
            lengths[to_shorten] -= 1
            intervals[:, to_shorten] = self.borders.widen(
                intervals[:, to_shorten], lengths[to_shorten]
            )
        return match_lengths, owners
