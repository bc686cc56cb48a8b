"""Splitting Arrow batches of texts into *passages*: overlapping spans whose word windows share an anchor."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.anchors import window_argmin
from gleanery.llm.batches import flatten_bytes, is_space
from gleanery.llm.bits import mix64

ANCHOR_WORDS = 5
# Caps passage length when one anchor spans many windows, as in a text that repeats one word. Must be a power of two.
MAX_PASSAGE_WINDOWS = 128
# Odd multiplier with well-distributed bits, used to combine hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

PASSAGES_TYPE = (
    "array<struct<anchor: bigint, n: bigint, start: bigint, passage: binary>>"
)


class _PassageBounds(NamedTuple):
    """Each passage's anchor, the index of its first word, and its byte range in the concatenated texts."""

    anchors: np.ndarray
    first_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word's first and last eight bytes. Only used to select anchors, so collisions only affect speed."""
    chunks = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))
    excess_bits = (8 * np.maximum(8 - ends + starts, 0)).view(np.uint64)
    return mix64(chunks[starts] << excess_bits) + (
        chunks[np.maximum(ends - 8, starts)] << excess_bits
    )


def _split_passages(
    data: np.ndarray, offsets: np.ndarray, window_words: int
) -> _PassageBounds:
    starts, ends = _word_bounds(data, offsets)
    anchor_words = min(ANCHOR_WORDS, window_words)
    ngram_hashes = word_hashes = _word_hashes(data, starts, ends)
    for shift in range(1, anchor_words):
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[shift:]

    word_offsets = np.searchsorted(starts, offsets)
    n_windows = np.maximum(np.diff(word_offsets) - window_words + 1, 0)
    windows = concat_ranges(word_offsets[:-1], n_windows)
    positions = concat_ranges(0, n_windows)
    anchors = ngram_hashes[
        window_argmin(ngram_hashes, window_words - anchor_words + 1)[windows]
    ].view(np.int64)
    is_passage_start = (anchors != np.roll(anchors, 1)) | (
        positions & (MAX_PASSAGE_WINDOWS - 1) == 0
    )
    first = np.flatnonzero(is_passage_start)
    last = np.flatnonzero(np.roll(is_passage_start, -1))
    return _PassageBounds(
        anchors[first],
        positions[first],
        starts[windows[first]],
        ends[windows[last] + window_words - 1],
    )


def passage_anchors(texts: pa.Array, window_words: int) -> pa.Array:
    """Return the list of passage anchors for each text."""
    data, offsets = flatten_bytes(texts)
    bounds = _split_passages(data, offsets, window_words)
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds.starts, offsets), bounds.anchors
    )


def shared_passages(
    texts: pa.Array, shared: pa.ListArray, counts: pa.ListArray, window_words: int
) -> pa.Array:
    """Return each text's passages whose anchor is in ``shared``, with the anchor's count and the first word's index."""
    data, offsets = flatten_bytes(texts)
    bounds = _split_passages(data, offsets, window_words)
    match_indexes = pc.index_in(bounds.anchors, shared.flatten())
    bounds, content = (
        _PassageBounds(
            *(field[np.asarray(match_indexes.is_valid())] for field in bounds)
        ),
        data.tobytes(),
    )
    passages = pa.array(
        [
            content[start:end]
            for start, end in zip(bounds.starts.tolist(), bounds.ends.tolist())
        ],
        "binary",
    )
    fields = (
        bounds.anchors,
        counts.flatten().take(match_indexes.drop_null()),
        bounds.first_words,
        passages,
    )
    records = pa.StructArray.from_arrays(fields, ["anchor", "n", "start", "passage"])
    return pa.ListArray.from_arrays(np.searchsorted(bounds.starts, offsets), records)
