"""The array structures inside the tasks, against brute force."""

import heapq
import os.path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.anchors import merge_spans, window_argmin
from gleanery.llm.batches import iter_slices
from gleanery.llm.bits import bit_at, pack_bits, rank
from gleanery.llm.fm_index import SEPARATOR, FMIndex, WaveletTree, huffman_code_lengths
from gleanery.llm.passages import passage_anchors, shared_passages
from gleanery.llm.perfect_hash import PerfectHash
from gleanery.llm.string_sort import sort_strings
from tests.llm.corpus import get_removed_spans

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
texts = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=8)


@deterministic_settings
@given(st.lists(st.booleans(), max_size=200))
def test_rank_counts_the_ones_before(bits):
    blocks = pack_bits(np.array(bits))
    assert rank(blocks, np.arange(len(bits) + 1)).tolist() == [
        sum(bits[:at]) for at in range(len(bits) + 1)
    ]
    assert bit_at(blocks, np.arange(len(bits))).tolist() == bits


@pytest.mark.parametrize("n_keys", [0, 1, 2, 33, 20_000])
def test_a_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.column_stack([np.arange(n_keys) % 2, np.arange(n_keys) // 2]).astype(
        np.uint64
    )
    function = PerfectHash.build(keys)
    assert sorted(function.slots(keys)) == list(range(n_keys))
    assert function.bits.nbytes <= n_keys + 64


def test_a_perfect_hash_refuses_equal_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 7]), max_size=6).map(b"".join),
        min_size=1,
    )
)
def test_multikey_quicksort_sorts_and_finds_common_prefixes(strings):
    places, shared = sort_strings(pa.array(strings))
    ordered = [strings[at] for at in np.argsort(places)]
    assert ordered == sorted(strings)
    assert shared.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])),
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 9), min_size=1, max_size=90), st.integers(0, 9))
def test_a_wavelet_tree_ranks_symbols(symbols, symbol):
    places = WaveletTree(np.array([*symbols, 9])).sorted_place(
        np.array([symbol]), np.arange(len(symbols) + 1)
    )
    n_lower = sum(other < symbol for other in symbols)
    assert places.tolist() == [
        n_lower + symbols[:at].count(symbol) for at in range(len(symbols) + 1)
    ]


@deterministic_settings
@given(st.lists(st.integers(1, 9) | st.integers(1, 10**6), min_size=2, max_size=60))
def test_codes_are_complete_and_as_short_as_merging_one_pair_at_a_time_makes_them(
    counts,
):
    lengths = huffman_code_lengths(np.array(counts)).tolist()
    trees = sorted(counts)
    n_bits = 0
    while len(trees) > 1:
        merged = heapq.heappop(trees) + heapq.heappop(trees)
        heapq.heappush(trees, merged)
        n_bits += merged
    assert np.dot(counts, lengths) == n_bits
    assert sum(0.5**length for length in lengths) == 1


def test_a_wavelet_tree_holds_less_than_a_bit_per_symbol_beyond_the_entropy():
    symbols = np.random.default_rng(0).zipf(1.5, 50_000) % 4096
    tree = WaveletTree(symbols)
    shares = np.unique(symbols, return_counts=True)[1] / len(symbols)
    assert sum(32 * len(bits) for bits, _ in tree.levels) < (
        1 - shares @ np.log2(shares)
    ) * len(symbols)
    places = tree.sorted_place(symbols, np.arange(len(symbols)))
    assert np.argsort(places).tolist() == np.argsort(symbols, kind="stable").tolist()


@deterministic_settings
@given(texts, texts, st.integers(1, 7))
def test_matching_statistics(indexed, streamed, depth):
    def joined(sequences) -> np.ndarray:
        return np.array(
            [symbol for sequence in sequences for symbol in (*sequence, SEPARATOR)]
        )

    def longest_match(rest: bytes) -> tuple[int, int]:
        length = max(
            n
            for n in range(min(depth, len(rest)) + 1)
            if any(rest[:n] in bytes(text) for text in indexed)
        )
        owner = min(
            50 - number
            for number, text in enumerate(indexed)
            if rest[:length] in bytes(text)
        )
        return length, owner * (length == depth)

    streamed = [*streamed, indexed[0], [1, 77, 2]]
    owners = np.repeat(
        50 - np.arange(len(indexed)), [len(text) + 1 for text in indexed]
    )
    found = FMIndex(joined(indexed), owners, depth).matching_statistics(
        joined(streamed)
    )
    assert list(zip(*found)) == [
        longest_match(bytes(text[at:]))
        for text in streamed
        for at in range(len(text) + 1)
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 5), min_size=9), st.integers(1, 9))
def test_each_window_picks_its_first_least_hash(values, width):
    chosen = window_argmin(np.array(values, np.uint64) << np.uint64(32), width)
    assert chosen.tolist() == [
        values.index(min(values[at : at + width]), at)
        for at in range(len(values) - width + 1)
    ]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(1, 9)), min_size=1))
def test_touching_and_nested_spans_merge(spans):
    starts, sizes = np.array(spans).T
    assert merge_spans(starts, starts + sizes) == get_removed_spans(
        {start + at for start, size in spans for at in range(size)}
    )


@deterministic_settings
@given(
    st.lists(st.text("ab \n", max_size=90), min_size=1, max_size=5), st.integers(1, 8)
)
def test_passages_hold_every_window_once_and_equal_windows_share_an_anchor(
    documents, size
):
    data = pa.array(documents, pa.binary())
    anchor_of = {}
    anchors = passage_anchors(data, size)
    for text, passages in zip(
        data.to_pylist(), shared_passages(data, anchors, anchors, size).to_pylist()
    ):
        windows = []
        for passage in passages:
            words = passage["passage"].split()
            assert passage["start"] == len(windows)
            for at in range(len(words) - size + 1):
                windows.append(words[at : at + size])
                assert (
                    anchor_of.setdefault(tuple(windows[-1]), passage["anchor"])
                    == passage["anchor"]
                )
        assert windows == [
            text.split()[at : at + size] for at in range(len(text.split()) - size + 1)
        ]


def test_slices_are_bounded_and_complete():
    values = pa.array(["x" * size for size in (5, 900, 5, 5, 60, 60, 60, 0)])
    parts = list(iter_slices(values, 100))
    assert pa.concat_arrays(parts) == values
    assert all(len(part) == 1 or part.nbytes <= 100 for part in parts)
