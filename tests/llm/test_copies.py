"""Tests for exact and near-duplicate removal."""

import random

import numpy as np
import pytest

from gleanery.llm import exact_dedup, jobs
from gleanery.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from gleanery.llm.simhash import (
    TILE_SIZE,
    drop_near_duplicates,
    build_group_masks,
    link_fingerprints,
    mark_near_copies,
    candidate_tile_pairs,
)
from tests.llm.corpus import (
    reference_connected_components,
    to_bytes,
    documents,
    reference_near_duplicates,
    generate_overlapping_documents,
    generate_text,
    sha256,
    stored,
)
from tests.support import assert_rows, collect_rows

DUPLICATE_ROWS = [
    (1, "Ab"),
    (2, "ab"),
    (2, "ab"),
    (3, "É"),
    (4, "é"),
    (5, None),
    (6, ""),
    (None, "ab"),
    (None, "c"),
    (7, "ab "),
]


def reference_mark_duplicates(rows) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if to_bytes(other_text).lower() == to_bytes(text).lower()
        ]
        keep_id = max(set(group_ids) - {None}, default=None)
        results.append(
            (
                doc_id,
                text,
                sha256(to_bytes(text).lower()),
                keep_id,
                len(group_ids),
                doc_id == keep_id,
            )
        )
    return results


def test_exact_dedup_keeps_smallest_id_by_default(spark):
    expected = [
        (1, "Ab"),
        (2, "ab"),
        (3, "É"),
        (4, "é"),
        (5, None),
        (None, "c"),
        (7, "ab "),
    ]
    assert_rows(drop_exact_duplicates(documents(spark, DUPLICATE_ROWS)), expected)


def test_case_folding_applies_only_to_ascii(spark):
    expected = [(2, "ab"), (3, "É"), (4, "é"), (6, ""), (None, "c"), (7, "ab ")]
    assert_rows(
        drop_exact_duplicates(
            documents(spark, DUPLICATE_ROWS), "largest", fold_case=True
        ),
        expected,
    )


def test_marks_exact_duplicates_in_edge_case_rows(spark, either_plan):
    rows = DUPLICATE_ROWS + generate_overlapping_documents(1)
    assert_rows(
        mark_exact_copies(documents(spark, rows), "largest", fold_case=True),
        reference_mark_duplicates(rows),
    )


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HASH_BITS", 8)
    rows = [(n, f"text {n % 300}") for n in range(400)]
    assert_rows(
        mark_exact_copies(documents(spark, rows), "largest", fold_case=True),
        reference_mark_duplicates(rows),
    )
    assert_rows(drop_exact_duplicates(documents(spark, rows)), rows[:300])


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "same", source) for source in "abcdef"]
    schema = "doc_id bigint, text string, source string"
    results = [
        collect_rows(drop_exact_duplicates(documents(spark, ordering, schema)))
        for ordering in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random fingerprints plus chains and clusters with steps both within and beyond the Hamming radius."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(700):
        parent = rng.choice(
            [fingerprints[2], fingerprints[-1], rng.choice(fingerprints)]
        )
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    ("radius", "group_size"), [(3, 4096), (3, 16), (0, 64), (5, 64)]
)
def test_fingerprint_components_match_all_pairs_reference(spark, radius, group_size):
    fingerprints = generate_clustered_fingerprints(radius)
    edges_df = link_fingerprints(
        documents(spark, zip(fingerprints), "fingerprint bigint"), radius, group_size
    )
    components = {node: {node} for node in fingerprints}
    for src, dst in collect_rows(edges_df):
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    assert {
        node: min(members) for node, members in components.items()
    } == reference_connected_components(fingerprints, radius)


@pytest.mark.parametrize("n_fingerprints", [1, 10**5, 10**9, 10**12])
def test_group_masks_tolerate_three_bit_flips_at_any_scale(n_fingerprints):
    masks = build_group_masks(n_fingerprints, 3, 4096)
    rng = random.Random(1)
    assert len(masks) <= 20 and all(
        n_fingerprints <= 4096 << (mask % 2**64).bit_count() for mask in masks
    )
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & flipped_bits for mask in masks)


def test_skips_tile_pairs_with_distant_popcounts():
    popcounts = np.repeat([20, 23, 27], TILE_SIZE)
    assert [
        (a // TILE_SIZE, b // TILE_SIZE)
        for a, b in candidate_tile_pairs(popcounts, popcounts, 3)
    ] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]


def test_marks_near_duplicates_in_edge_case_rows(spark, either_plan):
    rows = [
        *generate_overlapping_documents(2),
        (2000, "one"),
        (2001, "ONE"),
        (2002, "one  two"),
        (2003, generate_text(1, 60_000)),
    ]
    result_df = mark_near_copies(documents(spark, rows)).drop("text")
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, keep_id)
            for doc_id, fingerprint, keep_id in collect_rows(result_df)
        ],
        reference_near_duplicates(rows),
    )


def test_near_dedup_keeps_one_row_per_component(spark, either_plan):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, None),
        (7, " "),
        (None, "alone"),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, rows)),
        [(3, f"{text} more"), (8, other_text), (7, " "), (None, "alone")],
    )


def test_simhash_dedup_matches_reference_on_sample_data(spark, small_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", keep_id)
        for doc_id, fingerprint, keep_id in reference_near_duplicates(stored(small_dir))
    ]
    assert_rows(jobs.simhash_dedup(spark, small_dir), expected)
