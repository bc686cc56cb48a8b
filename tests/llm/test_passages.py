"""Tests for line-, byte- and word-level deduplication."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gleanery.llm import jobs, suffix_dedup
from gleanery.llm.line_dedup import (
    build_line_index,
    drop_common_lines,
    hash_lines,
    probe_line_index,
)
from gleanery.llm.substring_dedup import drop_copied_words
from gleanery.llm.suffix_dedup import WINDOW_BATCH_SIZE, drop_repeated_bytes
from gleanery.workspace import materialize
from tests.llm.corpus import (
    documents,
    generate_overlapping_documents,
    generate_text,
    sha256,
    stored,
    reference_drop_common_lines,
    reference_drop_repeated_words,
    reference_drop_repeated_bytes,
)
from tests.support import assert_rows

NOTICE = "All rights reserved by nobody"


def collect_with_spans(df, *columns: str) -> list[tuple]:
    return [
        (*row[:-1], list(map(tuple, row.spans)))
        for row in df.select("doc_id", *columns, "spans").collect()
    ]


def assert_line_dedup_matches_reference(spark, rows, min_chars=20, **options) -> None:
    result_df = drop_common_lines(documents(spark, rows), min_chars, **options)
    assert_rows(result_df, reference_drop_common_lines(rows, min_chars))


def assert_byte_dedup_matches_reference(spark, rows, window_size, **options) -> None:
    result_df = drop_repeated_bytes(documents(spark, rows), window_size, **options)
    assert_rows(
        collect_with_spans(result_df, "kept", "n_bytes", "n_removed"),
        reference_drop_repeated_bytes(rows, window_size),
    )


def assert_word_dedup_matches_reference(spark, rows, window_size, **options) -> None:
    result_df = drop_copied_words(documents(spark, rows), window_size, **options)
    assert_rows(
        collect_with_spans(result_df, "text", "n_words", "n_removed"),
        reference_drop_repeated_words(rows, window_size),
    )


def make_skewed_passage_rows() -> list[tuple]:
    """Build documents that all share a middle passage, with each prefix and suffix shared by a different small group."""
    return [
        (
            n,
            f"{generate_text(n % 37, 70)} {generate_text(999, 40)} {generate_text(100 + n % 41, 70)}",
        )
        for n in range(120)
    ]


def test_keeps_common_line_only_in_document_with_largest_id(spark):
    rows = [
        (1, f"first\n{NOTICE}\n{NOTICE}"),
        (2, f" \t{NOTICE.upper()}\r\n"),
        (3, f"{NOTICE}\n{NOTICE}"),
        *[(doc_id, "é" * 19) for doc_id in (4, 5, 6)],
        *[(7, "é" * 20), (8, "é" * 20), (8, "é" * 20), (9, "É" * 20)],
    ]
    changed_df = drop_common_lines(documents(spark, rows)).filter("n_dropped > 0")
    assert_rows(changed_df, [(1, "first", 3, 2), (2, "", 2, 1)])


def test_line_dedup_handles_edge_cases(spark, either_plan):
    assert_line_dedup_matches_reference(
        spark, generate_overlapping_documents(1), min_chars=5, shard_lines=40
    )


def test_line_dedup_handles_skewed_lines(spark, as_if_large):
    assert_line_dedup_matches_reference(
        spark,
        [
            (n, f"{generate_text(n, 9)}\n{NOTICE}\n{generate_text(n % 90, 8)}")
            for n in range(300)
        ],
        shard_lines=30,
    )


def test_line_index_probe_ignores_unindexed_lines(spark, either_plan):
    indexed_lines, _ = hash_lines(
        documents(spark, [(n, generate_text(n % 50, 9)) for n in range(150)]), 20
    )
    probe_lines, _ = hash_lines(
        documents(spark, [(500 + n, generate_text(n, 9)) for n in range(48, 200)]), 20
    )
    dropped_df = probe_line_index(
        build_line_index(indexed_lines, n_shards=40),
        probe_lines,
        min_documents=3,
        task_lines=100,
    )
    assert_rows(dropped_df.select("key.doc_id", "line_no"), [(548, 0), (549, 0)])


def test_line_index_stores_only_shared_lines(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, f"only in document {doc_id}\nin every document")
            for doc_id in range(300)
        ],
    )
    shards = build_line_index(hash_lines(docs_df, 5)[0], 3).shards.collect()
    assert [count for shard in shards for count in shard.counts] == [300]
    assert sum(len(shard.fingerprints) for shard in shards) == 1
    assert sum(shard.n_lines for shard in shards) == 600


def test_line_dedup_matches_reference_on_sample_data(spark, small_dir):
    expected = [
        (doc_id, n_lines, n_dropped, sha256(text))
        for doc_id, text, n_lines, n_dropped in reference_drop_common_lines(
            stored(small_dir)
        )
    ]
    assert_rows(jobs.line_dedup(spark, small_dir), expected)


def test_byte_dedup_requires_full_window_within_one_document(spark):
    full_text, short_text, split_text = (
        generate_text(seed, 99).replace("é", "e")[:400] for seed in (1, 2, 3)
    )
    rows = [
        (1, f"<{full_text}>"),
        (2, f"[[{full_text}"),
        (3, f"<{short_text[1:]}>"),
        (4, f"[{short_text[1:]}]"),
    ]
    rows += [
        (5, split_text),
        (6, split_text[:200]),
        (7, split_text[200:]),
        (8, "z" * 401),
        (9, "y" * 400),
    ]
    changed_df = drop_repeated_bytes(documents(spark, rows)).filter("n_removed > 0")
    assert_rows(
        collect_with_spans(changed_df, "text"),
        [(1, "<>", [(1, 401)]), (2, "[[", [(2, 402)]), (8, "", [(0, 401)])],
    )


def test_splitting_multibyte_character_yields_exact_bytes_and_valid_text(spark):
    result_df = drop_repeated_bytes(documents(spark, [(1, "1abcé"), (2, "2abcè")]), 4)
    assert_rows(result_df.select("text", "kept"), [("1", b"1\xa9"), ("2", b"2\xa8")])


@pytest.mark.parametrize(("seed", "size"), [(1, 400), (2, 37), (3, 11)])
def test_byte_dedup_handles_edge_cases(spark, seed, size):
    assert_byte_dedup_matches_reference(
        spark, generate_overlapping_documents(seed), size, bucket_bytes=20_000
    )


def test_byte_dedup_finds_duplicates_across_bucket_boundaries(spark, as_if_large):
    assert_byte_dedup_matches_reference(
        spark, make_skewed_passage_rows(), 400, bucket_bytes=5_000
    )


def test_range_partitions_are_balanced_and_ordered_with_skewed_suffixes(spark):
    rows = [
        (n, b"mm" if n % 3 == 0 else generate_text(n, 2).encode()) for n in range(9000)
    ]
    suffixes_df = materialize(documents(spark, rows, "key bigint, forward binary"))
    partitioned_df = suffix_dedup.range_partition_suffixes(
        suffixes_df, "forward", len(rows), 10
    ).withColumn("task", spark_partition_id())
    partition_stats = sorted(
        partitioned_df.groupBy("task")
        .agg(F.count("*"), F.min("forward"), F.max("forward"))
        .collect()
    )
    assert len(partition_stats) == 10 and all(
        450 < n_rows < 1400 for _, n_rows, _, _ in partition_stats
    )
    bounds = [bound for row in partition_stats for bound in row[2:]]
    assert bounds == sorted(bounds)


def test_subdivides_ranges_when_max_ranges_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    assert_byte_dedup_matches_reference(
        session,
        make_skewed_passage_rows() + generate_overlapping_documents(4),
        400,
        bucket_bytes=5_000,
    )


def test_byte_dedup_handles_very_long_text(spark):
    long_text = generate_text(1, WINDOW_BATCH_SIZE // 5).replace("é", "e")
    assert_byte_dedup_matches_reference(
        spark,
        [
            (1, long_text + long_text[5:600]),
            (2, long_text[WINDOW_BATCH_SIZE - 9 : WINDOW_BATCH_SIZE + 409]),
        ],
        400,
    )


def test_suffix_array_dedup_matches_reference_on_sample_data(spark, small_dir):
    reference_rows = reference_drop_repeated_bytes(stored(small_dir), 400)
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes))
        for doc_id, kept_bytes, n_bytes, n_removed, spans in reference_rows
    ]
    assert_rows(jobs.suffix_array_dedup(spark, small_dir), expected)


def test_word_dedup_matches_only_against_original_text_of_earlier_documents(spark):
    rows = [
        (1, "a b c"),
        (2, "x a\tb\nc d"),
        (3, "c d y x a b"),
        (4, "A b c p q r p q r"),
        (None, "a b c"),
    ]
    result_df = drop_copied_words(documents(spark, rows), 3).select("doc_id", "text")
    assert_rows(
        result_df,
        [
            (1, "a b c"),
            (2, "x d"),
            (3, "c d y"),
            (4, "A b c p q r p q r"),
            (None, "a b c"),
        ],
    )


@pytest.mark.parametrize(("seed", "size"), [(1, 13), (2, 6), (3, 1), (4, 50)])
def test_word_dedup_handles_edge_cases(spark, seed, size):
    assert_word_dedup_matches_reference(
        spark, generate_overlapping_documents(seed), size
    )


def test_word_dedup_matches_hot_anchor_windows_in_second_pass(spark, as_if_large):
    assert_word_dedup_matches_reference(
        spark,
        make_skewed_passage_rows() + generate_overlapping_documents(5),
        13,
        shard_words=400,
    )


def test_word_dedup_handles_very_long_text(spark):
    long_text = generate_text(1, 60_000)
    assert_word_dedup_matches_reference(
        spark,
        [
            (1, long_text[-900:] + " ho" * 20),
            (2, long_text + " ho" * 30_000),
            (3, long_text[:-5000]),
        ],
        13,
    )


def test_substring_dedup_matches_reference_on_sample_data(spark, small_dir):
    expected = [
        (doc_id, n_words, n_removed, sha256(text))
        for doc_id, text, n_words, n_removed, _ in reference_drop_repeated_words(
            stored(small_dir), 13
        )
    ]
    result_df = jobs.substring_dedup(spark, small_dir)
    assert_rows(result_df, expected)
    assert result_df.agg(F.sum("n_removed")).first()[0] > 0
