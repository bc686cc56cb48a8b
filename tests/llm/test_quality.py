"""Tests for the quality rules and the ledger that stores their results."""

import random
import re

from pyspark.sql.functions import col

from gleanery.llm import jobs
from gleanery.llm.quality import (
    BASE_POLICY,
    RULES,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    drop_low_quality,
    with_failures,
    write_ledger,
)
from tests.llm.corpus import (
    documents,
    reference_quality_metrics,
    generate_overlapping_documents,
    generate_text,
    stored,
)
from tests.support import assert_rows, physical_plan

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
CLEAN_TEXT = generate_text(1, 100)
# Synthetic texts with deliberate quality defects, keyed by the rules they fail.
TEXT_BY_FAILED_RULES = {
    (): CLEAN_TEXT,
    ("too_short",): generate_text(2, 49),
    ("repeated_phrases",): f"{CLEAN_TEXT} {CLEAN_TEXT}",
    ("many_symbols",): CLEAN_TEXT.replace(" ", "# "),
    ("repeated_lines",): "\n".join(
        [generate_text(3, 60), *(f"{'menu' * 9}\nword{n}" for n in range(9))]
    ),
    ("odd_word_length",): " ".join(word * 4 for word in CLEAN_TEXT.split()),
    ("mostly_capitals",): CLEAN_TEXT.upper(),
    ("few_letters",): " ".join(map(str, range(1000, 1100))),
    ("too_short", "mostly_capitals"): "STOP THAT",
}


def test_quality_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    short_rows = [
        (n, "".join(rng.choices(["a ", "b ", "\n", "#", "<|> "], k=n % 25)))
        for n in range(200)
    ]
    rows = [*generate_overlapping_documents(1), *short_rows, (1, "ho " * 50_000)]
    assert_rows(
        with_failures(documents(spark, rows)).select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_window_hash_collisions_in_long_text_are_not_counted_as_repeats(spark):
    text = " ".join(map(str, range(400_000)))
    assert (
        with_failures(documents(spark, [(1, f"{text} 7 8 9")])).first().n_repeat_words
        == 6
    )


def test_base_rules_apply_exact_thresholds(spark):
    def make_repetitive_text(n_filler_words: int) -> str:
        return f"{generate_text(1, 15)} {generate_text(2, n_filler_words)} {generate_text(1, 15)}"

    rows = [
        (1, generate_text(1, 49)),
        (2, generate_text(1, 50)),
        (3, make_repetitive_text(30)),
        (4, make_repetitive_text(29)),
        (5, None),
    ]
    assert_rows(drop_low_quality(documents(spark, rows), BASE_POLICY), rows[1:3])


def test_policies_apply_to_stored_ledger_without_text_column(spark, target):
    write_ledger(documents(spark, enumerate(TEXT_BY_FAILED_RULES.values())), target)
    ledger_df = spark.read.parquet(target)
    assert "text" not in ledger_df.columns
    expected = [
        (doc_id, not reasons, list(reasons), "v2")
        for doc_id, reasons in enumerate(TEXT_BY_FAILED_RULES)
    ]
    assert_rows(
        apply_policy(ledger_df).select("doc_id", "kept", "reasons", "policy"), expected
    )
    assert_rows(
        apply_policy(ledger_df, BASE_POLICY).filter("NOT kept").select("doc_id"),
        [(1,), (2,), (8,)],
    )


def test_ablations_report_marginal_effect_of_each_rule(spark):
    ledger_df = write_ledger(documents(spark, enumerate(TEXT_BY_FAILED_RULES.values())))
    report_df = compute_rule_ablations(
        ledger_df, [QualityPolicy("trial", ("too_short",))]
    )
    assert report_df.count() == len(RULES)
    assert_rows(
        report_df.filter(col("rule").isin("too_short", "mostly_capitals")),
        [
            ("trial", "too_short", True, 2, 1, 2, 51, 7),
            ("trial", "mostly_capitals", False, 2, 32, 1, 100, 7),
        ],
    )


def test_filter_computes_metrics_once_without_shuffles_or_udfs(spark, tiny_dir):
    plan = physical_plan(
        drop_low_quality(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert plan.count("hash(") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_quality_results_agree_with_sample_labels(spark, small_dir):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_rules(spark, small_dir).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in results_by_id.items()} == {
        doc_id: reference_quality_metrics(text) for doc_id, text in stored(small_dir)
    }
    labeled_results = [
        (results_by_id[doc_id], label)
        for doc_id, label in stored(small_dir, "doc_id", "quality", table="labels")
    ]
    label_matches = [
        result.kept == label
        for result, label in labeled_results
        if not result.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
