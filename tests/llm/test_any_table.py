"""Test that every operator and pipeline stage handles empty input, invalid UTF-8 and extra columns."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, create_map, lit

import corpus_pipeline
from gleanery.llm.bpe import ByteBpe, encode_texts
from gleanery.llm.chat_format import format_chats
from gleanery.llm.exact_dedup import mark_exact_copies
from gleanery.llm.jobs import URL_RULES, compute_chat_digests, plan_production_mix
from gleanery.llm.line_dedup import drop_common_lines
from gleanery.llm.mixing import draw, compute_source_sizes, with_copy_counts
from gleanery.llm.quality import with_failures
from gleanery.llm.simhash import mark_near_copies
from gleanery.llm.substring_dedup import drop_copied_words
from gleanery.llm.suffix_dedup import drop_repeated_bytes
from gleanery.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows

SCHEMA = (
    "doc_id bigint, text string, source string, url string, html string, record string"
)
# Synthetic test data.
ROWS = [
    *[
        (
            n,
            generate_text(n // 3, 90),
            "web",
            "http://a.net/",
            "<p>",
            '{"prompt": "q", "completion": "a"}',
        )
        for n in range(5)
    ],
    *[(None,) * 6] * 2,
]
# Names that collide with the operators' internal or output columns, or are awkward to reference.
EXTRA_COLUMNS = """
    key KEY_ data salt fields lookup_key lookup_match row group rank leads digest n weight size target rate shard anchor
    start end label node count n_copies n_words n_lines kept fingerprint spans host verdict turns n_tokens a.b
""".split()


def stage(function, docs):
    return function(docs.sparkSession, docs, "")


OPERATORS = {
    "mixing": lambda docs: with_copy_counts(
        docs, plan_production_mix(compute_source_sizes(docs)), draw(0)
    ),
    "lines": drop_common_lines,
    "simhash": mark_near_copies,
    "urls": lambda pages: apply_url_rules(
        pages, create_rule_table(pages.sparkSession, URL_RULES)
    ),
    "suffixes": drop_repeated_bytes,
    "bpe": lambda docs: encode_texts(docs, ByteBpe.load()),
    "exact": mark_exact_copies,
    "quality": with_failures,
    "chats": format_chats,
    "substrings": drop_copied_words,
} | {
    f"{name}_stage": partial(stage, function)
    for name, function in corpus_pipeline.STAGES
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, side_by_side, name):
    side_by_side(
        lambda name: assert_rows(OPERATORS[name](documents(spark, [], SCHEMA)), []),
        name,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_unless_overwritten_by_output(
    large_spark, side_by_side, name
):
    def check(name: str) -> None:
        docs = documents(large_spark, ROWS, SCHEMA)
        extras = {column: create_map(lit("mine"), lit(1)) for column in EXTRA_COLUMNS}
        baseline_df = OPERATORS[name](docs)
        result_df = OPERATORS[name](docs.withColumns(extras))
        assert sorted(result_df.columns) == sorted(
            {*baseline_df.columns, *EXTRA_COLUMNS}
        )
        rows = result_df.collect()
        assert rows and all(
            row[column] == {"mine": 1}
            for row in rows
            for column in extras.keys() - baseline_df.columns
        )
        assert_rows(
            [[row[column] for column in baseline_df.columns] for row in rows],
            baseline_df,
        )

    side_by_side(check, name)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_invalid_utf8(spark, side_by_side, name):
    def check(name: str) -> None:
        # Intentionally malformed UTF-8.
        invalid_utf8 = lit(b" \xff\x80 \x00 \xed\xa0\x80 a\xc3").cast("string")
        docs = documents(spark, ROWS, SCHEMA)
        corrupted_df = docs.withColumns(
            {
                column: concat(column, invalid_utf8)
                for column in ("text", "url", "html", "record")
            }
        )
        n_rows = len(OPERATORS[name](corrupted_df).select(F.hash("*")).collect())
        assert n_rows > 0 if name.endswith("_stage") else n_rows == len(ROWS)

    side_by_side(check, name)


def test_chat_digests_handle_empty_input_nulls_and_extra_columns(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, key string, part string, record string"
    assert_rows(compute_chat_digests(documents(spark, [], schema)), [])
    assert_rows(
        compute_chat_digests(
            documents(spark, [(None,) * 4 + ("x",) * 3], schema)
        ).select("n_turns"),
        [(1,)],
    )
