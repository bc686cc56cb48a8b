"""Tests for weighted source mixing."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from gleanery.llm import jobs
from gleanery.llm.mixing import (
    draw,
    mix_documents,
    plan_mix,
    compute_source_sizes,
    with_copy_counts,
    with_cycled_weights,
)
from tests.llm.corpus import documents, stored, split_words
from tests.support import assert_rows, create_dataframe, collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SOURCE_WEIGHT_SCHEMA = "source string, source_size bigint, weight double"


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    rows = [
        (1, "a b", "é"),
        (2, "a\u00a0b", "Z"),
        (3, None, "a"),
        (4, " a\tb c ", None),
        (None, "a", None),
        (5, "", ""),
    ]
    weighted_df = with_cycled_weights(
        compute_source_sizes(documents(spark, rows, DOCUMENT_SCHEMA)), (3, 1, 2)
    )
    assert_rows(
        weighted_df,
        [("", 0, 3.0), ("Z", 1, 1.0), ("a", 0, 2.0), ("é", 2, 3.0), (None, 4, 1.0)],
    )


@pytest.mark.parametrize(
    ("sources", "scale", "targets"),
    [
        ([(100, 1.0), (100, 2.0)], 1.5, [100, 200]),
        ([(10, 1.0), (200, 1.0), (790, 1.0)], 1.0, [20, 400, 580]),
        ([(0, 5.0), (100, 1.0), (50, None), (50, -1.0)], 0.5, [0, 100, 0, 0]),
        ([(10, 1.0), (20, 9.0)], 7.0, [20, 40]),
        ([(0, 1.0)], 1.5, [0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, sources, scale, targets
):
    plan_df = plan_mix(
        create_dataframe(
            spark,
            [(str(n), *source) for n, source in enumerate(sources)],
            SOURCE_WEIGHT_SCHEMA,
        ),
        scale,
        2,
    )
    assert [row.target for row in plan_df.orderBy("source").collect()] == pytest.approx(
        targets
    )


def test_mix_meets_targets_and_is_independent_of_partitioning(spark, either_plan):
    docs_df = documents(
        spark,
        [(n, "a b c", (None, "hot", "hot", "thin")[n % 4]) for n in range(8000)],
        DOCUMENT_SCHEMA,
    )
    sources_df = create_dataframe(
        spark,
        [(None, 6000, 4.0), ("hot", 12000, 5.0), ("thin", 6000, 1.0)],
        SOURCE_WEIGHT_SCHEMA,
    )
    plan_df = plan_mix(sources_df, 1.5, 2)
    copy_counts = Counter(collect_rows(mix_documents(docs_df, plan_df)))
    for source, rate in (None, 2.0), ("hot", 5 / 3), ("thin", 2 / 3):
        counts = [
            copy_counts[row]
            for row in collect_rows(docs_df.where(col("source").eqNullSafe(source)))
        ]
        assert set(counts) <= {int(rate), int(rate + 0.999)}
        assert sum(counts) == pytest.approx(rate * len(counts), rel=0.04)
    repartitioned_df = with_copy_counts(docs_df.repartition(7), plan_df, draw(0)).where(
        "n_copies > 0"
    )
    assert {row[:3]: row.n_copies for row in repartitioned_df.collect()} == copy_counts
    assert Counter(collect_rows(mix_documents(docs_df, plan_df, seed=1))) != copy_counts


def test_mix_upsamples_each_duplicate_row_and_drops_unplanned_sources(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (None, None, "s"), (2, "b", "unplanned")]
    plan_df = plan_mix(
        create_dataframe(spark, [("s", 2, 1.0)], SOURCE_WEIGHT_SCHEMA), scale=3
    )
    assert_rows(
        mix_documents(documents(spark, rows, DOCUMENT_SCHEMA), plan_df), rows[:3] * 3
    )


def test_source_mix_meets_targets_on_sample_data(spark, medium_dir):
    mixed_pdf = jobs.source_mix(spark, medium_dir).toPandas()
    assert dict(zip(mixed_pdf.doc_id, mixed_pdf["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in stored(medium_dir)
    }
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    sources_pdf = mixed_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sources_pdf.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert list(sources_pdf.taken) == pytest.approx(list(sources_pdf.target), rel=0.15)
