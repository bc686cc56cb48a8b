"""Tests for invariants shared by all jobs and for the CLI that runs them."""

import re
from pathlib import Path
from unittest import mock

import pytest

from gleanery.catalog import get_file_jobs, get_table_jobs
from gleanery.cli import build_parser, main
from gleanery.operators import joins
from gleanery.plans.feeds.market import brand_daily_buzz
from gleanery.plans.offers.prices import offer_price_comparison
from gleanery.plans.signals.baseline import signal_baseline_fit
from gleanery.plans.tweets.hashtag_network import hashtag_hops
from gleanery.plans.tweets.mentions import mention_edges
from gleanery.plans.tweets.sketches import hashtag_reach_approx
from gleanery.workspace import get_shared_folder
from tests.support import (
    assert_rows,
    make_capture_line,
    physical_plan,
    read_report_lines,
    write_lines,
    write_tables,
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", get_table_jobs())
def test_handles_empty_tables_with_native_plan(spark, empty_dir, side_by_side, name):
    def check_job(name: str) -> None:
        result = get_table_jobs()[name](spark, empty_dir)
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop", physical_plan(result)
        )
        assert len(result.collect()) == (
            15 if name == "signal_threshold_backtest" else 0
        )

    side_by_side(check_job, name)


def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir):
    assert (
        physical_plan(offer_price_comparison(spark, tiny_dir)).count("from_json") == 1
    )


@pytest.mark.parametrize(
    ("job", "parser"),
    [(brand_daily_buzz, "from_xml"), (signal_baseline_fit, "split(line")],
)
def test_hot_key_detection_does_not_reparse_input(large_spark, tiny_dir, job, parser):
    with mock.patch.object(joins, "hot_keys", wraps=joins.hot_keys) as hot_keys_spy:
        result = job(large_spark, tiny_dir)
    assert (
        sum(
            physical_plan(df).count(parser)
            for df in [result, *(call.args[0] for call in hot_keys_spy.mock_calls)]
        )
        == 1
    )


def test_hashtag_hops_detects_hot_keys_only_once(large_spark, small_dir):
    with mock.patch.object(joins, "hot_keys", wraps=joins.hot_keys) as hot_keys_spy:
        assert not hashtag_hops(large_spark, small_dir).where("hops > 1").isEmpty()
    assert [call.args[1] for call in hot_keys_spy.mock_calls].count(["node"]) == 1


@pytest.mark.parametrize("job", [mention_edges, hashtag_reach_approx])
def test_scans_prune_unused_nested_fields(spark, tiny_dir, job):
    plan = physical_plan(job(spark, tiny_dir))
    assert "author:struct<id:bigint>," in plan and "start_pos" not in plan


def test_every_job_is_listed_in_cli_help_and_readme():
    usage = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in get_file_jobs() | get_table_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_cli_writes_output_and_cleans_up_staging_data(spark, tmp_path, target):
    write_lines(
        tmp_path / "tweets.json",
        [make_capture_line(1, "ab"), make_capture_line(2, "abc")],
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    main(
        [
            "related_hashtags",
            f"{tmp_path}/tweets.json",
            target,
            "--min-count",
            "2",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert read_report_lines(f"{target}/related_hashtags") == ["a\tb\t2"]
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), [("a", "b", 2)])
    assert set(shared_dir.iterdir()) == paths_before
