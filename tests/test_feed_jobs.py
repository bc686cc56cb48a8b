"""Tests for the supplier feed jobs on CSV files with different layouts. All brands and articles are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from gleanery.plans.feeds.articles import run_feed_scan, run_feed_union
from gleanery.plans.feeds.brands import (
    compute_feed_overlap,
    count_feeds_per_brand,
    run_brand_counts,
    run_brand_list,
    find_spelling_variants,
)
from gleanery.sources.feeds import read_feeds
from tests.support import assert_rows, read_report_lines, collect_rows, write_lines


@pytest.fixture
def source(tmp_path) -> str:
    cars = [
        "Artikelnummer;Hersteller;Preis;Bestand",
        "a1;acme;80,5;4",
        'a2;"Grip; ""Go""";n/a;-1;more',
        "a3",
        " ",
    ]
    write_lines(tmp_path / "in/cars.csv", cars)
    write_lines(
        tmp_path / "in/bikes.csv.gz",
        ["\N{BYTE ORDER MARK}Hersteller|EAN", "ACME|123", "Acme |", "Acme|"],
    )
    write_lines(tmp_path / "in/new feed.csv", ["Preis\tHersteller"])
    return str(tmp_path / "in")


def test_counts_feeds_per_brand(spark, source):
    assert collect_rows(run_brand_counts(spark, source)) == [
        ("ACME", 2),
        (None, 1),
        ("ACME ", 1),
        ('GRIP; "GO"', 1),
    ]
    assert collect_rows(
        count_feeds_per_brand(read_feeds(spark, source), trim=True)
    ) == [("ACME", 2), (None, 1), ('GRIP; "GO"', 1)]


def test_rejects_feed_without_brand_column(spark, source):
    write_lines(Path(source, "odd.csv"), ["Marke;Preis", "acme;1"])
    with pytest.raises(ValueError, match="Hersteller in the header of odd"):
        run_brand_counts(spark, source)


def test_brand_list_writes_distinct_brands_without_overwriting(spark, source, target):
    assert_rows(
        run_brand_list(spark, source, target), [(None,), ("ACME",), ('GRIP; "GO"',)]
    )
    assert read_report_lines(f"{target}/brand") == ["\\N", "ACME", '"GRIP; ""GO"""']
    with pytest.raises(FileExistsError):
        run_brand_list(spark, source, target)


def test_feed_scan_reports_stats_and_totals(spark, source, target):
    expected = [
        ("cars", "Artikelnummer,Hersteller,Preis,Bestand", 3, 1, 1, 1),
        ("bikes", "Hersteller,EAN", 3, 0, 0, 0),
        ("new feed", "Preis,Hersteller", 0, 0, 0, 0),
    ]
    assert_rows(run_feed_scan(spark, source, target), expected)
    assert json.loads(Path(target, "feed_totals.json").read_text()) == {
        "n_feeds": 3,
        "n_records": 6,
    }


def test_reads_each_file_as_separate_feed_with_single_header(spark, tmp_path, target):
    header = "Hersteller;Preis"
    files = {
        "a/list.it.csv": ["", header, header, '"a;b";1', "#c;2", '"open;3'],
        "a/list.fr.csv": [header, "acme;1"],
        "b+ %20/list.fr.csv": [header, "acme;1"],
        "a/twice.csv": [header],
        "a/twice.csv.gz": [header],
        "a/failed.csv": [],
        "a/failed too.csv.gz": [],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "in" / name, lines)
    scan_df = run_feed_scan(spark, f"{tmp_path}/in/*/*", target).select(
        "feed", "column_names", "n_records"
    )
    n_records = {
        "a/list.it": 4,
        "a/list.fr": 1,
        "b+ %20/list.fr": 1,
        "a/twice.csv": 0,
        "a/twice.csv.gz": 0,
    }
    empty_feeds = [("a/failed", "", 0), ("a/failed too", "", 0)]
    assert_rows(
        scan_df,
        [(feed, "Hersteller,Preis", n) for feed, n in n_records.items()] + empty_feeds,
    )
    brands = [("ACME", 2), ("HERSTELLER", 1), ("A;B", 1), ("#C", 1), ('"OPEN', 1)]
    assert_rows(run_brand_counts(spark, f"{tmp_path}/in/*/*"), brands)


def test_feed_union_normalizes_to_common_schema(spark, source, target):
    run_feed_union(spark, source, target)
    expected = [
        ("cars", "a1", None, "ACME", None, Decimal("80.50"), 4),
        ("cars", "a2", None, 'GRIP; "GO"', None, None, None),
        ("cars", "a3", None, None, None, None, None),
        ("bikes", None, "123", "ACME", None, None, None),
        *[("bikes", None, None, "ACME", None, None, None)] * 2,
    ]
    assert_rows(spark.read.parquet(f"{target}/feed_articles"), expected)


def test_feed_overlap_includes_disjoint_feeds(spark, source):
    expected = [
        ("bikes", "cars", 1, 0, 1, 0.5),
        ("bikes", "new feed", 0, 1, 0, 0.0),
        ("cars", "new feed", 0, 2, 0, 0.0),
    ]
    assert_rows(compute_feed_overlap(read_feeds(spark, source)), expected)


def test_spelling_variants_match_more_frequent_brand_at_edit_distance_one(
    spark, tmp_path
):
    brand_counts = {
        "ACME": 5,
        "ACNE": 5,
        "ACMEE": 2,
        "ACMEEE": 1,
        "AC\N{AUTOMOBILE}E": 1,
        "CAME": 1,
        "ACM": 1,
        "XACME": 9,
    }
    write_lines(
        tmp_path / "feed.csv",
        ["Hersteller", *(brand for brand, n in brand_counts.items() for _ in range(n))],
    )
    expected = [
        ("ACME", 5, "XACME", 9),
        ("ACMEE", 2, "ACME", 5),
        ("ACMEEE", 1, "ACMEE", 2),
        ("AC\N{AUTOMOBILE}E", 1, "ACME", 5),
    ]
    assert_rows(find_spelling_variants(read_feeds(spark, str(tmp_path))), expected)
