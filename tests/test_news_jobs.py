"""End-to-end tests for the news jobs, from daily files to reports and tables. All input data is synthetic."""

import datetime

import pytest

from gleanery.plans.news.articles import (
    get_article_table,
    merge_news_days,
    rss_article_upsert,
    run_article_merge,
)
from gleanery.plans.news.daily import (
    FACETS,
    run_news_audit,
    run_news_export,
    run_news_report,
)
from tests.support import (
    DAY,
    assert_rows,
    day,
    fail_before_publish,
    create_dataframe,
    item,
    read_report_lines,
    corrupt_file_preserving_metadata,
    write_lines,
    write_tables,
)

COMPLETE_ITEM = item(
    title="It's\twet",
    link="http://news.example/1",
    description="&lt;p&gt;Rain&#10;&amp;amp; hail&lt;/p&gt;",
    pubDate="Tue, 9 Jan 2024 23:00:00 -0800",
    rss_source="wire",
    rss_language="en",
    rss_category="weather",
)
MINIMAL_ITEM = item(title="", rss_source="wire", rss_language="")
INVALID_DATE_ITEM = item(
    link="http://news.example/2",
    pubDate="2024-01-09T10:00:00Z",
    rss_source="post",
    rss_language="en",
)
MALFORMED_ITEM = item(title="this & that")


@pytest.fixture
def source(tmp_path) -> str:
    write_lines(
        tmp_path / "in/2024/01/10.gz",
        [COMPLETE_ITEM, COMPLETE_ITEM, MINIMAL_ITEM, INVALID_DATE_ITEM, MALFORMED_ITEM],
    )
    write_lines(
        tmp_path / "in/2024/01/11.gz", [item(title="Dry", link="http://news.example/1")]
    )
    return str(tmp_path / "in")


def test_report_for_single_day(spark, source, target):
    run_news_report(spark, source, target, DAY)
    assert {facet: read_report_lines(f"{target}/{facet}") for facet in FACETS} == {
        "language": ["2\ten", "1\t\\N"],
        "source": ["2\twire", "1\tpost"],
        "category": ["2\t", "1\tweather"],
        "pubDate": ["1\t\\N", "1\t2024-01-09", "1\t2024-01-10"],
    }
    assert sorted(read_report_lines(f"{target}/news")) == [
        "\\N\twire\t\t2024-01-10\t\\N\t\t",
        "en\tpost\t\t\\N\t\thttp://news.example/2\t",
        "en\twire\tweather\t2024-01-09\tIt s wet\thttp://news.example/1\tRain &amp; hail",
    ]
    assert_rows(
        spark.read.parquet(f"{target}/quarantine/news"),
        [(DAY, MALFORMED_ITEM, "malformed")],
    )
    with pytest.raises(FileExistsError):
        run_news_report(spark, source, target, DAY)


def test_report_defaults_to_yesterday(spark, tmp_path, target):
    yesterday = datetime.datetime.now(datetime.UTC).date() - datetime.timedelta(days=1)
    write_lines(tmp_path / f"in/{yesterday:%Y/%m/%d}.gz", [COMPLETE_ITEM])
    assert (
        run_news_report(spark, str(tmp_path / "in"), target).first().file_day
        == yesterday
    )


def test_export_is_partitioned_by_day(spark, source, target):
    assert run_news_export(spark, source, target).count() == 4
    assert read_report_lines(f"{target}/news", "file_day=2024-01-11") == [
        "\t\t\t2024-01-11\tDry\thttp://news.example/1\t"
    ]


def test_audit_quarantines_malformed_lines_and_invalid_dates(spark, source, target):
    assert_rows(
        run_news_audit(spark, source, target),
        [(DAY, 5, 1, 1, 3, 1, 1, 1), (day(1), 1, 0, 0, 1, 1, 0, 0)],
    )
    quarantine_df = spark.read.parquet(f"{target}/quarantine/news_audit")
    assert_rows(
        quarantine_df,
        [(DAY, MALFORMED_ITEM, "malformed"), (DAY, INVALID_DATE_ITEM, "bad_date")],
    )


def test_article_merge_reads_only_new_days(spark, source, target, tmp_path):
    run_article_merge(spark, source, target)
    corrupt_file_preserving_metadata(tmp_path / "in/2024/01/10.gz")
    write_lines(
        tmp_path / "in/2024/01/08.gz", [item(title="Dry", link="http://news.example/1")]
    )
    expected = [
        ("http://news.example/1", "Dry", None, day(-2), day(1), 3, 2),
        ("http://news.example/2", None, "post", DAY, DAY, 1, 0),
    ]
    assert_rows(run_article_merge(spark, source, target), expected)
    version = get_article_table(spark, target).last_batch()
    assert_rows(run_article_merge(spark, source, target), expected)
    assert get_article_table(spark, target).last_batch() == version


def test_article_merge_is_idempotent_after_failure_or_rerun(spark, target):
    lines_df = create_dataframe(
        spark,
        [(1, DAY, COMPLETE_ITEM), (2, day(1), COMPLETE_ITEM), (3, DAY, MALFORMED_ITEM)],
        "rss_lines",
    )
    with fail_before_publish("articles"), pytest.raises(OSError, match="stopped"):
        merge_news_days(lines_df, target)
    for _ in range(2):
        assert_rows(
            merge_news_days(lines_df, target).read().select("n_days", "n_titles"),
            [(2, 1)],
        )
    assert spark.read.parquet(f"{target}/quarantine/articles").count() == 1


def test_article_upsert_reprocesses_day_with_late_arriving_rows(
    spark, tmp_path, target
):
    lines = [
        (1, DAY, COMPLETE_ITEM),
        (2, day(1), COMPLETE_ITEM),
        (3, day(1), INVALID_DATE_ITEM),
        (4, day(1), COMPLETE_ITEM.replace("wet", "dry")),
    ]
    rss_article_upsert(
        spark, write_tables(tmp_path / "in", rss_lines=lines[:2]), target
    )
    data_dir = write_tables(tmp_path / "in", rss_lines=lines)
    full_refresh_df = rss_article_upsert(spark, data_dir)
    assert_rows(full_refresh_df.select("n_days", "n_titles"), [(2, 2), (1, 0)])
    assert_rows(rss_article_upsert(spark, data_dir, target), full_refresh_df)
    assert_rows(
        spark.read.parquet(f"{target}/articles").drop("snapshot"), full_refresh_df
    )


def test_article_merge_reprocesses_file_with_appended_lines(
    spark, source, target, tmp_path
):
    run_article_merge(spark, source, target)
    write_lines(
        tmp_path / "in/2024/01/11.gz",
        [item(title="Dry", link=f"http://news.example/{n}") for n in (1, 3)],
    )
    assert run_article_merge(spark, source, target).count() == 3
