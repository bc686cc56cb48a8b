"""End-to-end tests for the tweet jobs, from capture files to reports and tables. All test data is synthetic."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from gleanery.operators.changes import with_action
from gleanery.plans.tweets.archive import (
    ID_RANGE_BITS,
    archive_table,
    capture_table,
    rejected_capture_table,
    run_archive_merge,
    run_tweet_ingest,
    tweet_archive_merge,
)
from gleanery.plans.tweets.hashtag_reports import (
    related_hashtags,
    run_related_hashtags,
    run_users_hashtags,
)
from gleanery.plans.tweets.profiles import build_profile_history, user_latest_profile
from gleanery.plans.tweets.stats import (
    FACETS,
    count_all_facets,
    run_tweet_stats,
    tweet_lang_counts,
)
from gleanery.plans.tweets.versions import tweet_distinct_view
from gleanery.workspace import session_setting
from tests.support import (
    DAY,
    assert_matches_sql,
    assert_rows,
    make_capture_line,
    day,
    fail_before_publish,
    create_dataframe,
    physical_plan,
    read_report_lines,
    collect_rows,
    tweet,
    write_lines,
    write_tables,
)

REJECT_REASON_BY_LINE = {
    "": "blank",
    '{"id": 9, "createdAt": 1': "malformed",
    '{"limit": {"track": 3}}': "no_tweet",
}


@pytest.fixture
def source(tmp_path) -> str:
    common_fields = {
        "source": '<a href="http://desk.example">Desk</a>',
        "lang": "en",
        "inReplyToScreenName": "carl",
        "userMentionEntities": [{"screenName": "carl"}, {"screenName": "al"}],
        "mediaEntities": [{"mediaURLHttps": "https://img.example/1.jpg"}],
    }
    first_line = make_capture_line(
        1,
        ["Grip", "wet", "grip"],
        text='"Wet"\tgrip http://x.example grip',
        **common_fields,
    )
    write_lines(
        tmp_path / "in/tyres/2024/01/10.gz",
        [first_line, first_line, *REJECT_REASON_BY_LINE],
    )
    second_line = make_capture_line(
        2, ["WET", "grip"], text="wet grip2 wet", **common_fields
    )
    write_lines(
        tmp_path / "in/rain/2024/01/11.json",
        [first_line, second_line, make_capture_line(3, name="anna")],
    )
    return f"{tmp_path}/in/*/*/*/*"


def test_statistics_from_files(spark, source, target):
    run_tweet_stats(spark, source, target, with_texts=True)
    assert {facet: read_report_lines(f"{target}/{facet}") for facet in FACETS} == {
        "tweets_by_day": ["3\t2024-01-10"],
        "hashtags": ["3\tgrip", "2\twet"],
        "langs": [],
        "reply_to_user": ["2\tcarl"],
        "sources": ["2\tDesk"],
        "words": ["3\twet", "2\tgrip"],
        "users": ["2\tann"],
        "users_mentions": ["2\tcarl"],
        "media": ["2\thttps://img.example/1.jpg"],
    }
    assert read_report_lines(f"{target}/users_details") == [
        "3\t1\t\\N\tanna" + "\t\\N" * 8
    ]
    assert sorted(read_report_lines(f"{target}/tweets")) == [
        " Wet grip http://x.example grip\tann\t1",
        "\\N\tanna\t3",
        "wet grip2 wet\tann\t2",
    ]
    assert_rows(
        spark.read.parquet(f"{target}/quarantine/tweet_stats").select("line", "reason"),
        REJECT_REASON_BY_LINE.items(),
    )


def test_statistics_apply_min_count_and_skip_text_export_by_default(
    spark, source, target
):
    counts_df = run_tweet_stats(spark, source, target, min_count=3)
    assert_rows(
        counts_df,
        [
            ("tweets_by_day", "2024-01-10", 3),
            ("hashtags", "grip", 3),
            ("words", "wet", 3),
        ],
    )
    assert not Path(target, "tweets").exists()


def test_statistics_can_keep_short_values_and_strip_https_urls(spark, tmp_path, target):
    write_lines(
        tmp_path / "in.json",
        [
            make_capture_line(tweet_id, lang="en", text="go https://x.example")
            for tweet_id in (1, 2)
        ],
    )
    run_tweet_stats(
        spark, f"{tmp_path}/in.json", target, min_length=2, strip_https=True
    )
    assert [read_report_lines(f"{target}/{facet}") for facet in ("langs", "words")] == [
        ["2\ten"],
        ["2\tgo"],
    ]


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (run_tweet_stats, "media"),
        (run_related_hashtags, "related_hashtags"),
        (run_users_hashtags, "users_hashtags"),
    ],
)
def test_job_fails_before_writing_if_report_exists(spark, source, target, job, folder):
    Path(target, folder).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        job(spark, source, target)
    assert [path.name for path in Path(target).iterdir()] == [folder]


def test_hashtag_reports_can_share_target_directory(spark, source, target):
    run_related_hashtags(spark, source, target, min_count=1)
    run_users_hashtags(spark, source, target, min_count=0)
    assert read_report_lines(f"{target}/related_hashtags") == [
        "grip\twet\t3",
        "grip\tgrip\t1",
    ]
    assert read_report_lines(f"{target}/users_hashtags") == ["ann\tgrip\t3"]


def test_tweet_and_tag_deduplication_options(spark):
    tweets_df = create_dataframe(
        spark,
        [tweet(1, ["old"]), tweet(1, ["new", "New", "too"], file_day=day(1))],
        "tweets",
    )
    assert_rows(related_hashtags(tweets_df, 1, distinct_tags=True), [("new", "too", 1)])
    counts_df = (
        count_all_facets(tweets_df, 1, newest_only=True)
        .filter("facet = 'hashtags'")
        .drop("facet")
    )
    assert_rows(counts_df, [("new", 2), ("too", 1)])


def test_reingesting_day_overwrites_only_its_partition(spark, source, target, tmp_path):
    run_tweet_ingest(spark, source, target)
    assert_rows(
        rejected_capture_table(spark, target).read().select("line", "status"),
        REJECT_REASON_BY_LINE.items(),
    )

    write_lines(tmp_path / "in/tyres/2024/01/10.gz", [make_capture_line(7, ["new"])])
    run_tweet_ingest(spark, f"{tmp_path}/in/tyres/*/*/*", target)
    captures_df = capture_table(spark, target).read()
    expected = [
        ("tyres", DAY, 7),
        *(("rain", day(1), tweet_id) for tweet_id in (1, 2, 3)),
    ]
    assert_rows(captures_df.select("search_name", "file_day", "tweet_id"), expected)
    assert_rows(
        captures_df.filter("tweet_id = 7").select(
            "author.screen_name", "hashtags.text"
        ),
        [("ann", ["new"])],
    )
    assert any(
        "/search_name=rain/file_day=2024-01-11/" in path
        for path in captures_df.inputFiles()
    )
    assert rejected_capture_table(spark, target).read().isEmpty()


def test_archive_merge_is_idempotent(spark, source, target):
    first_result = run_archive_merge(spark, source, target)
    assert_rows(
        first_result.select("tweet_id", "first_file_day"),
        [(1, DAY), (2, day(1)), (3, day(1))],
    )
    first_result = collect_rows(first_result)
    assert_rows(run_archive_merge(spark, source, target), first_result)
    assert_rows(spark.read.parquet(f"{target}/archive"), first_result)
    assert spark.read.parquet(f"{target}/quarantine/archive").count() == len(
        REJECT_REASON_BY_LINE
    )


@pytest.mark.parametrize("stop_at", [None, "archive", "quarantine/archive"])
def test_archive_merge_precedence_is_independent_of_previous_runs(
    spark, tmp_path, target, stop_at
):
    stored_tweets = [
        tweet(1, text="z"),
        tweet(2, text="stored"),
        tweet(3, text=None),
        tweet(4, text="alone"),
    ]
    updates = [(1, 0, "a"), (2, -1, "older"), (3, 1, None), (5, 1, "a"), (5, 1, "b")]
    lines = [
        (line_id, "rain", day(offset), make_capture_line(tweet_id, text=text))
        for line_id, (tweet_id, offset, text) in enumerate(updates)
    ]
    data_dir = write_tables(tmp_path / "in", tweets=stored_tweets, tweet_lines=lines)
    if stop_at:
        with fail_before_publish(stop_at), pytest.raises(OSError, match="stopped"):
            tweet_archive_merge(spark, data_dir, target)
    expected = [
        (1, "a", DAY, DAY, "updated"),
        (2, "stored", day(-1), DAY, "kept"),
        (3, None, DAY, day(1), "kept"),
        (4, "alone", DAY, DAY, "kept"),
        (5, "b", day(1), day(1), "inserted"),
    ]
    for _ in range(2):
        assert_rows(tweet_archive_merge(spark, data_dir, target), expected)
    assert {"author", "hashtags", "mentions", "media"} < set(
        archive_table(spark, target).read().columns
    )


def test_archive_merge_uses_single_shuffle_and_limits_file_count(
    spark, tmp_path, target
):
    stored_tweets = [tweet((i % 10 << ID_RANGE_BITS) + i) for i in range(10_000)]
    data_dir = write_tables(
        tmp_path / "in",
        tweets=stored_tweets,
        tweet_lines=[(1, "rain", DAY, make_capture_line(0))],
    )
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "128k"),
        mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
    ):
        tweet_archive_merge(spark, data_dir, target)
    [plan] = [
        physical_plan(call.args[0]._df)
        for call in write_spy.mock_calls
        if f"{target}/archive/" in call.args[1]
    ]
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    archive_df = archive_table(spark, target).read()
    assert archive_df.count() == 10_000 and len(archive_df.inputFiles()) < 20


def test_initial_archive_merge_compares_only_potentially_changed_rows(
    spark, tmp_path, target
):
    recent_id = 1 << ID_RANGE_BITS
    stored_tweets = [
        tweet(tweet_id, text="stored") for tweet_id in (1, 2, recent_id, recent_id + 1)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        tweets=stored_tweets,
        tweet_lines=[(1, "rain", DAY, make_capture_line(recent_id, text="new"))],
    )
    with mock.patch(
        "gleanery.plans.tweets.archive.with_action", wraps=with_action
    ) as with_action_spy:
        report_df = tweet_archive_merge(spark, data_dir, target)
    assert [df.count() for df in with_action_spy.call_args.args[:2]] == [1, 2]
    assert_rows(
        report_df["tweet_id", "action"],
        [(1, "kept"), (2, "kept"), (recent_id, "updated"), (recent_id + 1, "kept")],
    )


def test_archive_bootstrapped_from_different_tweets_is_fully_compared(
    spark, tmp_path, target
):
    first_dir = write_tables(
        tmp_path / "first", tweets=[tweet(tweet_id, text="a") for tweet_id in (1, 2, 3)]
    )
    assert_rows(
        tweet_archive_merge(spark, first_dir, target).select("action"), [("kept",)] * 3
    )
    other_dir = write_tables(
        tmp_path / "other", tweets=[tweet(1, text="a"), tweet(2, text="b")]
    )
    report_df = tweet_archive_merge(spark, other_dir, target)
    assert_rows(
        report_df["tweet_id", "action"], [(1, "kept"), (2, "updated"), (3, "inserted")]
    )


def test_archive_merge_handles_nulls_and_skewed_tweet_ids(
    spark, either_plan, tmp_path, target
):
    range_size = 1 << ID_RANGE_BITS
    stored_tweets = [
        tweet(range_size, text=f"version {i % 7}", file_day=day(i % 3))
        for i in range(300)
    ]
    stored_tweets += [
        tweet(None, text="a"),
        tweet(None, text="b"),
        tweet(-1, text=None),
        tweet(2 * range_size, file_day=None),
    ] * 2
    updates = [
        (range_size, day(2), "a"),
        (range_size + 1, None, None),
        (2 * range_size, None, None),
        (3 * range_size, DAY, "new"),
    ] * 2
    lines = [
        (line_id, None, file_day, make_capture_line(tweet_id, text=text))
        for line_id, (tweet_id, file_day, text) in enumerate(updates)
    ]
    data_dir = write_tables(tmp_path / "in", tweets=stored_tweets, tweet_lines=lines)
    for _ in range(2):
        assert_matches_sql(
            tweet_archive_merge(spark, data_dir, target),
            "tweet_archive_merge",
            data_dir,
        )


def test_language_and_profile_reports_from_archive(spark, tmp_path, target):
    tweets = [
        tweet(tweet_id, lang=lang)
        for tweet_id, lang in enumerate(["it", "it", "en", "en", "en", "", "", "de"])
    ]
    data_dir = write_tables(
        tmp_path / "in",
        tweets=[*tweets, tweet(9, name="two\nlines"), tweet(8, user=None)],
    )
    tweet_lang_counts(spark, data_dir, target)
    assert read_report_lines(f"{target}/langs") == ["3\ten", "2\tit"]
    profiles_df = user_latest_profile(spark, data_dir, target)
    assert_rows(
        profiles_df.select("tweet_id", "user_id", "screen_name"),
        [(9, 1, "two lines"), (8, None, None)],
    )
    assert [
        line.count("\t") for line in read_report_lines(f"{target}/users_details")
    ] == [11, 11]


def test_versions_can_be_queried_with_sql(spark, tmp_path):
    tweets = [
        tweet(1, None),
        tweet(1, []),
        tweet(1, [], user=2, file_day=day(-1)),
        tweet(2, ["a"]),
    ]
    tweet_distinct_view(spark, write_tables(tmp_path, tweets=tweets), view="versions")
    result_df = spark.sql(
        "SELECT tweet_id, hashtags.text, n_copies, first_file_day, n_versions FROM versions"
    )
    assert_rows(
        result_df, [(1, None, 1, DAY, 2), (1, [], 2, day(-1), 2), (2, ["a"], 1, DAY, 1)]
    )


def test_reverted_profile_starts_new_validity_period(spark):
    names = [(0, "skipped"), (0, "ann"), (3, "ann"), (4, None), (5, ""), (6, "ann")]
    tweets = [
        tweet(tweet_id, name=name, file_day=day(offset))
        for tweet_id, (offset, name) in enumerate(names)
    ]
    history_df = build_profile_history(
        create_dataframe(spark, tweets, "tweets")
    ).select("valid_from", "valid_to", "screen_name")
    assert_rows(
        history_df,
        [
            (DAY, day(4), "ann"),
            (day(4), day(5), None),
            (day(5), day(6), ""),
            (day(6), None, "ann"),
        ],
    )
