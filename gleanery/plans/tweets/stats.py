"""Count reports and text export for tweet versions.

A report lists the values of at least `MIN_LENGTH` characters that occur at least `MIN_COUNT` times. It is written
as count and value, sorted by descending count, to the folder named by its key in `FACETS`.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from gleanery.functions.text import anchor_label, clean_tweet_text, tweet_words
from gleanery.functions.times import utc_day
from gleanery.operators.facets import explode_facets, value_counts
from gleanery.plans.tweets.hashtag_reports import resolve_min_count
from gleanery.plans.tweets.profiles import PROFILES_FOLDER, get_latest_profiles
from gleanery.plans.tweets.versions import distinct_versions, select_column_per_version
from gleanery.sinks.quarantine import quarantine_folder, split_rejects, write_quarantine
from gleanery.sinks.reports import (
    require_new_folders,
    write_count_report,
    write_facet_reports,
    write_tsv,
)
from gleanery.sources.tables import load_table
from gleanery.sources.tweets import hashtag_list, parse_tweets, read_tweet_lines
from gleanery.workspace import materialize, output_folder, run_concurrently

MIN_COUNT = 2
MIN_LENGTH = 3
TEXTS_FOLDER = "tweets"


@dataclass(frozen=True)
class Facet:
    """A count report definition: input column, output column name, and a function that extracts the array of values."""

    column: str
    value: str
    values_in: Callable[[Column], Column] = array


# Report folder name -> facet definition.
FACETS = {
    "tweets_by_day": Facet(
        "created_ms", "tweet_day", lambda created_ms: array(utc_day(created_ms))
    ),
    "hashtags": Facet("hashtags", "tag", hashtag_list),
    "langs": Facet("lang", "lang"),
    "reply_to_user": Facet("reply_to", "reply_to"),
    "sources": Facet("source", "client", lambda source: array(anchor_label(source))),
    "words": Facet("text", "word", tweet_words),
    "users": Facet("screen_name", "screen_name"),
    "users_mentions": Facet(
        "mentions", "screen_name", lambda mentions: mentions["screen_name"]
    ),
    "media": Facet("media", "url", lambda media: media["url"]),
}


def count_facet(
    tweets: DataFrame,
    report: str,
    min_count: int = MIN_COUNT,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Return each value and its count ``n`` for one of the `FACETS`."""
    facet = FACETS[report]
    column = col(facet.column)
    versions = select_column_per_version(tweets, facet.column).filter(
        column.isNotNull()
    )
    values = versions.select(explode(facet.values_in(column)).alias(facet.value))
    return value_counts(values, facet.value, min_count, min_length)


def count_all_facets(
    tweets: DataFrame,
    min_count: int = MIN_COUNT,
    min_length: int = MIN_LENGTH,
    newest_only: bool = False,
    strip_https: bool = False,
) -> DataFrame:
    """Count all `FACETS` in one pass, returning ``facet``, ``value`` and ``n``.

    With ``newest_only``, each tweet id is counted once. With ``strip_https``, HTTPS URLs are also excluded from the
    word counts.
    """
    facets = FACETS | {
        "words": replace(
            FACETS["words"], values_in=partial(tweet_words, strip_https=strip_https)
        )
    }
    arrays = {
        report: facet.values_in(col(facet.column)).cast("array<string>")
        for report, facet in facets.items()
    }
    return value_counts(
        explode_facets(distinct_versions(tweets, newest_only), arrays),
        "value",
        min_count,
        min_length,
    )


def clean_texts(tweets: DataFrame) -> DataFrame:
    """Deduplicate by text, screen name and tweet id, then normalize each text to a single line."""
    texts = tweets.select("text", "author.screen_name", "tweet_id").distinct()
    return texts.select(
        clean_tweet_text(col("text")).alias("clean_text"), "screen_name", "tweet_id"
    )


def write_tweet_stats(
    lines: DataFrame,
    target: str,
    min_count: int = MIN_COUNT,
    with_texts: bool = False,
    min_length: int = MIN_LENGTH,
    strip_https: bool = False,
) -> DataFrame:
    """Write the nine count reports, the profile list and, optionally, the text export from raw capture lines.

    The lines are parsed once for all outputs. Returns the counts.
    """
    spark = lines.sparkSession
    folders = [
        *FACETS,
        PROFILES_FOLDER,
        quarantine_folder("tweet_stats"),
        *([TEXTS_FOLDER] if with_texts else []),
    ]
    require_new_folders(spark, target, folders)
    tweets, rejects = split_rejects(parse_tweets(lines), lines.columns)

    def write_counts() -> DataFrame:
        counts = materialize(
            count_all_facets(
                tweets,
                resolve_min_count(min_count),
                min_length,
                strip_https=strip_https,
            )
        )
        write_facet_reports(counts, FACETS, target)
        return counts

    writers = [
        write_counts,
        lambda: write_tsv(get_latest_profiles(tweets), f"{target}/{PROFILES_FOLDER}"),
        lambda: write_quarantine(rejects, target, "tweet_stats"),
    ]
    if with_texts:
        writers.append(
            lambda: write_tsv(clean_texts(tweets), f"{target}/{TEXTS_FOLDER}")
        )
    return run_concurrently(spark, *writers)[0]


def run_tweet_stats(
    spark: SparkSession,
    source: str,
    target: str,
    min_count: int = MIN_COUNT,
    with_texts: bool = False,
    min_length: int = MIN_LENGTH,
    strip_https: bool = False,
) -> DataFrame:
    """Write tweet statistics for the capture files that match a path pattern.

    Writes one folder each for days, hashtags, languages, replies, clients, words, authors, mentions and media,
    sorted by descending count, plus users_details with each user's latest profile.
    """
    return write_tweet_stats(
        read_tweet_lines(spark, source),
        target,
        min_count,
        with_texts,
        min_length,
        strip_https,
    )


def tweet_stats_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write tweet statistics for the stored capture lines.

    Returns ``facet``, ``value`` and ``n`` for each value of three or more characters that occurs at least twice.
    Duplicate captures of a tweet are counted once; see `gleanery.plans.tweets.versions`.
    """
    return write_tweet_stats(
        load_table(spark, data_dir, "tweet_lines"), output_folder(spark, target)
    )


def _write_archive_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    report: str,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    counts = materialize(
        count_facet(
            load_table(spark, data_dir, "tweets"), report, min_length=min_length
        )
    )
    write_count_report(
        counts, FACETS[report].value, f"{output_folder(spark, target)}/{report}"
    )
    return counts


def tweet_day_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the archive's tweet counts by UTC creation date.

    Late-arriving captures are counted on the day the tweet was created. Returns ``tweet_day`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "tweets_by_day")


def tweet_hashtag_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report how often each lower-cased hashtag is used.

    A tag that appears twice in a tweet is counted twice. Returns ``tag`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "hashtags")


def tweet_lang_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report tweets per language, keeping the two-letter codes that the default minimum length would drop.

    Uses the tweet's language rather than the author's, and preserves case. Returns ``lang`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "langs", min_length=1)


def tweet_reply_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report how many replies each account receives.

    Accounts are keyed by screen name and need not have tweets of their own. Returns ``reply_to`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "reply_to_user")


def tweet_source_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report tweets per client application, identified by the source's HTML anchor text.

    A source that is not an anchor, such as ``web``, is used as is. Returns ``client`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "sources")


def tweet_word_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report word counts after removing URLs, digits and punctuation.

    Words are lower-cased, and every occurrence within a text is counted. Returns ``word`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "words")


def tweet_mention_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report how often each screen name is mentioned.

    Names are case-sensitive, and every occurrence within a tweet is counted. Returns ``screen_name`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "users_mentions")


def tweet_media_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the images that are shared more than once.

    Images are identified by exact URL. Returns ``url`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "media")


def tweet_author_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report tweets per author screen name.

    A renamed account appears under each of its names. Returns ``screen_name`` and ``n``.
    """
    return _write_archive_report(spark, data_dir, target, "users")


def tweet_text_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export each tweet text in the archive as a single cleaned line, with its author and id.

    The export is intended for line-oriented tools. Returns ``clean_text``, ``screen_name`` and ``tweet_id``.
    """
    texts = materialize(clean_texts(load_table(spark, data_dir, "tweets")))
    write_tsv(texts, f"{output_folder(spark, target)}/{TEXTS_FOLDER}")
    return texts
