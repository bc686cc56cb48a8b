"""Reports on hashtag co-occurrence and hashtag usage per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, size, struct

from gleanery.operators.baskets import count_item_pairs
from gleanery.operators.facets import value_counts
from gleanery.sinks.quarantine import quarantine_folder, split_rejects, write_quarantine
from gleanery.sinks.reports import require_new_folders, write_tsv
from gleanery.sources.tables import load_table
from gleanery.sources.tweets import (
    hashtag_list,
    explode_hashtags,
    parse_tweets,
    read_tweet_lines,
)
from gleanery.workspace import materialize, output_folder

MIN_COUNT = 3
RELATED_FOLDER = "related_hashtags"
USERS_FOLDER = "users_hashtags"


def hashtag_pairs(
    tweets: DataFrame, min_count: int = MIN_COUNT, distinct_tags: bool = False
) -> DataFrame:
    """Count the co-occurrences of each pair ``tag_a <= tag_b`` in the rows' hashtag lists.

    A tag listed twice pairs with itself, and twice with each other tag, unless ``distinct_tags`` is set.
    """
    tags = hashtag_list(col("hashtags"))
    pairs = count_item_pairs(
        tweets, array_distinct(tags) if distinct_tags else tags, min_count
    )
    return pairs.toDF("tag_a", "tag_b", "n")


def related_hashtags(
    tweets: DataFrame, min_count: int = MIN_COUNT, distinct_tags: bool = False
) -> DataFrame:
    """Compute `hashtag_pairs` after deduplicating captures by tweet id and hashtag list."""
    tag_lists = (
        tweets.select("tweet_id", "hashtags").filter(size("hashtags") >= 2).distinct()
    )
    return hashtag_pairs(tag_lists, min_count, distinct_tags)


def users_hashtags(tweets: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Count uses per ``screen_name`` and ``tag``, deduplicating captures by tweet id, screen name and hashtag list."""
    tag_lists = (
        tweets.select("tweet_id", "author.screen_name", "hashtags")
        .filter(size("hashtags") >= 1)
        .distinct()
    )
    return value_counts(explode_hashtags(tag_lists, "screen_name"), "tag", min_count)


def _parse_tagged_captures(lines: DataFrame, target: str, report: str) -> DataFrame:
    """Parse the lines, quarantine invalid ones, and select only the columns these reports need."""
    require_new_folders(lines.sparkSession, target, [report, quarantine_folder(report)])
    author = struct("author.screen_name").alias("author")
    parsed = parse_tweets(lines).select(
        *lines.columns, "reason", "tweet_id", author, "hashtags"
    )
    tweets, rejects = split_rejects(parsed, lines.columns)
    write_quarantine(rejects, target, report)
    return tweets


def _write_sorted_by_key_desc(counts: DataFrame, folder: str) -> DataFrame:
    counts = materialize(counts)
    write_tsv(counts.orderBy(counts.drop("n").columns, ascending=False), folder)
    return counts


def resolve_min_count(min_count: int) -> int:
    """Return ``min_count`` if it is positive, otherwise the default `MIN_COUNT`."""
    return min_count if min_count > 0 else MIN_COUNT


def write_related_hashtags(
    lines: DataFrame, target: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Write the `related_hashtags` report from raw capture lines. A ``min_count`` below 1 uses the default."""
    tweets = _parse_tagged_captures(lines, target, RELATED_FOLDER)
    return _write_sorted_by_key_desc(
        related_hashtags(tweets, resolve_min_count(min_count)),
        f"{target}/{RELATED_FOLDER}",
    )


def write_users_hashtags(
    lines: DataFrame, target: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Write the `users_hashtags` report from raw capture lines. A ``min_count`` below 1 uses the default."""
    tweets = _parse_tagged_captures(lines, target, USERS_FOLDER)
    return _write_sorted_by_key_desc(
        users_hashtags(tweets, resolve_min_count(min_count)), f"{target}/{USERS_FOLDER}"
    )


def run_related_hashtags(
    spark: SparkSession, source: str, target: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Report hashtag co-occurrences in the capture files that match a path pattern.

    Writes both tags and their count to the related_hashtags folder, sorted by pair in descending order.
    """
    return write_related_hashtags(read_tweet_lines(spark, source), target, min_count)


def run_users_hashtags(
    spark: SparkSession, source: str, target: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Report each user's hashtags in the capture files that match a path pattern.

    Writes screen name, tag and count to the users_hashtags folder, sorted by name and tag in descending order.
    """
    return write_users_hashtags(read_tweet_lines(spark, source), target, min_count)


def related_hashtags_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report hashtag co-occurrences in the stored capture lines.

    Returns ``tag_a <= tag_b`` and ``n`` for each pair that occurs at least three times.
    """
    return write_related_hashtags(
        load_table(spark, data_dir, "tweet_lines"), output_folder(spark, target)
    )


def users_hashtags_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report each user's hashtags in the stored capture lines.

    Returns ``screen_name``, ``tag`` and ``n`` for counts of at least three. Tweets without a screen name are
    grouped under null.
    """
    return write_users_hashtags(
        load_table(spark, data_dir, "tweet_lines"), output_folder(spark, target)
    )
