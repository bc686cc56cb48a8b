"""Readers and parser for captured tweets: JSON lines in files named ``<search>/YYYY/MM/DD.gz``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    lit,
    lower,
    split_part,
    transform,
    when,
)
from pyspark.sql.types import DataType

from gleanery.functions.records import parse_strict_json_object
from gleanery.functions.text import is_blank
from gleanery.sources.lines import (
    day_of_path,
    read_lines,
    repartition_if_small,
    stream_lines,
    with_parsed,
)
from gleanery.sources.tables import TWEET_SCHEMA

# JSON schema of a captured tweet. Field order must match TWEET_SCHEMA, because structs are cast by position.
CAPTURE_SCHEMA = """
    id bigint,
    createdAt bigint,
    user struct<
        id: bigint, name: string, screenName: string, location: string, description: string,
        followersCount: bigint, friendsCount: bigint, favouritesCount: bigint, statusesCount: bigint,
        lang: string, biggerProfileImageURLHttps: string
    >,
    text string,
    source string,
    lang string,
    inReplyToScreenName string,
    hashtagEntities array<struct<start: bigint, end: bigint, text: string>>,
    userMentionEntities array<struct<start: bigint, end: bigint, id: bigint, screenName: string>>,
    mediaEntities array<struct<start: bigint, end: bigint, mediaURLHttps: string>>
"""


def read_tweet_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read capture files as ``search_name``, ``file_day`` and ``line``. The first two are null for undated paths."""
    return _with_search_and_day(read_lines(spark, source))


def stream_tweet_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream capture files with the same columns as `read_tweet_lines`."""
    return _with_search_and_day(stream_lines(spark, source))


def _with_search_and_day(lines: DataFrame) -> DataFrame:
    file_day = day_of_path(col("file_path"))
    search_name = when(file_day.isNotNull(), split_part("file_path", lit("/"), lit(-4)))
    return lines.select(
        search_name.alias("search_name"), file_day.alias("file_day"), "line"
    )


def parse_tweets(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding the `TWEET_SCHEMA` columns and a reject ``reason``.

    The reason is null for a valid tweet. Otherwise it is ``blank``, ``malformed`` (not a single JSON object
    matching the schema) or ``no_tweet`` (missing id or creation time), and the tweet columns are null.
    """
    capture = parse_strict_json_object(col("line"), DataType.fromDDL(CAPTURE_SCHEMA))
    tweet = col("tweet")
    reason = when(
        tweet.isNull(), when(is_blank(col("line")), "blank").otherwise("malformed")
    ).when(tweet["tweet_id"].isNull() | tweet["created_ms"].isNull(), "no_tweet")
    return (
        with_parsed(
            repartition_if_small(lines),
            "tweet",
            capture.cast(f"struct<{TWEET_SCHEMA}>"),
        )
        .withColumn("reason", reason)
        .withColumn("tweet", when(col("reason").isNull(), tweet))
        .select(*lines.columns, "reason", "tweet.*")
    )


def hashtag_list(hashtags: Column) -> Column:
    """Return the lowercased hashtag texts, preserving order and duplicates."""
    return transform(array_compact(hashtags["text"]), lambda tag: lower(tag))


def explode_hashtags(tweets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per hashtag occurrence, with the given columns and the lowercased ``tag``."""
    # Project before exploding: selecting a field such as ``author.id`` alongside the generator scans the whole struct.
    exploded = tweets.select(*columns, col("hashtags.text").alias("tag")).withColumn(
        "tag", explode("tag")
    )
    return exploded.filter(col("tag").isNotNull()).withColumn("tag", lower("tag"))
