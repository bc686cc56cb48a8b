"""Trends over time for hashtags and saved searches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    desc,
    explode,
    lit,
    lower,
    unix_date,
)

from gleanery.functions.times import utc_day
from gleanery.operators.ranking import top_rows
from gleanery.sources.tables import load_table
from gleanery.sources.tweets import explode_hashtags

WEEK_DAYS = 7


def _with_tweet_day(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("tweet_day", utc_day(col("created_ms")))


def daily_top_hashtags(tweets: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top hashtags by tweet count, with their share of that day's tweets.

    Every tweet is also counted under a null tag. That row holds the daily total and ranks first, which avoids
    a second scan and a join.
    """
    tags = array_append(
        coalesce(col("hashtags.text"), array()), lit(None).cast("string")
    )
    counts = (
        _with_tweet_day(tweets)
        .select("tweet_day", "tweet_id", explode(tags).alias("tag"))
        .groupBy("tweet_day", lower("tag").alias("tag"))
        .agg(count_distinct("tweet_id").alias("n_tweets"))
    )
    top_tags = top_rows(
        counts, ["tweet_day"], [desc("n_tweets"), asc_nulls_first("tag")], limit + 1
    )
    share = col("n_tweets") / F.max("n_tweets").over(Window.partitionBy("tweet_day"))
    return top_tags.select(
        "tweet_day",
        (col("rank_no") - 1).alias("rank_no"),
        "tag",
        "n_tweets",
        share.alias("share"),
    ).filter("rank_no > 0")


def detect_hashtag_spikes(
    tweets: DataFrame, min_tweets: int = 3, factor: int = 3
) -> DataFrame:
    """Return the days on which a tag's tweet count exceeds ``factor`` times its daily mean over the previous week.

    The archive's first week is excluded because its lookback window is incomplete.
    """
    daily_counts = (
        explode_hashtags(_with_tweet_day(tweets), "tweet_day", "tweet_id")
        .groupBy("tag", "tweet_day")
        .agg(count_distinct("tweet_id").alias("n_tweets"))
    )
    lookback_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("tweet_day"))
        .rangeBetween(-WEEK_DAYS, -1)
    )
    first_day = tweets.select(utc_day(F.min("created_ms"))).scalar()
    return (
        daily_counts.withColumn(
            "n_week_before", coalesce(F.sum("n_tweets").over(lookback_window), lit(0))
        )
        .filter(col("n_tweets") >= min_tweets)
        .filter(WEEK_DAYS * col("n_tweets") > factor * col("n_week_before"))
        .filter(datediff("tweet_day", first_day) >= WEEK_DAYS)
    )


def monthly_search_summary(tweets: DataFrame) -> DataFrame:
    """Return volume, author count, overlap with other searches and top hashtag per search and capture month."""
    keys = ["search_name", "file_month"]
    captures = tweets.withColumn("file_month", date_format("file_day", "yyyy-MM"))

    # Deduplicate repeated captures to one row per tweet, search and month.
    deduped = captures.groupBy(*keys, "tweet_id").agg(count("*").alias("copies"))
    tweet_window = Window.partitionBy("tweet_id")
    volume = (
        deduped.withColumn(
            "shared",
            F.min("search_name").over(tweet_window)
            != F.max("search_name").over(tweet_window),
        )
        .groupBy(keys)
        .agg(
            F.sum("copies").alias("n_captures"),
            count("*").alias("n_tweets"),
            count_if("shared").alias("n_shared"),
        )
    )
    authors = captures.groupBy(keys).agg(count_distinct("author.id").alias("n_authors"))
    tags = (
        explode_hashtags(captures, *keys, "tweet_id")
        .groupBy(*keys, "tag")
        .agg(count_distinct("tweet_id").alias("n"))
    )
    top_tags = top_rows(tags, keys, [desc("n"), "tag"], 1)
    return (
        volume.join(authors, keys)
        .join(top_tags, keys, "left")
        .select(
            *keys,
            "n_captures",
            "n_tweets",
            "n_authors",
            "n_shared",
            col("tag").alias("top_tag")
        )
    )


def compute_capture_delays(tweets: DataFrame) -> DataFrame:
    """Count tweets per search by days from creation to first capture (``days_late``), with the cumulative share."""
    delays = (
        tweets.groupBy("search_name", "tweet_id")
        .agg(F.min(datediff("file_day", utc_day(col("created_ms")))).alias("days_late"))
        .groupBy("search_name", "days_late")
        .agg(count("*").alias("n_tweets"))
    )
    search_window = Window.partitionBy("search_name")
    running_total = F.sum("n_tweets").over(search_window.orderBy("days_late"))
    return delays.withColumn(
        "share_caught", running_total / F.sum("n_tweets").over(search_window)
    )


def tweet_capture_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report capture delays per search, showing how long late-arriving tweets affect daily counts.

    Returns ``search_name``, ``days_late``, ``n_tweets``, and the cumulative ``share_caught`` within that delay.
    """
    return compute_capture_delays(load_table(spark, data_dir, "tweets"))


def hashtag_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top ten hashtags with their share of that day's tweets.

    Tweets are counted once, on their UTC creation date. Returns ``tweet_day``, ``rank_no``, ``tag``, ``n_tweets`` and
    ``share``.
    """
    return daily_top_hashtags(load_table(spark, data_dir, "tweets"))


def hashtag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a hashtag's usage spikes compared with the previous week.

    A spike requires at least three tweets and over three times that week's daily mean, so new tags can qualify.
    Returns ``tag``, ``tweet_day``, ``n_tweets`` and ``n_week_before``.
    """
    return detect_hashtag_spikes(load_table(spark, data_dir, "tweets"))


def search_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each saved search by month.

    This shows which searches are worth keeping. Returns ``search_name``, ``file_month``, ``n_captures``, ``n_tweets``,
    ``n_authors``, ``n_shared`` (tweets also captured by another search) and ``top_tag``.
    """
    return monthly_search_summary(load_table(spark, data_dir, "tweets"))
