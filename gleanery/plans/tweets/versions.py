"""Tweet deduplication and versioning.

A tweet is often captured again: by another search, on a later day, or with a newer author profile. Such
captures are one *version*. A change to the text, entity lists or screen name creates a new version of the same id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from gleanery.functions.text import fingerprint
from gleanery.operators.joins import lookup_join
from gleanery.operators.ranking import greatest_row
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize

VERSION_COLUMNS = [
    "tweet_id",
    "created_ms",
    "screen_name",
    "text",
    "source",
    "lang",
    "reply_to",
    "hashtags",
    "mentions",
    "media",
]


def _with_screen_name(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("screen_name", col("author.screen_name"))


def distinct_versions(tweets: DataFrame, latest_only: bool = False) -> DataFrame:
    """Return the `VERSION_COLUMNS` of each version or, with ``latest_only``, of the latest capture per tweet id."""
    captures = _with_screen_name(tweets).select(*VERSION_COLUMNS, "file_day")
    if latest_only:
        return greatest_row(captures, ["tweet_id"], ["file_day", "text"]).drop(
            "file_day"
        )
    return captures.drop("file_day").distinct()


def select_column_per_version(tweets: DataFrame, column: Column | str) -> DataFrame:
    """Select one column from each distinct version. Only that column and a hash of the others are shuffled."""
    digest = fingerprint(*VERSION_COLUMNS).alias("digest")
    return _with_screen_name(tweets).select(column, digest).distinct().drop("digest")


def version_history(tweets: DataFrame) -> DataFrame:
    """Return each version with its ``n_copies`` and ``first_file_day``, and the ``n_versions`` of its tweet."""
    versions = materialize(
        _with_screen_name(tweets)
        .groupBy(VERSION_COLUMNS)
        .agg(count("*").alias("n_copies"), F.min("file_day").alias("first_file_day"))
    )
    conflicts = materialize(
        versions.groupBy("tweet_id")
        .agg(count("*").alias("n_versions"))
        .filter("n_versions > 1")
    )
    return lookup_join(
        versions, conflicts, ["tweet_id"], "left", weight="n_versions"
    ).fillna({"n_versions": 1})


def tweet_distinct_view(
    spark: SparkSession, data_dir: str, view: str = "tweet_versions"
) -> DataFrame:
    """Register the tweet versions as a SQL view, and report duplicate captures and conflicting versions.

    Returns one row per version, with its ``n_copies``, its ``first_file_day`` and the ``n_versions`` of its tweet.
    The view also includes the entity lists.
    """
    version_history(load_table(spark, data_dir, "tweets")).createOrReplaceTempView(view)
    return spark.table(view).select(
        "tweet_id",
        "created_ms",
        "screen_name",
        "text",
        array_size("hashtags").alias("n_hashtags"),
        "n_copies",
        "first_file_day",
        "n_versions",
    )
