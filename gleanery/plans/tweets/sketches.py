"""Approximate aggregations that use small mergeable sketches where exact results would need a large shuffle."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from gleanery.functions.text import tweet_words
from gleanery.sinks.folders import PartitionedTable
from gleanery.sources.tables import load_table
from gleanery.sources.tweets import explode_hashtags
from gleanery.workspace import output_folder

# A theta sketch keeps the 2^13 smallest hashes: exact up to that many users, with about 1.1% error above that.
# It depends only on the set of users, not on input order or duplicates.
SKETCH_BITS = 13

# Frequent-word sketches are pre-merged in this many groups, so no single task merges every partition's sketch.
MERGE_GROUPS = 256


def estimate_hashtag_reach(tweets: DataFrame) -> DataFrame:
    """Estimate the number of distinct users per tag."""
    tag_usage = explode_hashtags(
        tweets.filter("author.id IS NOT NULL"), col("author.id").alias("user_id")
    )
    return tag_usage.groupBy("tag").agg(
        theta_sketch_estimate(theta_sketch_agg("user_id", SKETCH_BITS)).alias("n_users")
    )


def author_sketch_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the table that holds one ``authors`` sketch per search and file day, partitioned by day."""
    schema = "file_day date, search_name string, authors binary"
    return PartitionedTable(spark, f"{target}/author_sketches", schema, ["file_day"])


def store_author_sketches(tweets: DataFrame, target: str) -> DataFrame:
    """Merge the tweets' authors into the `author_sketch_table` and return its rows. The merge is idempotent."""
    table = author_sketch_table(tweets.sparkSession, target)
    keys = ["file_day", "search_name"]
    sketches = tweets.groupBy(keys).agg(
        theta_sketch_agg("author.id", SKETCH_BITS).alias("authors")
    )
    sketch_union = theta_union_agg("authors", SKETCH_BITS).alias("authors")
    table.merge(sketches, lambda combined: combined.groupBy(keys).agg(sketch_union))
    return table.read()


def estimate_authors_between(
    sketches: DataFrame, first_day: datetime.date, last_day: datetime.date
) -> DataFrame:
    """Estimate distinct authors per search over an inclusive date range, using only the stored sketches."""
    in_range = sketches.filter(col("file_day").between(first_day, last_day))
    n_authors = theta_sketch_estimate(theta_union_agg("authors", SKETCH_BITS))
    return in_range.groupBy("search_name").agg(n_authors.alias("n_authors"))


def estimate_rolling_week_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per search for each day and its trailing seven-day window."""
    week_window = (
        Window.partitionBy("search_name")
        .orderBy(unix_date("file_day"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "search_name",
        "file_day",
        theta_sketch_estimate("authors").alias("n_day"),
        theta_sketch_estimate(
            theta_union_agg("authors", SKETCH_BITS).over(week_window)
        ).alias("n_week"),
    )


def find_heavy_hitter_words(
    tweets: DataFrame, support_denominator: int = 1000, min_length: int = 3
) -> DataFrame:
    """Return every word with a relative frequency of at least ``1 / support_denominator``, and none below half that.

    A frequent-items sketch with ``10 * support_denominator`` counters overestimates by less than a quarter of that
    threshold, so the cutoff is set at three quarters of it.
    """
    words = (
        tweets.select("tweet_id", "text")
        .distinct()
        .select(explode(tweet_words(col("text"))).alias("word"))
        .filter(length("word") >= min_length)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
    )
    n_counters = 10 * support_denominator
    # The final merge groups by a constant key. In a global aggregation, a task that receives no sketch would fail.
    sketch = (
        words.groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
            count("*").alias("total"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    top_words = sketch.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {2 * support_denominator}))"
    )
    return top_words.filter(
        4 * support_denominator * col("count") >= 3 * col("total")
    ).selectExpr("item AS word", "count AS n")


def hashtag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hashtag, to distinguish broad interest from a single high-volume account.

    Returns every ``tag`` with ``n_users``, which is exact up to several thousand and has about 1% error above that.
    """
    return estimate_hashtag_reach(load_table(spark, data_dir, "tweets"))


def weekly_authors_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily author sketches and estimate each search's distinct authors over a rolling week.

    Returns ``search_name``, ``file_day``, ``n_day`` and ``n_week``. Use `estimate_authors_between` on the stored
    sketches to query any other date range without rescanning the tweets.
    """
    sketches = store_author_sketches(
        load_table(spark, data_dir, "tweets"), output_folder(spark, target)
    )
    return estimate_rolling_week_authors(sketches)


def word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archive's most frequent words without keeping a count for every word.

    Returns ``word`` and an estimated count ``n`` for every word that makes up at least 0.1% of all words. Some
    words just below that threshold may also be included.
    """
    return find_heavy_hitter_words(load_table(spark, data_dir, "tweets"))
