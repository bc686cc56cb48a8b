"""Hashtag co-occurrence graph.

A tweet's tags are the union of the tags in all its captures. Two tags share an edge if they co-occur in enough tweets.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    get,
    lit,
    try_divide,
)

from gleanery.operators.baskets import frequent_pairs, frequent_itemsets
from gleanery.operators.communities import find_communities
from gleanery.operators.components import connected_components, shortest_hops
from gleanery.operators.graphs import add_reverse_links, with_group_stats
from gleanery.operators.joins import lookup_join
from gleanery.operators.ranking import top_rows
from gleanery.sources.tables import load_table
from gleanery.sources.tweets import explode_hashtags
from gleanery.workspace import materialize

MIN_TWEETS = 3


def extract_tweet_tags(tweets: DataFrame) -> DataFrame:
    """Materialize and return the distinct (``tweet_id``, ``tag``) pairs."""
    return materialize(explode_hashtags(tweets, "tweet_id").distinct())


def count_tags(tags: DataFrame, min_tweets: int = MIN_TWEETS) -> DataFrame:
    """Count ``n_tweets`` per ``tag`` in the output of `extract_tweet_tags`, dropping tags below ``min_tweets``."""
    return (
        tags.groupBy("tag")
        .agg(count("*").alias("n_tweets"))
        .filter(col("n_tweets") >= min_tweets)
    )


def build_tag_edges(tags: DataFrame, min_tweets: int = MIN_TWEETS) -> DataFrame:
    """Build bidirectional edges from `extract_tweet_tags`: ``node``, ``other_node`` and tweet count as ``weight``."""
    return add_reverse_links(
        frequent_pairs(tags.toDF("basket", "item"), min_tweets).toDF(
            "node", "other_node", "weight"
        )
    )


def find_similar_hashtags(tweets: DataFrame, limit: int = 5) -> DataFrame:
    """Return each tag's top related tags and their lift, ranked by Jaccard index to avoid popularity bias."""
    tags = extract_tweet_tags(tweets)
    counts = count_tags(tags)
    pairs = lookup_join(
        build_tag_edges(tags).toDF("tag", "related_tag", "n_both"),
        counts,
        ["tag"],
        weight="n_tweets",
    )
    pairs = lookup_join(
        pairs,
        counts.toDF("related_tag", "n_related"),
        ["related_tag"],
        weight="n_related",
    )
    pairs = pairs.withColumn(
        "jaccard", expr("n_both / (n_tweets + n_related - n_both)")
    )
    n_tagged = tags.select(count_distinct("tweet_id")).scalar()
    lift = (
        col("n_both").cast("double")
        * n_tagged
        / (col("n_tweets").cast("double") * col("n_related"))
    )
    return top_rows(pairs, ["tag"], [desc("jaccard"), "related_tag"], limit).select(
        "tag", "rank_no", "related_tag", "n_both", "jaccard", lift.alias("lift")
    )


def find_frequent_tag_sets(
    tweets: DataFrame, support_denominator: int = 2000, max_size: int = 4
) -> DataFrame:
    """Return the tag itemsets with support of at least ``1 / support_denominator``, as ``tag_1``, ``tag_2``, ..."""
    tags = extract_tweet_tags(tweets)
    n_tagged = tags.select("tweet_id").distinct().count()
    itemsets = frequent_itemsets(
        tags.toDF("basket", "item"),
        max(MIN_TWEETS, math.ceil(n_tagged / support_denominator)),
        max_size,
    )
    tag_columns = (
        get("items", index).alias(f"tag_{index + 1}") for index in range(max_size)
    )
    return itemsets.select(
        *tag_columns,
        col("n").alias("n_tweets"),
        try_divide("n", lit(n_tagged)).alias("support"),
    )


def find_tag_components(tweets: DataFrame) -> DataFrame:
    """Return each linked tag's connected component (labelled by its smallest tag), component size and degree."""
    edges = materialize(build_tag_edges(extract_tweet_tags(tweets)))
    return with_group_stats(connected_components(edges), "volume").toDF(
        "tag", "component", "n_tags", "n_links"
    )


def detect_tag_communities(tweets: DataFrame) -> DataFrame:
    """Return each linked tag's community (labelled by its smallest tag) and community size."""
    edges = materialize(build_tag_edges(extract_tweet_tags(tweets)))
    return with_group_stats(find_communities(edges)).toDF("tag", "community", "n_tags")


def compute_hops_from_top_tag(tweets: DataFrame) -> DataFrame:
    """Return every tag reachable from the most used tag, with its shortest-path distance and predecessor."""
    tags = extract_tweet_tags(tweets)
    top_tag = count_tags(tags, min_tweets=1).orderBy(desc("n_tweets"), "tag").limit(1)
    return shortest_hops(
        materialize(build_tag_edges(tags)), top_tag.selectExpr("tag AS node")
    ).toDF("tag", "hops", "via_tag")


def hashtag_top_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most closely related hashtags for each hashtag.

    Returns ``tag``, ``rank_no``, ``related_tag``, the co-occurrence count ``n_both``, ``jaccard`` and ``lift``.
    Prefer this for query expansion, as the raw pair counts favour popular tags.
    """
    return find_similar_hashtags(load_table(spark, data_dir, "tweets"))


def hashtag_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags.

    An itemset must occur in at least three tweets and at least 1 in 2000 tagged tweets. Returns its tags in
    ascending order as ``tag_1`` to ``tag_4``, ``n_tweets``, and the fraction of tagged tweets as ``support``.
    """
    return find_frequent_tag_sets(load_table(spark, data_dir, "tweets"))


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the hashtag co-occurrence graph.

    Returns each linked ``tag``, the smallest tag in its component as ``component``, the component size ``n_tags``
    and the tag's degree ``n_links``. Small components indicate isolated conversations.
    """
    return find_tag_components(load_table(spark, data_dir, "tweets"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of related hashtags, including within a single large connected component.

    A community is connected and has more internal edges than expected by chance. Returns each linked ``tag``, the
    smallest tag in its community as ``community``, and the community size ``n_tags``. The result is deterministic.
    """
    return detect_tag_communities(load_table(spark, data_dir, "tweets"))


def hashtag_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand a search from the most used hashtag to every tag reachable in the co-occurrence graph.

    Returns ``tag``, its shortest-path distance ``hops``, and its predecessor on that path as ``via_tag``.
    """
    return compute_hops_from_top_tag(load_table(spark, data_dir, "tweets"))
