"""User mention graph. Accounts are keyed by id, so a renamed account remains a single node."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, greatest, least

from gleanery.functions.times import utc_day
from gleanery.operators.pagerank import page_rank
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize


def build_mention_edges(tweets: DataFrame) -> DataFrame:
    """Build ``from_id`` -> ``to_id`` edges with tweet count, first and last day and a mutual flag, excluding self-loops."""
    edges = (
        tweets.selectExpr(
            "author.id AS from_id", "mentions.id AS to_id", "tweet_id", "created_ms"
        )
        .withColumn("to_id", explode("to_id"))
        .filter("from_id != to_id")
        .groupBy("from_id", "to_id")
        .agg(
            count_distinct("tweet_id").alias("n_tweets"),
            utc_day(F.min("created_ms")).alias("first_day"),
            utc_day(F.max("created_ms")).alias("last_day"),
        )
    )
    pair_window = Window.partitionBy(
        least("from_id", "to_id"), greatest("from_id", "to_id")
    )
    return edges.withColumn("mutual", count("*").over(pair_window) == 2)


def compute_influence_scores(tweets: DataFrame) -> DataFrame:
    """Compute each account's PageRank ``score``, with edges weighted by tweet count, and its in-degree."""
    edges = build_mention_edges(tweets).select("from_id", "to_id", "n_tweets")
    edges = materialize(edges.toDF("node", "other_node", "weight"))
    in_degrees = edges.groupBy(col("other_node").alias("node")).count()
    ranked = page_rank(edges).join(in_degrees, "node", "left")
    return ranked.fillna({"count": 0}).toDF("user_id", "score", "n_mentioners")


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed mention graph and flag reciprocal edges.

    Self-mentions are excluded. Returns ``from_id``, ``to_id``, ``n_tweets``, ``first_day``, ``last_day`` and
    ``mutual``.
    """
    return build_mention_edges(load_table(spark, data_dir, "tweets"))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by their influence in the mention graph.

    Mentions from influential authors carry more weight. Returns ``user_id``, its PageRank ``score`` normalized to
    a mean of 1, and ``n_mentioners``.
    """
    return compute_influence_scores(load_table(spark, data_dir, "tweets"))
