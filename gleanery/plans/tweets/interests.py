"""User similarity and hashtag recommendations based on hashtag usage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, desc, lit

from gleanery.operators.joins import lazy_hot_keys, lookup_join
from gleanery.operators.neighbours import find_nearest_sets
from gleanery.operators.ranking import top_rows
from gleanery.operators.sequences import with_running_total
from gleanery.plans.tweets.hashtag_network import count_tags, build_tag_edges
from gleanery.sinks.reports import write_metrics
from gleanery.sources.tables import load_table
from gleanery.sources.tweets import explode_hashtags
from gleanery.workspace import (
    materialize,
    materialize_with_count,
    output_folder,
    run_concurrently,
)

HOLDOUT_DAYS = 7
MIN_USER_TAGS = 3
N_RECOMMENDATIONS = 5


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters for scoring tags with association rules A -> B ("tweets with A also have B").

    :param min_rule_tweets: minimum number of tweets supporting a rule.
    :param min_confidence: minimum fraction of A's tweets that also have B. This bounds a tag's rule count by the
        average number of tags in its tweets divided by this value.
    :param imagined_tweets: smoothing pseudocount added to A's tweet count, so rare tags do not get overconfident rules.
    :param popularity_weight: weight of a tag's popularity (the fraction of users who use it) relative to rule confidence.
    """

    min_rule_tweets: int = 2
    min_confidence: float = 0.01
    imagined_tweets: int = 5
    popularity_weight: float = 2.0


DEFAULT_SCORING = ScoringConfig()


def _extract_user_tags(tweets: DataFrame, *columns: str) -> DataFrame:
    return explode_hashtags(
        tweets.filter("author.id IS NOT NULL"),
        col("author.id").alias("user_id"),
        *columns,
    )


def find_similar_users(
    tweets: DataFrame, min_tags: int = 5, min_jaccard: float = 0.3, limit: int = 3
) -> DataFrame:
    """Find each user's approximate nearest neighbours by tag set. Some may be missed, but each ``jaccard`` is exact."""
    neighbours = find_nearest_sets(
        _extract_user_tags(tweets).toDF("owner", "member"), min_tags, min_jaccard, limit
    )
    return neighbours.toDF("user_id", "other_id", "jaccard")


def _mine_association_rules(tag_usage: DataFrame, scoring: ScoringConfig) -> DataFrame:
    tags = materialize(tag_usage.select("tweet_id", "tag").distinct())
    edges = build_tag_edges(tags, scoring.min_rule_tweets).toDF(
        "tag", "next_tag", "n_both"
    )
    rules = lookup_join(
        edges, count_tags(tags, scoring.min_rule_tweets), ["tag"], weight="n_tweets"
    )
    rules = rules.selectExpr(
        "tag",
        "next_tag",
        f"n_both / (n_tweets + {scoring.imagined_tweets}) AS confidence",
    )
    return materialize(rules.filter(col("confidence") >= scoring.min_confidence))


def _rank_tags_by_popularity(user_tags: DataFrame) -> DataFrame:
    """Return each tag's ``n_users`` and its 1-based rank by that count as ``place``."""
    tags = user_tags.groupBy("tag").agg(count("*").alias("n_users"))
    ranked = with_running_total(tags, [], [desc("n_users"), "tag"], lit(1))
    return materialize(ranked.selectExpr("tag", "n_users", "running_total AS place"))


def rank_unused_tags(
    tag_usage: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> tuple[DataFrame, DataFrame]:
    """Return each active user's top unused tags and a popularity baseline, as ``user_id``, ``tag`` and ``rank_no``.

    ``tag_usage`` has distinct (``user_id``, ``tweet_id``, ``tag``) rows. A tag's score is the summed confidence of
    the rules matched by each of the user's tweets, plus a popularity term. Tags that no rule predicts are scored on
    popularity alone, so only the user's most popular unused tags need to be added as candidates.
    """
    spark = tag_usage.sparkSession
    user_tags = materialize(
        tag_usage.groupBy("user_id", "tag").agg(count("*").alias("n_uses"))
    )
    rules, popularity, (users, n_users) = run_concurrently(
        spark,
        lambda: _mine_association_rules(tag_usage, scoring),
        lambda: _rank_tags_by_popularity(user_tags),
        lambda: materialize_with_count(
            user_tags.groupBy("user_id").agg(count("*").alias("n_tags"))
        ),
    )
    active_users = users.filter(col("n_tags") >= MIN_USER_TAGS)
    user_tags = lookup_join(user_tags, active_users, ["user_id"], weight="n_tags")
    hot_tags = lazy_hot_keys(popularity, ["tag"], "n_users")

    # A user's best unused popularity ranks start at rank 1 or directly after a high-ranking tag they already use.
    used_ranks = lookup_join(user_tags, popularity, ["tag"], hot=hot_tags).filter(
        f"place < n_tags + {N_RECOMMENDATIONS}"
    )
    rank_offsets = used_ranks.select("user_id", "place").union(
        active_users.select("user_id", lit(0))
    )
    candidate_ranks = rank_offsets.selectExpr(
        "user_id", f"explode(sequence(place + 1, place + {N_RECOMMENDATIONS})) AS place"
    )
    unused_ranks = candidate_ranks.subtract(used_ranks.select("user_id", "place"))
    top_unused_ranks = top_rows(unused_ranks, ["user_id"], ["place"], N_RECOMMENDATIONS)
    baseline = materialize(
        lookup_join(top_unused_ranks, popularity, ["place"], weight="n_users")
    )

    used_tags = user_tags.selectExpr(
        "user_id", "tag", "0D AS evidence", "true AS owned"
    )
    matched_rules = lookup_join(user_tags, rules, ["tag"], hot=hot_tags)
    candidates = (
        used_tags.union(
            matched_rules.selectExpr(
                "user_id", "next_tag", "n_uses * confidence", "false"
            )
        )
        .union(baseline.selectExpr("user_id", "tag", "0D", "false"))
        .groupBy("user_id", "tag")
        .agg(F.sum("evidence").alias("evidence"), bool_or("owned").alias("owned"))
        .filter("NOT owned")
    )
    score = F.round(
        col("evidence") + scoring.popularity_weight / max(n_users, 1) * col("n_users"),
        9,
    )
    scored = lookup_join(candidates, popularity, ["tag"], hot=hot_tags).select(
        "user_id", "tag", score.alias("score"), "place"
    )
    return (
        materialize(
            top_rows(scored, ["user_id"], [desc("score"), "place"], N_RECOMMENDATIONS)
        ),
        baseline,
    )


def recommend_hashtags(
    tweets: DataFrame, target: str, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Recommend unused tags to each active user with `rank_unused_tags`, holding out the last week for evaluation.

    Writes hit counts for the model and the popularity baseline to ``target/recommendation_hits.json``. A hit is a
    recommended tag that the user used in the holdout week.
    """
    age_days = datediff(tweets.select(F.max("file_day")).scalar(), "file_day")
    flagged_tweets = tweets.withColumn("held_out", age_days < HOLDOUT_DAYS)
    tag_usage = materialize(
        _extract_user_tags(flagged_tweets, "tweet_id", "held_out").distinct()
    )
    recommended, baseline = rank_unused_tags(tag_usage.filter("NOT held_out"), scoring)

    def count_hits(predictions: DataFrame) -> int:
        return predictions.join(
            tag_usage.filter("held_out").select("user_id", "tag").distinct(),
            ["user_id", "tag"],
        ).count()

    spark = tweets.sparkSession
    model_hits, baseline_hits = run_concurrently(
        spark, lambda: count_hits(recommended), lambda: count_hits(baseline)
    )
    metrics = {"model_hits": model_hits, "baseline_hits": baseline_hits}
    write_metrics(spark, metrics, f"{target}/recommendation_hits.json")
    return recommended.select("user_id", "rank_no", "tag")


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's three most similar users by hashtag usage.

    Only users with at least five distinct tags and pairs with a Jaccard index of at least 0.3 qualify. Returns
    ``user_id``, ``other_id`` and ``jaccard``. The index is exact, but the search may miss a neighbour.
    """
    return find_similar_users(load_table(spark, data_dir, "tweets"))


def hashtag_recommendations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recommend to each user five hashtags they have not used yet.

    The last week is held out for evaluation; users need at least three distinct tags in the training period.
    Returns ``user_id``, ``rank_no`` and ``tag``, and writes the evaluation metrics to the target.
    """
    return recommend_hashtags(
        load_table(spark, data_dir, "tweets"), output_folder(spark, target)
    )
