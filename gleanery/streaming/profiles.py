"""Streaming upserts from tweet capture files into the user profile table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.changes import with_action
from gleanery.operators.ranking import greatest_row
from gleanery.plans.tweets.profiles import extract_profiles
from gleanery.sinks.folders import SnapshotTable
from gleanery.sinks.quarantine import quarantine_table
from gleanery.sources.tables import load_table
from gleanery.sources.tweets import parse_tweets, stream_tweet_lines
from gleanery.streaming.backfill import backfill
from gleanery.streaming.runtime import for_each_batch, run_until_stopped
from gleanery.workspace import output_folder, run_concurrently

# Rank by latest tweet, then by latest capture. The remaining columns are tie-breakers.
RANKING_COLUMNS = ["tweet_id", "file_day", "screen_name", "location", "followers"]


def _get_latest_per_user(profiles: DataFrame) -> DataFrame:
    return greatest_row(
        profiles.filter("user_id IS NOT NULL"), ["user_id"], RANKING_COLUMNS
    )


def profile_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the snapshot table that holds the latest profile for each user."""
    return SnapshotTable(spark, f"{target}/profiles", _get_latest_per_user)


def seed_profiles(tweets: DataFrame, target: str) -> SnapshotTable:
    """Initialize the `profile_table` from archived tweets if it does not exist."""
    table = profile_table(tweets.sparkSession, target)
    if not table.exists():
        table.merge(extract_profiles(tweets))
    return table


def start_profile_updates(
    lines: DataFrame, target: str, every_seconds: int = 0
) -> list[StreamingQuery]:
    """Upsert profiles from captured lines into the `profile_table` and quarantine rejected lines.

    Precedence depends only on `RANKING_COLUMNS`, so late data and replayed batches are safe.
    """
    spark = lines.sparkSession
    table = profile_table(spark, target)
    quarantine = quarantine_table(spark, target, "profiles")
    is_rejected = col("reason").isNotNull()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.merge(extract_profiles(batch_df)),
            lambda: quarantine.append(
                batch_df.filter(is_rejected).select(*lines.columns, "reason"), batch_id
            ),
        )

    parsed_df = parse_tweets(lines).select(
        *lines.columns, "reason", "tweet_id", "author"
    )
    parsed_df = parsed_df.withColumn("line", when(is_rejected, col("line")))
    return [
        for_each_batch(
            parsed_df, upsert_batch, target, "profiles", every_seconds=every_seconds
        )
    ]


def run_profile_updates(
    spark: SparkSession, source: str, target: str, every_seconds: int = 60
) -> None:
    """Stream capture files matching a path pattern into the profile table until stopped."""
    run_until_stopped(
        start_profile_updates(stream_tweet_lines(spark, source), target, every_seconds)
    )


def user_profile_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed profiles from the archive, backfill the stored capture lines, and report the change to each profile.

    Returns ``user_id``, the latest ``tweet_id`` with its ``screen_name``, ``location`` and ``followers``, and an
    ``action`` of ``inserted``, ``updated`` or ``kept``. Actions are relative to the archive, so are stable on reruns.
    """
    tweets = load_table(spark, data_dir, "tweets")
    target = output_folder(spark, target)
    table = seed_profiles(tweets, target)
    start_queries = partial(start_profile_updates, target=target)
    backfill(
        spark,
        data_dir,
        "tweet_lines",
        "file_day",
        f"{target}/backfill/profiles",
        start_queries,
    )
    baseline_df = _get_latest_per_user(
        extract_profiles(tweets).select("user_id", *RANKING_COLUMNS)
    )
    result_df = with_action(table.publish(), baseline_df, "user_id", RANKING_COLUMNS)
    return result_df.select(
        "user_id", "tweet_id", "screen_name", "location", "followers", "action"
    )
