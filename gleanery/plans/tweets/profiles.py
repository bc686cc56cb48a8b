"""Author profiles extracted from tweet captures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, struct

from gleanery.functions.text import replace_line_breaks
from gleanery.operators.ranking import greatest_row
from gleanery.sinks.reports import write_tsv
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize, output_folder

PROFILES_FOLDER = "users_details"
TRACKED_FIELDS = ["screen_name", "location", "description"]


def extract_profiles(tweets: DataFrame) -> DataFrame:
    """Return ``tweet_id``, ``file_day``, ``user_id`` and the remaining author fields for each capture."""
    return tweets.select("tweet_id", "file_day", "author.*").withColumnRenamed(
        "id", "user_id"
    )


def get_latest_profiles(tweets: DataFrame) -> DataFrame:
    """Return each user's profile from the latest capture of their newest tweet, with line breaks replaced.

    Captures without a user are grouped into one row with a null ``user_id``.
    """
    latest = greatest_row(
        extract_profiles(tweets), ["user_id"], ["tweet_id", "file_day"]
    ).drop("file_day")
    return latest.withColumns(
        {
            name: replace_line_breaks(col(name))
            for name, dtype in latest.dtypes
            if dtype == "string"
        }
    )


def build_profile_history(tweets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's `TRACKED_FIELDS`; ``valid_to`` is null for the current version.

    Captures are first deduplicated to one per user and day, so window partitions stay small even for the most
    active account.
    """
    captures = extract_profiles(tweets).filter("user_id IS NOT NULL")
    captures = captures.select(
        "user_id", "file_day", "tweet_id", struct(*TRACKED_FIELDS).alias("profile")
    )
    user_window = Window.partitionBy("user_id").orderBy("file_day")
    return (
        greatest_row(captures, ["user_id", "file_day"], ["tweet_id"])
        .withColumn(
            "unchanged", col("profile").eqNullSafe(lag("profile").over(user_window))
        )
        .filter("NOT unchanged")
        .select(
            "user_id",
            "file_day",
            lead("file_day").over(user_window).alias("valid_to"),
            "profile.*",
        )
        .withColumnRenamed("file_day", "valid_from")
    )


def user_latest_profile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export each user's profile as captured with their newest tweet.

    Returns that ``tweet_id``, the ``user_id`` and the ten profile fields, all from a single capture.
    """
    profiles = materialize(get_latest_profiles(load_table(spark, data_dir, "tweets")))
    write_tsv(profiles, f"{output_folder(spark, target)}/{PROFILES_FOLDER}")
    return profiles


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each user's renames and profile edits as an SCD Type 2 history.

    Returns ``user_id``, ``valid_from``, ``valid_to`` and each version's ``screen_name``, ``location`` and
    ``description``. The dates are capture dates, and ``valid_to`` equals the next version's ``valid_from``.
    """
    return build_profile_history(load_table(spark, data_dir, "tweets"))
