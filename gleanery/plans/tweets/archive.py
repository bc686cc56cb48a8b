"""Ingest capture files into a table partitioned by search and day, or upsert them into a deduplicated tweet archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, shiftright

from gleanery.functions.times import utc_day
from gleanery.operators.changes import with_action
from gleanery.operators.ranking import greatest_row
from gleanery.sinks.folders import PartitionedTable
from gleanery.sinks.quarantine import (
    append_to_quarantine,
    quarantine_folder,
    split_rejects,
)
from gleanery.sources.tables import SCHEMAS, load_table
from gleanery.sources.tweets import parse_tweets, read_tweet_lines
from gleanery.workspace import output_folder, run_concurrently

FILE_KEY = ["search_name", "file_day"]
ARCHIVE_KEY = ["id_range", "tweet_id"]

# Tweet IDs increase over time. IDs that differ only in this many low bits span a day to a few days and share a partition.
ID_RANGE_BITS = 48


def capture_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the table of all valid captures, partitioned by search and file day."""
    return PartitionedTable(spark, f"{target}/captures", SCHEMAS["tweets"], FILE_KEY)


def rejected_capture_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the quarantine table of lines rejected by `ingest_captures`, with the reason in ``status``."""
    schema = "search_name string, file_day date, line string, status string"
    return PartitionedTable(
        spark, f"{target}/{quarantine_folder('captures')}", schema, FILE_KEY
    )


def archive_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the archive table, which holds one full row per tweet.

    It is partitioned by ``id_range`` so that a merge only rewrites the partitions of recent tweets.
    """
    schema = (
        f"{SCHEMAS['tweets']}, first_file_day date, merged boolean, id_range bigint"
    )
    return PartitionedTable(spark, f"{target}/archive", schema, ["id_range"])


def ingest_captures(lines: DataFrame, target: str) -> DataFrame:
    """Write valid lines to the `capture_table`, quarantine the rest and return one status row per line.

    Every search and day partition present in the input is overwritten in both tables.
    """
    spark = lines.sparkSession
    # Partition paths do not distinguish an empty string from null.
    tweets, rejects = split_rejects(
        parse_tweets(lines.replace("", None, "search_name")), lines.columns
    )
    rejects = rejects.withColumnRenamed("reason", "status")
    run_concurrently(
        spark,
        lambda: capture_table(spark, target).replace(tweets, covered=rejects),
        lambda: rejected_capture_table(spark, target).replace(rejects, covered=tweets),
    )
    ingested = tweets.select(
        *lines.drop("line").columns,
        lit("ok").alias("status"),
        "tweet_id",
        utc_day(col("created_ms")).alias("tweet_day"),
        col("author.id").alias("user_id"),
        "author.screen_name",
        "text",
        *(
            array_size(entity_col).alias(f"n_{entity_col}")
            for entity_col in ("hashtags", "mentions", "media")
        ),
    )
    return ingested.unionByName(rejects.drop("line"), allowMissingColumns=True)


def _get_latest_captures(captures: DataFrame) -> DataFrame:
    return greatest_row(
        captures,
        ARCHIVE_KEY,
        ["file_day", "merged", "text"],
        first_file_day=F.min("first_file_day"),
    )


def _to_archive_rows(tweets: DataFrame, merged: bool) -> DataFrame:
    id_range = shiftright("tweet_id", ID_RANGE_BITS)
    return tweets.withColumns(
        {"first_file_day": col("file_day"), "merged": lit(merged), "id_range": id_range}
    )


def merge_captures(
    lines: DataFrame, target: str, seed: DataFrame | None = None
) -> PartitionedTable:
    """Upsert captured lines into the `archive_table`, initialising it from the captures in ``seed`` if it is empty.

    The capture with the latest file day is kept. Ties prefer merged rows over seed rows, then the text that sorts last.
    This is a total order, so merges are idempotent and order-independent.
    """
    spark = lines.sparkSession
    archive = archive_table(spark, target)
    tweets, rejects = split_rejects(parse_tweets(lines), lines.columns)
    updates = _to_archive_rows(tweets.drop("line_id"), merged=True)
    if seed is not None and archive.read().isEmpty():
        updates = updates.unionByName(_to_archive_rows(seed, merged=False))
    run_concurrently(
        spark,
        lambda: archive.merge(updates, _get_latest_captures, ARCHIVE_KEY),
        lambda: append_to_quarantine(rejects, target, "archive", "file_day"),
    )
    return archive


def run_tweet_ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingest the capture files matching a glob pattern into a table partitioned by search and day."""
    return ingest_captures(read_tweet_lines(spark, source), target)


def run_archive_merge(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge the capture files matching a glob pattern into the archive."""
    return merge_captures(read_tweet_lines(spark, source), target).read()


def tweet_lines_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the stored capture lines into a typed table and report the status of each.

    Returns each ``line_id`` with its ``status``: ``ok``, ``blank``, ``malformed`` or ``no_tweet``. An ``ok`` row
    also includes the tweet's ID, day, author and text, and its hashtag, mention and media counts.
    """
    return ingest_captures(
        load_table(spark, data_dir, "tweet_lines"), output_folder(spark, target)
    ).drop(*FILE_KEY)


def tweet_archive_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the stored capture lines into the archive and report the merge action for each tweet.

    A new archive is seeded from the ``tweets`` table. Returns each ``tweet_id`` with its latest ``text``, its first and
    last capture day, and an ``action``: ``inserted``, ``updated`` if its text changed, or ``kept``.
    Actions are relative to ``tweets``, so a rerun produces the same report.
    """
    tweets = load_table(spark, data_dir, "tweets")
    lines = load_table(spark, data_dir, "tweet_lines")
    target = output_folder(spark, target)
    is_initial_load = archive_table(spark, target).read().isEmpty()
    before = greatest_row(
        tweets.select("tweet_id", "file_day", "text"),
        ["tweet_id"],
        ["file_day", "text"],
    )
    after = merge_captures(lines, target, seed=tweets).read()
    output_cols = [
        "tweet_id",
        "text",
        "first_file_day",
        col("file_day").alias("last_file_day"),
    ]
    if not is_initial_load:
        return with_action(after.select(output_cols), before, "tweet_id", ["text"])

    # The archive was just seeded from these tweets, so rows that no capture replaced can skip the comparison.
    is_unchanged = ~col("merged") & col("tweet_id").isNotNull()
    unchanged = after.filter(is_unchanged).select(
        *output_cols, lit("kept").alias("action")
    )
    affected_partitions = [
        row.id_range
        for row in after.filter("merged").select("id_range").distinct().collect()
    ]
    before = before.filter(
        shiftright("tweet_id", ID_RANGE_BITS).isin(affected_partitions)
    )
    return with_action(
        after.filter(~is_unchanged).select(output_cols), before, "tweet_id", ["text"]
    ).unionByName(unchanged)
