"""Hashtag counts that are updated incrementally as captured tweets arrive.

The same tweet is often captured more than once, so each job first deduplicates against what it has already
counted. Each micro-batch then merges its counts into a table of running totals.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    datediff,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.text import fingerprint
from gleanery.functions.times import (
    from_instant,
    epoch_ms_to_utc_hour,
    to_instant,
    utc_day,
)
from gleanery.plans.tweets.hashtag_reports import MIN_COUNT, hashtag_pairs
from gleanery.sinks.folders import BatchTable, SnapshotTable
from gleanery.sinks.quarantine import quarantine_folder
from gleanery.sources.tweets import explode_hashtags, parse_tweets, stream_tweet_lines
from gleanery.streaming.backfill import backfill
from gleanery.streaming.ordering import FOLLOW_SECONDS, admit_in_order
from gleanery.streaming.runtime import (
    append_to_folder,
    for_each_batch,
    run_until_stopped,
)
from gleanery.workspace import materialize, output_folder

HOURLY_TABLE = "hourly_hashtags"
PAIRS_TABLE = "hashtag_pairs"
MAX_DAYS_LATE = 2

# Columns needed to count a captured tweet or trace it back to its source file.
COUNTED_COLUMNS = ["search_name", "file_day", "tweet_id", "created_ms", "hashtags"]


def _sum_counts(counts: DataFrame) -> DataFrame:
    *key_columns, count_column = counts.columns
    return counts.groupBy(key_columns).agg(F.sum(count_column).alias(count_column))


def hourly_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the table of tweet counts by creation hour and tag."""
    return SnapshotTable(spark, f"{target}/{HOURLY_TABLE}", _sum_counts)


def pair_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the table of co-occurrence counts for each pair of tags."""
    return SnapshotTable(spark, f"{target}/{PAIRS_TABLE}", _sum_counts)


def read_pair_counts(
    spark: SparkSession, target: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Read the pairs (``tag_a <= tag_b``) from `start_pair_counts` whose count ``n`` is at least ``min_count``."""
    return pair_table(spark, target).read().filter(col("n") >= min_count)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once in update mode. Unlike ``dropDuplicates``, this pre-aggregates before the shuffle."""
    grouped = df.withColumn("batch_time", current_timestamp()).groupBy(df.columns)
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start_hourly_counts(
    tweets: DataFrame, target: str, every_seconds: int = 0
) -> list[StreamingQuery]:
    """Incrementally update `hourly_table`, counting each tweet once per tag regardless of duplicate captures.

    A tweet captured more than `MAX_DAYS_LATE` days after its creation date is quarantined as ``late``, which bounds
    the state. One that arrives after a file dated past that cutoff was processed is quarantined as ``out_of_order``.
    """

    def is_late_as_of(day: Column) -> Column:
        return datediff(day, utc_day(col("created_ms"))) > MAX_DAYS_LATE

    validation_query, on_time_tags = admit_in_order(
        tweets,
        target,
        HOURLY_TABLE,
        reason=when(is_late_as_of(col("file_day")), "late"),
        clock="file_day",
        is_behind=is_late_as_of,
        reduce=lambda captures: explode_hashtags(
            captures, "file_day", "created_ms", "tweet_id"
        ),
        every_seconds=every_seconds,
    )
    watermark_delay = f"{MAX_DAYS_LATE} days 1 hour"
    tweet_tags = on_time_tags.select(
        epoch_ms_to_utc_hour(col("created_ms")).alias("hour"), "tweet_id", "tag"
    )
    deduplicated = _deduplicate_stream(
        tweet_tags.withWatermark("hour", watermark_delay)
    )

    # Spark uses the minimum of a query's watermarks. This branch emits no rows, but caps the watermark using the
    # file dates, so that a single tweet dated far in the future cannot make all subsequent tweets look late.
    file_days = on_time_tags.select(
        to_instant(col("file_day")).alias("hour")
    ).withWatermark("hour", watermark_delay)
    deduplicated = deduplicated.unionByName(
        file_days.filter("hour IS NULL"), allowMissingColumns=True
    )
    table = hourly_table(tweets.sparkSession, target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.dropna().withColumn("n_tweets", lit(1)), batch_id)

    hourly_tags = deduplicated.select(
        from_instant(col("hour")).alias("hour_start"), "tag"
    )
    return [
        validation_query,
        for_each_batch(
            hourly_tags,
            write_batch,
            target,
            HOURLY_TABLE,
            "update",
            min(every_seconds, FOLLOW_SECONDS),
        ),
    ]


def start_pair_counts(
    tweets: DataFrame, target: str, every_seconds: int = 0
) -> list[StreamingQuery]:
    """Incrementally update `pair_table`, deduplicating by tweet id and hashtag list regardless of arrival order.

    There is no lateness limit, so streaming state would be unbounded. Processed keys are stored in a table
    instead. Tweet ids increase over time, so each micro-batch reads only its own id range from that table.
    """
    spark = tweets.sparkSession
    pair_counts = pair_table(spark, target)
    processed_keys = BatchTable(spark, f"{target}/counted_lists")
    key_columns = ["tweet_id", "digest"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.distinct().withColumn("digest", fingerprint("hashtags"))
        new_tweets = materialize(
            processed_keys.absent(deduplicated, key_columns, "tweet_id")
        )
        # Merge the counts before recording the keys, so that a retried batch does not skip uncounted tweets.
        pair_counts.merge(hashtag_pairs(new_tweets, min_count=1), batch_id)
        processed_keys.append(new_tweets.select(key_columns), batch_id)

    multi_tag_tweets = tweets.filter(size("hashtags") >= 2).select(
        "tweet_id", "hashtags"
    )
    return [
        for_each_batch(
            multi_tag_tweets,
            write_batch,
            target,
            PAIRS_TABLE,
            every_seconds=every_seconds,
        )
    ]


def run_hashtag_updates(
    spark: SparkSession, source: str, target: str, every_seconds: int = 60
) -> None:
    """Watch a path pattern for capture files and update the hourly counts and pair counts, until stopped.

    The files must be named <search>/YYYY/MM/DD.gz and arrive in date order. Lines from other files are quarantined.
    """
    lines = stream_tweet_lines(spark, source)
    parsed = (
        parse_tweets(lines)
        .withColumn("reason", coalesce("reason", when(isnull("file_day"), "undated")))
        .select(
            *COUNTED_COLUMNS,
            "reason",
            when(col("reason").isNotNull(), col("line")).alias("line"),
        )
    )
    # Parse the lines in a single query; the downstream queries read its output.
    parse_query = append_to_folder(parsed, target, "parsed_captures", every_seconds)
    parsed = spark.readStream.schema(parsed.schema).parquet(f"{target}/parsed_captures")
    tweets = parsed.filter("reason IS NULL").select(COUNTED_COLUMNS)
    rejects = parsed.filter("reason IS NOT NULL").select(*lines.columns, "reason")
    run_until_stopped(
        [
            parse_query,
            *start_hourly_counts(tweets, target, every_seconds),
            *start_pair_counts(tweets, target, every_seconds),
            append_to_folder(
                rejects, target, quarantine_folder("hashtag_updates"), every_seconds
            ),
        ]
    )


def hashtag_hourly_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the tweet archive in file date order and compute hourly hashtag counts.

    Returns ``hour_start``, ``tag`` and ``n_tweets``, excluding captures that arrived more than two days late.
    """
    target = output_folder(spark, target)
    start_queries = partial(start_hourly_counts, target=target)
    backfill(
        spark,
        data_dir,
        "tweets",
        "file_day",
        f"{target}/backfill/{HOURLY_TABLE}",
        start_queries,
        COUNTED_COLUMNS,
    )
    return hourly_table(spark, target).publish()


def related_hashtags_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the tweet archive in file date order and compute hashtag co-occurrence counts.

    Returns ``tag_a <= tag_b`` and ``n`` for each pair that occurs at least three times across all batches.
    """
    target = output_folder(spark, target)
    start_queries = partial(start_pair_counts, target=target)
    backfill(
        spark,
        data_dir,
        "tweets",
        "file_day",
        f"{target}/backfill/{PAIRS_TABLE}",
        start_queries,
        COUNTED_COLUMNS,
    )
    return pair_table(spark, target).publish().filter(col("n") >= MIN_COUNT)
