"""Schemas and loader for the stored input tables."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.bands import SIGNALS

TWEET_SCHEMA = """
    tweet_id bigint,
    created_ms bigint,
    author struct<
        id: bigint, name: string, screen_name: string, location: string, description: string,
        followers: bigint, friends: bigint, favourites: bigint, statuses: bigint, lang: string, image_url: string
    >,
    text string,
    source string,
    lang string,
    reply_to string,
    hashtags array<struct<start_pos: bigint, end_pos: bigint, text: string>>,
    mentions array<struct<start_pos: bigint, end_pos: bigint, id: bigint, screen_name: string>>,
    media array<struct<start_pos: bigint, end_pos: bigint, url: string>>
"""

_SIGNAL_COLUMNS = ", ".join(f"signal_{number} double" for number in SIGNALS)

SCHEMAS = {
    "tweets": f"{TWEET_SCHEMA}, search_name string, file_day date",
    "tweet_lines": "line_id bigint, search_name string, file_day date, line string",
    "rss_lines": "line_id bigint, file_day date, line string",
    "feed_files": "feed string, sep string, header_line string",
    "feed_lines": "line_id bigint, feed string, line string",
    "offer_lines": "line_id bigint, shop string, crawled_at timestamp_ntz, line string",
    "signal_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "signal_history": f"machine_id bigint, read_at timestamp_ntz, {_SIGNAL_COLUMNS}",
    "signal_refs": "signal_no bigint, ref_value double",
    "signal_exclusions": "machine_id bigint, signal_no bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
