"""Jobs that profile supplier feeds and union them into one typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from gleanery.functions.products import parse_price, feed_brand
from gleanery.sinks.reports import write_metrics
from gleanery.sources.feeds import Feeds, read_feeds, load_feeds
from gleanery.workspace import materialize, materialize_with_metrics, output_folder


def summarise_feeds(feeds: Feeds) -> DataFrame:
    """Return each feed's columns, record count, and counts of records with too few fields, too many, or no brand."""
    extra_fields = col("n_surplus")
    counts = (
        feeds.records()
        .groupBy("feed")
        .agg(
            count("*").alias("n_records"),
            count_if(extra_fields < 0).alias("n_short"),
            count_if(extra_fields > 0).alias("n_long"),
            count_if(isnull("brand")).alias("n_no_brand"),
        )
    )
    headers = feeds.layout_rows().select(
        "feed", array_join("columns", ",").alias("column_names")
    )
    # Safe to broadcast: there is one row per feed, and `Feeds` has already validated the number of feeds.
    return headers.join(broadcast(counts), "feed", "left").fillna(0)


def parse_articles(feeds: Feeds) -> DataFrame:
    """Parse all feed records into a common schema. Missing fields and unparseable numbers become null."""
    stock = col("stock")
    parsed_cols = {
        "brand": feed_brand(col("brand")),
        "price": parse_price(col("price")),
        "stock": when(stock.rlike(r"^[0-9]{1,9}\z"), stock).cast("int"),
    }
    return feeds.records().drop("n_surplus").withColumns(parsed_cols)


def report_feed_scan(feeds: Feeds, target: str) -> DataFrame:
    """Give `summarise_feeds`, and write the totals to ``target/feed_totals.json``."""
    summary, totals = materialize_with_metrics(
        summarise_feeds(feeds),
        n_feeds=count("*"),
        n_records=zeroifnull(F.sum("n_records")),
    )
    write_metrics(summary.sparkSession, totals, f"{target}/feed_totals.json")
    return summary


def write_article_union(feeds: Feeds, target: str) -> DataFrame:
    """Write `typed_articles` to the new Parquet folder ``target/feed_articles`` and give its rows."""
    return materialize(parse_articles(feeds), f"{target}/feed_articles")


def run_feed_scan(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Profile the CSV feeds in the ``source`` directory."""
    return report_feed_scan(read_feeds(spark, source), target)


def run_feed_union(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Union the CSV feeds in the ``source`` directory into one article table."""
    return write_article_union(read_feeds(spark, source), target)


def feed_scan_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check the stored feeds for records that do not match their header.

    This detects supplier schema drift before a feed is used. Returns each ``feed`` with its ``column_names``,
    ``n_records``, ``n_short``, ``n_long`` and ``n_no_brand``, and writes the totals to ``target``.
    """
    return report_feed_scan(load_feeds(spark, data_dir), output_folder(spark, target))


def feed_article_union(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Union the stored feeds into one typed article table.

    Columns are matched by header name, not position. Returns each record's ``line_id``, ``feed``,
    ``article_no``, ``ean``, ``brand``, ``title``, ``price`` and ``stock``.
    """
    return write_article_union(
        load_feeds(spark, data_dir), output_folder(spark, target)
    )
