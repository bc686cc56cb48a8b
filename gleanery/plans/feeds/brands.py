"""Brand analysis of supplier feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    upper,
)

from gleanery.functions.products import feed_brand
from gleanery.functions.text import fingerprint
from gleanery.operators.baskets import count_item_pairs, explode_item_pairs
from gleanery.sinks.reports import require_new_folders, write_csv
from gleanery.sources.feeds import Feeds, read_feeds, load_feeds
from gleanery.workspace import materialize, output_folder

BRAND_FOLDER = "brand"
MIN_VARIANT_LENGTH = 4


def count_feeds_per_brand(feeds: Feeds, trim: bool = False) -> DataFrame:
    """Count the feeds per upper-cased brand, in descending order. Brands are trimmed only if ``trim`` is set."""
    records = feeds.require("brand").records()
    brand = feed_brand(col("brand")) if trim else upper("brand")
    counts = records.groupBy(brand.alias("brand")).agg(
        count_distinct("feed").alias("n_feeds")
    )
    return counts.orderBy(desc("n_feeds"), "brand")


def write_brand_list(feeds: Feeds, target: str) -> DataFrame:
    """Write the distinct brands of all feeds, in ascending order, as CSV to ``target/brand``."""
    require_new_folders(feeds.lines.sparkSession, target, [BRAND_FOLDER])
    records = feeds.require("brand").records()
    brands = materialize(
        records.select(feed_brand(col("brand")).alias("brand")).distinct()
    )
    write_csv(brands.orderBy("brand"), f"{target}/{BRAND_FOLDER}")
    return brands


def _non_empty_brands(feeds: Feeds) -> DataFrame:
    return (
        feeds.records()
        .select("feed", feed_brand(col("brand")).alias("brand"))
        .filter("brand != ''")
    )


def compute_feed_overlap(feeds: Feeds) -> DataFrame:
    """Compute the shared and exclusive brand counts and the Jaccard index for each pair of feeds.

    All collected arrays are bounded by the number of feeds, which `Feeds` has already validated.
    """
    feeds_per_brand = (
        _non_empty_brands(feeds)
        .distinct()
        .groupBy("brand")
        .agg(collect_list("feed").alias("feeds"))
    )
    feeds_per_brand = materialize(feeds_per_brand.select("feeds"))
    brand_counts = (
        feeds_per_brand.select(explode("feeds").alias("feed"))
        .groupBy("feed")
        .agg(count("*").alias("n_brands"))
    )
    feeds_with_counts = (
        feeds.layout_rows().join(broadcast(brand_counts), "feed", "left").fillna(0)
    )
    all_feeds = feeds_with_counts.agg(
        collect_list(struct("feed", "n_brands")).alias("feeds")
    )
    pairs = explode_item_pairs(all_feeds, col("feeds")).selectExpr(
        "item_a.feed AS feed_a",
        "item_b.feed AS feed_b",
        "item_a.n_brands AS n_a",
        "item_b.n_brands AS n_b",
    )
    shared_counts = count_item_pairs(feeds_per_brand, col("feeds")).toDF(
        "feed_a", "feed_b", "n_both"
    )
    return (
        pairs.join(shared_counts, ["feed_a", "feed_b"], "left")
        .fillna(0)
        .selectExpr(
            "feed_a",
            "feed_b",
            "n_both",
            "n_a - n_both AS n_only_a",
            "n_b - n_both AS n_only_b",
            "try_divide(n_both, n_a + n_b - n_both) AS jaccard",
        )
    )


def find_spelling_variants(feeds: Feeds) -> DataFrame:
    """Find brands at edit distance 1 from a more frequent brand and suggest the most frequent match.

    To avoid pairwise comparison, each brand is expanded into all of its single-wildcard patterns by replacing
    a character or inserting a wildcard. Two brands share a pattern exactly when they are one edit apart, and
    the number of brands per pattern is bounded by the alphabet size.
    """
    brands = (
        _non_empty_brands(feeds).groupBy("brand").agg(count("*").alias("n_records"))
    )
    wildcard_positions = (
        brands.filter(length("brand") >= MIN_VARIANT_LENGTH)
        .withColumn("before", explode(sequence(lit(0), length("brand"))))
        .withColumn("width", explode(lit([0, 1])))
        .filter("before + width <= length(brand)")
    )
    pattern = fingerprint(
        left("brand", "before"), substr("brand", expr("before + width + 1"))
    )
    sort_key = struct((-col("n_records")).alias("rarity"), "brand")
    return (
        wildcard_positions.select(
            "brand",
            "n_records",
            F.min(sort_key).over(Window.partitionBy(pattern)).alias("best"),
        )
        .filter("-best.rarity > n_records")
        .groupBy("brand", "n_records")
        .agg(F.min("best").alias("best"))
        .selectExpr(
            "brand",
            "n_records",
            "best.brand AS suggestion",
            "-best.rarity AS n_suggestion",
        )
    )


def run_brand_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count how many of the CSV feeds in a folder list each brand."""
    return count_feeds_per_brand(read_feeds(spark, source))


def run_brand_list(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the list of all brands in a folder of CSV feeds."""
    return write_brand_list(read_feeds(spark, source), target)


def brand_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the stored feeds list each brand.

    Returns the upper-cased ``brand`` and ``n_feeds``, highest count first. Missing brands are grouped under null.
    """
    return count_feeds_per_brand(load_feeds(spark, data_dir))


def brand_master_list(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the list of all brands in the stored feeds.

    ``brand`` is deduplicated ignoring case and surrounding whitespace. An existing list is never overwritten.
    """
    return write_brand_list(load_feeds(spark, data_dir), output_folder(spark, target))


def brand_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brand overlap between each pair of feeds.

    Returns ``feed_a < feed_b``, ``n_both``, ``n_only_a``, ``n_only_b`` and ``jaccard``, including pairs with no
    brands in common.
    """
    return compute_feed_overlap(load_feeds(spark, data_dir))


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspelt brands and suggest a more frequent spelling.

    Brands shorter than four characters are excluded to avoid false positives. Returns ``brand`` and its
    ``n_records``, with the ``suggestion`` and its ``n_suggestion``.
    """
    return find_spelling_variants(load_feeds(spark, data_dir))
