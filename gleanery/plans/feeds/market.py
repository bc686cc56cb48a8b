"""Match supplier brands and articles against shop offers, tweets and news."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    upper,
    when,
)

from gleanery.functions.products import shop_brand
from gleanery.functions.text import WHITE_SPACE, fingerprint
from gleanery.functions.times import utc_day
from gleanery.plans.feeds.articles import parse_articles
from gleanery.plans.offers.prices import latest_price
from gleanery.sources.feeds import Feeds, load_feeds
from gleanery.sources.lines import repartition_if_small, with_parsed
from gleanery.sources.news import parse_valid_items
from gleanery.sources.offers import parse_new_tyre_offers
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize


def compute_brand_coverage(feeds: Feeds, offer_lines: DataFrame) -> DataFrame:
    """Count feeds, records, shops and offers per brand, and flag whether it appears in feeds, shops or both."""
    feed_brands = feeds.records().select(
        shop_brand(col("brand")).alias("brand"), "feed"
    )
    offer_brands = parse_new_tyre_offers(offer_lines).select("brand", "shop")
    source_counts = (
        feed_brands.unionByName(offer_brands, allowMissingColumns=True)
        .groupBy(trim("brand").alias("brand"), "feed", "shop")
        .agg(count("feed").alias("n_records"), count("shop").alias("n_offers"))
    )
    brands = source_counts.groupBy("brand").agg(
        count("feed").alias("n_feeds"),
        F.sum("n_records").alias("n_records"),
        count("shop").alias("n_shops"),
        F.sum("n_offers").alias("n_offers"),
    )
    status = (
        when(col("n_shops") == 0, "feeds_only")
        .when(col("n_feeds") == 0, "shops_only")
        .otherwise("both")
    )
    return brands.filter("brand != ''").withColumn("status", status)


def compute_margins(feeds: Feeds, offer_lines: DataFrame) -> DataFrame:
    """Compute the margin between each shop's latest ``price`` for an EAN and its ``cost`` in the cheapest feed.

    Both sides are aggregated before the join (costs per EAN, prices per EAN and shop), so duplicates cannot fan out.
    """
    articles_by_ean = (
        parse_articles(feeds)
        .filter("price > 0")
        .groupBy(trim(upper("ean")).alias("ean"))
    )
    costs = articles_by_ean.agg(
        F.min(struct(col("price").alias("cost"), "feed")).alias("cheapest")
    )
    offers_by_ean_and_shop = (
        parse_new_tyre_offers(offer_lines)
        .filter("ean != '' AND price > 0")
        .groupBy("ean", "shop")
    )
    prices = offers_by_ean_and_shop.agg(latest_price().alias("price"))
    return prices.join(costs, "ean").selectExpr(
        "ean", "shop", "price", "cheapest.*", "price - cheapest.cost AS margin"
    )


def brand_key(text: Column) -> Column:
    """Build a join key of lower-case letters and digits, so ``Good-Grip``, ``#goodgrip`` and ``GOOD GRIP`` match."""
    return lower(regexp_replace(text, r"[^\p{L}\p{Nd}]+", ""))


def count_daily_mentions(
    feeds: Feeds, tweets: DataFrame, news_lines: DataFrame
) -> DataFrame:
    """Count tweets and news items per brand and day, matching on hashtags and on title unigrams and bigrams."""
    brands = (
        feeds.records().select(brand_key(col("brand")).alias("brand_key")).distinct()
    )
    brands = materialize(brands).filter("brand_key != ''")

    hashtags = tweets.select(
        utc_day(col("created_ms")).alias("buzz_day"),
        "tweet_id",
        explode("hashtags.text").alias("name"),
    )
    titles = parse_valid_items(repartition_if_small(news_lines)).select(
        col("file_day").alias("buzz_day"),
        fingerprint("line").alias("item"),
        regexp_extract_all("title", lit(f"[^{WHITE_SPACE}]+"), 0).alias("words"),
    )
    bigrams = transform(
        "words", lambda word, position: concat(word, get("words", position + 1))
    )
    title_ngrams = titles.select(
        "buzz_day", "item", explode(concat("words", bigrams)).alias("name")
    )

    mentions = hashtags.unionByName(title_ngrams, allowMissingColumns=True)
    mentions = with_parsed(mentions, "brand_key", brand_key(col("name"))).drop("name")
    daily_mentions = mentions.distinct().groupBy("brand_key", "buzz_day")
    # Aggregate first to avoid join skew on frequent words. Catalyst pushes the join down if brands can be broadcast.
    counts = daily_mentions.agg(
        count("tweet_id").alias("n_tweets"), count("item").alias("n_news")
    )
    return counts.join(brands, "brand_key", "left_semi")


def brand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the brands that suppliers list with those that shops offer.

    Hyphens and underscores are treated as spaces on both sides. Returns ``brand``, ``n_feeds``, ``n_records``,
    ``n_shops``, ``n_offers`` and a ``status`` of ``both``, ``feeds_only`` or ``shops_only``.
    """
    return compute_brand_coverage(
        load_feeds(spark, data_dir), load_table(spark, data_dir, "offer_lines")
    )


def offer_supplier_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tyre's shop prices with its lowest supplier price.

    Tyres are joined on ``ean``. Returns the ``shop`` and its ``price``, the ``cost`` and its ``feed``, and the
    ``margin`` (price minus cost).
    """
    return compute_margins(
        load_feeds(spark, data_dir), load_table(spark, data_dir, "offer_lines")
    )


def brand_daily_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of each supplier brand in tweets and headlines.

    Returns ``brand_key``, ``buzz_day``, ``n_tweets`` and ``n_news`` for each brand and day with at least one mention.
    """
    tweets = load_table(spark, data_dir, "tweets")
    news_lines = load_table(spark, data_dir, "rss_lines")
    return count_daily_mentions(load_feeds(spark, data_dir), tweets, news_lines)
