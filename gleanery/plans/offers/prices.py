"""Tyre price analysis: shop comparison, price changes, statistics by size and expected prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    exp,
    log,
    struct,
    to_date,
    trunc,
    when,
)

from gleanery.functions.products import DIMENSIONS, parse_tyre_dimensions
from gleanery.operators.medians import exact_medians
from gleanery.operators.regression import with_fitted_values
from gleanery.operators.sequences import with_lag_values
from gleanery.sources.offers import parse_new_tyre_offers
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize


def latest_price(shop: str | None = None) -> Column:
    """Aggregate offers to the most recently crawled price, optionally for one shop. Ties resolve to the lowest price."""
    sort_key = struct("crawled_at", -col("price"), "price")
    return F.max(when(col("shop") == shop, sort_key) if shop else sort_key)["price"]


def compare_shop_prices(offers: DataFrame) -> DataFrame:
    """Return each shop's `latest_price` and the cheaper shop for every EAN offered by both."""
    prices = offers.filter("ean != '' AND price > 0").groupBy("ean")
    prices = prices.agg(
        latest_price("shop_a").alias("price_a"), latest_price("shop_b").alias("price_b")
    ).dropna()
    difference = col("price_a") - col("price_b")
    cheaper_shop = (
        when(difference < 0, "shop_a").when(difference > 0, "shop_b").otherwise("same")
    )
    return prices.withColumns({"difference": difference, "cheaper": cheaper_shop})


def detect_price_changes(offers: DataFrame) -> DataFrame:
    """Return the crawls in which a SKU's lowest price changed from the previous crawl."""
    valid_offers = offers.filter("sku != '' AND price > 0")
    crawl_prices = valid_offers.groupBy("shop", "sku", "crawled_at").agg(
        F.min("price").alias("price")
    )
    month = trunc(to_date("crawled_at"), "month")
    return (
        with_lag_values(
            crawl_prices, ["shop", "sku"], ["crawled_at"], month, col("price")
        )
        .selectExpr(
            "shop",
            "sku",
            "crawled_at AS changed_at",
            "previous[0] AS old_price",
            "price AS new_price",
        )
        .filter("old_price != new_price")
    )


def _parse_offer_sizes(offers: DataFrame) -> DataFrame:
    """Return the offers with a valid size and price, materialized so that sizes are parsed only once."""
    parsed = offers.withColumns(parse_tyre_dimensions(col("size"))).select(
        "line_id", "brand", "price", *DIMENSIONS
    )
    return materialize(parsed).filter("width IS NOT NULL AND price > 0")


def aggregate_prices_by_size(offers: DataFrame) -> DataFrame:
    """Compute offer and brand counts and the minimum, median and maximum price per tyre size."""
    parsed = _parse_offer_sizes(offers)
    size_stats = parsed.groupBy(DIMENSIONS).agg(
        count_distinct("brand").alias("n_brands"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return size_stats.join(
        exact_medians(parsed, DIMENSIONS, "price"), DIMENSIONS
    ).selectExpr(
        *DIMENSIONS,
        "n AS n_offers",
        "n_brands",
        "min_price",
        "median AS median_price",
        "max_price"
    )


def estimate_prices(offers: DataFrame) -> DataFrame:
    """Compare each offer's price with the price predicted from its size and brand.

    The model is a linear regression on log price. Brand effects are regularised, so it does not overfit
    a brand whose only offer is an outlier.
    """
    parsed = _parse_offer_sizes(offers).withColumn("log_price", log("price"))
    expected = exp("fitted")
    return with_fitted_values(parsed, "log_price", DIMENSIONS, "brand").select(
        "line_id",
        "price",
        expected.alias("expected_price"),
        (col("price") / expected).alias("price_ratio"),
    )


def _load_tyre_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_new_tyre_offers(load_table(spark, data_dir, "offer_lines"))


def offer_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two shops' current prices for the same tyre.

    Returns ``ean``, ``price_a``, ``price_b``, their ``difference`` and ``cheaper`` (a shop name or ``same``).
    """
    return compare_shop_prices(_load_tyre_offers(spark, data_dir))


def offer_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price change per shop and SKU.

    Crawls without a valid price are skipped. Returns ``shop``, ``sku``, ``changed_at``, ``old_price`` and
    ``new_price``.
    """
    return detect_price_changes(_load_tyre_offers(spark, data_dir))


def tyre_size_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price range of each tyre size.

    Returns ``width``, ``aspect`` and ``rim`` with ``n_offers``, ``n_brands``, ``min_price``, the exact
    ``median_price`` and ``max_price``, over all crawls of both shops.
    """
    return aggregate_prices_by_size(_load_tyre_offers(spark, data_dir))


def offer_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tyre price model to identify unusually cheap or expensive offers.

    Returns ``line_id``, ``price``, ``expected_price`` and their ``price_ratio`` for each offer with a valid size
    and price.
    """
    return estimate_prices(_load_tyre_offers(spark, data_dir))
