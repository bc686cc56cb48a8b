"""Match shop offers to supplier feed records by tyre attributes, for when SKUs and EANs are unreliable.

Both sides are normalised to the same four attributes, then equi-joined on progressively looser match keys. There is no
pairwise fuzzy matching, so the cost stays linear however many products share a brand or a size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    upper,
    when,
    xxhash64,
)

from gleanery.functions.products import without_sales_talk
from gleanery.operators.joins import lookup_join
from gleanery.plans.feeds.market import brand_key
from gleanery.sources.feeds import Feeds, load_feeds
from gleanery.sources.offers import is_complete, parse_offers
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize

TYRE_ATTRIBUTES = ("brand", "model", "size", "service")
# Attribute sets to match on, in descending order of confidence. Any one attribute except size may be misspelt or missing.
MATCH_CRITERIA = (
    TYRE_ATTRIBUTES,
    ("model", "size", "service"),
    ("brand", "model", "size"),
    ("brand", "size", "service"),
)

# Matches width, aspect ratio and rim anywhere in a string, plus an optional load and speed index, e.g. "205/55 ZR16 91V".
SERVICE_INDEX_PATTERN = r"[0-9]{2,3}(?:/[0-9]{2,3})?[A-Z]\b"
TYRE_SIZE_PATTERN = rf"([0-9]{{3}}) ?/ ?([0-9]{{2}}) ?Z?R ?([0-9]{{2}})C?(?: +({SERVICE_INDEX_PATTERN}))?"


def extract_tyre_attributes(brand: Column, name: Column, size: Column) -> Column:
    """Return a struct of the normalised `TYRE_ATTRIBUTES`, using ``''`` for unknown values.

    The model is the product name stripped of its brand prefix, marketing terms, and everything from the size onwards.
    """
    brand, name, size = (
        upper(coalesce(column, lit(""))) for column in (brand, name, size)
    )
    brand = brand_key(brand)
    model = brand_key(
        regexp_replace(
            without_sales_talk(name),
            rf"(?s){TYRE_SIZE_PATTERN}.*|\b{SERVICE_INDEX_PATTERN}",
            "",
        )
    )
    width, aspect, rim, service = (
        regexp_extract(size, TYRE_SIZE_PATTERN, group) for group in range(1, 5)
    )
    return struct(
        brand.alias("brand"),
        when(model.startswith(brand), substr(model, length(brand) + 1))
        .otherwise(model)
        .alias("model"),
        concat(width, aspect, rim).alias("size"),
        service.alias("service"),
    )


def _explode_match_keys(tyres: DataFrame) -> DataFrame:
    """Explode each ``tyre`` with a size into one row per `MATCH_CRITERIA` entry, with a join ``key`` and priority ``level``."""
    keys = (
        concat_ws("|", *(col("tyre")[attr] for attr in attributes))
        for attributes in MATCH_CRITERIA
    )
    return tyres.filter("tyre.size != ''").select(
        "*", posexplode(array(*keys)).alias("level", "key")
    )


def match_offers(offer_lines: DataFrame, feeds: Feeds) -> DataFrame:
    """Return each complete offer's ``line_id``, ``shop`` and matching ``record_id`` in the stored feeds (null if unmatched).

    The first criterion that identifies exactly one feed tyre is used. If that tyre has several records, the lowest
    record ID is returned.
    """
    offer_tyre = extract_tyre_attributes(
        col("brand"), col("product"), col("size")
    ).alias("tyre")
    offers = materialize(
        parse_offers(offer_lines)
        .filter(is_complete())
        .select("line_id", "shop", offer_tyre)
    )
    feed_tyre = extract_tyre_attributes(col("brand"), col("title"), col("title")).alias(
        "tyre"
    )
    records = materialize(
        feeds.records().groupBy(feed_tyre).agg(F.min("line_id").alias("record_id"))
    )

    # A key is ambiguous if it maps to several models or service indexes. Brand spelling variants are ignored.
    tyre_hash = xxhash64("tyre.model", "tyre.service")
    unambiguous_id = when(
        F.min(tyre_hash) == F.max(tyre_hash), F.min("record_id")
    ).alias("record_id")
    feed_keys = (
        _explode_match_keys(records)
        .groupBy("level", "key")
        .agg(unambiguous_id)
        .dropna()
    )
    offer_keys = _explode_match_keys(
        offers.groupBy("tyre").agg(count("*").alias("n_offers"))
    )
    best_match = min_by("record_id", "level").alias("record_id")
    matches = materialize(
        offer_keys.join(feed_keys, ["level", "key"])
        .groupBy("tyre", "n_offers")
        .agg(best_match)
    )
    return lookup_join(offers, matches, ["tyre"], "left", "n_offers").select(
        "line_id", "shop", "record_id"
    )


def offer_feed_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored offer to the supplier feeds using only its brand, name and size.

    Returns ``line_id``, ``shop`` and ``record_id``, the line ID of a matching feed record (null if unmatched).
    """
    return match_offers(
        load_table(spark, data_dir, "offer_lines"), load_feeds(spark, data_dir)
    )
