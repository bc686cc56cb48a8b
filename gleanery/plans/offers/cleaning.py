"""Load scraped offers and normalise them for each shop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat,
    lit,
    regexp_extract,
    sort_array,
    transform,
    upper,
    when,
)

from gleanery.functions.products import (
    normalize_article_code,
    normalize_price_text,
    shop_brand,
    without_sales_prefix,
    without_sales_talk,
)
from gleanery.sinks.quarantine import split_rejects, write_quarantine
from gleanery.sources.lines import read_lines
from gleanery.sources.offers import (
    OFFER_FIELDS,
    RETREAD_COLUMNS,
    is_new_tyre,
    parse_offers,
)
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize, output_folder

CLEAN_OFFERS_FOLDER = "clean_offers"

# Both shops sell in Italy.
MARKET = {"country": "IT", "currency": "EUR"}

# Tyre features that shop_a provides as separate JSON fields.
LABELLED_FEATURES = ["season", "runflat", "chiodabile"]

# Tyre features that shop_b embeds in the size field: rim protection, extra load, studded, studdable.
SIZE_FEATURE_PATTERNS = {
    "mfs": "(MFS|FSL|BORDO DI PROTEZIONE|BORDINO DI PROTEZIONE)",
    "xl": " (XL|RF)",
    "studded": " (CHIODATO)",
    "studdable": " (CHIODABILE)",
}


def _extract_features(shop: str) -> dict[str, Column]:
    if shop == "shop_a":
        return {name: upper(name) for name in LABELLED_FEATURES}
    return {
        name: regexp_extract(upper("size"), pattern, 1)
        for name, pattern in SIZE_FEATURE_PATTERNS.items()
    }


def _format_extra_fields() -> Column:
    """Format the JSON fields outside the shop's schema as sorted, semicolon-separated ``name=VALUE`` pairs."""
    common_fields = [
        field for field, name in OFFER_FIELDS.items() if name not in LABELLED_FEATURES
    ]
    schema_fields = when(col("shop") == "shop_a", lit(list(OFFER_FIELDS))).otherwise(
        lit(common_fields)
    )
    extra_fields = F.filter(
        "members", lambda field: ~array_contains(schema_fields, field["key"])
    )
    entries = transform(
        extra_fields,
        lambda field: concat(field["key"], lit("="), upper(field["value"])),
    )
    return array_join(sort_array(entries), ";")


def _normalised_columns(shops: Sequence[str], whole: bool) -> list[Column]:
    """Build the normalised columns for a parsed offer. ``whole`` adds ``clean_name`` and ``extras``."""
    columns = {
        "id": normalize_article_code(col("id"), "MPN"),
        "ean": normalize_article_code(col("ean"), "EAN"),
        "brand": shop_brand(col("brand")),
        "size": upper("size"),
        "price": normalize_price_text(upper("price")),
        "description": upper("description"),
        "product": upper("product"),
        **({"clean_name": without_sales_talk(upper("product"))} if whole else {}),
        **{
            name: when(col("shop") == shop, value)
            for shop in shops
            for name, value in _extract_features(shop).items()
        },
        **{name: lit(value) for name, value in MARKET.items()},
        **({"extras": _format_extra_fields()} if whole else {}),
    }
    return [column.alias(name) for name, column in columns.items()]


def _parse_and_quarantine_offers(
    lines: DataFrame, target: str | None, job: str, with_members: bool = False
) -> DataFrame:
    offers, rejects = split_rejects(parse_offers(lines, with_members), lines.columns)
    write_quarantine(rejects, output_folder(lines.sparkSession, target), job)
    return offers


def load_offers(lines: DataFrame, target: str | None = None) -> DataFrame:
    """Parse raw offers and strip the promotional prefix from product names. Malformed lines are quarantined."""
    return _parse_and_quarantine_offers(lines, target, "offers").select(
        *lines.drop("line").columns,
        *("id", "ean", "brand", "size", "price", "description"),
        without_sales_prefix(col("product")).alias("product"),
    )


def normalise_offers(
    lines: DataFrame, shop: str, target: str | None = None, whole: bool = False
) -> DataFrame:
    """Normalise one shop's complete offers for new tyres: upper-case text, clean codes and extract feature columns.

    The price remains a string so that values with a thousands separator are not lost. ``whole`` adds the
    ``clean_name`` and ``extras`` columns described in `clean_offers`.
    """
    if shop not in RETREAD_COLUMNS:
        raise ValueError(
            f"unknown shop {shop}; choose from {', '.join(RETREAD_COLUMNS)}"
        )
    offers = (
        _parse_and_quarantine_offers(lines, target, shop, whole)
        .withColumn("shop", lit(shop))
        .filter(is_new_tyre())
    )
    return offers.select(
        *lines.drop("line").columns, *_normalised_columns([shop], whole)
    )


def clean_offers(lines: DataFrame, target: str) -> DataFrame:
    """Write the normalised offers of all known shops to the new Parquet folder ``target/clean_offers``.

    Another shop's features are null. ``clean_name`` is the upper-cased product without sales talk, and ``extras`` keeps
    every member that has no column.
    """
    offers = _parse_and_quarantine_offers(
        lines, target, CLEAN_OFFERS_FOLDER, with_members=True
    ).filter(is_new_tyre())
    normalised = offers.select(
        *lines.drop("line").columns,
        *_normalised_columns(list(RETREAD_COLUMNS), whole=True),
    )
    return materialize(normalised, f"{target}/{CLEAN_OFFERS_FOLDER}")


def clean_names(lines: DataFrame) -> DataFrame:
    """Return each offer's ``product`` and a ``clean_name`` with promotional text and remarks removed."""
    offers = parse_offers(lines).filter("reason IS NULL")
    clean_name = without_sales_talk(col("product"))
    return offers.select(
        *lines.drop("line").columns, "product", clean_name.alias("clean_name")
    )


def run_offer_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load offers from the JSON Lines files matching a path or glob pattern."""
    return load_offers(read_lines(spark, source), target)


def run_offer_normalise(
    spark: SparkSession, source: str, target: str, shop: str
) -> DataFrame:
    """Normalise one shop's JSON Lines files into a Parquet folder named after the shop, preserving all fields."""
    return materialize(
        normalise_offers(read_lines(spark, source), shop, target, whole=True),
        f"{target}/{shop}",
    )


def run_offer_names(spark: SparkSession, source: str) -> DataFrame:
    """Remove promotional text and trailing remarks from the product names in JSON Lines files."""
    return clean_names(read_lines(spark, source))


def run_offer_clean(
    spark: SparkSession, source: str, shop_b_source: str, target: str
) -> DataFrame:
    """Combine the JSON Lines files of shop_a and shop_b into one cleaned table."""
    shop_a_lines = read_lines(spark, source)
    shop_b_lines = read_lines(spark, shop_b_source)
    lines = shop_a_lines.withColumn("shop", lit("shop_a")).union(
        shop_b_lines.withColumn("shop", lit("shop_b"))
    )
    return clean_offers(lines, target)


def _load_shop_lines(spark: SparkSession, data_dir: str, shop: str) -> DataFrame:
    return (
        load_table(spark, data_dir, "offer_lines")
        .filter(col("shop") == shop)
        .select("line_id", "line")
    )


def offer_load_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the stored offers of all shops and strip the promotional prefix from product names.

    Returns ``line_id``, ``shop`` and the offer fields as strings. Malformed lines are quarantined.
    """
    return load_offers(load_table(spark, data_dir, "offer_lines"), target).drop(
        "crawled_at"
    )


def offer_normalize_shop_a(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalise offers from shop_a, which provides tyre features as separate fields.

    Drops incomplete offers and those whose description indicates a retread. Returns the common columns plus
    ``season``, ``runflat`` and ``chiodabile``.
    """
    return normalise_offers(
        _load_shop_lines(spark, data_dir, "shop_a"), "shop_a", target
    )


def offer_normalize_shop_b(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalise offers from shop_b, which embeds tyre features in the size field.

    Drops incomplete offers and those whose size indicates a retread. Returns the common columns plus one per
    entry in `SIZE_FEATURE_PATTERNS`, set to ``''`` if the pattern does not match.
    """
    return normalise_offers(
        _load_shop_lines(spark, data_dir, "shop_b"), "shop_b", target
    )


def offer_noise_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove promotional text and trailing remarks from the stored product names.

    The cleaned name identifies the tyre model and can be compared across shops. Returns ``line_id``, ``product``
    and ``clean_name``.
    """
    return clean_names(
        load_table(spark, data_dir, "offer_lines").select("line_id", "line")
    )


def offer_clean_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Combine the stored offers of both shops into one cleaned table, preserving all JSON fields.

    Returns ``line_id``, ``shop``, the normalised columns of both shops, ``clean_name`` and ``extras``.
    """
    return clean_offers(
        load_table(spark, data_dir, "offer_lines").drop("crawled_at"),
        output_folder(spark, target),
    )
