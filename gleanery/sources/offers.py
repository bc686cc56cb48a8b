"""Parser for scraped tyre offers: one JSON object per line, with string values only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, map_entries, upper, when
from pyspark.sql.types import MapType, StringType, StructField, StructType

from gleanery.functions.products import (
    normalize_article_code,
    parse_price,
    normalize_price_text,
    shop_brand,
)
from gleanery.functions.records import parse_json_object
from gleanery.sources.lines import repartition_if_small, with_parsed

# JSON field name -> output column name.
OFFER_FIELDS = {
    "id": "id",
    "ean": "ean",
    "brand": "brand",
    "size": "size",
    "price": "price",
    "description": "description",
    "product": "product",
    "stagione": "season",
    "Pneumatici Runflat:": "runflat",
    "Pneumatici chiodati:": "chiodabile",
}

# The keyword that identifies a retreaded tyre, and the column to search for each shop.
RETREAD_KEYWORD = "rinnovati"
RETREAD_COLUMNS = {"shop_a": "description", "shop_b": "size"}


def parse_offers(lines: DataFrame, with_members: bool = False) -> DataFrame:
    """Parse each ``line``, adding the raw `OFFER_FIELDS` and a reject ``reason`` (``malformed`` or null).

    ``with_members`` also adds a ``members`` column with every JSON field, declared or not, as key-value pairs.
    """
    declared_schema = StructType(
        [StructField(field, StringType()) for field in OFFER_FIELDS]
    )
    schema = MapType(StringType(), StringType()) if with_members else declared_schema
    offer = col("offer")
    return with_parsed(
        repartition_if_small(lines), "offer", parse_json_object(col("line"), schema)
    ).select(
        *lines.columns,
        when(offer.isNull(), "malformed").alias("reason"),
        *(offer[field].alias(name) for field, name in OFFER_FIELDS.items()),
        *([map_entries(offer).alias("members")] if with_members else []),
    )


def is_complete() -> Column:
    """Return whether a parsed offer has a non-empty id, brand and size."""
    return expr("id != '' AND brand != '' AND size != ''")


def is_new_tyre() -> Column:
    """Return whether a parsed offer `is_complete` and its shop's retread column lacks `RETREAD_KEYWORD`."""
    retread_text = coalesce(
        *(
            when(col("shop") == shop, col(name))
            for shop, name in RETREAD_COLUMNS.items()
        )
    )
    return is_complete() & ~retread_text.rlike(f"(?i){RETREAD_KEYWORD}")


def comparable_columns() -> dict[str, Column]:
    """Return expressions that normalize a parsed offer's SKU, EAN, brand, size and price across shops."""
    return {
        "sku": normalize_article_code(col("id"), "MPN"),
        "ean": normalize_article_code(col("ean"), "EAN"),
        "brand": shop_brand(col("brand")),
        "size": upper("size"),
        "price": parse_price(normalize_price_text(col("price"))),
    }


def parse_new_tyre_offers(lines: DataFrame) -> DataFrame:
    """Return offers for new tyres, with the input columns (except ``line``) and the `comparable_columns`."""
    normalized_columns = (
        column.alias(name) for name, column in comparable_columns().items()
    )
    return (
        parse_offers(lines)
        .filter(is_new_tyre())
        .select(*lines.drop("line").columns, *normalized_columns)
    )
