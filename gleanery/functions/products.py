"""Parsing and normalization of tyre brands, prices, codes, sizes and names from supplier and shop feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

from gleanery.functions.text import trim_white_space

# Prefix that shops add to product names. It ends with a no-break space.
SALES_PREFIX = "PNEUMATICO\N{NO-BREAK SPACE}"

# Marketing terms removed from anywhere in a product name, in this order.
SALES_WORDS = [
    "PNEUMATICO",
    "CHIODABILE",
    "CHIODATO",
    "RINNOVATI",
    "(",
    ")",
    "MFS",
    "FSL",
    "NORDIC",
    "STREET CAR",
    "COMPOUND",
]

# (pattern, replacement) pairs for remarks in product names. Spelling deliberately matches the shop data.
REMARK_REPLACEMENTS = [
    (r" CON .+$", ""),
    (r" DOPPIA INDENTIFICAZIONE ", " "),
    (r" DOPPIE INDICAZIONI ", " "),
    (r" \*.+$", " "),
    (r" SCT+$", " "),
]

# Captures width, aspect ratio and rim diameter at the start of a size such as "205/55 R16 91V".
SIZE_PATTERN = r"^([0-9]{3})/([0-9]{2}) ?Z?R([0-9]{2})"
DIMENSIONS = ["width", "aspect", "rim"]


def feed_brand(text: Column) -> Column:
    """Uppercase and trim a brand name from a supplier feed."""
    return trim(upper(text))


def shop_brand(text: Column) -> Column:
    """Uppercase a brand name from a shop and replace hyphens and underscores with spaces."""
    return translate(upper(text), "-_", "  ")


def normalize_article_code(text: Column, label: str) -> Column:
    """Uppercase an article code, remove its label (such as ``EAN: ``) and trim it."""
    return trim(replace(upper(text), lit(f"{label}: ")))


def normalize_price_text(text: Column) -> Column:
    """Remove the currency symbol from a shop price and replace commas with dots."""
    return replace(replace(text, lit(" €")), lit(","), lit("."))


def parse_price(text: Column) -> Column:
    """Parse a price with up to two decimals after a comma or dot. Other formats, such as ``1.234,50``, return null."""
    valid_text = when(text.rlike(r"^[0-9]{1,10}(?:[.,][0-9]{1,2})?\z"), text)
    return replace(valid_text, lit(","), lit(".")).cast("decimal(12,2)")


def without_sales_prefix(name: Column) -> Column:
    """Remove all occurrences of `SALES_PREFIX` from a product name."""
    return replace(name, lit(SALES_PREFIX))


def without_sales_talk(name: Column) -> Column:
    """Remove `SALES_WORDS` from a product name, apply `REMARK_REPLACEMENTS`, then collapse spaces and trim."""
    for word in SALES_WORDS:
        name = replace(name, lit(word))
    for pattern, replacement in REMARK_REPLACEMENTS:
        name = regexp_replace(name, f"(?d){pattern}", replacement)
    return trim_white_space(regexp_replace(name, " {2,}", " "))


def parse_tyre_dimensions(size: Column) -> dict[str, Column]:
    """Extract `DIMENSIONS` from an uppercase tyre size. Values are null unless it starts with `SIZE_PATTERN`."""
    size = when(size.rlike(SIZE_PATTERN), size)
    return {
        name: regexp_extract(size, SIZE_PATTERN, group).cast("int")
        for group, name in enumerate(DIMENSIONS, 1)
    }
