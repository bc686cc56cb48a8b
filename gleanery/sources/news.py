"""Reader and parser for polled news: one XML item per line, in files named ``YYYY/MM/DD.gz``."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    substring,
    when,
)

from gleanery.functions.records import parse_xml_children
from gleanery.functions.text import trim_white_space
from gleanery.sources.lines import day_of_path, read_lines, with_parsed

# XML element name -> output column name.
ELEMENT_COLUMNS = {
    "title": "title",
    "link": "link",
    "description": "description",
    "pubDate": "published",
    "rss_source": "source",
    "rss_language": "language",
    "rss_category": "category",
}
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_DAY_MONTH_YEAR_PATTERN = r"^([0-9]{1,2})\s+([A-Za-z]{3})\s+(?!0000)([0-9]{4})\z"


def day_file_path(source: str, day: datetime.date) -> str:
    """Return the file path for the given day."""
    return f"{source}/{day:%Y/%m/%d}.gz"


def day_files_glob(source: str) -> str:
    """Return a glob that matches all daily files."""
    return f"{source}/*/*/*.gz"


def read_news_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``file_day`` and ``line`` from the daily files matching a path or glob."""
    return read_lines(spark, source).select(
        day_of_path(col("file_path")).alias("file_day"), "line"
    )


def parse_items(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding the item's fields and a reject ``reason`` (``malformed`` or null).

    A field is null if its element is missing and ``''`` if the element is empty.
    """
    item = col("item")
    return with_parsed(
        lines, "item", parse_xml_children(col("line"), list(ELEMENT_COLUMNS))
    ).select(
        *lines.columns,
        when(item.isNull(), "malformed").alias("reason"),
        *(item[element].alias(name) for element, name in ELEMENT_COLUMNS.items()),
    )


def parse_valid_items(lines: DataFrame) -> DataFrame:
    """Parse lines with `parse_items` and drop the malformed ones."""
    return parse_items(lines).filter(col("reason").isNull()).drop("reason")


def extract_date_text(published: Column) -> Column:
    """The ``01 Jan 2024`` of ``Mon, 01 Jan 2024 09:30:00 +0100``; ``''`` if nothing stands in that place."""
    return coalesce(trim_white_space(substring(published, 6, 11)), lit(""))


def parse_publication_day(published: Column, file_day: Column) -> Column:
    """Parse the publication date, ignoring time and zone. Return ``file_day`` if it is missing and null if invalid."""
    date_text = extract_date_text(published)
    day, month_name, year = (
        regexp_extract(date_text, _DAY_MONTH_YEAR_PATTERN, group) for group in (1, 2, 3)
    )
    month = array_position(lit(MONTHS), lower(month_name))
    return when(date_text == "", file_day).otherwise(
        concat_ws("-", year, month, day).try_cast("date")
    )
