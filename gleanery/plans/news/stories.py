"""Find frequent words in the news and headlines shared across outlets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lower,
    regexp_replace,
    struct,
    trim,
)

from gleanery.functions.text import WHITE_SPACE, tokenize_words, strip_html_tags
from gleanery.operators.ranking import top_rows
from gleanery.sources.lines import repartition_if_small
from gleanery.sources.news import parse_valid_items
from gleanery.sources.tables import load_table

MIN_WORD_LENGTH = 3


def extract_item_words() -> Column:
    """Tokenize an item's title and description, stripping HTML tags from the description."""
    return tokenize_words(
        concat_ws(" ", "title", strip_html_tags(col("description"))), MIN_WORD_LENGTH
    )


def get_top_words(lines: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top words by document frequency per language and category. Duplicate lines count as one item."""
    group_columns = ["language", "category"]
    counts = (
        parse_valid_items(lines.select("line").distinct())
        .fillna("", group_columns)
        .select(
            *group_columns, explode(array_distinct(extract_item_words())).alias("word")
        )
        .groupBy(*group_columns, "word")
        .agg(count("*").alias("n_items"))
    )
    return top_rows(counts, group_columns, [desc("n_items"), "word"], limit).select(
        *group_columns, "rank_no", "word", "n_items"
    )


def find_shared_headlines(lines: DataFrame) -> DataFrame:
    """Find headlines shared by multiple outlets and the first to publish each, ignoring case, spacing and quotes."""
    headline = trim(regexp_replace(lower("title"), f"[{WHITE_SPACE}'\"]+", " "))
    headline_sources = (
        parse_valid_items(repartition_if_small(lines))
        .select(headline.alias("headline"), "source", "file_day")
        .filter("headline != '' AND source != ''")
        .groupBy("headline", "source")
        .agg(F.min("file_day").alias("first_day"), F.max("file_day").alias("last_day"))
    )
    headline_stats = headline_sources.groupBy("headline").agg(
        count("*").alias("n_sources"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min(struct("first_day", "source"))["source"].alias("first_source"),
    )
    return headline_stats.filter("n_sources >= 2")


def news_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent words for each language and category.

    A word counts once per item. Returns ``language``, ``category``, ``rank_no``, ``word`` and ``n_items``.
    """
    return get_top_words(load_table(spark, data_dir, "rss_lines"))


def news_shared_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stories that multiple outlets published under the same headline.

    Returns the normalised ``headline``, ``n_sources``, ``first_day``, ``last_day`` and ``first_source``.
    """
    return find_shared_headlines(load_table(spark, data_dir, "rss_lines"))
