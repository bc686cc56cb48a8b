"""Helpers for adding result columns to documents that may have arbitrary extra columns and duplicate ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    to_json,
    transform,
    xxhash64,
)

from gleanery.operators.joins import lookup_join, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Return a non-null key for joining results back to documents. Its hash distinguishes texts with the same id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_col = unique_column_name("fields", df)
    packed = df.withColumn(temp_col, fields)
    return packed.withColumns(
        {
            field: col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_lookup_fields(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_fields: Callable[[Column], Column],
    weight_col: str,
) -> DataFrame:
    """Left join ``key`` to the first column of a materialized lookup table, and add the ``build_fields(match)`` fields.

    ``match`` is a struct of the lookup table's other columns, or null for unmatched rows. Hot keys, identified by the
    lookup table's ``weight_col``, are salted.
    """
    key_name = unique_column_name("lookup_key", df)
    match_name = unique_column_name("lookup_match", df)
    key_col, *value_cols = lookup.columns
    matches = lookup.select(
        col(key_col).alias(key_name), struct(*value_cols).alias(match_name)
    )
    joined = lookup_join(
        df.withColumn(key_name, key),
        matches,
        [key_name],
        "left",
        f"{match_name}.{weight_col}",
    )
    return with_struct_fields(joined, build_fields(col(match_name))).drop(
        key_name, match_name
    )


def first_row_per_group(
    df: DataFrame, group_keys: list[Column], order: list[Column]
) -> DataFrame:
    """Return the first row of each group by ``order``, breaking ties by a hash of the row.

    Each task shuffles at most one row per group.
    """
    tie_breaker = xxhash64(to_json(struct("*").dropFields("text")), "text")
    ranked = df.select(
        struct(*group_keys).alias("group"),
        struct(*order, tie_breaker).alias("rank"),
        struct("*").alias("row"),
    )
    return (
        ranked.groupBy("group").agg(min_by("row", "rank").alias("row")).select("row.*")
    )
