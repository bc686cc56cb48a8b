"""Value counts for one or more facets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
)


def value_counts(
    df: DataFrame, value_col: str, min_count: int = 1, min_length: int | None = None
) -> DataFrame:
    """Return each distinct row that occurs at least ``min_count`` times, with its count ``n``.

    If ``min_length`` is set, rows whose ``value_col`` is null or has fewer characters are dropped.
    """
    if min_length is not None:
        df = df.filter(length(col(value_col).cast("string")) >= min_length)
    return (
        df.groupBy(*df.columns).agg(count("*").alias("n")).filter(col("n") >= min_count)
    )


def explode_facets(
    df: DataFrame, facets: Mapping[str, Column], *id_cols: str
) -> DataFrame:
    """Explode each facet's string array into rows of ``id_cols``, ``facet`` and ``value``.

    Counting in this long format takes one scan and one shuffle, regardless of the number of facets.
    """
    structs = [
        struct(lit(name).alias("facet"), values.alias("values"))
        for name, values in facets.items()
    ]
    return df.select(*id_cols, inline(array(*structs))).select(
        *id_cols, "facet", explode("values").alias("value")
    )
