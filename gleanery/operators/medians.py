"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gleanery.operators.sequences import with_running_total


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's non-null count ``n`` and ``median``, averaging the two middle values if ``n`` is even.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This implementation
    counts and ranks them across tasks, and only aggregates the middle values.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    ranked = with_running_total(histogram, keys, [value_col], col("copies"))
    middle = ranked.filter(
        "2 * running_total >= total AND 2 * (running_total - copies) <= total"
    )
    return middle.groupBy(*keys).agg(
        F.max("total").alias("n"), avg(value_col).cast("double").alias("median")
    )
