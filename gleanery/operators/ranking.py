"""Top-N selection per group. Both operators reduce each group map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def greatest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, treating nulls as lowest.

    The remaining columns break ties from left to right, so the result does not depend on input order.
    Each keyword argument adds or replaces a column with an aggregate over all rows for the key.
    """
    tiebreak_cols = [
        name for name in rows.columns if name not in {*keys, *order, *aggregates}
    ]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order, *tiebreak_cols)).alias("winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return max_rows.select(*keys, "winner.*", *aggregates).select(
        *dict.fromkeys([*rows.columns, *aggregates])
    )


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_no``.

    Spark plans a filter on ``row_number`` as a window group limit, which each task applies before the shuffle.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(col("rank_no") <= limit)
