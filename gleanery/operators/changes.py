"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gleanery.functions.text import fingerprint


def with_action(
    after: DataFrame, before: DataFrame, key: str, compared: Sequence[str]
) -> DataFrame:
    """Add ``action`` to the newer snapshot: ``inserted``, ``updated`` if a ``compared`` column changed, or ``kept``."""
    previous_hashes = before.select(key, fingerprint(*compared).alias("earlier"))
    action = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") != fingerprint(*compared), "updated")
        .otherwise("kept")
    )
    return after.join(previous_hashes, key, "left").select(
        *after.columns, action.alias("action")
    )
