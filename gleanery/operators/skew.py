"""Pre-aggregation of hot keys to avoid skew when repartitioning before a group-by."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from gleanery.workspace import n_shuffle_partitions

# Keys are counted in this many hash buckets per shuffle partition. A bucket with over twice the mean row count is hot.
BUCKETS_PER_PARTITION = 16


def reduce_hot_keys(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to hot keys and any keys in the same hash buckets, leaving other rows unchanged.

    Grouping after a repartition avoids a second shuffle but loses map-side aggregation. This restores it for keys
    that would overload a task. Hot keys are detected eagerly, with one scan of the key columns.

    :param reduce_fn: reduces the rows for each key and preserves the columns. Must be idempotent.
    """
    n_buckets = BUCKETS_PER_PARTITION * n_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    mean_size = sum(bucket_sizes.values()) / n_buckets
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > 2 * mean_size
    ]
    if not hot_buckets:
        return df
    return df.filter(~bucket.isin(hot_buckets)).unionByName(
        reduce_fn(df.filter(bucket.isin(hot_buckets)))
    )
