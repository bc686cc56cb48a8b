"""Skew-aware joins of a large DataFrame to a lookup table with one or a few rows per key."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from gleanery.workspace import n_cores, estimate_size_bytes

# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows, which also bounds the number of hot keys.
MAX_HOT_KEYS = 1000

# Every action in a loop rebroadcasts through the driver, so this many copies must fit within the broadcast threshold.
LOOP_BROADCASTS = 16

HotKeys = Callable[[], list[int]]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, broadcasting the table if it is small and salting the hot keys otherwise.

    :param table: materialized data (see `materialize`), optionally filtered or grouped, so file size bounds its size.
    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    :param weight: a column of ``table`` that increases with a key's row count. Avoids an extra scan of ``rows``.
    :param hot: the result of `lazy_hot_keys`, for reuse across joins with the same hot keys.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    if rows.isStreaming and not weight:
        return rows.join(table, list(on), how)
    hot = hot or (
        lazy_hot_keys(table, on, weight) if weight else lazy_hot_keys(rows, on)
    )
    return salted_join(rows, table, on, hot(), how)


def fits_broadcast(table: DataFrame, times: int = 1) -> bool:
    """Whether a stored table, that many ``times``, is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        times * estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hot_keys(
    rows: DataFrame, on: Sequence[str], weight: str | None = None
) -> list[int]:
    """Return the hashes of up to `MAX_HOT_KEYS` keys, including all hot keys and possibly some false positives.

    If ``weight`` is set, ``rows`` must have one row per key, and that column is a proxy for the key's row count.
    """
    key_hash = xxhash64(*on).alias("key_hash")
    if weight:
        return [
            row.key_hash
            for row in rows.orderBy(desc(weight))
            .limit(MAX_HOT_KEYS)
            .select(key_hash)
            .collect()
        ]
    return rows.select(key_hash).freqItems(["key_hash"], 1 / MAX_HOT_KEYS).first()[0]


def lazy_hot_keys(
    rows: DataFrame, on: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Return a callable that computes `hot_keys` on first use and caches the result."""
    return cache(partial(hot_keys, rows, on, weight))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Join with the `hot_keys` salted, spreading their rows across tasks and replicating the matching table rows.

    The salt is derived from the input partition ID. This also spreads duplicate rows, gives no task much more of a
    hot key than the upstream tasks held, and is deterministic across task retries.
    """
    if not hot:
        return rows.join(table, list(on), how)
    salt_col, (salt, all_salts) = unique_column_name(
        "salt", rows, table
    ), _build_salt_columns(rows, on, hot)
    return (
        rows.withColumn(salt_col, salt)
        .join(table.withColumn(salt_col, all_salts), [*on, salt_col], how)
        .drop(salt_col)
    )


@contextmanager
def repeated_joins(
    rows: DataFrame, on: Sequence[str], hot: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized ``rows`` to a table, shuffling ``rows`` at most once across all calls.

    If ``rows`` is too large to broadcast `LOOP_BROADCASTS` times, it is salted, sorted and cached, and neither side of
    a join passes through the driver. Lost cache partitions are recomputed.
    """
    if fits_broadcast(rows, LOOP_BROADCASTS):
        yield lambda table: table.join(broadcast(rows), list(on))
        return
    salt_col, (salt, all_salts) = unique_column_name("salt", rows), _build_salt_columns(
        rows, on, hot()
    )
    cached = (
        rows.withColumn(salt_col, salt)
        .repartition(*on, salt_col)
        .sortWithinPartitions(*on, salt_col)
        .persist()
    )
    try:
        # The planner only sees a cache's partitioning once the cache is populated.
        cached.count()
        yield lambda table: cached.join(
            table.withColumn(salt_col, all_salts).hint("merge"), [*on, salt_col]
        ).drop(salt_col)
    finally:
        cached.unpersist()


def _build_salt_columns(
    rows: DataFrame, on: Sequence[str], hot: Sequence[int]
) -> tuple[Column, Column]:
    """Return a row's salt expression and an expression that explodes into all possible salts for its key."""
    n_salts = min(MAX_HOT_KEYS, 4 * n_cores(rows.sparkSession))
    is_hot = expr(
        f"xxhash64({', '.join(on)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot) or 'NULL'})"
    )
    salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    return salt, explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``tables``."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name in existing_names:
        name += "_"
    return name
