"""Ordered window operations that avoid sending all rows for a key to one task.

Each key's rows are split into blocks of consecutive rows. Blocks are processed independently, and only the few
rows at block boundaries are shuffled to one task. A ``block`` argument is any column in which each value covers
a single contiguous range of the sort order, such as a timestamp truncated to the hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from gleanery.workspace import materialize, n_shuffle_partitions


def with_range_blocks(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``columns`` into evenly sized blocks, whatever their distribution, numbered in ``block``."""
    return df.repartitionByRange(*columns).withColumn("block", spark_partition_id())


def with_overlapping_blocks(
    df: DataFrame, keys: Sequence[str], time: Column, length: int, lookback: int
) -> DataFrame:
    """Add ``block``, which is ``time`` rounded down to a multiple of ``length``, and repartition by key and block.

    Each block also gets copies of the rows up to ``lookback`` before its start, identifiable by ``time < block``.
    """
    first_block, last_block = (
        bound - pmod(bound, lit(length)) for bound in (time, time + lookback)
    )
    blocks = df.withColumn(
        "block", explode(sequence(first_block, last_block, lit(length)))
    )
    # An explicit partition count stops AQE from coalescing by current size, since rows may still fan out downstream.
    return blocks.repartition(n_shuffle_partitions(df.sparkSession), *keys, "block")


def with_lag_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
    n_lags: int = 1,
    overlapping: bool = False,
) -> DataFrame:
    """Add ``previous``: an array of ``value`` from the key's preceding ``n_lags`` rows, nearest first, null-padded.

    :param overlapping: whether each block already has copies of the earlier rows it needs (see
        `with_overlapping_blocks`), which avoids shuffling the boundary rows.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "inner_block").orderBy(*order)

    def build_lags(window: Window) -> Column:
        return array(
            *(lag(value, offset).over(window) for offset in range(1, n_lags + 1))
        )

    lagged = df.withColumn("block", block).withColumns(
        {
            "previous": build_lags(block_window),
            "at_start": row_number().over(block_window) <= n_lags,
            "at_end": lead(lit(False), n_lags, True).over(block_window),
        }
    )
    if overlapping:
        return lagged.select(*df.columns, "previous")
    return (
        lagged.withColumn(
            "inner_block", when(~col("at_start") & ~col("at_end"), col("block"))
        )
        .withColumn(
            "previous",
            when(col("at_start"), build_lags(boundary_window)).otherwise(
                col("previous")
            ),
        )
        .select(*df.columns, "previous")
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: Column,
    is_run_start: Column,
) -> DataFrame:
    """Sessionize each key's rows into runs, starting a new run wherever ``is_run_start`` is true.

    Returns the keys, ``start_at``, ``end_at`` and ``n_rows``. Times must be unique within a key, and each key's
    first row must start a run.
    """
    block_window = Window.partitionBy(*keys, "block")
    partial_runs = (
        df.withColumn("block", block)
        .withColumn(
            "start_at",
            F.max(when(is_run_start, col(time_col))).over(
                block_window.orderBy(time_col)
            ),
        )
        .groupBy(*keys, "block", "start_at")
        .agg(F.max(time_col).alias("end_at"), count("*").alias("n_rows"))
    )
    # A partial run with a null start_at continues the last run of an earlier block.
    is_inner = col("start_at").isNotNull() & (
        col("end_at") < F.max("end_at").over(block_window)
    )
    boundary_window = Window.partitionBy(*keys, "inner_block").orderBy("end_at")
    return (
        partial_runs.withColumn("inner_block", when(is_inner, col("block")))
        .withColumn("start_at", F.max("start_at").over(boundary_window))
        .groupBy(*keys, "inner_block", "start_at")
        .agg(F.max("end_at").alias("end_at"), F.sum("n_rows").alias("n_rows"))
        .drop("inner_block")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add each key's ``running_total`` of ``amount``, including the current row, and its overall ``total``."""
    blocks = materialize(
        with_range_blocks(df.withColumn("amount", amount), [*keys, *order])
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("block")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocks.groupBy(*keys, "block")
        .agg(F.sum("amount").alias("amount"))
        .select(
            *keys,
            "block",
            (F.sum("amount").over(cumulative_window) - col("amount")).alias("offset"),
            F.sum("amount").over(full_window).alias("total"),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("offset") + F.sum("amount").over(block_window)
    return blocks.join(offsets, [*keys, "block"]).select(
        *df.columns, running_total.alias("running_total"), "total"
    )
