"""Quarantine for invalid input lines, so that they neither fail a job nor get silently dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gleanery.sinks.folders import BatchTable
from gleanery.workspace import materialize


def quarantine_folder(job: str) -> str:
    """Return a job's quarantine path, relative to its target. Paths are per job so that jobs can share a target."""
    return f"quarantine/{job}"


def split_rejects(
    parsed_df: DataFrame, source_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into valid rows and rejects (non-null ``reason``), materializing them to parse only once.

    Valid rows drop ``line`` and ``reason``. Rejects keep ``reason`` and the ``source_cols``,
    which include the raw line.
    """
    is_rejected = col("reason").isNotNull()
    df = materialize(parsed_df.withColumn("line", when(is_rejected, col("line"))))
    return df.filter(~is_rejected).drop("line", "reason"), df.filter(
        is_rejected
    ).select(*source_cols, "reason")


def write_quarantine(rejects: DataFrame, target: str, job: str) -> DataFrame:
    """Write a one-off job's rejects as Parquet to a new `quarantine_folder`, and return the written rows."""
    return materialize(rejects.hint("rebalance"), f"{target}/{quarantine_folder(job)}")


def quarantine_table(spark: SparkSession, target: str, job: str) -> BatchTable:
    """Return a recurring job's `quarantine_folder` as an append-only table."""
    return BatchTable(spark, f"{target}/{quarantine_folder(job)}")


def append_to_quarantine(
    rejects: DataFrame, target: str, job: str, time_col: str
) -> None:
    """Append rejects to a job's `quarantine_table`, deduplicating against rows in the same ``time_col`` range."""
    table = quarantine_table(rejects.sparkSession, target, job)
    table.append(table.absent(rejects.distinct(), rejects.columns, time_col))
