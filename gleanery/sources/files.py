"""Detect new or modified input files using only file metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def list_file_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Return the `FILE_METADATA_COLUMNS` of each non-empty file matching a path or glob, without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(source)
        .select(*(f"_metadata.{name}" for name in FILE_METADATA_COLUMNS))
    )


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter a file scan to ``files``, a subset of `list_file_metadata`. Files older than all of them are pruned."""
    min_mtime = timestamp_micros(
        lit(files.select(unix_micros(F.min("file_modification_time"))).first()[0])
    )
    recent_df = df.filter(col("_metadata.file_modification_time") >= min_mtime).select(
        "*", "_metadata.file_path"
    )
    return recent_df.join(files, "file_path", "left_semi").select(df.columns)
