"""Line-based text file readers and parsing helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regexp_extract,
    replace,
    url_decode,
)

from gleanery.workspace import n_cores, estimate_size_bytes

# Target amount of compressed text to parse per task.
TASK_BYTES = 32 << 20
# Unicode noncharacters do not occur in text, so this separator stops the CSV reader from splitting lines.
_NO_SEPARATOR = "\ufdd0\ufdd1"


def read_lines(
    spark: SparkSession, source: str | list[str], skip_headers: bool = False
) -> DataFrame:
    """Read the plain or gzip files matching a path or glob into ``file_path`` and ``line`` columns.

    Gzip is not splittable, so a large file is decompressed by one task and then repartitioned across all cores.
    Filters on file metadata are pushed down to the file listing, so no file is read twice.

    :param skip_headers: skip blank lines and the first non-blank line of each file.
    """
    if skip_headers:
        text = spark.read.csv(
            source, "value string", sep=_NO_SEPARATOR, quote="", header=True
        )
    else:
        text = spark.read.text(source)
    is_large_gzip = col("_metadata.file_name").endswith(".gz") & (
        col("_metadata.file_size") > TASK_BYTES
    )
    return _with_file_path(text.filter(~is_large_gzip)).union(
        _with_file_path(text.filter(is_large_gzip)).repartition(n_cores(spark))
    )


def stream_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream new files like `read_lines`. Always repartitions, because a micro-batch is often a single file."""
    reader = spark.readStream.option("maxBytesPerTrigger", n_cores(spark) * TASK_BYTES)
    return _with_file_path(reader.text(source)).repartition(n_cores(spark))


def _with_file_path(text: DataFrame) -> DataFrame:
    # Plus signs in a URI path are literal, so escape them to stop url_decode from turning them into spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return text.select(path.alias("file_path"), col("value").alias("line"))


def day_of_path(path: Column) -> Column:
    """Extract the date from a path like ``.../YYYY/MM/DD.gz``, or return null if it does not match."""
    day = regexp_extract(path, r"/([0-9]{4}/[0-9]{2}/[0-9]{2})(?:\.[^/]*)?$", 1)
    return replace(day, lit("/"), lit("-")).try_cast("date")


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a file-backed input is so small that its scan may leave cores idle and a shuffle is cheap."""
    return estimate_size_bytes(df) < n_cores(df.sparkSession) * TASK_BYTES


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before costly per-row work. Large inputs and streams are unchanged."""
    return (
        df.repartition(n_cores(df.sparkSession))
        if not df.isStreaming and has_few_splits(df)
        else df
    )


def with_parsed(lines: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, which would parse each line
    several times. Wrapping the expression in a generator prevents this.
    """
    return lines.withColumn(name, explode(array(expr)))
