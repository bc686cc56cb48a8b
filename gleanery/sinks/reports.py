"""Text report writers. Each report is a directory of part files that preserve row order when read in name order."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit, regexp_replace

from gleanery.filesystem import FileSystem
from gleanery.workspace import run_concurrently

log = logging.getLogger(__name__)

NULL_TEXT = r"\N"


def require_new_folders(spark: SparkSession, target: str, names: Iterable[str]) -> None:
    """Fail fast if any of a job's output directories already exists."""
    fs = FileSystem(spark, target)
    existing = [name for name in names if fs.exists(f"{target}/{name}")]
    if existing:
        raise FileExistsError(f"{target} already holds {', '.join(existing)}")


def write_tsv(
    df: DataFrame,
    folder: str,
    partition_cols: Sequence[str] = (),
    null_value: str = NULL_TEXT,
) -> None:
    """Write unquoted TSV to a new directory. ``partition_cols`` become subdirectories instead of fields.

    Tabs and line breaks inside a value become spaces, so every line has one field per column.
    """
    fields = (
        (
            regexp_replace(name, r"[\t\n\r]", " ")
            if dtype == "string"
            else col(name).cast("string")
        )
        for name, dtype in df.dtypes
        if name not in partition_cols
    )
    line = concat_ws("\t", *(coalesce(field, lit(null_value)) for field in fields))
    df.select(*partition_cols, line.alias("line")).write.partitionBy(
        *partition_cols
    ).text(folder)


def write_count_report(
    counts: DataFrame, value_col: str, folder: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write ``n`` and ``value_col``, sorted by descending count and then by value."""
    write_tsv(
        counts.select(*partition_cols, "n", value_col).orderBy(
            *partition_cols, desc("n"), value_col
        ),
        folder,
        partition_cols,
    )


def write_facet_reports(
    counts: DataFrame,
    facets: Iterable[str],
    target: str,
    partition_cols: Sequence[str] = (),
) -> None:
    """Write materialized ``(facet, value, n)`` rows as one count report per facet, including empty facets."""

    def write_facet(facet: str) -> None:
        write_count_report(
            counts.filter(col("facet") == facet),
            "value",
            f"{target}/{facet}",
            partition_cols,
        )

    run_concurrently(
        counts.sparkSession, *(partial(write_facet, facet) for facet in facets)
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write headerless CSV to a new directory, doubling quotes and preserving whitespace. Nulls become `NULL_TEXT`."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(folder, escape='"', nullValue=NULL_TEXT, **whitespace_options)


def write_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], path: str
) -> None:
    """Log a job's metrics and write them to a new JSON file."""
    text = json.dumps(metrics)
    log.info("%s: %s", path, text)
    FileSystem(spark, path).create_text(path, text + "\n")
