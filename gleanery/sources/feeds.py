"""Supplier feeds: CSV files that each have their own separator and column order.

Reading a whole directory as CSV would apply one file's header and separator to every file. Feeds are
therefore read as text in a single scan, and each line is parsed using its own feed's layout.
"""

import csv
import posixpath
import re
from collections import Counter
from collections.abc import Mapping, Sized
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, regexp_replace, when

from gleanery.filesystem import FileSystem
from gleanery.functions.records import parse_csv_fields
from gleanery.functions.text import is_blank
from gleanery.sources.lines import read_lines, with_parsed
from gleanery.sources.tables import load_table

# Canonical column name -> supplier header name.
HEADER_NAMES = {
    "article_no": "Artikelnummer",
    "ean": "EAN",
    "brand": "Hersteller",
    "title": "Bezeichnung",
    "price": "Preis",
    "stock": "Bestand",
}
DEFAULT_SEPARATORS = ";|\t,"
KNOWN_EXTENSIONS = r"(?i)(\.(csv|tsv|txt))?(\.(gz|bz2))?$"
_SCHEME_AND_HOST = r"^[^:/]*:(//[^/]*)?"

# Layouts are configuration that is broadcast to every task, so their number is capped.
MAX_FEEDS = 10_000


def _check_feed_count(feeds: Sized) -> None:
    if len(feeds) > MAX_FEEDS:
        raise ValueError(f"one run takes at most {MAX_FEEDS} feeds")


@dataclass(frozen=True)
class Layout:
    """The separator and column order of one feed."""

    feed: str
    separator: str
    columns: list[str]

    @classmethod
    def of(cls, feed: str, header: str, separator: str | None = None) -> "Layout":
        """Parse a header line. The separator defaults to whichever of `DEFAULT_SEPARATORS` is most frequent in it."""
        separator = separator or max(DEFAULT_SEPARATORS, key=header.count)
        return cls(feed, separator, next(csv.reader([header], delimiter=separator)))


@dataclass(frozen=True)
class Feeds:
    """Feed ``layouts`` and data ``lines`` (excluding headers), with each line tagged by its ``feed`` name."""

    layouts: list[Layout]
    lines: DataFrame

    def __post_init__(self):
        _check_feed_count(self.layouts)
        if len({layout.feed for layout in self.layouts}) < len(self.layouts):
            raise ValueError("each feed needs a name of its own")

    def require(self, column: str) -> "Feeds":
        """Validate that every header provides a canonical column. Empty files have no header and are skipped."""
        header_name = HEADER_NAMES[column]
        invalid_feeds = [
            layout.feed
            for layout in self.layouts
            if layout.columns and header_name not in layout.columns
        ]
        if invalid_feeds:
            raise ValueError(
                f"no column {header_name} in the header of {', '.join(invalid_feeds)}"
            )
        return self

    def layout_rows(self) -> DataFrame:
        """Return one row per feed with ``feed``, ``separator`` and ``columns``."""
        schema = pa.schema(
            {
                "feed": pa.string(),
                "separator": pa.string(),
                "columns": pa.list_(pa.string()),
            }
        )
        table = pa.Table.from_pylist([vars(layout) for layout in self.layouts], schema)
        return self.lines.sparkSession.createDataFrame(table)

    def records(self) -> DataFrame:
        """Parse the non-blank lines of known feeds into one string column per `HEADER_NAMES` entry.

        A field is null if it is empty, missing from a short record, or not in that feed. ``n_surplus`` is the
        record's field count minus the header's, so it is negative for a short record.
        """
        fields = lit(None).cast("array<string>")
        for separator in sorted({layout.separator for layout in self.layouts}):
            fields = when(
                col("separator") == separator, parse_csv_fields(col("line"), separator)
            ).otherwise(fields)
        index_exprs = (
            f"int(array_position(columns, '{name}')) - 1 AS {column}_at"
            for column, name in HEADER_NAMES.items()
        )
        layouts = self.layout_rows().selectExpr(
            "feed", "separator", "size(columns) AS n_columns", *index_exprs
        )
        lines = self.lines.filter(~is_blank(col("line"))).join(
            broadcast(layouts), "feed"
        )
        return with_parsed(lines, "fields", fields).selectExpr(
            *self.lines.drop("line").columns,
            *(
                f"nullif(get(fields, {column}_at), '') AS {column}"
                for column in HEADER_NAMES
            ),
            "size(fields) - n_columns AS n_surplus",
        )


def load_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Load feeds from the ``feed_files`` and ``feed_lines`` tables."""
    files = load_table(spark, data_dir, "feed_files").take(MAX_FEEDS + 1)
    layouts = [Layout.of(row.feed, row.header_line, row.sep) for row in files]
    return Feeds(layouts, load_table(spark, data_dir, "feed_lines"))


def _derive_feed_names(paths: list[str]) -> list[str]:
    """Return paths relative to their common directory, stripping `KNOWN_EXTENSIONS` unless names would collide."""
    base_dir = posixpath.commonpath(
        [posixpath.dirname(path) for path in paths] or ["/"]
    )
    names = [posixpath.relpath(path, base_dir) for path in paths]
    stems = [re.sub(KNOWN_EXTENSIONS, "", name) for name in names]
    stem_counts = Counter(stems)
    return [
        stem if stem_counts[stem] == 1 else name for name, stem in zip(names, stems)
    ]


def read_feeds(
    spark: SparkSession, source: str, separators: Mapping[str, str] | None = None
) -> Feeds:
    """Read each CSV file in a directory or glob as a feed, named after its path without known extensions.

    A file's first non-blank line is its header. An empty file is a feed without columns or records.
    ``separators`` overrides the separator by feed name, for headers where it would be inferred incorrectly.
    """
    raw_lines = read_lines(spark, source, skip_headers=True)
    uris = sorted(map(unquote, raw_lines.inputFiles()))
    _check_feed_count(uris)
    with ThreadPoolExecutor() as pool:
        headers = list(pool.map(FileSystem(spark, source).first_line, uris))
    paths = [re.sub(_SCHEME_AND_HOST, "", uri) for uri in uris]
    names = _derive_feed_names(paths)
    layouts = [
        Layout.of(name, header, (separators or {}).get(name))
        for name, header in zip(names, headers)
    ]
    feed_lookup = spark.createDataFrame(
        pa.table({"path": pa.array(paths, "str"), "feed": pa.array(names, "str")})
    )
    lines = raw_lines.withColumn(
        "path", regexp_replace("file_path", _SCHEME_AND_HOST, "")
    )
    return Feeds(
        layouts, lines.join(broadcast(feed_lookup), "path").select("feed", "line")
    )
