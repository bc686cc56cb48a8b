"""Daily news jobs: cleaned records, facet counts and a data quality audit of the input file."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_distinct, lit, when

from gleanery.functions.text import clean_news_text, fingerprint, strip_html_tags
from gleanery.operators.facets import explode_facets, value_counts
from gleanery.sinks.quarantine import quarantine_folder, split_rejects, write_quarantine
from gleanery.sinks.reports import require_new_folders, write_facet_reports, write_tsv
from gleanery.sources.lines import repartition_if_small
from gleanery.sources.news import (
    day_files_glob,
    day_file_path,
    parse_items,
    parse_publication_day,
    read_news_lines,
    extract_date_text,
)
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize, output_folder, run_concurrently

NEWS_FOLDER = "news"

# Maps each report folder to the news record column it groups by.
FACETS = {
    "language": "language",
    "source": "source",
    "category": "category",
    "pubDate": "pub_date",
}


def _format_report_field(name: str) -> Column:
    """Format a field for the reports: ``''`` for a missing element and null for an empty one."""
    return when(col(name).isNull(), "").when(col(name) != "", col(name))


def parse_news_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and parse each day's lines, returning the cleaned records and the malformed lines."""
    records = parse_items(lines.select("file_day", "line").distinct()).select(
        "file_day",
        "line",
        "reason",
        *(
            _format_report_field(name).alias(name)
            for name in ("language", "source", "category")
        ),
        parse_publication_day(col("published"), col("file_day")).alias("pub_date"),
        clean_news_text(_format_report_field("title")).alias("title"),
        _format_report_field("link").alias("link"),
        clean_news_text(strip_html_tags(_format_report_field("description"))).alias(
            "description"
        ),
    )
    return split_rejects(records, ["file_day", "line"])


def daily_facet_counts(records: DataFrame) -> DataFrame:
    """Count records per ``file_day``, ``facet`` and ``value``. Null and ``''`` are counted as separate values."""
    facets = {
        report: array(col(column).cast("string")) for report, column in FACETS.items()
    }
    return value_counts(explode_facets(records, facets, "file_day"), "value")


def write_news_report(lines: DataFrame, target: str, by_day: bool = False) -> DataFrame:
    """Write the four facet reports and the news records, and return the facet counts.

    With ``by_day`` the output is partitioned by day, so any number of days is processed in a single pass.
    """
    spark = lines.sparkSession
    require_new_folders(
        spark, target, [*FACETS, NEWS_FOLDER, quarantine_folder(NEWS_FOLDER)]
    )
    partition_columns = ["file_day"] if by_day else []
    records, rejects = parse_news_records(lines)

    def write_counts() -> DataFrame:
        counts = materialize(daily_facet_counts(records))
        write_facet_reports(counts, FACETS, target, partition_columns)
        return counts

    return run_concurrently(
        spark,
        write_counts,
        lambda: write_tsv(
            records if by_day else records.drop("file_day"),
            f"{target}/{NEWS_FOLDER}",
            partition_columns,
        ),
        lambda: write_quarantine(rejects, target, NEWS_FOLDER),
    )[0]


def export_news(lines: DataFrame, target: str) -> DataFrame:
    """Write the news records partitioned by day, without the facet reports, and return the records."""
    require_new_folders(
        lines.sparkSession, target, [NEWS_FOLDER, quarantine_folder(NEWS_FOLDER)]
    )
    records, rejects = parse_news_records(lines)
    run_concurrently(
        lines.sparkSession,
        lambda: write_tsv(records, f"{target}/{NEWS_FOLDER}", ["file_day"]),
        lambda: write_quarantine(rejects, target, NEWS_FOLDER),
    )
    return records


def audit_news_lines(lines: DataFrame, target: str) -> DataFrame:
    """Count duplicates, malformed lines, missing or invalid dates and missing links per day.

    Malformed lines and lines with an invalid date are quarantined. For valid lines, the deduplication shuffle
    carries a digest instead of the full text.
    """
    published = col("published")
    has_invalid_date = parse_publication_day(published, col("file_day")).isNull()
    flagged_lines = (
        parse_items(repartition_if_small(lines))
        .withColumn("reason", coalesce("reason", when(has_invalid_date, "bad_date")))
        .select(
            "file_day",
            "reason",
            fingerprint("line").alias("digest"),
            when(col("reason").isNotNull(), col("line")).alias("line"),
            (extract_date_text(published) == "").alias("no_date"),
            (coalesce("link", lit("")) == "").alias("no_link"),
        )
    )
    audit_groups = flagged_lines.groupBy(flagged_lines.drop("digest").columns)
    audit_groups = materialize(
        audit_groups.agg(
            count("*").alias("n_lines"), count_distinct("digest").alias("n_distinct")
        )
    )
    write_quarantine(
        audit_groups.filter("reason IS NOT NULL").select("file_day", "line", "reason"),
        target,
        "news_audit",
    )

    def count_distinct_lines(condition: Column) -> Column:
        return F.sum(when(condition, col("n_distinct")).otherwise(0))

    is_well_formed = ~col("reason").eqNullSafe("malformed")
    return audit_groups.groupBy("file_day").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(col("n_lines") - col("n_distinct")).alias("n_repeats"),
        count_distinct_lines(~is_well_formed).alias("n_malformed"),
        count_distinct_lines(is_well_formed).alias("n_items"),
        count_distinct_lines(is_well_formed & col("no_date")).alias("n_no_date"),
        count_distinct_lines(col("reason") == "bad_date").alias("n_bad_date"),
        count_distinct_lines(is_well_formed & col("no_link")).alias("n_no_link"),
    )


def run_news_report(
    spark: SparkSession, source: str, target: str, day: datetime.date | None = None
) -> DataFrame:
    """Write the reports for one daily file, source/YYYY/MM/DD.gz, defaulting to yesterday in UTC.

    Writes the language, source, category and pubDate reports under the target, and the cleaned items to target/news.
    """
    day = day or datetime.datetime.now(datetime.UTC).date() - datetime.timedelta(days=1)
    return write_news_report(read_news_lines(spark, day_file_path(source, day)), target)


def run_news_export(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Export the items in all files matching source/YYYY/MM/DD.gz as cleaned, single-line records."""
    return export_news(read_news_lines(spark, day_files_glob(source)), target)


def run_news_audit(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run data quality checks on all files matching source/YYYY/MM/DD.gz."""
    return audit_news_lines(read_news_lines(spark, day_files_glob(source)), target)


def rss_daily_report_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report daily counts of the stored items by language, source, category and publication date.

    Lines are deduplicated within each day. Returns ``file_day``, ``facet``, ``value`` and ``n``, where the value
    is ``''`` for a missing element and null for an empty one or an unparseable date.
    """
    return write_news_report(
        load_table(spark, data_dir, "rss_lines"),
        output_folder(spark, target),
        by_day=True,
    )


def rss_news_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all stored news items as cleaned, single-line records.

    HTML tags are stripped from descriptions, and a missing date defaults to the file's day. Returns ``file_day``,
    ``language``, ``source``, ``category``, ``pub_date``, ``title``, ``link`` and ``description``.
    """
    return export_news(
        load_table(spark, data_dir, "rss_lines"), output_folder(spark, target)
    )


def rss_line_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run data quality checks on each stored daily news file.

    Splits each ``file_day``'s ``n_lines`` into ``n_repeats``, ``n_malformed`` and ``n_items``, and counts the items
    with a missing date, an invalid date or a missing link. A spike in any of these suggests a broken outlet or poller.
    """
    return audit_news_lines(
        load_table(spark, data_dir, "rss_lines"), output_folder(spark, target)
    )
