"""Incrementally merge daily news files into a table with one row per article.

Distinct counts of days and titles are not additive. A second table therefore stores the deduplicated
observations, from which each merge recomputes the affected articles.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, xxhash64

from gleanery.operators.joins import lookup_join
from gleanery.operators.ranking import greatest_row
from gleanery.sinks.folders import BatchTable, SnapshotTable
from gleanery.sinks.quarantine import append_to_quarantine, split_rejects
from gleanery.sources.files import list_file_metadata
from gleanery.sources.lines import day_of_path, repartition_if_small
from gleanery.sources.news import day_files_glob, parse_items, read_news_lines
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize, output_folder, run_concurrently

OBSERVATION_COLUMNS = ["file_day", "link", "title", "source"]


def get_article_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the article table. Observations are append-only, so a link's latest row has the highest counts."""
    order_columns = ["n_days", "n_titles", "last_day", "title", "source"]
    return SnapshotTable(
        spark,
        f"{target}/articles",
        lambda articles: greatest_row(articles, ["link"], order_columns),
    )


def summarise_articles(observations: DataFrame) -> DataFrame:
    """Return the latest title and source, first and last day, and distinct day and title counts for each link."""
    latest = greatest_row(
        observations,
        ["link"],
        ["file_day", "title", "source"],
        first_day=F.min("file_day"),
    )
    counts = observations.groupBy("link").agg(
        count_distinct("file_day").alias("n_days"),
        count_distinct("title").alias("n_titles"),
    )
    return latest.join(counts, "link").select(
        "link",
        "title",
        "source",
        "first_day",
        col("file_day").alias("last_day"),
        "n_days",
        "n_titles",
    )


def _compute_day_checksums(lines: DataFrame) -> DataFrame:
    checksum = F.sum(xxhash64("line").cast("decimal(38,0)"))
    return lines.groupBy("file_day").agg(xxhash64(count("*"), checksum).alias("state"))


def merge_news_days(
    lines: DataFrame, target: str, day_checksums: DataFrame | None = None
) -> SnapshotTable:
    """Upsert the new or changed days in ``lines`` into the table returned by `get_article_table`.

    A day is marked as merged only after its articles are written, so an interrupted merge can be rerun.
    Reprocessing the same lines is idempotent.

    :param day_checksums: a numeric ``state`` per ``file_day`` for change detection; defaults to a hash of its lines.
    """
    spark = lines.sparkSession
    articles = get_article_table(spark, target)
    observations = BatchTable(spark, f"{target}/sightings")
    merged_days = BatchTable(spark, f"{target}/merged_days")
    day_checksums = materialize(
        merged_days.absent(
            _compute_day_checksums(lines) if day_checksums is None else day_checksums,
            ["file_day", "state"],
        )
    )
    pending_days = {
        row.file_day for row in day_checksums.select("file_day").distinct().collect()
    }
    if None in pending_days:
        raise ValueError("news files must be named YYYY/MM/DD.gz")
    if articles.exists() and not pending_days:
        return articles

    text_columns = (
        nullif(name, lit("")).alias(name) for name in OBSERVATION_COLUMNS[1:]
    )
    items = parse_items(
        repartition_if_small(lines.filter(col("file_day").isin(pending_days)))
    ).select("file_day", "line", "reason", *text_columns)
    items, rejects = split_rejects(items, ["file_day", "line"])
    incoming = items.filter("link IS NOT NULL").distinct()
    run_concurrently(
        spark,
        lambda: observations.append(
            observations.absent(incoming, OBSERVATION_COLUMNS, "file_day")
        ),
        lambda: append_to_quarantine(rejects, target, "articles", "file_day"),
    )

    affected = observations.read()
    if articles.exists():
        links = materialize(incoming.select("link").distinct())
        min_first_day = (
            articles.read()
            .join(links, "link", "left_semi")
            .select(F.min("first_day"))
            .first()[0]
        )
        recent = affected.filter(
            col("file_day") >= min(pending_days | {min_first_day} - {None})
        )
        affected = lookup_join(recent, links, ["link"], "left_semi")
    articles.merge(summarise_articles(affected))
    merged_days.append(day_checksums)
    return articles


def run_article_merge(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge new or changed files matching source/YYYY/MM/DD.gz into the article table."""
    metadata_hash = xxhash64("file_size", "file_modification_time").alias("state")
    day_checksums = list_file_metadata(spark, day_files_glob(source)).select(
        day_of_path(col("file_path")).alias("file_day"), metadata_hash
    )
    return merge_news_days(
        read_news_lines(spark, day_files_glob(source)), target, day_checksums
    ).read()


def rss_article_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the stored news into an article table, tracking repeat appearances and headline edits.

    Articles are keyed by ``link``. Returns each article's latest ``title`` and ``source``, its ``first_day`` and
    ``last_day``, and its distinct day and title counts.
    """
    return merge_news_days(
        load_table(spark, data_dir, "rss_lines"), output_folder(spark, target)
    ).publish()
