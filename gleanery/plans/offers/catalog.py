"""Maintain a catalogue of each shop's current offer for each SKU.

Merging is idempotent for every column except the crawl count. To avoid double counting, new crawl timestamps
are first appended to a history table as a numbered batch, and the catalogue counts only unprocessed batches.
A merge reads only the history in its own time range and can be rerun safely if interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gleanery.operators.ranking import greatest_row
from gleanery.sinks.folders import BatchTable, SnapshotTable
from gleanery.sinks.quarantine import append_to_quarantine, split_rejects
from gleanery.sources.offers import comparable_columns, is_new_tyre, parse_offers
from gleanery.sources.tables import load_table
from gleanery.workspace import output_folder, run_concurrently

ARTICLE_KEY = ["shop", "sku"]
CRAWL_KEY = ["crawled_at", *ARTICLE_KEY]
DETAIL_COLUMNS = ["ean", "brand", "price"]


def catalog_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the catalogue table, which has one row per shop and SKU."""
    return SnapshotTable(spark, f"{target}/catalog", _get_latest_offers)


def _get_latest_offers(offers: DataFrame) -> DataFrame:
    aggregations = {"first_seen": F.min("first_seen"), "n_crawls": F.sum("n_crawls")}
    return greatest_row(offers, ARTICLE_KEY, ["last_seen", "line_id"], **aggregations)


def _to_catalog_rows(offers: DataFrame, n_crawls: int) -> DataFrame:
    crawl_exprs = [
        "crawled_at AS first_seen",
        "crawled_at AS last_seen",
        f"{n_crawls}L AS n_crawls",
    ]
    return offers.selectExpr(*ARTICLE_KEY, "line_id", *DETAIL_COLUMNS, *crawl_exprs)


def merge_crawls(lines: DataFrame, target: str) -> SnapshotTable:
    """Upsert offer lines into the `catalog_table`, keeping the latest crawl regardless of merge order."""
    spark = lines.sparkSession
    parsed = (
        parse_offers(lines)
        .filter(col("reason").isNotNull() | is_new_tyre())
        .withColumns(comparable_columns())
    )
    offers, rejects = split_rejects(
        parsed.select(*lines.columns, "reason", "sku", *DETAIL_COLUMNS), lines.columns
    )
    offers = offers.filter("sku != ''")

    crawls = BatchTable(spark, f"{target}/crawls")
    catalog = catalog_table(spark, target)
    run_concurrently(
        spark,
        lambda: crawls.append(
            crawls.absent(
                greatest_row(offers, CRAWL_KEY, ["line_id"]), CRAWL_KEY, "crawled_at"
            )
        ),
        lambda: append_to_quarantine(rejects, target, "catalog", "crawled_at"),
    )
    pending_crawls = crawls.read(after=catalog.last_batch())
    changes = _to_catalog_rows(offers, n_crawls=0).unionByName(
        _to_catalog_rows(pending_crawls, n_crawls=1)
    )
    catalog.merge(changes, crawls.last_batch())
    return catalog


def offer_catalog_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the stored offers of both shops into a catalogue of each SKU's current offer.

    Returns each ``shop`` and ``sku`` with the ``ean``, ``brand`` and ``price`` of its latest crawl, ``first_seen``,
    ``last_seen`` and ``n_crawls``.
    """
    catalog = merge_crawls(
        load_table(spark, data_dir, "offer_lines"), output_folder(spark, target)
    )
    return catalog.publish().drop("line_id")
