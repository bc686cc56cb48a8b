"""Entity resolution: match the same tyre across shops and crawls, even when its SKU or EAN changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, to_json, when

from gleanery.operators.components import connected_components
from gleanery.operators.graphs import add_reverse_links
from gleanery.operators.joins import lookup_join
from gleanery.sources.offers import parse_new_tyre_offers
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize


def assign_identity_groups(offers: DataFrame) -> DataFrame:
    """Return each offer's ``group_id`` (the lowest ``line_id`` in its connected component) and group size.

    Offers are linked transitively by a shared EAN or a shared brand and SKU. The graph's nodes are these
    identifiers rather than offers, so repeated crawls of a product add no extra edges.
    """
    ean_key = when(col("ean") != "", to_json(array("ean")))
    sku_key = when(col("sku") != "", to_json(array("brand", "sku")))
    node_key = coalesce(sku_key, ean_key, col("line_id").cast("string"))
    offer_edges = materialize(
        offers.select(
            "line_id",
            node_key.alias("node"),
            coalesce(ean_key, node_key).alias("other_node"),
        )
    )

    nodes = offer_edges.groupBy("node").agg(
        F.min("line_id").alias("first_line"), count("*").alias("n_lines")
    )
    components = connected_components(
        materialize(
            add_reverse_links(offer_edges.select("node", "other_node").distinct())
        )
    )
    nodes = materialize(nodes.join(components.drop("volume"), "node"))
    groups = nodes.groupBy("label").agg(
        F.min("first_line").alias("group_id"), F.sum("n_lines").alias("n_offers")
    )
    nodes = lookup_join(nodes, groups, ["label"], weight="n_offers")
    nodes = materialize(nodes.select("node", "n_lines", "group_id", "n_offers"))
    return lookup_join(
        offer_edges.drop("other_node"), nodes, ["node"], weight="n_lines"
    ).select("line_id", "group_id", "n_offers")


def offer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored offers that refer to the same tyre.

    Returns each offer's ``line_id``, its group's lowest ``line_id`` as ``group_id``, and the group's ``n_offers``.
    """
    return assign_identity_groups(
        parse_new_tyre_offers(load_table(spark, data_dir, "offer_lines"))
    )
