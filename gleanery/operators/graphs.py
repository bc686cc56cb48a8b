"""Shared helpers for the graph operators.

*Edges* (links) have the columns ``node`` and ``other_node``; an undirected edge is stored in both directions. *Labels*
have the columns ``node``, ``label`` and ``volume``: the node's degree, or its weighted degree if edges have weights.
All joins on a node use `lookup_join`, since one node may have most of the edges. ``volume`` identifies these hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gleanery.operators.joins import fits_broadcast, lazy_hot_keys, lookup_join
from gleanery.workspace import materialize


def add_reverse_links(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    both_directions = "inline(array(struct(node, other_node), struct(other_node AS node, node AS other_node)))"
    return edges.selectExpr(both_directions, *edges.drop("node", "other_node").columns)


def join_node_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes``, which must include ``volume``, to both endpoints. Target node columns are prefixed ``other_``."""
    other_nodes = nodes.toDF(*(f"other_{name}" for name in nodes.columns))
    hot_nodes = lazy_hot_keys(nodes, ["node"], "volume")
    return lookup_join(
        lookup_join(edges, nodes, ["node"], hot=hot_nodes),
        other_nodes,
        ["other_node"],
        hot=hot_nodes,
    )


def contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their materialized labels, keeping self-loops and duplicate edges."""
    attribute_cols = edges.drop("node", "other_node").columns
    return join_node_attributes(edges, labels).selectExpr(
        "label AS node", "other_label AS other_node", *attribute_cols
    )


def compose_labels(labels: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Apply label mappings in order. Each mapping must cover all nodes that the later ones reference.

    If all mappings can be broadcast, they are applied in one pass. Otherwise the later, smaller ones are composed first.
    """
    if not mappings:
        return labels
    if not all(map(fits_broadcast, mappings)):
        mappings = [compose_labels(mappings[0], mappings[1:])]
    for mapping in mappings:
        joined = lookup_join(
            labels,
            mapping.selectExpr("node AS label", "label AS next_label"),
            ["label"],
            "left",
        )
        labels = joined.selectExpr(
            "node", "coalesce(next_label, label) AS label", "volume"
        )
    return materialize(labels)


def with_group_stats(labels: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``node``, its label's ``lowest`` node and ``n_nodes``, and ``extra_cols``. Requires materialized labels."""
    group_stats = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("n_nodes")
    )
    return lookup_join(labels, group_stats, ["label"], weight="n_nodes").select(
        "node", "lowest", "n_nodes", *extra_cols
    )
