"""Connected components and shortest paths in undirected graphs. See `gleanery.operators.graphs` for the schemas."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from gleanery.operators.graphs import contract, compose_labels
from gleanery.operators.joins import lazy_hot_keys, lookup_join
from gleanery.workspace import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its connected component. ``edges`` must be materialized; isolated nodes need a self-loop.

    Uses Boruvka-style randomised contraction. In each iteration, every node picks a nearby representative, and nodes
    with the same representative are merged. A star collapses in one iteration and a chain roughly halves, so the
    number of iterations is logarithmic and each processes less data than the last.
    """
    edges = edges.select("node", "other_node")
    mappings, n_edges = [], None
    while n_edges != 0:
        labels = materialize(_pick_local_representatives(edges, seed=len(mappings)))
        edges, n_edges = materialize_with_count(
            contract(edges, labels).filter("node != other_node").distinct()
        )
        mappings.append(labels)
    return compose_labels(mappings[0], mappings[1:])


def _pick_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-hash neighbour or that neighbour's own pick, whichever has the lower hash."""
    candidate = struct(
        xxhash64(lit(seed), "other_node").alias("hash"), col("other_node").alias("node")
    )
    picks = edges.groupBy("node").agg(
        F.min(candidate).alias("pick"), count("*").alias("volume")
    )
    next_picks = picks.toDF("picked", "next_pick", "picked_volume")
    paths = lookup_join(
        picks.withColumn("picked", col("pick.node")),
        next_picks,
        ["picked"],
        weight="picked_volume",
    )
    return paths.select(
        "node", least("pick", "next_pick")["node"].alias("label"), "volume"
    )


def shortest_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, its minimum ``hops`` and its lowest predecessor (``via``).

    Uses breadth-first search. Neighbours of the frontier can only be in the previous, current or next layer, so
    the anti join checks just the last two layers instead of all visited nodes.
    """
    null_node = lit(None).cast(sources.schema["node"].dataType)
    frontier, size = materialize_with_count(
        sources.select("node", lit(0).alias("hops"), null_node.alias("via"))
    )
    layers = [frontier]
    hot_nodes = lazy_hot_keys(edges, ["node"])
    while size:
        neighbours = (
            lookup_join(
                edges, frontier.select("node"), ["node"], "left_semi", hot=hot_nodes
            )
            .groupBy(col("other_node").alias("node"))
            .agg(lit(len(layers)).alias("hops"), F.min("node").alias("via"))
        )
        visited = reduce(DataFrame.union, layers[-2:])
        frontier, size = materialize_with_count(
            neighbours.join(visited, "node", "left_anti")
        )
        layers.append(frontier)
    return reduce(DataFrame.union, layers)
