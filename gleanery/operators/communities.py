"""Modularity-based detection of connected communities in a weighted, undirected graph.

Communities are first merged agglomeratively by link significance, then refined by local moves of individual nodes
(Noack and Rotta, 2009). Nodes are updated synchronously in each pass. Weights are integers and ties and random
choices are resolved by hashing, so the result does not depend on partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gleanery.operators.components import connected_components
from gleanery.operators.graphs import join_node_attributes, contract, compose_labels
from gleanery.operators.joins import HotKeys, lazy_hot_keys, lookup_join, repeated_joins
from gleanery.workspace import materialize, materialize_with_metrics

# A phase stops once all its candidate changes combined would improve modularity by less than this fraction.
MIN_IMPROVEMENT = 0.02

# Simultaneous moves can cancel each other's gains, so refinement also stops after this many sweeps without improvement.
MAX_IDLE_SWEEPS = 2
MAX_SWEEPS = 1000


def find_communities(links: DataFrame) -> DataFrame:
    """Return a community label for each node. ``links`` must be materialized and have a ``weight`` column."""
    total = float(links.select(F.sum("weight")).first()[0] or 1)
    labels = _merge_communities(links, total)
    refined = _move_nodes(links, labels, total)
    if refined is labels:
        return labels
    # Moving a node may have disconnected its former community.
    components = connected_components(_intra_community_links(links, refined))
    return compose_labels(
        components, [_merge_communities(_contract(links, components), total)]
    )


def _contract(links: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(
        contract(links, labels)
        .groupBy("node", "other_node")
        .agg(F.sum("weight").alias("weight"))
    )


def _intra_community_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the links within communities. All other links become self-loops, so that no node is dropped."""
    labelled = join_node_attributes(links, labels)
    return materialize(
        labelled.selectExpr(
            "node", "if(label = other_label, other_node, node) AS other_node"
        )
    )


def _random_bit(node: str, seed: int) -> Column:
    return xxhash64(lit(seed), node) > 0


def _merge_communities(links: DataFrame, total: float) -> DataFrame:
    """Repeatedly merge adjacent nodes while modularity improves enough. Return the labels of the original nodes."""
    levels = []
    while True:
        proposals, _, should_continue = _assess(_propose_merges(links, total))
        if not should_continue:
            levels.append(proposals.selectExpr("node", "node AS label", "volume"))
            return compose_labels(levels[0], levels[1:-1])
        levels.append(materialize(_accept_merges(proposals, len(levels))))
        links = _contract(links, levels[-1])


def _assess(options: DataFrame) -> tuple[DataFrame, float, bool]:
    """Return the materialized ``options``, the current ``quality`` and whether the ``gain`` justifies another pass.

    Both metrics are modularity times the total volume. They are summed as decimals so the sums are order-independent.
    """
    sums = {
        name: F.sum(col(name).cast("decimal(28,4)")).cast("double")
        for name in ("quality", "gain")
    }
    options, metrics = materialize_with_metrics(options, **sums)
    quality = metrics["quality"] or 0.0
    gain = metrics["gain"] or 0.0
    return options, quality, gain > max(0.0, MIN_IMPROVEMENT * quality)


def _propose_merges(links: DataFrame, total: float) -> DataFrame:
    """Set each node's ``target`` to its most significant neighbour, if that is larger and merging improves modularity."""
    is_self_loop = col("node") == col("other_node")
    expected_weight = col("volume").cast("double") * col("other_volume") / total
    gain = when(
        ~is_self_loop & (col("weight") > expected_weight),
        col("weight") - expected_weight,
    )
    # Both endpoints rank a link identically, so the globally best link is always proposed.
    tiebreaker = xxhash64(least("node", "other_node"), greatest("node", "other_node"))
    larger_neighbour = expr(
        "if((other_volume, other_node) > (volume, node), other_node, NULL)"
    )
    candidate = when(
        gain.isNotNull(),
        struct(
            gain / sqrt(expected_weight), tiebreaker, larger_neighbour.alias("target")
        ),
    )
    internal_weight = F.sum(when(is_self_loop, col("weight")).otherwise(0))
    return (
        join_node_attributes(
            links, links.groupBy("node").agg(F.sum("weight").alias("volume"))
        )
        .groupBy("node", "volume")
        .agg(
            F.max(candidate)["target"].alias("target"),
            F.sum(gain).alias("gain"),
            (internal_weight - F.pow("volume", 2) / total).alias("quality"),
        )
    )


def _accept_merges(proposals: DataFrame, seed: int) -> DataFrame:
    """Merge nodes only into targets that keep their own label, so that every community stays connected.

    A target keeps its label if it proposed no merge. Long proposal chains are broken by randomly fixing further nodes.
    """
    targets = proposals.select("node", "target")
    hot_nodes = lazy_hot_keys(proposals, ["node"], "volume")
    chain = proposals.select("node", "volume", "target")
    chain = lookup_join(
        chain, targets.toDF("target", "second"), ["target"], "left", hot=hot_nodes
    )
    chain = lookup_join(
        chain, targets.toDF("second", "third"), ["second"], "left", hot=hot_nodes
    )
    is_random_merge = (
        col("third").isNotNull()
        & _random_bit("target", seed)
        & ~_random_bit("node", seed)
    )
    accepted_target = when(col("second").isNull() | is_random_merge, col("target"))
    return chain.select(
        "node", coalesce(accepted_target, "node").alias("label"), "volume"
    )


def _move_nodes(links: DataFrame, labels: DataFrame, total: float) -> DataFrame:
    """Move half of the nodes per sweep to their best neighbouring community. Return the best labels found."""
    hot_nodes = lazy_hot_keys(labels, ["node"], "volume")
    hot_labels = lazy_hot_keys(
        labels.groupBy("label").agg(F.sum("volume").alias("volume")),
        ["label"],
        "volume",
    )
    best_labels = labels
    best_quality = -total
    best_sweep = 0
    with repeated_joins(links, ["other_node"], hot_nodes) as join_links:
        for sweep in range(MAX_SWEEPS):
            moves, quality, should_continue = _assess(
                _find_best_moves(join_links, labels, total, hot_nodes, hot_labels)
            )
            if quality > best_quality:
                best_labels, best_quality, best_sweep = labels, quality, sweep
            if not should_continue or sweep - best_sweep >= MAX_IDLE_SWEEPS:
                return best_labels
            is_active = _random_bit("node", sweep // 2) == bool(sweep % 2)
            label = when(is_active, col("target")).otherwise(col("label"))
            labels = moves.select("node", label.alias("label"), "volume")
    raise RuntimeError(f"the communities did not settle in {MAX_SWEEPS} sweeps")


def _find_best_moves(
    join_links: Callable[[DataFrame], DataFrame],
    labels: DataFrame,
    total: float,
    hot_nodes: HotKeys,
    hot_labels: HotKeys,
) -> DataFrame:
    """Set each node's ``target`` to the community with the highest modularity gain, or to its own if no move helps."""
    neighbour_labels = labels.toDF("other_node", "community", "other_volume")
    current_communities = labels.selectExpr(
        "node", "label AS community", "0L AS weight"
    )
    candidates = (
        join_links(neighbour_labels)
        .select(current_communities.columns)
        .union(current_communities)
    )
    candidates = candidates.groupBy("node", "community").agg(
        F.sum("weight").alias("weight")
    )
    community_volumes = neighbour_labels.groupBy("community").agg(
        F.sum("other_volume").alias("community_volume")
    )
    candidates = lookup_join(
        candidates, community_volumes, ["community"], hot=hot_labels
    )
    candidates = lookup_join(candidates, labels, ["node"], hot=hot_nodes)

    is_current = col("label") == col("community")
    volume_without_node = col("community_volume") - when(
        is_current, col("volume")
    ).otherwise(0)
    score = col("weight") - col("volume").cast("double") * volume_without_node / total
    current_score = F.max(when(is_current, score))
    return candidates.groupBy("node", "label", "volume").agg(
        F.max(struct(score, is_current, "community"))["community"].alias("target"),
        (2 * (F.max(score) - current_score)).alias("gain"),
        (current_score - F.pow("volume", 2) / total).alias("quality"),
    )
