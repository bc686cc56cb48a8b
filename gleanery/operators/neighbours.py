"""Approximate nearest neighbour search over sets, using Jaccard similarity.

Implements an LSH forest (Bawa, Condie and Ganesan, 2005). Each tree sorts the sets by a few MinHash values, which
places similar sets close together no matter how many share a frequent member. Banded LSH would compare all pairs
in such a bucket. The number of trees is doubled until the result stops improving.

Each tree costs a shuffle, while comparing co-located sets does not. Trees are therefore partitioned into sections of
thousands of sets and all pairs within a section are compared, so few trees are needed. Only sets too large for a
single row are paired with adjacent sets in sort order and compared using joins.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from gleanery.operators.joins import lookup_join
from gleanery.operators.ranking import top_rows
from gleanery.operators.sequences import (
    with_lag_values,
    with_range_blocks,
    with_running_total,
)
from gleanery.shipping import register_pickle_by_value
from gleanery.workspace import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

INITIAL_TREES = 8
TREE_DEPTH = 5
CANDIDATE_WINDOW = 8
MIN_IMPROVEMENT = 0.03

PATH_COLUMNS = [f"min_hash_{level}" for level in range(TREE_DEPTH)]
# Break ties by size: among sets with the same path, the smallest are the most similar.
TREE_ORDER = [*PATH_COLUMNS, "size", "owner"]

# Target number of members per section. Each set counts as at least SET_WEIGHT, which bounds the number of pairs.
SECTION_MEMBERS = 1 << 17
SET_WEIGHT = 16
SET_BATCH_SIZE = 128
# Members that occur in more than 1 / FREQUENT_MEMBER_DIVISOR of a section's sets are counted by matrix multiplication.
FREQUENT_MEMBER_DIVISOR = 32

# Large sets are split into shards of about this many members, so no row or task holds an entire large set.
SHARD_MEMBERS = 4096

# Each set is also hashed into a bitmap of this many 64-bit words.
BITMAP_WORDS = 4


def find_nearest_sets(
    memberships: DataFrame, min_size: int, min_jaccard: float, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows of ``owner``, ``other_owner`` and exact ``jaccard`` per set of at least ``min_size``.

    ``memberships`` must have ``owner`` and ``member`` columns and may contain duplicates.
    """
    members = materialize(
        memberships.select("owner", xxhash64("member").alias("member")).distinct()
    )
    sizes = (
        members.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    n_shards = expr(
        f"shiftleft(1, int(greatest(ceil(log2(size / {SHARD_MEMBERS})), 0)))"
    )
    sizes, metrics = materialize_with_metrics(
        sizes.withColumn("n_shards", n_shards), sharded=expr("any(n_shards > 1)")
    )
    shards = materialize(
        lookup_join(members, sizes, ["owner"], weight="size")
        .groupBy(
            "owner", "size", "n_shards", expr("int(pmod(member, n_shards)) AS shard")
        )
        .agg(collect_list("member").alias("members"))
    )

    small_sets = shards.filter("n_shards = 1")
    nearest = _search_lsh_forest(
        lambda trees: _nearest_by_section(small_sets, trees, min_jaccard, limit),
        min_jaccard,
        limit,
    )
    if not metrics["sharded"]:
        return nearest
    # Sets below this size cannot reach min_jaccard with a multi-shard set.
    large_sets = shards.filter(col("size") >= min_jaccard * SHARD_MEMBERS)
    nearest_large = _search_lsh_forest(
        lambda trees: _score_candidates(
            _generate_candidate_pairs(large_sets, trees, min_jaccard), large_sets
        ),
        min_jaccard,
        limit,
    )
    return _top_neighbours(nearest.union(nearest_large), limit)


def _top_neighbours(pairs: DataFrame, limit: int) -> DataFrame:
    return top_rows(
        pairs.distinct(), ["owner"], [desc("jaccard"), "other_owner"], limit
    ).drop("rank_no")


def _search_lsh_forest(
    search_fn: Callable[[range], DataFrame], min_jaccard: float, limit: int
) -> DataFrame:
    """Return each set's top pairs from ``search_fn``, doubling the number of trees until total similarity plateaus."""
    nearest = None
    total_jaccard = 0.0
    trees = range(INITIAL_TREES)
    while True:
        matches = search_fn(trees).filter(col("jaccard") >= min_jaccard)
        top_pairs = _top_neighbours(
            matches if nearest is None else matches.union(nearest), limit
        )
        nearest, metrics = materialize_with_metrics(
            top_pairs, total=zeroifnull(F.sum("jaccard"))
        )
        if trees.start and metrics["total"] <= total_jaccard * (1 + MIN_IMPROVEMENT):
            return nearest
        total_jaccard = metrics["total"]
        trees = range(trees.stop, 2 * trees.stop)


def _compute_tree_paths(
    shards: DataFrame, trees: range, *extra_aggs: Column
) -> DataFrame:
    """Compute each set's `PATH_COLUMNS` for each ``tree``, plus any extra aggregates over its members."""
    min_hashes = (
        expr(f"min(xxhash64(member, tree, {level})) AS {name}")
        for level, name in enumerate(PATH_COLUMNS)
    )
    return (
        shards.withColumn("tree", explode(sequence(lit(trees[0]), lit(trees[-1]))))
        .withColumn("member", explode("members"))
        .groupBy("tree", "owner", "size", "n_shards")
        .agg(*min_hashes, *extra_aggs)
    )


def _nearest_by_section(
    sets: DataFrame, trees: range, min_jaccard: float, limit: int
) -> DataFrame:
    """Find the nearest neighbours of each single-shard set within its section of each tree."""
    ranked = with_running_total(
        _compute_tree_paths(sets, trees),
        ["tree"],
        TREE_ORDER,
        greatest("size", lit(SET_WEIGHT)),
    )
    section_key = struct(
        "tree", expr(f"running_total div {SECTION_MEMBERS} AS section")
    )
    assignments = ranked.groupBy("owner").agg(collect_list(section_key).alias("places"))
    owner_type = sets.schema["owner"].dataType.simpleString()
    return (
        sets.join(assignments.hint("merge"), "owner")
        .select("owner", "members", inline("places"))
        .groupBy("tree", "section")
        .applyInArrow(
            lambda section: _nearest_within_section(section, min_jaccard, limit),
            f"owner {owner_type}, other_owner {owner_type}, jaccard double",
        )
    )


def _nearest_within_section(
    section: pa.Table, min_jaccard: float, limit: int
) -> pa.Table:
    """Find the exact nearest neighbours of each set in a section, breaking ties by lowest owner."""
    section = section.sort_by("owner")
    members = section["members"].combine_chunks()
    sizes = members.value_lengths().to_numpy()
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for set_ids, intersection_sizes in _iter_intersection_sizes(
        members.flatten().to_numpy(), sizes
    ):
        rows = np.arange(len(set_ids))
        # This ratio is monotonic in the Jaccard index, so it gives the same ranking.
        similarity = intersection_sizes / (sizes[set_ids, None] + sizes)
        similarity[rows, set_ids] = -1
        for _ in range(min(limit, len(sizes) - 1)):
            neighbour_ids = similarity.argmax(axis=1)
            similarity[rows, neighbour_ids] = -1
            n_shared = intersection_sizes[rows, neighbour_ids].astype(int)
            jaccard = n_shared / (sizes[set_ids] + sizes[neighbour_ids] - n_shared)
            matches.append(
                [
                    column[jaccard >= min_jaccard]
                    for column in (set_ids, neighbour_ids, jaccard)
                ]
            )
    set_ids, neighbour_ids, jaccard = map(np.concatenate, zip(*matches))
    owners = section["owner"]
    return pa.table(
        {
            "owner": owners.take(set_ids),
            "other_owner": owners.take(neighbour_ids),
            "jaccard": jaccard,
        }
    )


def _iter_intersection_sizes(
    members: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of set indices and their intersection sizes with every set, given the flattened ``members``."""
    n_sets = len(sizes)
    set_ids = np.repeat(np.arange(n_sets), sizes)
    _, members, counts = np.unique(members, return_inverse=True, return_counts=True)
    postings = set_ids[np.argsort(members)]
    posting_ends = np.cumsum(counts)

    is_frequent = counts * FREQUENT_MEMBER_DIVISOR > n_sets
    frequent_mask = is_frequent[members]
    matrix = np.zeros((n_sets, is_frequent.sum()), np.float32)
    matrix[
        set_ids[frequent_mask], np.cumsum(is_frequent)[members[frequent_mask]] - 1
    ] = 1
    set_ids = set_ids[~frequent_mask]
    members = members[~frequent_mask]

    for start in range(0, n_sets, SET_BATCH_SIZE):
        batch_ids = np.arange(start, min(start + SET_BATCH_SIZE, n_sets))
        intersection_sizes = matrix[batch_ids] @ matrix.T
        batch_slice = slice(*np.searchsorted(set_ids, [start, start + SET_BATCH_SIZE]))
        lengths = counts[members[batch_slice]]
        offsets = np.repeat(
            posting_ends[members[batch_slice]] - np.cumsum(lengths), lengths
        )
        other_ids = postings[offsets + np.arange(len(offsets))]
        np.add.at(
            intersection_sizes.reshape(-1),
            np.repeat(set_ids[batch_slice] - start, lengths) * n_sets + other_ids,
            np.float32(1),
        )
        yield batch_ids, intersection_sizes


def _generate_candidate_pairs(
    shards: DataFrame, trees: range, min_jaccard: float
) -> DataFrame:
    """Return distinct pairs of sets that are close in any tree's sort order and could reach ``min_jaccard``."""
    bit = "shiftleft(1L, int(shiftright(member, 32) & 63))"
    word_index = f"pmod(shiftright(member, 38), {BITMAP_WORDS})"
    words = ", ".join(
        f"bit_or(if({word_index} = {word}, {bit}, 0)) AS word_{word}"
        for word in range(BITMAP_WORDS)
    )
    leaves = _compute_tree_paths(
        shards, trees, expr(f"struct(owner, size, n_shards, {words}) AS a")
    )
    blocks = with_range_blocks(leaves, ["tree", *TREE_ORDER])
    lagged = with_lag_values(
        blocks, ["tree"], TREE_ORDER, col("block"), col("a"), CANDIDATE_WINDOW
    )

    # Each differing bit implies at least one unshared member, giving a lower bound on the symmetric difference.
    differing_bits = " + ".join(
        f"bit_count(a.word_{word} ^ b.word_{word})" for word in range(BITMAP_WORDS)
    )
    min_difference = f"greatest({differing_bits}, abs(a.size - b.size))"
    return (
        lagged.select("a", explode("previous").alias("b"))
        .filter(
            expr(
                f"(a.size + b.size - {min_difference}) / (a.size + b.size + {min_difference})"
            )
            >= min_jaccard
        )
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .selectExpr(
            "a.owner",
            "a.n_shards",
            "b.owner AS other_owner",
            "b.n_shards AS other_shards",
            "a.size + b.size AS sizes",
        )
        .distinct()
    )


def _score_candidates(candidates: DataFrame, shards: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair and return it in both directions.

    Shard counts are powers of two, so each shard of the larger set joins to exactly one shard of the smaller.
    """
    shards = shards.select("owner", "shard", "members")
    intersection_size = F.sum(size(array_intersect("members", "other_members")))
    return (
        candidates.withColumn(
            "part", expr("explode(sequence(0, greatest(n_shards, other_shards) - 1))")
        )
        .withColumns(
            {
                "shard": expr("part % n_shards"),
                "other_shard": expr("part % other_shards"),
            }
        )
        .join(shards, ["owner", "shard"])
        .join(
            shards.toDF("other_owner", "other_shard", "other_members"),
            ["other_owner", "other_shard"],
        )
        .groupBy("owner", "other_owner", "sizes")
        .agg((intersection_size / (col("sizes") - intersection_size)).alias("jaccard"))
        .selectExpr(
            "stack(2, owner, other_owner, other_owner, owner) AS (owner, other_owner)",
            "jaccard",
        )
    )
