"""Co-occurrence counting and frequent itemset mining over baskets of items, such as the hashtags of a tweet."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from gleanery.operators.joins import lookup_join
from gleanery.workspace import materialize, materialize_with_count

TILE_ITEMS = 32

# Above this size, looking up basket membership is cheaper than enumerating the basket's pairs.
LARGE_BASKET_ITEMS = 1000


def explode_item_pairs(
    df: DataFrame, items: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``group_cols`` and ``item_a <= item_b`` for every pair of positions in each array, with a weight ``n``.

    Each array is sorted and split into chunks of `TILE_ITEMS`, and each pair of chunks forms a tile. One shuffle merges
    identical tiles and distributes those of long arrays, so that no row explodes into more than one tile of pairs.
    """
    last_chunk_index = ((F.size("items") - 1) / TILE_ITEMS).cast("int")

    def get_chunk(index_col: str) -> Column:
        return F.slice("items", col(index_col) * TILE_ITEMS + 1, TILE_ITEMS)

    tiles = (
        df.filter(F.size(items) >= 2)
        .select(*group_cols, sort_array(items).alias("items"))
        .withColumn("low", explode(sequence(lit(0), last_chunk_index)))
        .withColumn("high", explode(sequence("low", last_chunk_index)))
        .groupBy(
            *group_cols,
            get_chunk("low").alias("lows"),
            when(col("high") > col("low"), get_chunk("high")).alias("highs"),
        )
        .agg(count("*").alias("n"))
    )
    paired_items = coalesce("highs", F.slice("lows", col("position") + 2, TILE_ITEMS))
    exploded = tiles.select("*", posexplode("lows").alias("position", "item_a"))
    return exploded.select(
        *group_cols, "item_a", explode(paired_items).alias("item_b"), "n"
    )


def count_item_pairs(df: DataFrame, items: Column, min_count: int = 1) -> DataFrame:
    """Return pairs ``item_a <= item_b`` and their co-occurrence count ``n``. A repeated item pairs with itself."""
    counts = (
        explode_item_pairs(df, items)
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def frequent_pairs(memberships: DataFrame, min_count: int) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in ``n >= min_count`` baskets.

    ``memberships`` must be materialized and have distinct (``basket``, ``item``) rows. Infrequent items are pruned
    first. The ``min_count - 1`` largest baskets cannot make a pair frequent on their own, so those above
    `LARGE_BASKET_ITEMS` generate no candidates and only add to the counts of pairs from other baskets.
    """
    basket_sizes = (
        memberships.groupBy("basket").count().filter(col("count") > LARGE_BASKET_ITEMS)
    )
    large_baskets = [
        row.basket for row in basket_sizes.orderBy(desc("count")).take(min_count - 1)
    ]
    frequent_items = (
        memberships.groupBy("item").count().filter(col("count") >= min_count)
    )
    pruned = lookup_join(
        memberships.filter(~col("basket").isin(large_baskets)),
        frequent_items,
        ["item"],
        "left_semi",
        weight="count",
    )
    baskets = pruned.groupBy("basket").agg(collect_list("item").alias("items"))
    pairs = count_item_pairs(baskets, col("items"), min_count - len(large_baskets))
    if not large_baskets:
        return pairs

    item_large_baskets = collect_list(
        when(col("basket").isin(large_baskets), col("basket"))
    )
    item_stats = materialize(
        memberships.groupBy("item").agg(item_large_baskets, count("*"))
    )
    for side in "ab":
        lookup = item_stats.toDF(f"item_{side}", f"giants_{side}", f"count_{side}")
        pairs = lookup_join(pairs, lookup, [f"item_{side}"], weight=f"count_{side}")
    totals = pairs.selectExpr(
        "item_a", "item_b", "n + size(array_intersect(giants_a, giants_b)) AS n"
    )
    return totals.filter(col("n") >= min_count)


def frequent_itemsets(
    memberships: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the sorted ``items`` of each itemset of size 2 to ``max_size`` with support ``n >= min_count``.

    ``memberships`` must have distinct (``basket``, ``item``) rows. Uses AprioriTid (Agrawal and Srikant, 1994):
    candidates are generated per basket, by joining two of its frequent itemsets that differ only in their last item.
    A basket with hundreds of infrequent items therefore adds almost no work.
    """
    basket_itemsets = memberships.select("basket", array("item").alias("items"))
    levels = []
    for size in range(1, max_size + 1):
        counts = basket_itemsets.groupBy("items").agg(count("*").alias("n"))
        frequent, n_frequent = materialize_with_count(
            counts.filter(col("n") >= min_count)
        )
        levels.append(frequent)
        if size == max_size or n_frequent <= size:
            break
        prefix_groups = (
            lookup_join(basket_itemsets, frequent, ["items"], "left_semi", weight="n")
            .groupBy("basket", F.slice("items", 1, size - 1).alias("stem"))
            .agg(collect_list(element_at("items", size)).alias("endings"))
        )
        candidates = explode_item_pairs(
            prefix_groups, col("endings"), ["basket", "stem"]
        )
        basket_itemsets = candidates.select(
            "basket", concat("stem", array("item_a", "item_b")).alias("items")
        )
        if size + 1 < max_size:
            basket_itemsets = materialize(basket_itemsets)
    return reduce(DataFrame.unionByName, levels).filter(F.size("items") >= 2)
