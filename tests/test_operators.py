"""Test the generic operators against plain Python reference implementations on skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, count, floor, spark_partition_id

from gleanery.operators.baskets import (
    LARGE_BASKET_ITEMS,
    TILE_ITEMS,
    frequent_pairs,
    frequent_itemsets,
    count_item_pairs,
)
from gleanery.operators.facets import value_counts
from gleanery.operators.joins import lazy_hot_keys, lookup_join, repeated_joins
from gleanery.operators.medians import exact_medians
from gleanery.operators.ranking import greatest_row, top_rows
from gleanery.operators.regression import with_fitted_values
from gleanery.operators.sequences import runs, with_lag_values, with_running_total
from gleanery.operators.skew import reduce_hot_keys
from gleanery.workspace import materialize, estimate_size_bytes, session_setting
from tests.support import assert_rows, create_dataframe, physical_plan


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def times_by_key(chance) -> dict[int, list[int]]:
    return {
        key: sorted(chance.sample(range(1000), size))
        for key, size in enumerate([600, 40, 3, 2, 1])
    }


def _create_key_time_df(spark, times_by_key):
    return create_dataframe(
        spark,
        [(key, time) for key, times in times_by_key.items() for time in times],
        "key int, time int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, chance, how):
    rows = [
        (chance.choice([0, 0, None, chance.randrange(40)]), row_id)
        for row_id in range(500)
    ]
    rows = create_dataframe(spark, rows, "key int, number int")
    lookup_df = materialize(
        create_dataframe(
            spark, [(key, -key) for key in [0, *range(20)]], "key int, value int"
        )
    )
    assert_rows(
        lookup_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    df = spark.range(60_000, numPartitions=32).selectExpr("id div 59999 AS key")
    joined_df = lookup_join(
        df, materialize(df.groupBy("key").count()), ["key"], weight="count"
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 30_000
    )


def test_repeated_joins_do_not_reshuffle_input(spark, as_if_large):
    df = materialize(spark.range(1000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id"))
    lookup_df = materialize(spark.range(50).toDF("key"))
    with repeated_joins(df, ["key"], lazy_hot_keys(df, ["key"])) as join:
        assert physical_plan(join(lookup_df)).count("ENSURE_REQUIREMENTS") == 1
        assert_rows(join(lookup_df), df.join(lookup_df, "key"))


def test_repeated_joins_skip_broadcast_when_input_is_near_threshold(spark):
    df = materialize(spark.range(1000).selectExpr("id % 100 AS key", "id"))
    lookup_df = materialize(spark.range(50).toDF("key"))
    expected = df.join(lookup_df, "key").collect()
    with (
        session_setting(
            spark,
            "spark.sql.autoBroadcastJoinThreshold",
            str(2 * estimate_size_bytes(df)),
        ),
        repeated_joins(df, ["key"], lazy_hot_keys(df, ["key"])) as join,
    ):
        joined_df = join(lookup_df)
        assert sorted(joined_df.collect()) == sorted(expected)
        assert "Broadcast" not in physical_plan(joined_df)


@pytest.mark.parametrize("weight", [None, "count"])
def test_lookup_join_spreads_hot_key_when_broadcast_is_disabled(
    spark, as_if_large, weight
):
    df = spark.range(60_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    joined_df = lookup_join(
        df, materialize(df.groupBy("key").count()), ["key"], weight=weight
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 3
    assert "Broadcast" not in physical_plan(joined_df)


def test_value_counts(spark):
    df = create_dataframe(
        spark,
        [(value,) for value in ["abc", "abc", "en", "en", "", "", None, None, "once"]],
        "value string",
    )
    assert_rows(value_counts(df, "value", min_count=2, min_length=3), [("abc", 2)])
    assert_rows(
        value_counts(df, "value"),
        [("abc", 2), ("en", 2), ("", 2), (None, 2), ("once", 1)],
    )


def test_greatest_row_takes_all_columns_from_one_row(spark):
    rows = [
        (1, 5, "z", "old"),
        (1, 6, None, "z"),
        (1, 6, "a", None),
        (1, None, "z", "z"),
        (None, None, None, None),
    ]
    rows = create_dataframe(spark, rows, "key int, time int, a string, b string")
    assert_rows(
        greatest_row(rows, ["key"], ["time"], n=count("*")),
        [(1, 6, "a", None, 4), (*[None] * 4, 1)],
    )


def test_top_rows_applies_limit_before_shuffle(spark, times_by_key):
    top_df = top_rows(_create_key_time_df(spark, times_by_key), ["key"], ["time"], 2)
    expected = [
        (key, time, rank)
        for key, times in times_by_key.items()
        for rank, time in enumerate(times[:2], 1)
    ]
    assert_rows(top_df, expected)
    assert "row_number(), 2, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("hot_key", [-1, None])
def test_reduces_hot_keys_and_leaves_most_other_keys_unchanged(spark, hot_key):
    df = create_dataframe(
        spark, [(hot_key,)] * 2500 + [(key,) for key in range(5000)] * 2, "key int"
    )
    counts_by_key = dict(
        reduce_hot_keys(df, ["key"], lambda hot_df: hot_df.distinct())
        .groupBy("key")
        .count()
        .collect()
    )
    assert counts_by_key.keys() == {hot_key, *range(5000)}
    assert counts_by_key[hot_key] == 1 and sum(counts_by_key.values()) > 9900


@pytest.mark.parametrize("depth", [1, 5])
def test_lag_values_cross_block_boundaries(spark, as_if_large, times_by_key, depth):
    time = col("time")
    result_df = with_lag_values(
        _create_key_time_df(spark, times_by_key),
        ["key"],
        ["time"],
        floor(time / 25),
        time,
        depth,
    )
    expected = [
        (
            key,
            time,
            [
                times[position - lag] if lag <= position else None
                for lag in range(1, depth + 1)
            ],
        )
        for key, times in times_by_key.items()
        for position, time in enumerate(times)
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("share_of_starts", [0.01, 0.4])
def test_runs_cross_block_boundaries(
    spark, as_if_large, times_by_key, chance, share_of_starts
):
    rows, expected = [], []
    for key, times in times_by_key.items():
        for time in times:
            is_run_start = time == times[0] or chance.random() < share_of_starts
            rows.append((key, time, is_run_start))
            _, start, _, length = (
                (key, time, time, 0) if is_run_start else expected.pop()
            )
            expected.append((key, start, time, length + 1))
    rows = create_dataframe(spark, rows, "key int, time int, starts boolean")
    assert_rows(
        runs(rows, ["key"], "time", floor(col("time") / 25), col("starts")), expected
    )


def test_running_totals(spark, as_if_large, times_by_key):
    result_df = with_running_total(
        _create_key_time_df(spark, times_by_key), ["key"], ["time"], col("time")
    )
    expected = [
        (key, time, running_total, sum(times))
        for key, times in times_by_key.items()
        for time, running_total in zip(times, accumulate(times))
    ]
    assert_rows(result_df, expected)


def test_exact_medians(spark, as_if_large, chance):
    groups = {
        size: [float(chance.randrange(1 + size // 2)) for _ in range(size)]
        for size in [*range(1, 30), 2000]
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_rows(
        exact_medians(
            create_dataframe(spark, rows, "key int, value double"), ["key"], "value"
        ),
        expected,
    )


def test_count_item_pairs_handles_arrays_of_any_length(spark, chance):
    lengths = [0, 1, 2, 2, 3, TILE_ITEMS, TILE_ITEMS + 1, 2 * TILE_ITEMS, 200]
    item_lists = [chance.choices(range(50), k=length) for length in lengths] + [
        [1] * 100
    ]
    expected = Counter(
        pair for items in item_lists for pair in combinations(sorted(items), 2)
    )
    df = create_dataframe(
        spark, [(items,) for items in [*item_lists, None]], "items array<int>"
    )
    assert_rows(
        count_item_pairs(df, col("items")), [(*pair, n) for pair, n in expected.items()]
    )


@pytest.mark.parametrize("n_giants", [0, 1, 3])
def test_frequent_pairs_does_not_truncate_large_baskets(spark, chance, n_giants):
    baskets = [chance.sample(range(40), chance.randrange(1, 6)) for _ in range(100)]
    for i in range(1, n_giants + 1):
        baskets.append(
            [
                *chance.sample(range(40), 30),
                *range(i * LARGE_BASKET_ITEMS, (i + 1) * LARGE_BASKET_ITEMS),
            ]
        )
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = frequent_pairs(
        materialize(create_dataframe(spark, rows, "basket int, item int")), min_count=3
    )
    assert_rows(result_df, [(*pair, n) for pair, n in counts.items() if n >= 3])


def test_frequent_itemsets(spark, either_plan, chance):
    baskets = [chance.sample(range(10), chance.randrange(1, 7)) for _ in range(80)] + [
        list(range(40))
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = frequent_itemsets(
        create_dataframe(spark, rows, "basket int, item int"), min_count=4, max_size=4
    )
    assert_rows(result_df, [(list(items), n) for items, n in counts.items() if n >= 4])


@pytest.mark.parametrize("collinear", [False, True])
def test_group_effects_match_dense_ridge_fit(spark, chance, collinear):
    effects = defaultdict(chance.random)
    rows = []
    for row_id in range(300):
        group, a = chance.choice([0, chance.randrange(30)]), chance.uniform(150, 250)
        b = 16.0 if collinear else chance.uniform(14, 20)
        rows.append(
            (
                row_id,
                group,
                a,
                b,
                0.01 * a + 0.1 * b + effects[group] + chance.gauss(0, 0.1),
            )
        )

    design_matrix = np.array(
        [[1, a, b, *np.eye(30)[group]] for _, group, a, b, _ in rows]
    )
    responses = [row[-1] for row in rows] + [0.0] * 30
    fitted = (
        design_matrix
        @ np.linalg.lstsq(np.vstack([design_matrix, np.eye(33)[3:]]), responses)[0]
    )
    result_df = with_fitted_values(
        create_dataframe(
            spark, rows, "number int, brand int, a double, b double, y double"
        ),
        "y",
        "ab",
        "brand",
    )
    assert_rows(result_df.select("number", "fitted"), enumerate(fitted.tolist()))
