"""Compare the approximate jobs against exact results, using synthetic data that exceeds the sketches' capacity."""

import math
import random
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest

from gleanery.plans.signals.statistics import compute_percentiles
from gleanery.plans.tweets.sketches import (
    estimate_authors_between,
    find_heavy_hitter_words,
    estimate_hashtag_reach,
    estimate_rolling_week_authors,
    store_author_sketches,
)
from tests.support import DAY, assert_rows, day, create_dataframe, collect_rows, tweet


def test_hashtag_reach(spark):
    tweets = [
        tweet(user, ["Wide", "narrow" if user < 40 else None], user=user)
        for user in range(40_000)
    ]
    tweets += [tweet(1, ["busy", "BUSY"])] * 500 + [
        tweet(2, ["nobody"], user=None),
        tweet(3, None),
    ]
    tweets_df = create_dataframe(spark, tweets, "tweets")
    reach = dict(collect_rows(estimate_hashtag_reach(tweets_df)))
    assert reach == {"wide": pytest.approx(40_000, rel=0.04), "narrow": 40, "busy": 1}
    assert (
        dict(
            collect_rows(
                estimate_hashtag_reach(tweets_df.union(tweets_df).repartition(3))
            )
        )
        == reach
    )


def test_author_sketches_support_arbitrary_date_ranges(spark, target):
    authors = {0: range(20_000), 1: range(10_000, 30_000), 7: range(5), 20: [None]}
    tweets = [
        tweet(1, user=user, file_day=day(offset))
        for offset, users in authors.items()
        for user in users
    ]
    store_author_sketches(create_dataframe(spark, tweets[:25_000], "tweets"), target)
    sketches = store_author_sketches(
        create_dataframe(spark, tweets[15_000:], "tweets"), target
    )

    actual = {
        row.file_day: (row.n_day, row.n_week)
        for row in estimate_rolling_week_authors(sketches).collect()
    }
    expected = {
        DAY: (20_000, 20_000),
        day(1): (20_000, 30_000),
        day(7): (5, 20_005),
        day(20): (0, 0),
    }
    assert actual == {
        file_day: pytest.approx(counts, rel=0.04)
        for file_day, counts in expected.items()
    }
    assert collect_rows(estimate_authors_between(sketches, DAY, day(30))) == [
        ("tyres", pytest.approx(30_000, rel=0.04))
    ]


def test_heavy_hitter_words_are_within_error_bounds(spark, as_if_large):
    rng = random.Random(5)
    vocabulary = [
        "".join(letters) for letters in product(string.ascii_lowercase[:16], repeat=4)
    ]
    words = rng.choices(
        vocabulary, [rank**-0.8 for rank in range(1, len(vocabulary) + 1)], k=300_000
    )
    tweets = [
        tweet(start, text=" ".join([*words[start : start + 100], "of"]))
        for start in range(0, len(words), 100)
    ]
    actual = dict(
        collect_rows(
            find_heavy_hitter_words(
                create_dataframe(
                    spark, [*tweets, *tweets[:500], tweet(-1, text=None)], "tweets"
                )
            )
        )
    )

    counts = Counter(words)
    error_bound = len(words) / 2000
    assert {word for word, n in counts.items() if n >= 2 * error_bound} <= actual.keys()
    assert all(
        counts[word] >= error_bound and abs(n - counts[word]) <= error_bound
        for word, n in actual.items()
    )


def test_heavy_hitter_counts_are_exact_for_small_input(spark):
    tweets_df = create_dataframe(
        spark, [tweet(1, text="Wet wet ШИНА http://x.example gone")], "tweets"
    )
    assert_rows(find_heavy_hitter_words(tweets_df), [("wet", 2), ("шина", 1)])


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(6)
    values = {
        size: sorted(round(rng.expovariate(1), 3) for _ in range(size))
        for size in [1, 2, 7, 150, 30_000]
    }
    rows = [
        (size, [value] + [None] * 18)
        for size in values
        for value in [*values[size], None, math.nan, -math.inf]
    ]
    rng.shuffle(rows)
    actual = collect_rows(
        compute_percentiles(
            create_dataframe(spark, rows, "machine_id bigint, values array<double>")
        )
    )
    assert sorted(row[:3] for row in actual) == [(size, 1, size) for size in values]
    for size, _, _, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
            ranks = range(
                bisect_left(values[size], estimate) + 1,
                bisect_right(values[size], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * size) <= 0.002 * size + 1 for rank in ranks
            )
