"""Tests for the machine learning jobs, using synthetic data with known ground truth and held-out sample data."""

import json
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from gleanery.plans.news.categories import news_category_model, run_news_categories
from gleanery.plans.signals import modes
from gleanery.plans.signals.anomalies import run_anomaly_scores, signal_anomaly_scores
from gleanery.plans.signals.modes import machine_operating_modes
from gleanery.plans.tweets import topics
from gleanery.plans.tweets.interests import hashtag_recommendations, recommend_hashtags
from gleanery.plans.tweets.topics import assign_topics, tweet_topics
from gleanery.sources.tables import load_table
from tests.support import (
    DAY,
    NOMINAL_SIGNAL_REFS,
    NOON,
    assert_rows,
    day,
    create_dataframe,
    item,
    run_duckdb_query,
    read_report_lines,
    collect_rows,
    make_sensor_line,
    make_signal_history_row,
    tweet,
    write_lines,
    write_tables,
)

TOPIC_VOCABULARIES = {
    subject: [subject + letter for letter in "abcdefghijklmno"]
    for subject in ("rain", "race", "bank")
}


def make_live_sensor_rows(points) -> list[tuple]:
    return [
        (line_id, NOON, ",".join(["1", "", *map(repr, point)]))
        for line_id, point in enumerate(points.tolist())
    ]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, tmp_path, target):
    rng = np.random.default_rng(1)
    healthy = 10 + rng.normal(size=(400, 19)) @ rng.normal(scale=0.2, size=(19, 19))
    faulty = [
        make_signal_history_row(1, NOON, s1=value)
        for value in [None, math.nan, math.inf, 20.0]
    ]
    live = rng.normal(10, 5, size=(30, 19))
    incomplete = [
        (100 + i, NOON, make_sensor_line(s19=text))
        for i, text in enumerate(["", "NaN", "1e999", "x"])
    ]
    data_dir = write_tables(
        tmp_path / "in",
        signal_history=[(1, None, *values) for values in healthy.tolist()] + faulty,
        signal_lines=make_live_sensor_rows(live) + incomplete,
        signal_refs=NOMINAL_SIGNAL_REFS[:10],
    )
    deviations = live - healthy.mean(axis=0)
    scores = (
        (deviations * np.linalg.solve(np.cov(healthy.T), deviations.T).T)
        .sum(axis=1)
        .tolist()
    )
    assert_rows(
        signal_anomaly_scores(spark, data_dir, target).drop("machine_id"),
        enumerate(scores),
        rel=1e-7,
    )

    write_lines(tmp_path / "new.txt", [make_live_sensor_rows(live)[3][2], "cut,line"])
    assert_rows(
        run_anomaly_scores(spark, str(tmp_path / "new.txt"), target),
        [(1, "", scores[3])],
        rel=1e-7,
    )


@pytest.mark.parametrize(
    "last_signal", [lambda values: 10.1, lambda values: (values[0] + values[1]) / 2]
)
def test_anomaly_scores_are_null_for_singular_covariance(spark, tmp_path, last_signal):
    points = np.random.default_rng(2).normal(10, 1, size=(100, 18)).tolist()
    history = [(1, NOON, *values, last_signal(values)) for values in points]
    data_dir = write_tables(
        tmp_path, signal_history=history, signal_lines=[(7, NOON, make_sensor_line())]
    )
    assert_rows(signal_anomaly_scores(spark, data_dir), [(7, 1, None)])


def test_operating_modes_recover_ground_truth_clusters(spark, tmp_path):
    rng = np.random.default_rng(3)
    true_labels = np.repeat(range(4), [400, 100, 30, 10])
    points = rng.uniform(5, 15, size=(4, 19))[true_labels] + rng.normal(
        scale=0.3, size=(len(true_labels), 19)
    )
    unhealthy = [
        (1000 + i, NOON, make_sensor_line(s1=text))
        for i, text in enumerate(["", "NaN", "19.6"])
    ]
    data_dir = write_tables(
        tmp_path,
        signal_lines=make_live_sensor_rows(points) + unhealthy,
        signal_refs=NOMINAL_SIGNAL_REFS,
    )
    line_ids, _, predicted_labels, distances = zip(
        *sorted(collect_rows(machine_operating_modes(spark, data_dir)))
    )

    assert line_ids == tuple(range(len(points)))
    assert (
        set(predicted_labels) == {1, 2, 3, 4}
        and len(set(zip(predicted_labels, true_labels))) == 4
    )
    centroids = np.array(
        [points[true_labels == mode].mean(axis=0) for mode in range(4)]
    )
    assert distances == pytest.approx(
        (((points - centroids[true_labels]) / 10) ** 2).sum(axis=1)
    )


def test_identical_readings_form_single_mode(spark, tmp_path):
    lines = [(line_id, NOON, make_sensor_line()) for line_id in range(2)]
    data_dir = write_tables(
        tmp_path, signal_lines=lines, signal_refs=NOMINAL_SIGNAL_REFS
    )
    assert_rows(
        machine_operating_modes(spark, data_dir), [(0, 1, 1, 0.0), (1, 1, 1, 0.0)]
    )


def test_category_model_predicts_from_text_and_reloads_for_inference(
    spark, tmp_path, target
):
    rng = random.Random(4)

    def make_article(link, subject: str, category: str) -> str:
        return item(
            link=link,
            title=" ".join(rng.sample(TOPIC_VOCABULARIES[subject], 5)),
            rss_category=category,
        )

    training = [
        (DAY, make_article(i, subject, subject))
        for i, subject in enumerate(list(TOPIC_VOCABULARIES) * 20)
    ]
    non_training = [
        (day(7), make_article("recent", "rain", "rain")),
        (day(1), make_article("mislabelled", "race", "unheard of")),
        (DAY, make_article("unlabelled", "bank", "")),
        (day(7), make_article("unlabelled", "rain", "rain")),
        (day(7), make_article("", "rain", "rain")),
        (day(7), "<item>cut"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        rss_lines=[(n, *line) for n, line in enumerate(training + non_training)],
    )
    expected = [
        ("recent", "rain", "rain"),
        ("mislabelled", "unheard of", "race"),
        ("unlabelled", None, "bank"),
    ]
    assert_rows(news_category_model(spark, data_dir, target), expected)
    metrics = json.loads(Path(target, "category_accuracy.json").read_text())
    assert metrics == {"n_training": 60, "n_held_out": 2, "accuracy": 0.5}

    write_lines(tmp_path / "2024/02/01.gz", [make_article("new", "race", "")])
    assert_rows(
        run_news_categories(spark, str(tmp_path / "2024/02/01.gz"), target),
        [("new", None, "race")],
    )


def test_category_model_beats_majority_class_baseline(spark, medium_dir):
    labelled = news_category_model(spark, medium_dir).dropna().collect()
    majority_count = max(Counter(row.category for row in labelled).values())
    assert sum(
        row.category == row.predicted for row in labelled
    ) - majority_count >= 0.2 * len(labelled)


def test_recommendations_rank_by_association_rules_then_popularity(spark, target):
    tweets = [tweet(user, ["snow", "studs"], user=user) for user in range(10, 20)]
    tweets += [tweet(user, ["news"], user=user) for user in range(20, 32)] + [
        tweet(40, ["rare"], user=40)
    ]
    tweets += [tweet(1, ["Snow", "a", "b", None]), tweet(2, ["nobody"], user=None)]
    tweets += [tweet(3, ["studs", "future"], file_day=day(7))]
    tweets += [tweet(4, ["held", "out", "too"], user=2, file_day=day(1))]
    recommendations_df = recommend_hashtags(
        create_dataframe(spark, tweets, "tweets"), target
    )
    assert_rows(recommendations_df, [(1, 1, "studs"), (1, 2, "news"), (1, 3, "rare")])
    assert json.loads(Path(target, "recommendation_hits.json").read_text()) == {
        "model_hits": 1,
        "baseline_hits": 1,
    }


def test_recommendations_beat_popularity_baseline(spark, medium_dir, target):
    tag_usage_query = """
        SELECT id, lower(tag.text), file_day > (SELECT max(file_day) FROM tweets) - 7
        FROM (SELECT author.id, unnest(hashtags) AS tag, file_day FROM tweets)
        WHERE id IS NOT NULL AND tag.text IS NOT NULL
    """
    training_tags = defaultdict(set)
    held_out_tags = defaultdict(set)
    for user, tag, is_held_out in run_duckdb_query(
        medium_dir, tag_usage_query
    ).fetchall():
        (held_out_tags if is_held_out else training_tags)[user].add(tag)
    n_users = Counter(tag for tags in training_tags.values() for tag in tags)
    popular_tags = sorted(n_users, key=lambda tag: (-n_users[tag], tag))
    eligible_users = [user for user, tags in training_tags.items() if len(tags) >= 3]

    actual = collect_rows(hashtag_recommendations(spark, medium_dir, target))
    assert sorted(row[:2] for row in actual) == [
        (user, rank) for user in sorted(eligible_users) for rank in range(1, 6)
    ]
    assert len(
        {
            (user, tag)
            for user, _, tag in actual
            if tag in n_users and tag not in training_tags[user]
        }
    ) == len(actual)
    model_hits = sum(tag in held_out_tags[user] for user, _, tag in actual)
    baseline_hits = sum(
        len(
            held_out_tags[user]
            & {*[tag for tag in popular_tags if tag not in training_tags[user]][:5]}
        )
        for user in eligible_users
    )
    assert model_hits > baseline_hits
    metrics = json.loads(Path(target, "recommendation_hits.json").read_text())
    assert metrics == {"model_hits": model_hits, "baseline_hits": baseline_hits}


@pytest.mark.parametrize("seed", [8, 9])
def test_topics_recover_ground_truth_subjects_from_text(spark, tmp_path, target, seed):
    rng = random.Random(seed)
    subjects = rng.choices(list(TOPIC_VOCABULARIES), [6, 3, 1], k=1500)
    tweets = [
        tweet(
            tweet_id,
            text=" ".join(
                ["the and @ann", *rng.choices(TOPIC_VOCABULARIES[subject], k=6)]
            ),
        )
        for tweet_id, subject in enumerate(subjects)
    ]
    tweets_without_tokens = [
        tweet(-1, None, text=None),
        tweet(-2, text="12 http://x.example/raina"),
    ]
    assignments = tweet_topics(
        spark,
        write_tables(tmp_path / "in", tweets=tweets * 2 + tweets_without_tokens),
        target,
    ).collect()
    assignments_by_id = {row.tweet_id: row for row in assignments}
    assert [assignments_by_id[tweet_id][1:3] for tweet_id in (-1, -2)] == [(1, 0.1)] * 2

    subject_counts_by_topic = defaultdict(Counter)
    for tweet_id, subject in enumerate(subjects):
        subject_counts_by_topic[assignments_by_id[tweet_id].leading_words][subject] += 1
    assert sum(
        max(counts.values()) for counts in subject_counts_by_topic.values()
    ) >= 0.95 * len(subjects)
    assert all(
        words.startswith(counts.most_common(1)[0][0])
        for words, counts in subject_counts_by_topic.items()
    )
    topic_sizes = Counter(
        (row.topic_no, row.leading_words or "\\N") for row in assignments
    )
    assert read_report_lines(f"{target}/topics") == [
        f"{topic_no}\t{n}\t{words}"
        for (topic_no, words), n in sorted(topic_sizes.items())
    ]


def test_topics_are_deterministic_across_runs_and_partitioning(
    spark, large_spark, small_dir
):
    first_df, second_df = (
        assign_topics(load_table(session, small_dir, "tweets"))
        for session in (spark, large_spark)
    )
    assert_rows(first_df, second_df)
    assert (
        first_df.filter("topic_no IS NULL").isEmpty()
        and first_df.select("topic_no").distinct().count() == topics.N_TOPICS
    )


def test_models_raise_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(topics, "MAX_PASSES", 1)
    monkeypatch.setattr(modes, "MAX_ITERATIONS", 1)
    for job in tweet_topics, machine_operating_modes:
        with pytest.raises(RuntimeError, match="did not settle"):
            job(spark, small_dir)
