"""Topic modeling for the tweet archive, using a mixture of word distributions.

Individual tweets are short, and their word co-occurrence mostly reflects language. Tweets are therefore pooled by
search and hashtag (Mehrotra et al., 2013), and words are weighted by *lift*: their frequency in a topic relative to
their frequency in the language overall. Each tweet is then classified using only its own words.

Expectation maximisation (EM) scans all pools in each iteration until the counts converge. Words are hashed to a fixed
number of feature indices (``cells``), which bounds the model size without dropping any words. All sums use integers
and initial weights are hashes of the feature index, so results are deterministic across runs and partitionings.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    flatten,
    get,
    lit,
    log,
    lower,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gleanery.functions.text import tokenize_words
from gleanery.operators.joins import lookup_join
from gleanery.operators.ranking import greatest_row, top_rows
from gleanery.shipping import broadcast, register_pickle_by_value
from gleanery.sinks.reports import write_tsv
from gleanery.sources.tables import load_table
from gleanery.workspace import materialize, output_folder

register_pickle_by_value(__name__)

N_TOPICS = 10
N_TOP_WORDS = 10
TWEETS_PER_POOL = 30

# The most frequent languages each get a block of hash buckets, and all others share one block. This limits the
# broadcast model to 2^20 features per topic.
N_LANGUAGES = 8
N_WORD_BUCKETS = 1 << 17

# Counts and logarithms are stored as fixed-point integers with this scale factor.
FIXED_POINT_SCALE = 1 << 12
# Additive smoothing for both observed and expected counts, which limits the lift of rare words.
PSEUDOCOUNT = 1

# Training converges when the change in counts is below this fraction of their distance from the expected counts.
TOLERANCE = 0.02
MAX_PASSES = 1000

_LINK_OR_MENTION_PATTERN = r"(?i)https?://\S+|@\w+"


def build_tweet_documents(tweets: DataFrame) -> DataFrame:
    """Tokenize and hash the latest capture of each tweet.

    Returns ``tweet_id``, ``search_name``, the first ``tag``, ``words`` and their feature indices in ``cells``.
    Hashtags count as words, while links and mentions do not.
    """
    language = coalesce("lang", lit(""))
    top_langs = (
        tweets.groupBy(language.alias("lang"))
        .count()
        .orderBy(desc("count"), "lang")
        .take(N_LANGUAGES - 1)
    )
    block = array_position(
        lit([row.lang for row in top_langs]).cast("array<string>"), language
    )
    features = transform(
        "words",
        lambda word: block.cast("int") * N_WORD_BUCKETS
        + pmod(F.hash(word), lit(N_WORD_BUCKETS)),
    )

    first_tag = lower(get("hashtags.text", 0)).alias("tag")
    captures = tweets.select(
        "tweet_id", "file_day", "text", "lang", "search_name", first_tag
    )
    words = tokenize_words(
        regexp_replace("text", _LINK_OR_MENTION_PATTERN, " "), min_length=3
    )
    latest = greatest_row(captures, ["tweet_id"], ["file_day"]).withColumn(
        "words", coalesce(words, array())
    )
    return latest.select(
        "tweet_id", "search_name", "tag", "words", features.alias("cells")
    )


def _pool_documents(documents: DataFrame) -> DataFrame:
    """Pool tweets by search and tag, up to roughly `TWEETS_PER_POOL` each. Each untagged tweet is its own pool."""
    group_keys = ["search_name", "tag"]
    pool_counts = materialize(
        documents.groupBy(group_keys).agg(
            ceil(count("*") / TWEETS_PER_POOL).alias("n_pools")
        )
    )
    pool_id = coalesce(pmod(xxhash64("tweet_id"), "n_pools"), "tweet_id")
    grouped = lookup_join(
        documents, pool_counts, group_keys, "left", "n_pools"
    ).groupBy(*group_keys, pool_id)
    pools = grouped.agg(
        flatten(collect_list("cells")).alias("cells"), count("*").alias("n_tweets")
    )
    return pools.select("cells", "n_tweets")


class TopicModel(NamedTuple):
    """Sorted active feature indices (``cells``) and their log lift per topic, scaled by `FIXED_POINT_SCALE`."""

    cells: np.ndarray
    log_lifts: np.ndarray

    def locate(self, documents: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and model row of each token, given a list of feature indices per document."""
        row_lookup = np.zeros(N_LANGUAGES * N_WORD_BUCKETS, np.intp)
        row_lookup[self.cells] = np.arange(len(self.cells))
        return (
            np.repeat(np.arange(len(documents)), documents.value_lengths()),
            row_lookup[documents.flatten().to_numpy()],
        )

    def probabilities(
        self, doc_indices: np.ndarray, row_indices: np.ndarray, n_tweets: np.ndarray
    ) -> np.ndarray:
        """Return topic probabilities for an average tweet in each document, given token indices from `locate`."""
        logits = _sum_by(doc_indices, self.log_lifts, row_indices, len(n_tweets)) / (
            FIXED_POINT_SCALE * n_tweets[:, None]
        )
        weights = np.exp(logits - logits.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)


def _sum_by(
    groups: np.ndarray, values: np.ndarray, row_indices: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(groups, column[row_indices], n_groups)
            for column in values.T.copy()
        ]
    ).astype(np.int64)


def _compute_topic_word_counts(pools: DataFrame, model: TopicModel) -> np.ndarray:
    """Run one E-step: count each feature per topic, weighting each pool by its topic probabilities."""
    model_bc = broadcast(pools.sparkSession, model)
    topic_cols = [f"topic_{topic}" for topic in range(model.log_lifts.shape[1])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model_bc.value.log_lifts.shape, np.int64)
        for batch in batches:
            doc_indices, row_indices = model_bc.value.locate(batch["cells"])
            weights = np.rint(
                FIXED_POINT_SCALE
                * model_bc.value.probabilities(
                    doc_indices, row_indices, batch["n_tweets"].to_numpy()
                )
            )
            counts += _sum_by(row_indices, weights, doc_indices, len(counts))
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *topic_cols]
        )

    partial_counts = pools.mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in ["row", *topic_cols])
    )
    totals = partial_counts.groupBy("row").sum(*topic_cols).toArrow()
    model_bc.destroy()
    counts = np.zeros(model.log_lifts.shape)
    counts[totals["row"].to_numpy()] = (
        np.column_stack(totals.columns[1:]) / FIXED_POINT_SCALE
    )
    return counts


def _expected_counts_if_independent(
    features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the expected counts if words and topics were independent within each language."""
    languages = features // N_WORD_BUCKETS
    topic_totals = np.stack(
        [counts[languages == language].sum(axis=0) for language in range(N_LANGUAGES)]
    )[languages]
    return (
        counts.sum(axis=1, keepdims=True)
        * topic_totals
        / topic_totals.sum(axis=1, keepdims=True)
    )


def fit_topic_model(
    documents: DataFrame, n_topics: int = N_TOPICS, tolerance: float = TOLERANCE
) -> TopicModel:
    """Fit a topic model to the materialized output of `build_tweet_documents`."""
    pools = materialize(_pool_documents(documents))
    active_features = pools.select(explode("cells").alias("cell")).distinct()
    initial_weights = (
        F.hash("cell", lit(topic)) % (FIXED_POINT_SCALE // 4)
        for topic in range(n_topics)
    )
    initial = active_features.select("cell", *initial_weights).toArrow().sort_by("cell")
    model = TopicModel(initial["cell"].to_numpy(), np.column_stack(initial.columns[1:]))
    prev_counts = 0
    for _ in range(MAX_PASSES):
        counts = _compute_topic_word_counts(pools, model)
        expected = _expected_counts_if_independent(model.cells, counts)
        log_lifts = np.log((counts + PSEUDOCOUNT) / (expected + PSEUDOCOUNT))
        model = TopicModel(
            model.cells, np.rint(FIXED_POINT_SCALE * log_lifts).astype(np.int32)
        )
        # Without topic structure, the counts converge to the expected counts, so allow for rounding error.
        if (
            np.abs(counts - prev_counts).sum()
            <= tolerance * np.abs(counts - expected).sum()
            + counts.sum() / FIXED_POINT_SCALE
        ):
            return model
        prev_counts = counts
    raise RuntimeError(f"the topics did not settle in {MAX_PASSES} passes")


def predict_topics(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Return the most likely ``topic_no`` and its ``probability`` for each tweet the model was trained on.

    Ties resolve to the lowest topic number, so a tweet without words gets topic 1 with probability 1 / n_topics.
    """
    model_bc = broadcast(documents.sparkSession, model)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probs = model_bc.value.probabilities(
                *model_bc.value.locate(batch["cells"]), np.ones(len(batch))
            )
            topic_no = probs.argmax(axis=1).astype(np.int32) + 1
            max_prob = probs.max(axis=1)
            yield pa.record_batch(
                [batch["tweet_id"], topic_no, max_prob],
                ["tweet_id", "topic_no", "probability"],
            )

    return documents.select("tweet_id", "cells").mapInArrow(
        predict_partition, "tweet_id bigint, topic_no int, probability double"
    )


def leading_words(documents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the most distinctive words per ``topic_no``. A word equally frequent in all topics scores zero."""
    words = documents.join(assignments, "tweet_id").select(
        "topic_no", explode("words").alias("word")
    )
    word_counts = materialize(
        words.groupBy("topic_no", "word").agg(count("*").alias("n"))
    )
    totals = dict(word_counts.groupBy("topic_no").sum("n").collect())
    shares = lit(
        [
            totals.get(topic, 0) / sum(totals.values())
            for topic in range(1, max(totals, default=0) + 1)
        ]
    )
    topic_share = element_at(shares.cast("array<double>"), col("topic_no"))
    expected = F.sum("n").over(Window.partitionBy("word")) * topic_share
    scored = word_counts.withColumn("score", col("n") * log(col("n") / expected))
    top_words = top_rows(scored, ["topic_no"], [desc("score"), "word"], N_TOP_WORDS)
    sorted_words = sort_array(collect_list(struct("rank_no", "word")))["word"]
    return top_words.groupBy("topic_no").agg(
        array_join(sorted_words, " ").alias("leading_words")
    )


def assign_topics(tweets: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Fit a model to the tweets and return the `predict_topics` output joined with each topic's `leading_words`."""
    documents = materialize(build_tweet_documents(tweets))
    assignments = materialize(
        predict_topics(documents, fit_topic_model(documents, n_topics))
    )
    labelled = lookup_join(
        assignments,
        materialize(leading_words(documents, assignments)),
        ["topic_no"],
        "left",
    )
    return labelled.select(*assignments.columns, "leading_words")


def tweet_topics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each tweet its most likely topic, and write each topic's size and top words to ``target/topics``.

    Returns ``tweet_id``, ``topic_no``, that topic's ``probability`` and its ``leading_words``.
    """
    assignments = assign_topics(load_table(spark, data_dir, "tweets"))
    topics = (
        assignments.groupBy("topic_no", "leading_words").count().orderBy("topic_no")
    )
    write_tsv(
        topics.select("topic_no", "count", "leading_words"),
        f"{output_folder(spark, target)}/topics",
    )
    return assignments
