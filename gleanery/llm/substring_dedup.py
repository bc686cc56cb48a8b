"""Cross-document substring deduplication at the word level, using one FM-index per shard.

A *window* is a word sequence of the minimum length that counts as a duplicate. Texts are split into overlapping
*passages*: spans whose windows have the same anchor (see `gleanery.llm.anchors`). The anchor is the shard key, so
identical windows are colocated and each passage is queried against one index rather than all of them.

Each shard indexes its passages, queries them with backward search, and reports the spans where the matching
statistics reach the window length and the match's minimum document id belongs to an earlier document.

Hot anchors are salted to spread their passages across shards. Each of those shards deduplicates locally and emits one
copy of every window. A second pass shards these windows by their full text and searches them in the same way.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.llm.anchors import (
    merge_spans,
    complement_slices,
    find_run_boundaries,
    with_shared_anchors,
    with_spans_removed,
)
from gleanery.llm.batches import apply_row_udf, apply_batch_udf
from gleanery.llm.fm_index import SEPARATOR, FMIndex
from gleanery.llm.passages import (
    PASSAGES_TYPE,
    passage_anchors,
    concat_ranges,
    shared_passages,
)
from gleanery.llm.rows import text_bytes
from gleanery.workspace import (
    new_scratch_path,
    materialize,
    materialize_with_metrics,
    n_cores,
    session_setting,
    eager_shuffle_cleanup,
    temporary_stages,
)

# An anchor is a hot key if its passages would fill more than this fraction of a shard.
HOT_KEY_FRACTION = 0.25
# With more shards than this, each task searches several shards sequentially.
MAX_TASKS = 100_000
# Passages overlap, so their rows are several times larger in memory than on disk. Use smaller input splits than usual.
PASSAGE_SPLIT_SIZE = "16m"

KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
SEARCH_RESULT_SCHEMA = pa.schema(
    {"key": KEY_TYPE, "start": pa.int64(), "end": pa.int64(), "passage": pa.binary()}
)
DEDUP_RESULT_TYPE = "text binary, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def _min_max_by_group(
    values: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum value per group, for consecutive group ids starting at 0."""
    order = np.argsort(group_ids)
    starts = find_run_boundaries(group_ids[order])[:-1]
    return np.minimum.reduceat(values[order], starts), np.maximum.reduceat(
        values[order], starts
    )


class _EncodedPassages(NamedTuple):
    """A shard's distinct passages, dictionary-encoded as one symbol per word with a separator after each passage."""

    words: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def positions(self, passage_ids: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[passage_ids], self.sizes[passage_ids] + 1)

    def windows(self, positions: np.ndarray, n_words: int) -> pa.Array:
        words = self.words.take(
            self.symbols[(positions[:, None] + np.arange(n_words)).ravel()] - 1
        )
        word_lists = pa.ListArray.from_arrays(
            np.arange(len(positions) + 1) * n_words, words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", words.type))


def _encode_passages(passages: pa.Array) -> _EncodedPassages:
    tokens = pc.ascii_split_whitespace(passages.view(pa.string()))
    words = tokens.flatten().dictionary_encode()
    sizes = tokens.value_lengths().to_numpy().astype(np.int64)
    symbols = np.insert(words.indices.to_numpy() + 1, np.cumsum(sizes), SEPARATOR)
    return _EncodedPassages(
        words.dictionary.view(pa.binary()),
        symbols,
        np.cumsum(sizes + 1) - sizes - 1,
        sizes,
    )


def _first_occurrence_ids(
    shard: pa.Table, passage_ids: np.ndarray, passages: _EncodedPassages, min_words: int
) -> np.ndarray:
    """Return an id per passage position such that its window is a duplicate exactly in documents with a larger id.

    A passage is not indexed if it occurs only in its anchor's last document, and not queried if only in the first.
    """
    doc_ids = pc.struct_field(shard["key"], "doc_id").to_numpy()
    anchor_ids = np.unique(shard["anchor"].to_numpy(), return_inverse=True)[1]
    min_doc_ids, max_doc_ids = (
        bound[anchor_ids] for bound in _min_max_by_group(doc_ids, anchor_ids)
    )
    indexed_ids = np.unique(passage_ids[doc_ids < max_doc_ids])
    query_ids = np.unique(passage_ids[doc_ids > min_doc_ids])
    first_doc_ids = np.full(len(passages.symbols), np.iinfo(np.int64).max)
    if len(indexed_ids):
        symbol_doc_ids = np.repeat(
            _min_max_by_group(doc_ids, passage_ids)[0][indexed_ids],
            passages.sizes[indexed_ids] + 1,
        )
        index = FMIndex(
            passages.symbols[passages.positions(indexed_ids)], symbol_doc_ids, min_words
        )
        positions = passages.positions(query_ids)
        match_lengths, match_doc_ids = index.matching_statistics(
            passages.symbols[positions]
        )
        first_doc_ids[positions[match_lengths == min_words]] = match_doc_ids[
            match_lengths == min_words
        ]
    return first_doc_ids


def _search_shard(shard: pa.Table, min_words: int) -> pa.Table:
    """Return a shard's duplicate spans, plus a row with ``passage`` set for each window that needs a second pass."""
    dictionary_array = shard["passage"].combine_chunks().dictionary_encode()
    passage_ids = dictionary_array.indices.to_numpy()
    passages = _encode_passages(dictionary_array.dictionary)
    first_doc_ids = _first_occurrence_ids(shard, passage_ids, passages, min_words)

    n_windows = passages.sizes[passage_ids] - min_words + 1
    row_indices = np.repeat(np.arange(len(shard)), n_windows)
    positions = concat_ranges(passages.starts[passage_ids], n_windows)
    starts = concat_ranges(shard["start"].to_numpy(), n_windows)
    is_duplicate = (
        first_doc_ids[positions]
        < pc.struct_field(shard["key"], "doc_id").to_numpy()[row_indices]
    )

    def build_result(first: np.ndarray, last: np.ndarray, texts: pa.Array) -> pa.Table:
        ends = (
            starts[last] + min_words + shard["overhang"].to_numpy()[row_indices[last]]
        )
        return pa.table(
            [shard["key"].take(row_indices[first]), starts[first], ends, texts],
            schema=SEARCH_RESULT_SCHEMA,
        )

    bounds = find_run_boundaries(2 * row_indices + is_duplicate)
    runs = np.flatnonzero(is_duplicate[bounds[:-1]])
    spans = build_result(
        bounds[runs], bounds[runs + 1] - 1, pa.nulls(len(runs), passages.words.type)
    )
    unresolved = np.flatnonzero(shard["is_hot"].to_numpy()[row_indices] & ~is_duplicate)
    return pa.concat_tables(
        [
            spans,
            build_result(
                unresolved,
                unresolved,
                passages.windows(positions[unresolved], min_words),
            ),
        ]
    )


def _search_passages(
    passages: DataFrame, shard_keys: list[Column | str], n_shards: int, min_words: int
) -> DataFrame:
    """Search for duplicates with one task per shard, so that the load per task does not grow with the corpus.

    If a passage represents several overlapping copies, ``overhang`` is the number of words they extend past its end.
    """
    n_shards = max(n_shards, n_cores(passages.sparkSession))
    shard_id = pmod(xxhash64(*shard_keys), lit(n_shards)).cast("int").alias("shard")
    sharded = passages.select(
        shard_id, "key", "anchor", "is_hot", "start", "overhang", "passage"
    )
    shards = sharded.repartitionById(min(n_shards, MAX_TASKS), "shard").groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _search_shard(shard, min_words),
        from_arrow_schema(SEARCH_RESULT_SCHEMA),
    )


def _merge_spans_by_block(spans: DataFrame, min_words: int) -> DataFrame:
    """Merge spans per document and passage that start in the same ``min_words`` block and therefore overlap."""
    blocks = spans.groupBy("key", "passage", floor(col("start") / min_words))
    return blocks.agg(F.min("start").alias("start"), F.max("end").alias("end")).select(
        spans.columns
    )


def _materialize_passages(docs: DataFrame, min_words: int) -> tuple[DataFrame, int]:
    """Materialize each document's ``key`` and `shared_passages`, and return them with the passage count.

    Materializing frees the texts' shuffle files before the passages are shuffled, so both are never on disk at once.
    """
    scratch_path = new_scratch_path(docs.sparkSession, "passages")
    anchors = apply_batch_udf(
        partial(passage_anchors, window_words=min_words), "array<bigint>", text_bytes()
    )
    input_cols = map(col, ("data", "anchors", "counts"))
    passages_col = apply_batch_udf(
        partial(shared_passages, window_words=min_words), PASSAGES_TYPE, *input_cols
    )
    with temporary_stages(docs.sparkSession):
        texts, n_passages = with_shared_anchors(docs, anchors)
        return (
            materialize(texts.select("key", inline(passages_col)), scratch_path),
            n_passages,
        )


def find_duplicate_spans(
    docs: DataFrame, min_words: int = 13, shard_words: int = 500_000
) -> DataFrame:
    """Return word spans (``key``, ``start``, ``end``) covering exactly the duplicates. They are half-open and may overlap."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    passages_per_shard = max(shard_words // min_words, 1)
    passages, n_passages = _materialize_passages(
        docs.where(col("doc_id").isNotNull()), min_words
    )
    n_salts = ceil(col("n") / math.ceil(HOT_KEY_FRACTION * passages_per_shard))
    salt = pmod(xxhash64("key", "start", spark_partition_id()), n_salts)
    passages = passages.withColumns({"is_hot": n_salts > 1, "overhang": lit(0)})
    first_pass = _search_passages(
        passages,
        ["anchor", salt],
        math.ceil(n_passages / passages_per_shard),
        min_words,
    )
    with session_setting(
        docs.sparkSession, "spark.sql.files.maxPartitionBytes", PASSAGE_SPLIT_SIZE
    ):
        results, metrics = materialize_with_metrics(
            first_pass, n_in_doubt=count("passage")
        )

    spans = results.where("passage IS NULL")
    if metrics["n_in_doubt"]:
        windows = _merge_spans_by_block(
            results.where("passage IS NOT NULL"), min_words
        ).selectExpr(
            "*",
            "xxhash64(passage) AS anchor",
            "false AS is_hot",
            f"end - start - {min_words} AS overhang",
        )
        second_pass = _search_passages(
            windows,
            ["anchor"],
            math.ceil(metrics["n_in_doubt"] / passages_per_shard),
            min_words,
        )
        spans = spans.union(_merge_spans_by_block(second_pass, min_words))
    return spans.drop("passage")


def _remove_word_spans(
    text: bytes, starts: np.ndarray | None, ends: np.ndarray | None
) -> tuple:
    words = text.split()
    spans = merge_spans(starts, ends)
    deduplicated = b" ".join(
        filter(
            None,
            (b" ".join(words[word_slice]) for word_slice in complement_slices(spans)),
        )
    )
    return deduplicated, len(words), sum(end - start for start, end in spans), spans


def drop_copied_words(
    docs: DataFrame, min_words: int = 13, shard_words: int = 500_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in an input document with a smaller id.

    ``text`` becomes the remaining words, joined by single spaces. Adds ``n_words`` (before removal), ``n_removed`` and
    the removed ``spans`` as word offsets. Duplicates within a document or between rows with the same id are ignored.
    Rows with a null id are unordered, so they neither lose words nor cause removals from other rows.

    :param shard_words: approximate number of words per index. It does not affect the result.
    """

    def remove_spans(starts: Column, ends: Column) -> Column:
        return apply_row_udf(
            _remove_word_spans, DEDUP_RESULT_TYPE, text_bytes(), starts, ends
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        deduplicated = with_spans_removed(
            docs, find_duplicate_spans(docs, min_words, shard_words), remove_spans
        )
    return deduplicated.withColumn("text", col("text").cast("string"))
