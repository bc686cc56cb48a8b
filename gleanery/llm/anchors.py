"""Candidate selection and span removal shared by both duplicate-passage searches.

Each text window has an *anchor*: its substring with the smallest hash, or minimizer (Schleimer et al., 2003). Identical
windows have the same anchor, and adjacent windows usually share one. A window whose anchor is unique in the corpus
cannot be a duplicate, so counting 64-bit hashes prunes most text without sorting or indexing it.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, struct, xxhash64

from gleanery.llm.rows import row_key, text_bytes, with_lookup_fields
from gleanery.operators.joins import lookup_join
from gleanery.workspace import (
    new_scratch_path,
    materialize,
    materialize_with_metrics,
    temporary_stages,
)

POSITION_MASK = np.uint64(2**32 - 1)


def window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the sliding-window argmin of unsigned hashes by their upper 32 bits, breaking ties by lowest index."""
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return (minima & POSITION_MASK).view(np.int64)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def with_shared_anchors(docs: DataFrame, anchors: Column) -> tuple[DataFrame, int]:
    """Find documents whose ``anchors`` array contains a value that occurs more than once in the corpus.

    Returns a DataFrame of ``key`` (the `row_key`), ``data`` (the text bytes), the shared ``anchors`` and their
    ``counts``, plus the total occurrence count of all shared anchors. A 64-bit hash collision between documents or
    anchors only adds false-positive candidates.
    """
    locator = xxhash64(row_key()).alias("locator")
    output_path = new_scratch_path(docs.sparkSession, "shared-anchors")
    with temporary_stages(docs.sparkSession):
        anchors_df = materialize(docs.select(locator, anchors.alias("anchors")))
        occurrences_df = anchors_df.select(
            "locator", explode("anchors").alias("anchor")
        )
        counts_df = occurrences_df.groupBy("anchor").agg(count("*").alias("n"))
        shared_df, metrics = materialize_with_metrics(
            counts_df.filter("n > 1"), total=F.sum("n")
        )
        candidates_df = materialize(
            lookup_join(occurrences_df, shared_df, ["anchor"], weight="n")
            .groupBy("locator")
            .agg(
                collect_set(struct("anchor", "n")).alias("shared"),
                count("*").alias("weight"),
            )
            .selectExpr(
                "locator", "shared.anchor AS anchors", "shared.n AS counts", "weight"
            ),
            output_path,
        )
    texts_df = docs.select(locator, row_key().alias("key"), text_bytes().alias("data"))
    return (
        lookup_join(texts_df, candidates_df, ["locator"], weight="weight").drop(
            "locator", "weight"
        ),
        metrics["total"] or 0,
    )


def merge_spans(
    starts: np.ndarray | None, ends: np.ndarray | None
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if starts is None:
        return []
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )


def complement_slices(spans: list[tuple[int, int]]) -> list[slice]:
    """Return slices for the gaps before, between and after sorted spans."""
    return list(
        map(
            slice,
            [0, *(end for _, end in spans)],
            [*(start for start, _ in spans), None],
        )
    )


def with_spans_removed(
    docs: DataFrame,
    spans_df: DataFrame,
    remove_spans: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the fields of ``remove_spans(starts, ends)`` per document. ``spans_df`` has ``key``, ``start`` and ``end``."""
    doc_spans_df = materialize(
        spans_df.groupBy("key")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            count("*").alias("weight"),
        )
        .selectExpr("key", "spans.start AS starts", "spans.end AS ends", "weight")
    )
    return with_lookup_fields(
        docs,
        row_key(),
        doc_spans_df,
        lambda match: remove_spans(match["starts"], match["ends"]),
        "weight",
    )
