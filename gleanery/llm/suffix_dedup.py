"""Exact substring deduplication at the byte level (Lee et al., 2022), using a distributed sparse suffix array.

A *window* is a substring of the minimum length that counts as a duplicate. Only suffixes that start at a window's
anchor (see `gleanery.llm.anchors`) are sorted. Each suffix row represents all windows with that anchor: ``forward`` is
the text from the anchor to the end of the last window, and ``backward`` is the reversed text from the start of the
first window to the anchor's end. Two windows are equal if and only if their suffixes match far enough both ways.

1. Suffixes are range-partitioned by their leading bytes into buckets of bounded size, using sampled splitters. Equal
   suffixes can be split across buckets, so even a passage that occurs in every document causes no skew.
2. Each bucket is sorted by multikey quicksort. Common prefixes of adjacent suffixes identify the duplicate windows.
3. A window that matches the bucket's first or last suffix may have a duplicate in an adjacent bucket. One copy of each
   such window goes to the next pass, partitioned by ``backward``. Thousands of times fewer fall on a boundary again,
   and passes alternate between the two directions until the remaining windows fit in one bucket.

Every duplicate is therefore confirmed by comparing bytes, never by a hash.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, inline, lit, substring, xxhash64
from xxhash import xxh3_64_intdigest

from gleanery.llm.anchors import (
    merge_spans,
    complement_slices,
    find_run_boundaries,
    window_argmin,
    with_shared_anchors,
    with_spans_removed,
)
from gleanery.llm.batches import apply_row_udf
from gleanery.llm.bits import mix64
from gleanery.llm.rows import text_bytes
from gleanery.llm.string_sort import sort_strings
from gleanery.operators.sequences import with_running_total
from gleanery.shipping import broadcast
from gleanery.workspace import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

ANCHOR_BYTES = 100
WINDOW_BATCH_SIZE = 1 << 18
SAMPLES_PER_SPLITTER = 64
# Limits the number of broadcast splitters. If more buckets are needed, each range is split further on its executor.
MAX_RANGES = 50_000

POSITION_FIELDS = "runs array<struct<first: int, last: int>>, has_twin boolean"
SUFFIX_TYPE = f"struct<{POSITION_FIELDS}, forward binary, backward binary>"
SORTED_SCHEMA = f"""
    key struct<doc_id: bigint, text_hash: bigint>, {POSITION_FIELDS}, forward binary, backward binary,
    first_offset bigint, last_offset bigint
"""
DEDUP_RESULT_TYPE = "kept binary, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


class _WindowConfig(NamedTuple):
    """Window and anchor lengths in bytes. A window's *offset* is the distance from its start to its anchor."""

    window: int
    anchor: int

    @property
    def n_offsets(self) -> int:
        return self.window - self.anchor + 1


def _iter_anchors(
    text: bytes, shape: _WindowConfig
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each anchor's hash and position, and the start and end of the span that its windows cover."""
    for chunk_start in range(0, len(text) - shape.window + 1, WINDOW_BATCH_SIZE):
        chunk = text[chunk_start : chunk_start + WINDOW_BATCH_SIZE + shape.window - 1]
        prefixes = np.ndarray(
            len(chunk) - shape.anchor + 1, "<u8", chunk + bytes(8), strides=(1,)
        )
        minimizers = window_argmin(
            mix64(prefixes << np.uint64(8 * max(8 - shape.anchor, 0))), shape.n_offsets
        )
        bounds = find_run_boundaries(minimizers)
        positions = (minimizers[bounds[:-1]] + chunk_start).tolist()
        bounds = (bounds + chunk_start).tolist()
        for position, start, next_start in zip(positions, bounds, bounds[1:]):
            anchor_hash = (
                xxh3_64_intdigest(text[position : position + shape.anchor]) >> 1
            )
            yield anchor_hash, position, start, next_start - 1 + shape.window


def _anchor_hashes(text: bytes, shape: _WindowConfig) -> list[int]:
    """Return the anchor hashes, each at most twice, which is enough to detect a shared anchor."""
    seen, seen_twice = set(), set()
    for anchor_hash, *_ in _iter_anchors(text, shape):
        (seen_twice if anchor_hash in seen else seen).add(anchor_hash)
    return [*seen, *seen_twice]


def _extract_suffixes(
    text: bytes, shared: np.ndarray, shape: _WindowConfig
) -> list[tuple]:
    """Extract the suffixes that start at shared anchors.

    Identical suffixes, as in a text that repeats one word, are merged into one row with ``has_twin`` set. Their
    positions are grouped into ``runs``, within which the windows overlap or are adjacent.
    """
    runs_by_suffix = defaultdict(list)
    shared = set(shared.tolist())
    for anchor_hash, position, start, end in _iter_anchors(text, shape):
        if anchor_hash in shared:
            runs = runs_by_suffix[
                text[position:end], text[start : position + shape.anchor]
            ]
            run_start = (
                runs.pop()[0]
                if runs and position - runs[-1][1] <= shape.window
                else position
            )
            runs.append((run_start, position))
    return [
        (runs, runs[0][0] < runs[-1][1], forward, prefix[::-1])
        for (forward, prefix), runs in runs_by_suffix.items()
    ]


class _OffsetRanges:
    """The first and last offset recorded per suffix, or -1 if none. Offsets must be added in ascending order."""

    def __init__(self, n_suffixes: int):
        self.first = np.full(n_suffixes, -1)
        self.last = np.full(n_suffixes, -1)

    def add(self, suffixes: np.ndarray, offset: int) -> None:
        self.first[suffixes[self.last[suffixes] < 0]] = offset
        self.last[suffixes] = offset


def _compare_suffixes(
    bucket: pa.RecordBatch, shape: _WindowConfig, range_col: str | None
) -> tuple[_OffsetRanges, _OffsetRanges]:
    """Return the offsets of windows duplicated within a bucket, and of one copy of each window on its boundaries."""
    forward = sort_strings(bucket["forward"])
    backward = sort_strings(bucket["backward"])
    min_offsets = shape.window - pc.binary_length(bucket["forward"]).to_numpy()
    max_offsets = pc.binary_length(bucket["backward"]).to_numpy() - shape.anchor
    has_duplicate = np.asarray(bucket["has_twin"])
    duplicates = _OffsetRanges(len(bucket))
    at_boundary = _OffsetRanges(len(bucket))
    for offset in range(min_offsets.min(), max_offsets.max() + 1):
        forward_classes = forward.classes(shape.window - offset)
        backward_classes = backward.classes(shape.anchor + offset)
        row_indices = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        window_keys = forward_classes[row_indices] << 32 | backward_classes[row_indices]
        order = np.argsort(window_keys)
        row_indices = row_indices[order]
        bounds = find_run_boundaries(window_keys[order])
        counts = np.diff(bounds)
        duplicates.add(
            row_indices[np.repeat(counts > 1, counts) | has_duplicate[row_indices]],
            offset,
        )
        if range_col:
            first_rows = row_indices[bounds[:-1]]
            classes = forward_classes if range_col == "forward" else backward_classes
            at_boundary.add(
                first_rows[
                    (classes[first_rows] == 1) | (classes[first_rows] == classes.max())
                ],
                offset,
            )
    return duplicates, at_boundary


def _find_bucket_duplicates(
    bucket: pa.RecordBatch, shape: _WindowConfig, range_col: str | None
) -> pa.RecordBatch:
    """Return the offsets of duplicate windows and the suffixes for the next pass, truncated to unresolved windows."""
    duplicates, at_boundary = _compare_suffixes(bucket, shape, range_col)
    output_rows = np.flatnonzero((duplicates.last >= 0) | (at_boundary.last >= 0))
    columns = {
        name: bucket[name].take(output_rows) for name in ("key", "runs", "has_twin")
    }
    for name, lengths in ("forward", shape.window - at_boundary.first), (
        "backward",
        shape.anchor + at_boundary.last,
    ):
        strings = bucket[name]
        truncated = {
            row: strings[row].as_py()[: lengths[row]]
            for row in np.flatnonzero(at_boundary.last >= 0).tolist()
        }
        columns[name] = pa.array(map(truncated.get, output_rows.tolist()), strings.type)
    return pa.record_batch(
        columns
        | {
            "first_offset": duplicates.first[output_rows],
            "last_offset": duplicates.last[output_rows],
        }
    )


def _iter_buckets(
    batches: Iterator[pa.RecordBatch], min_rows: float
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in chain(batches, [None]):
        if buffer and (batch is None or sum(map(len, buffer)) >= min_rows):
            bucket, buffer = pa.concat_batches(buffer), []
            yield bucket
        buffer.append(batch)


def range_partition_suffixes(
    suffixes: DataFrame, range_col: str, n_suffixes: int, n_ranges: int
) -> DataFrame:
    """Range-partition materialized suffixes, using evenly spaced values of a sorted sample as splitters.

    A suffix equal to one or more splitters may be assigned to any of the ranges that they bound.
    """
    row_hash = xxhash64("key", "_metadata.row_index")
    sample_interval = max(n_suffixes // (n_ranges * SAMPLES_PER_SPLITTER), 1)
    sample = materialize(
        suffixes.filter(row_hash % sample_interval == 0).select(
            range_col, row_hash.alias("draw")
        )
    )
    ranked = with_running_total(sample, [], [range_col, "draw"], lit(1))
    quantiles = ranked.filter(
        f"running_total * {n_ranges} % total < {n_ranges} AND running_total < total"
    )
    splitters = broadcast(
        suffixes.sparkSession,
        sorted(bytes(row[range_col]) for row in quantiles.collect()),
    )

    def get_partition_id(suffix: bytes, salt: int) -> int:
        lower_bound = bisect_left(splitters.value, suffix)
        return lower_bound + salt % (
            bisect_right(splitters.value, suffix, lower_bound) - lower_bound + 1
        )

    assigned = suffixes.withColumn(
        "range", apply_row_udf(get_partition_id, "int", col(range_col), row_hash)
    )
    return assigned.repartitionById(n_ranges, "range")


def _sort_pass(
    suffixes: DataFrame,
    n_suffixes: int,
    shape: _WindowConfig,
    range_col: str | None,
    size: int,
) -> DataFrame:
    """Run `_find_bucket_duplicates` on buckets of about ``size`` suffixes, partitioned by range or by anchor hash."""
    n_buckets, min_rows = max(math.ceil(n_suffixes / size), 1), math.inf
    if n_buckets == 1:
        range_col, partitioned = None, suffixes.coalesce(1)
    elif range_col is None:
        partitioned = suffixes.repartition(
            n_buckets, substring("forward", 1, shape.anchor)
        )
    else:
        partitioned = range_partition_suffixes(
            suffixes, range_col, n_suffixes, min(n_buckets, MAX_RANGES)
        )
        if n_buckets > MAX_RANGES:
            partitioned, min_rows = partitioned.sortWithinPartitions(range_col), size

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_bucket_duplicates(bucket, shape, range_col)
            for bucket in _iter_buckets(batches, min_rows)
        )

    return partitioned.mapInArrow(sort_buckets, SORTED_SCHEMA)


def _store(suffixes: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        suffixes, n_suffixes=count("forward")
    )
    return materialized, metrics["n_suffixes"]


def find_duplicate_byte_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Return byte spans (``key``, ``start``, ``end``) covering exactly the duplicates. They are half-open and may overlap."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    shape = _WindowConfig(min_bytes, min(ANCHOR_BYTES, math.ceil(min_bytes / 2)))
    texts, _ = with_shared_anchors(
        docs,
        apply_row_udf(
            partial(_anchor_hashes, shape=shape), "array<bigint>", text_bytes()
        ),
    )
    suffixes_col = apply_row_udf(
        partial(_extract_suffixes, shape=shape),
        f"array<{SUFFIX_TYPE}>",
        col("data"),
        col("anchors"),
    )
    suffixes, n_suffixes = _store(texts.select("key", inline(suffixes_col)))

    pass_results = []
    suffix_counts = [math.inf, math.inf]
    bucket_size = math.ceil(bucket_bytes / min_bytes)
    while n_suffixes or not pass_results:
        # If two passes did not halve the suffix count, the buckets are too small to converge. Partition by anchor instead.
        range_col = (
            ("forward", "backward")[len(pass_results) % 2]
            if 2 * n_suffixes <= suffix_counts[-2]
            else None
        )
        suffix_counts.append(n_suffixes)
        result, n_suffixes = _store(
            _sort_pass(suffixes, n_suffixes, shape, range_col, bucket_size)
        )
        pass_results.append(result.filter("last_offset >= 0"))
        suffixes = result.filter("forward IS NOT NULL")

    # All windows of a suffix contain its anchor, so its duplicate windows form one contiguous span.
    runs = reduce(DataFrame.union, pass_results).withColumn("run", explode("runs"))
    return runs.selectExpr(
        "key",
        "run.first - last_offset AS start",
        f"run.last - first_offset + {min_bytes} AS end",
    )


def _remove_byte_spans(
    text: bytes, starts: np.ndarray | None, ends: np.ndarray | None
) -> tuple:
    spans = merge_spans(starts, ends)
    segments = [text[byte_slice] for byte_slice in complement_slices(spans)]
    decoded = "".join(segment.decode(errors="ignore") for segment in segments)
    remaining_bytes = b"".join(segments)
    return decoded, remaining_bytes, len(text), len(text) - len(remaining_bytes), spans


def drop_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the input.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Ids are ignored, so a repeated row counts as a duplicate. Adds ``n_bytes`` (before removal),
    ``n_removed``, the removed ``spans`` and the ``kept`` bytes. ``text`` becomes those bytes, decoded without any
    partially removed characters.

    :param bucket_bytes: approximate bytes of suffix text sorted per task, which needs ten times that in memory. It does
        not affect the result.
    """

    def remove_spans(starts: Column, ends: Column) -> Column:
        return apply_row_udf(
            _remove_byte_spans,
            f"text string, {DEDUP_RESULT_TYPE}",
            text_bytes(),
            starts,
            ends,
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return with_spans_removed(
            docs, find_duplicate_byte_spans(docs, min_bytes, bucket_bytes), remove_spans
        )
