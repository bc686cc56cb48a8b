"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared with one vectorized XOR and
popcount, or skipped if their popcounts alone differ by more than the radius.

To keep the work linear, only candidate matches share a task. When the 64 bits are split into ``radius + k`` blocks,
fingerprints within the radius match on at least ``k`` of them (Manku et al., 2007). Each combination of ``k`` blocks
partitions all fingerprints once, into groups of a few thousand. No match is missed, regardless of group size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gleanery.llm.batches import apply_row_udf
from gleanery.llm.rows import (
    first_row_per_group,
    row_key,
    text_bytes,
    with_lookup_fields,
)
from gleanery.operators.components import connected_components
from gleanery.operators.graphs import add_reverse_links
from gleanery.operators.joins import lookup_join, unique_column_name
from gleanery.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000
TILE_SIZE = 256
# Groups above this multiple of the target size are split into chunks ("slabs"), whose pairs go to different tasks.
GROUPS_PER_BLOCK = 4


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_row_udf(
        partial(_simhash, shingle_words=shingle_words), "bigint", text_bytes()
    )


def build_group_masks(n_fingerprints: int, radius: int, group_size: int) -> list[int]:
    """Build bitmasks that keep groups small while ensuring fingerprints within the radius match under at least one."""
    n_bits = min(
        math.ceil(math.log2(max(n_fingerprints / group_size, 1))),
        max(BITS - radius, 0) * 2 // 3,
    )
    if not n_bits:
        return [0]
    n_matching = 1
    while n_matching * BITS < n_bits * (radius + n_matching):
        n_matching += 1
    blocks = [
        range(start, BITS, radius + n_matching) for start in range(radius + n_matching)
    ]
    bit_subsets = (
        sorted(bit for block in subset for bit in block)
        for subset in combinations(blocks, n_matching)
    )
    masks = {sum(1 << bit for bit in bits[:n_bits]) for bits in bit_subsets}
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def candidate_tile_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offsets of tile pairs that may contain a match, given two ascending arrays of popcounts."""
    for left_start in range(0, len(left), TILE_SIZE):
        lower_bound = left[left_start] - radius
        upper_bound = left[left_start : left_start + TILE_SIZE][-1] + radius
        for right_start in range(0, len(right), TILE_SIZE):
            if (
                right[right_start] <= upper_bound
                and right[right_start : right_start + TILE_SIZE][-1] >= lower_bound
            ):
                yield left_start, right_start


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place, in a union-find forest with fully compressed paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _link_blocks(chunk_pair: pa.Table, radius: int) -> pa.Table:
    """Return a spanning forest of the near-duplicate pairs within one chunk or between two chunks."""
    fingerprints = chunk_pair["fingerprint"].to_numpy()
    chunk_ids = chunk_pair["slab"].to_numpy()
    unsigned = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    popcounts = np.bitwise_count(unsigned).astype(np.int64)
    order = np.argsort(popcounts, kind="stable")
    low = chunk_pair["low_slab"][0].as_py()
    high = chunk_pair["high_slab"][0].as_py()
    left = order[chunk_ids[order] == low]
    right = order[chunk_ids[order] == high]
    for left_start, right_start in candidate_tile_pairs(
        popcounts[left], popcounts[right], radius
    ):
        if low != high or left_start <= right_start:
            rows = left[left_start : left_start + TILE_SIZE]
            columns = right[right_start : right_start + TILE_SIZE]
            matches = np.flatnonzero(
                np.bitwise_count(unsigned[rows, None] ^ unsigned[columns]) <= radius
            )
            _union_sets(
                roots, rows[matches // len(columns)], columns[matches % len(columns)]
            )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"node": fingerprints[non_roots], "other_node": fingerprints[roots[non_roots]]}
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, group_size: int = 4096
) -> DataFrame:
    """Return (``node``, ``other_node``) edges with the same connectivity as all ``fingerprint`` pairs within the radius.

    Fingerprints are deduplicated first, and each task emits fewer edges than it has fingerprints.
    """
    distinct, n_distinct = materialize_with_count(
        fingerprints.select("fingerprint").distinct()
    )
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_group_masks(n_distinct, radius, group_size)
        )
    )
    bucketed = distinct.withColumn("mask", explode(masks)).withColumn(
        "bits", expr("fingerprint & mask")
    )
    n_chunks = ceil(count("*") / (GROUPS_PER_BLOCK * group_size)).alias("n_slabs")
    skewed_groups = materialize(
        bucketed.groupBy("mask", "bits").agg(n_chunks).filter("n_slabs > 1")
    )
    chunk_pairs = (
        lookup_join(bucketed, skewed_groups, ["mask", "bits"], "left", "n_slabs")
        .fillna({"n_slabs": 1})
        .withColumn("slab", pmod(xxhash64("fingerprint"), "n_slabs"))
        .withColumn("partner", explode(sequence(lit(0), col("n_slabs") - 1)))
        .withColumns(
            {
                "low_slab": least("slab", "partner"),
                "high_slab": greatest("slab", "partner"),
            }
        )
        .drop("n_slabs", "partner")
    )
    return chunk_pairs.groupBy("mask", "bits", "low_slab", "high_slab").applyInArrow(
        lambda chunk_pair: _link_blocks(chunk_pair, radius),
        "node bigint, other_node bigint",
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, radius: int, group_size: int
) -> DataFrame:
    """Return each `row_key` with its ``fingerprint``, ``n_rows`` and ``leader`` (the key of its cluster's smallest id)."""
    fingerprints = docs.select(
        row_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.groupBy("key", "fingerprint").agg(count("*").alias("n_rows"))
    )
    edges = materialize(
        add_reverse_links(
            link_fingerprints(fingerprints, radius, group_size)
        ).distinct()
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = lookup_join(fingerprints, labels, ["fingerprint"], "left", "volume")
    labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
    leader = min_by("key", struct(col("key.doc_id").isNull(), "key"))
    clusters = materialize(
        labelled.groupBy("label")
        .agg(leader.alias("leader"), count("*").alias("n"))
        .filter("n > 1")
    )
    return lookup_join(labelled, clusters, ["label"], "left", "n").select(
        "key", "fingerprint", "n_rows", coalesce("leader", "key").alias("leader")
    )


def mark_near_copies(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, group_size: int = 4096
) -> DataFrame:
    """Add each document's `fingerprint` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts with no words are treated like any
    others. ``component_id`` is null only if every id in the component is null.

    :param group_size: approximate number of fingerprints compared pairwise in a group. Does not affect the result.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        members = materialize(_assign_clusters(docs, shingle_words, radius, group_size))

    def build_fields(member: Column) -> Column:
        return struct(
            member["fingerprint"].alias("fingerprint"),
            member["leader"]["doc_id"].alias("component_id"),
        )

    return with_lookup_fields(docs, row_key(), members, build_fields, "n_rows")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, group_size: int = 4096
) -> DataFrame:
    """Keep the row with the smallest id in each `mark_near_copies` component, unchanged. On ties, keep only one."""
    with eager_shuffle_cleanup(docs.sparkSession):
        members = _assign_clusters(docs, shingle_words, radius, group_size)
        duplicates = members.filter("key != leader OR n_rows > 1").selectExpr(
            "key", "key = leader AS leads", "n_rows"
        )
        duplicates, metrics = materialize_with_metrics(
            duplicates, n_tied=count_if("leads")
        )
    is_leader = unique_column_name("leads", docs)
    marked = with_lookup_fields(
        docs,
        row_key(),
        duplicates,
        lambda member: struct(member["leads"].alias(is_leader)),
        "n_rows",
    )
    unique = marked.filter(col(is_leader).isNull()).drop(is_leader)
    tied = marked.filter(is_leader).drop(is_leader)
    return (
        unique.union(first_row_per_group(tied, [row_key()], []))
        if metrics["n_tied"]
        else unique
    )
