"""Line-level deduplication of boilerplate shared across documents, such as menus, cookie notices and licence lines.

Texts are split on line feeds. A line's *key* is the line with leading and trailing ASCII whitespace stripped and A-Z
lowercased. The corpus's distinct keys are hashed to 128 bits and partitioned into shards. Each shard is one row of
arrays: a minimal perfect hash and, in slot order, each key's fingerprint, document count and keeper (the document that
retains the line). Most keys occur in only one document and are never dropped, so their slot is a single unset bit with
no entry in the arrays. Duplicates are found by probing the shards; line text is never shuffled or joined.

Rows with the same id count as one document. So do all rows with a null id, and that document never keeps a shared line.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
)
from xxhash import xxh3_128_digest

from gleanery.llm.batches import apply_row_udf
from gleanery.llm.bits import bit_at, pack_bits, rank
from gleanery.llm.perfect_hash import PerfectHash
from gleanery.llm.rows import row_key, text_bytes, with_lookup_fields
from gleanery.operators.joins import fits_broadcast, lookup_join
from gleanery.shipping import broadcast
from gleanery.workspace import (
    materialize,
    materialize_with_metrics,
    n_cores,
    eager_shuffle_cleanup,
)

SHARD_SCHEMA = """
    shard bigint, n_lines bigint, level_sizes array<bigint>, bits array<bigint>, has_entry array<bigint>,
    fingerprints array<bigint>, counts array<int>, keepers array<bigint>
"""
MAX_COUNT = 2**31 - 1


class LineIndex(NamedTuple):
    """Materialized index shards with schema `SHARD_SCHEMA`. A key's shard is ``high`` modulo ``n_shards``."""

    shards: DataFrame
    n_shards: int


def _extract_keys(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


class _Shard(NamedTuple):
    function: PerfectHash
    has_entry: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def load(cls, shards: pa.Table, row_index: int) -> Self:
        level_sizes, bits, *arrays = (
            shards[name][row_index].values.to_numpy()
            for name in (*PerfectHash._fields, *cls._fields[1:])
        )
        return cls(PerfectHash(level_sizes, bits), *arrays)

    def dropped(self, lines: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
        """Return the lines whose key occurs in at least ``min_documents`` documents, excluding the keeper's lines."""
        slots = self.function.slots(_extract_keys(lines))
        has_entry = (slots >= 0) & bit_at(self.has_entry, slots)
        lines = lines.filter(has_entry)
        entries = rank(self.has_entry, slots[has_entry])
        is_match = self.fingerprints[entries] == lines["low"].to_numpy()
        doc_ids = lines["key"].field("doc_id")
        is_keeper = np.asarray(doc_ids.is_valid()) & (
            doc_ids.fill_null(0).to_numpy() == self.keepers[entries]
        )
        return lines.select(["key", "line_no"]).filter(
            is_match & (self.counts[entries] >= min_documents) & ~is_keeper
        )


def _hash_keys(text: bytes, min_chars: int) -> tuple:
    keys = enumerate(line.strip() for line in text.lower().split(b"\n"))
    long_keys = {
        i: key
        for i, key in keys
        if len(key[: 4 * min_chars].decode(errors="replace")) >= min_chars
    }
    hash_halves = np.frombuffer(
        b"".join(map(xxh3_128_digest, long_keys.values())), np.int64
    )
    return list(long_keys), hash_halves[0::2], hash_halves[1::2]


def hash_lines(docs: DataFrame, min_chars: int) -> tuple[DataFrame, int]:
    """Hash the lines whose key has at least ``min_chars`` code points, and return them with their count.

    Each row has the document's `row_key` as ``key``, the ``line_no``, and the ``high`` and ``low`` halves of the hash.
    """
    return_type = "line_no array<int>, high array<bigint>, low array<bigint>"
    hashes = apply_row_udf(
        partial(_hash_keys, min_chars=min_chars), return_type, text_bytes()
    )
    hashed = docs.select(row_key().alias("key"), hashes.alias("hashes")).select(
        "key", "hashes.*"
    )
    materialized, metrics = materialize_with_metrics(
        hashed, n_lines=F.sum(size("line_no"))
    )
    return (
        materialized.select("key", inline(arrays_zip("line_no", "high", "low"))),
        metrics["n_lines"] or 0,
    )


def _build_shard(keys: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.build(_extract_keys(keys))
    by_slot = keys.take(np.argsort(perfect_hash.slots(_extract_keys(keys))))
    has_entry = (by_slot["n_documents"].to_numpy() > 1) | by_slot[
        "keeper"
    ].is_null().to_numpy()
    entries = by_slot.filter(has_entry)
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "n_lines": [keys["n_lines"].to_numpy().sum()],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "has_entry": [pack_bits(has_entry)],
            "fingerprints": [entries["low"].to_numpy()],
            "counts": [
                np.minimum(entries["n_documents"].to_numpy(), MAX_COUNT).astype(
                    np.int32
                )
            ],
            "keepers": [entries["keeper"].fill_null(0).to_numpy()],
        }
    )


def _with_shard(lines: DataFrame, n_shards: int) -> DataFrame:
    return lines.withColumn("shard", pmod("high", lit(n_shards)))


def build_line_index(lines: DataFrame, n_shards: int) -> LineIndex:
    """Index the distinct keys from `hash_lines`. A key's keeper is the largest id among the documents containing it."""
    keys = (
        lines.groupBy("high", "low", "key.doc_id")
        .agg(count("*").alias("n_lines"))
        .groupBy("high", "low")
        .agg(
            count("*").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    shards = (
        _with_shard(keys, n_shards)
        .groupBy("shard")
        .applyInArrow(_build_shard, SHARD_SCHEMA)
    )
    return LineIndex(materialize(shards), n_shards)


def probe_line_index(
    index: LineIndex, lines: DataFrame, min_documents: int, task_lines: int
) -> DataFrame:
    """Return the ``key`` and ``line_no`` of the lines to drop. Lines with no index entry are kept.

    The index is broadcast if it fits the session's broadcast threshold. Otherwise the hashes are shuffled by shard,
    and shards skewed by hot lines are salted and replicated so that each task handles about ``task_lines`` probes.
    """
    lines, schema = (
        _with_shard(lines, index.n_shards),
        lines.select("key", "line_no").schema,
    )
    if fits_broadcast(index.shards):
        table = index.shards.toArrow()
        shards_by_id = {
            shard_id: _Shard.load(table, i)
            for i, shard_id in enumerate(table["shard"].to_pylist())
        }
        shards = broadcast(lines.sparkSession, shards_by_id)

        def probe_broadcast_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard_ids = batch["shard"].to_numpy()
                for shard_id in shards.value.keys() & set(shard_ids.tolist()):
                    yield shards.value[shard_id].dropped(
                        batch.filter(shard_ids == shard_id), min_documents
                    )

        return lines.mapInArrow(probe_broadcast_shards, schema)

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        dropped = [
            _Shard.load(shard, 0).dropped(batch, min_documents)
            for batch in probes.to_batches()
            if len(shard)
        ]
        return pa.Table.from_batches(dropped, probes.select(["key", "line_no"]).schema)

    n_salts = greatest(F.round(col("n_lines") / task_lines), lit(1)).cast("int")
    replicas = index.shards.withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
    skewed_shards = materialize(
        index.shards.select("shard", n_salts.alias("n_lanes")).filter("n_lanes > 1")
    )
    salt = pmod(
        F.hash("key", "line_no", spark_partition_id()), coalesce("n_lanes", lit(1))
    )
    probes = (
        lookup_join(lines, skewed_shards, ["shard"], "left", "n_lanes")
        .withColumn("lane", salt)
        .drop("n_lanes")
    )
    return (
        probes.groupBy("shard", "lane")
        .cogroup(replicas.groupBy("shard", "lane"))
        .applyInArrow(probe_shard, schema)
    )


def _remove_lines(text: bytes, dropped: np.ndarray | None) -> tuple:
    if dropped is None:
        return text, text.count(b"\n") + 1, 0
    lines, dropped = text.split(b"\n"), set(dropped.tolist())
    return (
        b"\n".join(line for i, line in enumerate(lines) if i not in dropped),
        len(lines),
        len(dropped),
    )


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    shard_lines: int = 250_000,
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (counted before removal) and ``n_dropped``.

    A line is common if its key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. Of those documents, only the one with the largest id keeps it. A null or empty text counts as one empty
    line and is returned as an empty string.

    :param shard_lines: approximate number of lines a task indexes or probes at a time. Does not affect the result.
    """
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark):
        lines, n_lines = hash_lines(docs, min_chars)
        index = build_line_index(
            lines, max(n_cores(spark), math.ceil(n_lines / shard_lines))
        )
        dropped = probe_line_index(index, lines, min_documents, shard_lines)
        removals = materialize(
            dropped.groupBy("key").agg(
                collect_set("line_no").alias("lines"), count("*").alias("n")
            )
        )

    def apply_removals(match: Column) -> Column:
        return apply_row_udf(
            _remove_lines,
            "text binary, n_lines bigint, n_dropped bigint",
            text_bytes(),
            match["lines"],
        )

    return with_lookup_fields(
        docs, row_key(), removals, apply_removals, "n"
    ).withColumn("text", col("text").cast("string"))
