"""Exact deduplication: group documents by a 128-bit content hash, then compare their bytes within each group.

The hash is the first half of the text's SHA-256. Null and empty texts are treated as duplicates of each other. A row
with a null id is kept only if all of its duplicates also have null ids.
"""

from collections.abc import Iterator
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    col,
    count,
    sha2,
    struct,
    substring,
    unhex,
)

from gleanery.llm.rows import first_row_per_group, text_or_empty, with_lookup_fields
from gleanery.workspace import materialize, eager_shuffle_cleanup

HASH_BITS = 128

KeepStrategy = Literal["smallest", "largest"]


def _dedup_key(fold_case: bool) -> Column:
    """Return the binary key used to compare texts."""

    def ascii_lower(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pc.ascii_lower, batches)

    return (
        arrow_udf(ascii_lower, "string")(text_or_empty())
        if fold_case
        else text_or_empty()
    ).cast("binary")


def _content_hash(sha256: Column) -> Column:
    return unhex(substring(sha256, 1, HASH_BITS // 4)).alias("digest")


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return the unmodified row with the smallest or largest id for each distinct text. Ties yield a single row.

    :param fold_case: whether to ignore case when comparing texts. Applies to ASCII letters only.
    """
    text_bytes = _dedup_key(fold_case)
    doc_id = col("doc_id")
    sort_key = {"smallest": doc_id, "largest": bitwise_not(doc_id)}[keep]
    return first_row_per_group(
        docs,
        [_content_hash(sha2(text_bytes, 256)), text_bytes],
        [doc_id.isNull(), sort_key],
    )


def mark_exact_copies(
    docs: DataFrame, keep: KeepStrategy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Annotate each row with its `drop_exact_duplicates` outcome, without dropping any rows.

    Adds ``text_sha256`` (hash of the compared bytes), ``keep_id`` (id of the retained row), ``group_size`` (rows in the
    duplicate group) and ``kept`` (whether the row's id is ``keep_id``). If the retained row is repeated, ``kept`` is
    true for every occurrence.

    Each task shuffles a distinct text only once, regardless of its duplicate count. If the byte comparison finds no
    hash collisions, rows are joined to their group on the hash alone; otherwise the join key is the hash and the bytes.
    """
    text_bytes = _dedup_key(fold_case).alias("data")
    digest = _content_hash(col("text_sha256"))
    hashed = docs.withColumn("text_sha256", sha2(text_bytes, 256))
    keep_id = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    grouped = (
        hashed.select("doc_id", digest, text_bytes)
        .groupBy("digest", "data")
        .agg(keep_id.alias("keep_id"), count("*").alias("group_size"))
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        join_key, groups = digest, materialize(grouped.drop("data"))
        if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
            join_key = struct(digest, text_bytes)
            groups = materialize(
                grouped.select(
                    struct("digest", "data").alias("text"), "keep_id", "group_size"
                )
            )

    def build_dedup_fields(group: Column) -> Column:
        kept = col("doc_id").eqNullSafe(group["keep_id"])
        return struct(
            group["keep_id"].alias("keep_id"),
            group["group_size"].alias("group_size"),
            kept.alias("kept"),
        )

    return with_lookup_fields(
        hashed, join_key, groups, build_dedup_fields, "group_size"
    )
