"""Mixing sources to target weights by upsampling or downsampling their documents.

`compute_source_sizes` counts the words in each source, `plan_mix` derives a sampling rate from the sizes and weights,
and `mix_documents` emits each document floor(rate) times, plus once more with probability equal to the rate's
fractional part. Documents with a null ``source`` are treated as one separate source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gleanery.llm.rows import WORD_PATTERN, text_or_empty, with_lookup_fields
from gleanery.operators.joins import unique_column_name
from gleanery.operators.sequences import with_running_total
from gleanery.workspace import materialize

DRAW_BITS = 53


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum the documents' ``size`` (word count by default) per ``source`` as ``source_size``."""
    total = F.sum(word_count() if size is None else size)
    return materialize(
        docs.groupBy("source").agg(coalesce(total, lit(0)).alias("source_size"))
    )


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``weights``, ordering names by code point with nulls last."""
    numbered = with_running_total(sources, [], [asc_nulls_last("source")], lit(1))
    index = ((col("running_total") - 1) % len(weights)).cast("int")
    return numbered.select(
        *sources.columns,
        lit([float(weight) for weight in weights])[index].alias("weight")
    )


def plan_mix(
    sources: DataFrame, scale: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Add the ``target`` size and sampling ``rate`` to rows of ``source``, ``source_size`` and ``weight``.

    A budget of ``scale`` times the total size is allocated by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed to the other sources. A source with no words, or with a null or
    non-positive weight, gets a target of 0. If all other sources are capped, the mix is smaller than requested.
    """
    sources = materialize(sources)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * scale - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
    target = least(weight * size_per_weight, cap)
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def draw(seed: int) -> Column:
    """Hash the seed, id and text to a pseudorandom number in [0, 1), so reruns and retries are deterministic."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - DRAW_BITS
    ) / float(1 << DRAW_BITS)


def _n_copies(source_plan: Column, random_draw: Column) -> Column:
    rate = coalesce(source_plan["rate"], lit(0.0))
    return floor(rate) + (random_draw < rate - floor(rate)).cast("long")


def _key_plan_by_source(plan: DataFrame) -> DataFrame:
    return plan.select(
        struct("source").alias("source"), "source_size", "target", "rate"
    )


def with_copy_counts(
    docs: DataFrame, plan: DataFrame, random_draw: Column
) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each document's source, and the document's ``n_copies`` in the mix.

    ``random_draw`` is the document's `draw` value. Documents whose source is not in the plan get zero copies.
    """

    def build_fields(source_plan: Column) -> Column:
        plan_fields = (
            source_plan[name].alias(name) for name in ("source_size", "target")
        )
        return struct(
            *plan_fields, _n_copies(source_plan, random_draw).alias("n_copies")
        )

    return with_lookup_fields(
        docs, struct("source"), _key_plan_by_source(plan), build_fields, "source_size"
    )


def mix_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row unchanged ``n_copies`` times (see `with_copy_counts`). Duplicate input rows are each replicated."""
    temp_col = unique_column_name("n_copies", docs)

    def build_fields(source_plan: Column) -> Column:
        return struct(_n_copies(source_plan, draw(seed)).cast("int").alias(temp_col))

    with_counts = with_lookup_fields(
        docs, struct("source"), _key_plan_by_source(plan), build_fields, "source_size"
    )
    return with_counts.withColumn(
        temp_col, explode(array_repeat(lit(True), col(temp_col)))
    ).drop(temp_col)
