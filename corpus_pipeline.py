"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return rows of ``docs`` unmodified, regardless of schema. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from gleanery.llm.bpe import ByteBpe, encode_texts
from gleanery.llm.exact_dedup import drop_exact_duplicates
from gleanery.llm.jobs import (
    EXACT_DEDUP_OPTIONS,
    MIX_SEED,
    NEAR_DEDUP_OPTIONS,
    plan_production_mix,
    read_corpus,
)
from gleanery.llm.mixing import mix_documents, compute_source_sizes
from gleanery.llm.quality import drop_low_quality
from gleanery.llm.rows import text_bytes
from gleanery.llm.simhash import drop_near_duplicates
from gleanery.workspace import (
    new_scratch_path,
    materialize,
    eager_shuffle_cleanup,
    temporary_stages,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, **EXACT_DEDUP_OPTIONS)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, **NEAR_DEDUP_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Copies keep their id; null counts as a separate source."""
    return mix_documents(
        docs, plan_production_mix(compute_source_sizes(docs)), MIX_SEED
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``n_tokens`` and ``token_ids``. Null text produces no tokens.

    ``round_trips`` indicates whether the token ids decode back to the original text.
    """
    encoded_df = encode_texts(
        docs, ByteBpe.load(), ("n_tokens", "token_ids", "decoded")
    )
    return encoded_df.withColumn(
        "round_trips", encoded_df["decoded"] == text_bytes()
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_dedup", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with temporary_stages(spark), eager_shuffle_cleanup(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_path)
    return docs
