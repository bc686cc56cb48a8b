"""Jobs that run the operators on stored tables with production settings.

Each job returns one compact row per input row, with digests instead of texts, so that two runs or two implementations
can be compared cheaply. Call the operator directly to get the texts, spans and tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, sha2

from gleanery.llm import mixing, quality
from gleanery.llm.bpe import ByteBpe, encode_texts
from gleanery.llm.chat_format import audit_chats, format_chats
from gleanery.llm.chat_layouts import records_from_rows
from gleanery.llm.exact_dedup import mark_exact_copies
from gleanery.llm.line_dedup import drop_common_lines
from gleanery.llm.simhash import mark_near_copies
from gleanery.llm.substring_dedup import drop_copied_words
from gleanery.llm.suffix_dedup import drop_repeated_bytes
from gleanery.llm.url_filter import apply_url_rules, create_rule_table
from gleanery.sources.tables import table_path
from gleanery.workspace import materialize, n_cores, estimate_size_bytes

# Spark's minimum input split size. A table with fewer bytes than this per core would leave cores idle.
SPLIT_BYTES = 4 << 20

MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_REPEATS = 2
MIX_SEED = 0
EXACT_DEDUP_OPTIONS = {"keep": "largest", "fold_case": True}
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "radius": 3}
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages`` or ``conversations``, repartitioning small tables to use all cores."""
    df = spark.read.parquet(table_path(data_dir, table))
    return (
        df.repartition(n_cores(spark))
        if estimate_size_bytes(df) < n_cores(spark) * SPLIT_BYTES
        else df
    )


def plan_production_mix(sources: DataFrame) -> DataFrame:
    """Build the production mixing plan from the output of `mixing.compute_source_sizes`."""
    return mixing.plan_mix(
        mixing.with_cycled_weights(sources, MIX_WEIGHTS), MIX_SCALE, MIX_MAX_REPEATS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) and ``size``, with its source's size and target."""
    size = mixing.word_count().alias("size")
    random_draw = mixing.draw(MIX_SEED).alias("chance")
    docs = materialize(
        read_corpus(spark, data_dir).select("doc_id", "source", size, random_draw)
    )
    mixed = mixing.with_copy_counts(
        docs,
        plan_production_mix(mixing.compute_source_sizes(docs, col("size"))),
        col("chance"),
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "source",
        "n_copies",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of at least 20 characters that occur in three or more documents, and return per-document stats."""
    deduped = drop_common_lines(
        read_corpus(spark, data_dir), min_chars=20, min_documents=3
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    marked = mark_near_copies(read_corpus(spark, data_dir), **NEAR_DEDUP_OPTIONS)
    return marked.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page, directly or through one of its aliases."""
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_rule"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated substrings of at least 400 bytes, and return per-document stats."""
    deduped = drop_repeated_bytes(read_corpus(spark, data_dir), min_bytes=400)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the bytes they decode to."""
    encoded = encode_texts(
        read_corpus(spark, data_dir),
        ByteBpe.load(ranks),
        ("n_tokens", "packed_ids", "decoded"),
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring ASCII case, and flag the document with the largest id in each group as kept."""
    marked = mark_exact_copies(read_corpus(spark, data_dir), **EXACT_DEDUP_OPTIONS)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base policy, and the current policy's verdict."""
    ledger = quality.write_ledger(read_corpus(spark, data_dir).select("doc_id", "text"))
    base_failed = (quality.BASE_POLICY.violations(col("failures")) != 0).alias(
        "base_failed"
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality.apply_policy(ledger).select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy"
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each quality rule rejects under each policy, and those rejected by that rule alone."""
    return quality.compute_rule_ablations(
        quality.with_failures(read_corpus(spark, data_dir))
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Group turn rows into conversations, format them, and return the `audit_chats` counts and digests."""
    return audit_chats(format_chats(records_from_rows(turns)))


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored conversation and audit the turns and loss mask recovered from the formatted text."""
    return compute_chat_digests(read_corpus(spark, data_dir, "conversations"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop word 13-grams that also occur in a document with a smaller id, and return per-document stats."""
    deduped = drop_copied_words(read_corpus(spark, data_dir), min_words=13)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
