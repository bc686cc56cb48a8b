"""Rule-based quality filtering with a ledger of failure bitmasks, using only built-in Spark functions.

Metrics are computed once per text, and each failed rule sets one bit. Later queries read the stored ledger instead of
the texts: a `QualityPolicy` is a mask of the bits it enforces, and an ablation aggregates over the distinct bitmasks.
The rules are based on the language-independent rules of Rae et al. (2021).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_and,
    bit_get,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gleanery.llm.rows import WORD_PATTERN, bind_once, text_or_empty, with_struct_fields
from gleanery.workspace import materialize

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3


class QualityRule(NamedTuple):
    """A SQL predicate on the quality metrics. Stored ledgers depend on ``bit``, so a changed rule needs a new one."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        3,
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * word_chars",
    ),
    QualityRule(
        4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(5, "mostly_capitals", "100 * n_capitals > 50 * n_letters"),
    QualityRule(6, "few_letters", "100 * n_letters < 50 * word_chars"),
)


class QualityPolicy(NamedTuple):
    """A versioned set of rules to enforce."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bits[name] for name in set(self.rules))

    def violations(self, failures: Column) -> Column:
        """Return the failure bits of the rules this policy enforces."""
        return failures.bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy("v1", ("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
    ),
)


def _indexes(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _expand_pair_indexes(firsts: Column) -> Column:
    return array_union(firsts, transform(firsts, lambda index: index + 1))


def _candidate_repeat_starts(words: Column) -> Column:
    """Return the start indexes of windows with a duplicate 32-bit hash. Hash and start sort as one packed long."""

    def pack_hash_and_start(start: Column) -> Column:
        window_hash = F.hash(
            *(get(words, start + offset) for offset in range(WINDOW_WORDS))
        )
        return shiftleft(window_hash.cast("long"), 32).bitwiseOR(start)

    def find_candidates(packed: Column) -> Column:
        def hash_equals_next(index: Column) -> Column:
            return (
                shiftright(get(packed, index).bitwiseXOR(get(packed, index + 1)), 32)
                == 0
            )

        indexes = bind_once(
            F.filter(_indexes(size(packed) - 1), hash_equals_next), _expand_pair_indexes
        )
        return transform(
            indexes, lambda index: get(packed, index).bitwiseAND(2**31 - 1).cast("int")
        )

    return bind_once(
        sort_array(
            transform(_indexes(size(words) - WINDOW_WORDS + 1), pack_hash_and_start)
        ),
        find_candidates,
    )


def _n_repeat_words(words: Column) -> Column:
    """Count the words in windows that occur more than once. Candidates are compared by text, so the count is exact."""

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(windows: Column) -> Column:
        def equals_next(index: Column) -> Column:
            return get(windows, index)["words"] == get(windows, index + 1)["words"]

        def word_positions(index: Column) -> Column:
            return array(
                *(
                    get(windows, index)["start"] + offset
                    for offset in range(WINDOW_WORDS)
                )
            )

        indexes = bind_once(
            F.filter(_indexes(size(windows) - 1), equals_next), _expand_pair_indexes
        )
        return size(array_distinct(flatten(transform(indexes, word_positions))))

    return bind_once(
        sort_array(transform(_candidate_repeat_starts(words), build_window)),
        count_covered_words,
    )


def _count_chars(text: Column, char_class: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(f"{char_class}+"), 0)))


def compute_quality_metrics(text: Column) -> Column:
    """Return a struct of the metrics used by the rules. Characters are code points, and blank lines are ignored.

    ``n_dup_lines`` and ``dup_line_chars`` cover lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words in three-word windows that occur more than once, including the first occurrence.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        word_chars = length(concat_ws("", words))
        distinct_lines = array_distinct(lines)
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": _count_chars(text, SYMBOLS),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "n_repeat_words": _n_repeat_words(words),
            "n_lines": size(lines),
            "dup_line_chars": length(concat_ws("", lines))
            - length(concat_ws("", distinct_lines)),
            "n_letters": word_chars - _count_chars(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_capitals": _count_chars(text, r"\p{Lu}"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        all_words,
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _failure_bits() -> Column:
    return expr(
        " | ".join(f"if({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in RULES)
    )


def with_failures(docs: DataFrame) -> DataFrame:
    """Add the columns from `compute_quality_metrics`, and a ``failures`` bitmask of the `RULES` each row fails.

    Rows are evaluated independently. A null or empty text has 0 for every metric and fails ``too_short``.
    """
    # Catalyst would inline a projected expression at every later use, but it does not inline through a generator.
    with_metrics = with_struct_fields(
        docs, explode(array(compute_quality_metrics(text_or_empty())))
    )
    return with_metrics.withColumn("failures", _failure_bits())


def write_ledger(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `with_failures` without ``text`` as Parquet to a new ``folder`` or the shared one, and return the rows."""
    return materialize(with_failures(docs).drop("text"), folder)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a ``kept`` flag, the names of the violated rules as ``reasons``, and the policy version as ``policy``."""
    violations = policy.violations(col("failures"))
    reasons = array(
        *(when(bit_get(violations, lit(rule.bit)) == 1, rule.name) for rule in RULES)
    )
    return ledger.withColumns(
        {
            "kept": violations == 0,
            "reasons": array_compact(reasons),
            "policy": lit(policy.version),
        }
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that satisfy the policy, unchanged. Runs in a single pass without a shuffle."""
    evaluated = apply_policy(
        with_failures(docs.select(struct("*").alias("row"), "text")), policy
    )
    return evaluated.filter("kept").select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute the impact of each ``rule`` under each ``policy`` in a single pass over the ledger.

    ``n_failed`` counts the rows that fail the rule, and ``always_with`` is the bitwise AND of their failure bitmasks.
    ``n_decided`` and ``decided_words`` are the row and word counts of those that fail no other enforced rule: they
    would be restored by disabling an ``enforced`` rule, or dropped by enabling an unenforced one. ``n_kept`` counts the
    rows that the unmodified policy keeps.
    """
    cases = [
        struct(
            lit(policy.version).alias("policy"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for policy in policies
        for rule in RULES
    ]
    bitmask_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("n_rows"), F.sum("n_words").alias("n_words")
    )
    fails_rule = expr("failures & flag != 0")
    passes_others = expr("failures & mask & ~flag = 0")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        bitmask_counts.select("*", inline(array(*cases)))
        .groupBy("policy", "rule", expr("mask & flag != 0").alias("enforced"))
        .agg(
            sum_if("n_rows", fails_rule).alias("n_failed"),
            bit_and(when(fails_rule, col("failures"))).alias("always_with"),
            sum_if("n_rows", fails_rule & passes_others).alias("n_decided"),
            sum_if("n_words", fails_rule & passes_others).alias("decided_words"),
            sum_if("n_rows", expr("failures & mask = 0")).alias("n_kept"),
        )
    )
