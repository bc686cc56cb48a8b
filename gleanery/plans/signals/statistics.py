"""Summary statistics for each machine's historical readings, computed over finite values only."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    stddev_pop,
    try_divide,
    when,
)

from gleanery.functions.bands import N_SIGNALS, SIGNALS
from gleanery.functions.times import SECONDS_PER_HOUR, interval_start
from gleanery.operators.ranking import top_rows
from gleanery.operators.skew import reduce_hot_keys
from gleanery.sources.signals import load_history_readings, melt
from gleanery.workspace import n_cores, n_sort_tasks

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _finite_or_null_sql(index: int) -> str:
    return f"if(abs(values[{index}]) < double('inf'), values[{index}], NULL)"


def _aggregate_per_signal(
    readings: DataFrame, keys: list[str], agg_template: str
) -> DataFrame:
    """Aggregate by ``keys`` and ``signal_no`` using the SQL ``agg_template``, where ``{value}`` is a signal's finite value.

    Signals are aggregated in wide format and only the results are melted, which avoids 18 of every 19 key lookups.
    """
    structs_sql = ", ".join(
        f"struct({agg_template.format(value=_finite_or_null_sql(index))})"
        for index in range(N_SIGNALS)
    )
    aggregated = readings.groupBy(keys).agg(
        expr(f"array({structs_sql})").alias("values")
    )
    return melt(aggregated, *keys).select(*keys, "signal_no", "value.*")


def compute_hourly_statistics(readings: DataFrame) -> DataFrame:
    """Compute counts, minimum, maximum and mean per machine, hour and signal, after dropping exact duplicate rows."""
    deduplicated = readings.filter("read_at IS NOT NULL").distinct()
    return _aggregate_per_signal(
        deduplicated.withColumn(
            "hour_start", interval_start(col("read_at"), SECONDS_PER_HOUR)
        ),
        ["machine_id", "hour_start"],
        """
        count({value}) AS n_values,
        count(*) - count({value}) AS n_missing,
        min({value}) AS min_value,
        max({value}) AS max_value,
        try_divide(sum({value}), count({value})) AS mean_value
        """,
    )


def compute_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the value count and approximate 1st, 50th and 99th percentiles per machine and signal."""
    quantiles_sql = (
        f"percentile_approx({{value}}, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY})"
    )
    quantiles = _aggregate_per_signal(
        readings, ["machine_id"], f"count({{value}}) AS n, {quantiles_sql} AS q"
    ).filter("n > 0")
    return quantiles.selectExpr(
        "machine_id", "signal_no", "n", "q[0] AS p01", "q[1] AS p50", "q[2] AS p99"
    )


def _deduplicate_and_partition_by_machine(readings: DataFrame) -> DataFrame:
    """Deduplicate rows and range-partition them evenly, so that each machine spans as few partitions as possible.

    A task emits partial aggregates for all signal pairs of every machine it processes, so each partition should
    contain few machines.
    """
    n_partitions = max(n_cores(readings.sparkSession), n_sort_tasks(readings))
    reduced = reduce_hot_keys(
        readings, readings.drop("values").columns, lambda hot_rows: hot_rows.distinct()
    )
    row_hash = F.hash(*readings.columns)
    partitioned = reduced.repartitionByRange(
        n_partitions, "machine_id", row_hash
    ).withColumn("row_hash", row_hash)
    dedup_keys = ["machine_id", "row_hash", *readings.drop("machine_id").columns]
    return top_rows(partitioned, dedup_keys, ["row_hash"], 1).select(readings.columns)


def compute_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per machine and signal pair, over the distinct rows where both are finite.

    The correlation is null if either signal is constant. This is detected by comparing min and max, since merging
    partial variances can produce a nonzero result through floating-point error.
    """
    finite_values = expr(
        f"array({', '.join(map(_finite_or_null_sql, range(N_SIGNALS)))})"
    )
    signal_pairs = ", ".join(
        f"struct({a} AS signal_a, {b} AS signal_b)" for a, b in combinations(SIGNALS, 2)
    )
    value_pairs = (
        _deduplicate_and_partition_by_machine(readings)
        .select("machine_id", finite_values.alias("values"))
        .selectExpr("*", f"inline(array({signal_pairs}))")
        .selectExpr(
            "machine_id",
            "signal_a",
            "signal_b",
            "values[signal_a - 1] AS a",
            "values[signal_b - 1] AS b",
        )
        .withColumns(
            {"a": expr("if(b IS NULL, NULL, a)"), "b": expr("if(a IS NULL, NULL, b)")}
        )
    )
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return (
        value_pairs.groupBy("machine_id", "signal_a", "signal_b")
        .agg(count("a").alias("n"), when(both_vary, correlation).alias("correlation"))
        .withColumns(
            {name: col(name).cast("bigint") for name in ("signal_a", "signal_b")}
        )
    )


def signal_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical readings into hourly statistics for each machine and signal.

    Returns ``machine_id``, ``hour_start`` and ``signal_no`` with ``n_values``, ``n_missing``, and the minimum, maximum
    and mean value.
    """
    return compute_hourly_statistics(load_history_readings(spark, data_dir))


def signal_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of each machine's signals, as a basis for setting tolerance bands.

    Returns ``machine_id``, ``signal_no``, the exact count ``n``, and the percentiles ``p01``, ``p50`` and ``p99``, each
    of which is an observed value.
    """
    return compute_percentiles(load_history_readings(spark, data_dir))


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each machine's signals.

    Returns ``machine_id``, ``signal_a < signal_b``, the count ``n`` of readings with both, and their ``correlation``.
    """
    return compute_correlations(load_history_readings(spark, data_dir))
