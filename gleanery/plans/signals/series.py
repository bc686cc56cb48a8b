"""Per-sensor time series analysis: resampling to a regular grid and drift detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from gleanery.functions.bands import N_SIGNALS
from gleanery.functions.numbers import is_finite
from gleanery.functions.times import MICROS_PER_SECOND, epoch_micros, from_instant
from gleanery.operators.joins import lookup_join
from gleanery.operators.sequences import (
    with_overlapping_blocks,
    with_lag_values,
    with_running_total,
)
from gleanery.operators.skew import reduce_hot_keys
from gleanery.plans.signals.alerts import BLOCK_SECONDS, SENSOR_KEY
from gleanery.sources.signals import load_history_readings, load_live_readings, melt
from gleanery.workspace import materialize

MAX_GAP_SECONDS = 30


def _melt_finite_values(readings: DataFrame, *keep_cols: Column) -> DataFrame:
    return melt(readings, "machine_id", *keep_cols).filter(is_finite(col("value")))


def _aggregate_max_values(readings: DataFrame) -> DataFrame:
    """Aggregate to one reading per machine and ``time``, keeping each signal's maximum finite value."""
    values = (get("values", index) for index in range(N_SIGNALS))
    max_values = array(*(F.max(when(is_finite(value), value)) for value in values))
    return readings.groupBy("machine_id", "time").agg(max_values.alias("values"))


def _melt_with_previous(readings: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return each sensor's ``value`` at each ``time``, along with the ``previous`` point.

    The previous point is only guaranteed to be present if it is within ``max_gap_seconds``. Readings are shuffled
    before melting, and no further shuffle is needed unless ``max_gap_seconds`` exceeds the block length.
    """
    time, block = col("time"), col("block")
    series = readings.filter("read_at IS NOT NULL").withColumn(
        "time", epoch_micros(col("read_at"))
    )
    series = reduce_hot_keys(
        series.select("machine_id", "time", "values"),
        ["machine_id", "time"],
        _aggregate_max_values,
    )
    overlapping = 0 <= max_gap_seconds <= BLOCK_SECONDS
    overlap_micros = int(max_gap_seconds * MICROS_PER_SECOND) if overlapping else 0
    blocks = with_overlapping_blocks(
        series, ["machine_id"], time, BLOCK_SECONDS * MICROS_PER_SECOND, overlap_micros
    )

    # Deduplicating to the maximum value per timestamp and looking up the previous point share a single sort.
    dedup_window = Window.partitionBy(*SENSOR_KEY, "block").orderBy(time, desc("value"))
    is_greatest = ~lag(time).over(dedup_window).eqNullSafe(time)
    points = (
        _melt_finite_values(blocks, time, block)
        .withColumn("is_greatest", is_greatest)
        .filter("is_greatest")
    )
    points = with_lag_values(
        points,
        SENSOR_KEY,
        ["time"],
        block,
        struct("time", "value"),
        overlapping=overlapping,
    )
    return points.filter(time >= block)


def resample(
    readings: DataFrame, step_seconds: int = 1, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Resample each sensor's ``value`` to a regular ``tick_at`` grid, interpolating linearly between finite values.

    Duplicate timestamps resolve to the maximum value. ``gap_seconds`` is the length of the interpolated gap, or 0 for
    an observed value. Gaps longer than ``max_gap_seconds`` are not filled, and nothing is extrapolated.
    """
    step = step_seconds * MICROS_PER_SECOND
    time = col("time")
    points = _melt_with_previous(readings, max_gap_seconds)

    prev, tick = col("previous")[0], col("tick")
    gap = time - prev["time"]
    start = when(
        gap <= max_gap_seconds * MICROS_PER_SECOND, prev["time"] + 1
    ).otherwise(time)
    first_tick = start + pmod(-start, lit(step))
    ticks = points.withColumn(
        "tick", explode(when(first_tick <= time, sequence(first_tick, time, lit(step))))
    )
    interpolated = (time - tick) / gap * prev["value"] + (
        tick - prev["time"]
    ) / gap * col("value")
    return ticks.select(
        *SENSOR_KEY,
        from_instant(timestamp_micros(tick)).alias("tick_at"),
        when(tick == time, col("value")).otherwise(interpolated).alias("value"),
        when(tick == time, 0.0).otherwise(gap / MICROS_PER_SECOND).alias("gap_seconds"),
    )


def compute_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compare each sensor's finite historical and live values by count, mean and Kolmogorov-Smirnov ``distance``.

    The difference between the two empirical CDFs is scaled to an exact integer and computed as a distributed running
    total, so a sensor's values do not have to fit in a single task.
    """
    samples = _melt_finite_values(history, lit(False).alias("is_live")).union(
        _melt_finite_values(live, lit(True))
    )
    counts = count_if(~col("is_live")).alias("history"), count_if("is_live").alias(
        "live"
    )
    histogram = materialize(samples.groupBy(*SENSOR_KEY, "value").agg(*counts))
    totals = materialize(
        histogram.groupBy(SENSOR_KEY).agg(
            *(F.sum(side).alias(f"n_{side}") for side in ("history", "live")),
            *(
                expr(f"try_divide(sum(value * {side}), sum({side})) AS mean_{side}")
                for side in ("history", "live")
            ),
        )
    )
    with_totals = lookup_join(
        histogram,
        totals.select(*SENSOR_KEY, "n_history", "n_live"),
        SENSOR_KEY,
        weight="n_history",
    )
    scaled_diff = expr(
        "cast(history AS decimal(19)) * n_live - cast(live AS decimal(19)) * n_history"
    ).alias("lead")
    diffs = with_totals.filter("n_history > 0 AND n_live > 0").select(
        *SENSOR_KEY, "value", scaled_diff
    )
    max_cdf_diff = F.max(F.abs("running_total")).cast("double").alias("widest")
    max_diffs = (
        with_running_total(diffs, SENSOR_KEY, ["value"], col("lead"))
        .groupBy(SENSOR_KEY)
        .agg(max_cdf_diff)
    )
    return totals.join(max_diffs, SENSOR_KEY, "left").selectExpr(
        *totals.columns, "widest / n_history / n_live AS distance"
    )


def signal_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample historical readings to whole seconds, interpolating over missing values and gaps of up to 30 seconds.

    Returns ``machine_id``, ``signal_no``, ``tick_at``, the ``value`` and the ``gap_seconds`` it was interpolated over.
    """
    return resample(load_history_readings(spark, data_dir))


def signal_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each sensor's historical and live values, even within the tolerance band.

    Returns ``n_history``, ``n_live``, ``mean_history``, ``mean_live``, and a ``distance`` from 0 for identical
    distributions to 1 for disjoint ones. The distance is null if either sample is empty.
    """
    return compute_drift(
        load_history_readings(spark, data_dir), load_live_readings(spark, data_dir)
    )
