"""The sensor alert rule and the batch jobs that apply it to historical readings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    make_dt_interval,
    sequence,
    struct,
)

from gleanery.functions.bands import (
    TOLERANCE_RATIO,
    SIGNALS,
    ToleranceBands,
    has_signal,
)
from gleanery.functions.times import interval_start
from gleanery.operators.joins import lookup_join
from gleanery.operators.sequences import runs, with_lag_values
from gleanery.sources.signals import load_history_readings, load_bands, melt
from gleanery.sources.tables import load_table

SENSOR_KEY = ["machine_id", "signal_no"]
MIN_OCCURS = 4
BATCH_SECONDS = 10
EPISODE_GAP_SECONDS = 30

# Each machine's readings are partitioned into time blocks of this length, which are sorted in parallel.
BLOCK_SECONDS = 600


@dataclass(frozen=True)
class AlertRule:
    """Rule that alerts on any non-excluded sensor with more than ``min_occurs`` hits (missing or out-of-band values).

    ``exclusions`` holds the ``machine_id`` and ``signal_no`` of known faulty sensors.
    """

    bands: ToleranceBands
    exclusions: DataFrame
    min_occurs: int = MIN_OCCURS

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        settings_dir: str,
        ratio: float = TOLERANCE_RATIO,
        min_occurs: int = MIN_OCCURS,
    ) -> "AlertRule":
        """Load the rule from the ``signal_refs`` and ``signal_exclusions`` tables."""
        exclusions = load_table(spark, settings_dir, "signal_exclusions")
        return cls(load_bands(spark, settings_dir, ratio), exclusions, min_occurs)

    def hits(self, readings: DataFrame) -> DataFrame:
        """Melt readings into one row per hit, adding ``signal_no`` and ``value`` and dropping excluded sensors."""
        return self._not_excluded(melt(readings, "*").filter(self.bands.is_hit()))

    def with_hit_mask(self, readings: DataFrame) -> DataFrame:
        """Add a ``hit_mask`` bitmask column, for callers that also need the readings without hits."""
        return readings.withColumn("hit_mask", self.bands.hit_mask())

    def signals_in(self, df: DataFrame, mask: Column) -> DataFrame:
        """Explode each row into one row per ``signal_no`` set in its bitmask, dropping excluded sensors."""
        all_signals = explode(
            sequence(lit(SIGNALS[0]), lit(SIGNALS[-1])).cast("array<bigint>")
        )
        candidates = df.filter(mask != 0).withColumn("signal_no", all_signals)
        return self._not_excluded(candidates.filter(has_signal(mask, col("signal_no"))))

    def _not_excluded(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.exclusions, SENSOR_KEY, "left_anti")


def compute_sensor_alerts(readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Apply the rule to all readings as one batch and return each alerting sensor's hit counts by type and time range."""
    is_low = rule.bands.is_low()
    hits_by_sensor = rule.hits(readings).groupBy(SENSOR_KEY)
    return hits_by_sensor.agg(
        count("*").alias("n_hits"),
        count_if(isnull("value")).alias("n_empty"),
        count_if(is_low).alias("n_low"),
        count_if(~is_low).alias("n_high"),
        F.min("read_at").alias("first_at"),
        F.max("read_at").alias("last_at"),
    ).filter(col("n_hits") > rule.min_occurs)


def detect_fault_episodes(
    readings: DataFrame, rule: AlertRule, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionise consecutive hits into episodes and return those long enough to raise an alert.

    An episode ends at a normal reading or a gap longer than ``gap_seconds``. Rows with the same machine and timestamp
    are merged into one reading with the union of their hits.
    """
    block = interval_start(col("read_at"), BLOCK_SECONDS)
    masks = rule.with_hit_mask(readings.filter("read_at IS NOT NULL"))
    masks = masks.groupBy("machine_id", "read_at").agg(
        bit_or("hit_mask").alias("hit_mask")
    )
    masks = with_lag_values(
        masks, ["machine_id"], ["read_at"], block, struct("read_at", "hit_mask")
    )

    prev = col("previous")[0]
    is_within_gap = col("read_at") - prev["read_at"] <= make_dt_interval(
        secs=lit(gap_seconds)
    )
    continues_episode = coalesce(
        is_within_gap & has_signal(prev["hit_mask"], col("signal_no")), lit(False)
    )
    episodes = runs(
        rule.signals_in(masks, col("hit_mask")),
        SENSOR_KEY,
        "read_at",
        block,
        ~continues_episode,
    )
    return episodes.withColumnRenamed("n_rows", "n_hits").filter(
        col("n_hits") > rule.min_occurs
    )


def backtest(
    readings: DataFrame,
    rule: AlertRule,
    ratio_pcts: Sequence[int] = (25, 50, 75, 95, 125),
    hit_thresholds: Sequence[int] = (2, 4, 8),
) -> DataFrame:
    """Count alerts and alerting machines for each band width and hit threshold, evaluated in ten-second batches.

    All parameter combinations share one scan and one shuffle of the hits.
    """
    bands = {pct: replace(rule.bands, ratio=pct / 100) for pct in ratio_pcts}
    # Prefilter with the narrowest band, whose hits are a superset of every other band's.
    hit_counts = (
        replace(rule, bands=bands[min(ratio_pcts)])
        .hits(readings.filter("read_at IS NOT NULL"))
        .groupBy(*SENSOR_KEY, interval_start(col("read_at"), BATCH_SECONDS))
        .agg(
            *(count_if(bands[pct].is_hit()).alias(f"hits_{pct}") for pct in ratio_pcts)
        )
    )
    param_grid = list(product(ratio_pcts, hit_thresholds))
    alerts_per_machine = hit_counts.groupBy("machine_id").agg(
        *(
            expr(f"count_if(hits_{pct} > {threshold}) AS alerts_{pct}_{threshold}")
            for pct, threshold in param_grid
        )
    )
    result_structs = (expr(f"""struct(
                {pct} AS ratio_pct,
                {threshold} AS min_occurs,
                zeroifnull(sum(alerts_{pct}_{threshold})) AS n_alerts,
                count_if(alerts_{pct}_{threshold} > 0) AS n_machines
            )""") for pct, threshold in param_grid)
    return alerts_per_machine.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )


def signal_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert rule to the full history to find the sensors with the most hits.

    Returns ``machine_id`` and ``signal_no`` with ``n_hits``, split into ``n_empty``, ``n_low`` and ``n_high``, and
    the ``first_at`` and ``last_at`` timestamps.
    """
    return compute_sensor_alerts(
        load_history_readings(spark, data_dir), AlertRule.load(spark, data_dir)
    )


def signal_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start and end of each sensor fault in the historical readings.

    A fault is five or more consecutive hits, at most 30 seconds apart. Returns ``machine_id``, ``signal_no``,
    ``start_at``, ``end_at`` and ``n_hits``.
    """
    return detect_fault_episodes(
        load_history_readings(spark, data_dir), AlertRule.load(spark, data_dir)
    )


def signal_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative band widths and hit thresholds against the historical readings.

    Returns ``n_alerts`` and ``n_machines`` for each ``ratio_pct`` and ``min_occurs`` tested, to help tune the live job.
    """
    return backtest(
        load_history_readings(spark, data_dir), AlertRule.load(spark, data_dir)
    )
