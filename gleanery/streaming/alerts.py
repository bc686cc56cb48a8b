"""Alerts for sensors that exceed the hit threshold in a ten-second window, by arrival time or event time."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    make_dt_interval,
    sort_array,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.bands import TOLERANCE_RATIO
from gleanery.functions.text import fingerprint
from gleanery.functions.times import from_instant, to_instant
from gleanery.operators.ranking import greatest_row
from gleanery.plans.signals.alerts import (
    BATCH_SECONDS,
    MIN_OCCURS,
    SENSOR_KEY,
    AlertRule,
)
from gleanery.sinks.folders import BatchTable, SnapshotTable
from gleanery.sources.signals import (
    TOLERANCE_MINUTES,
    clock_reject_reason,
    is_valid_line,
    line_reject_reason,
    parse_event_time,
    stream_signal_lines,
    parse_valid_readings,
)
from gleanery.streaming.backfill import backfill
from gleanery.streaming.ordering import FOLLOW_SECONDS, admit_in_order
from gleanery.streaming.runtime import (
    for_each_batch,
    read_aggregation_state,
    run_until_stopped,
)
from gleanery.workspace import output_folder

ALERTS_TABLE = "alerts"
CLOCK_ALERTS_TABLE = "clock_alerts"


def alert_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the output table of `start_alerts`, which keeps the row with the highest hit count for each alert."""
    keep_max_hits = partial(
        greatest_row, keys=["batch_start", *SENSOR_KEY], order=["n_hits"]
    )
    return SnapshotTable(spark, f"{target}/{ALERTS_TABLE}", keep_max_hits)


def _minutes_interval(count: int) -> Column:
    return make_dt_interval(mins=lit(count))


def start_alerts(
    lines: DataFrame, rule: AlertRule, target: str, every_seconds: int = 0
) -> list[StreamingQuery]:
    """Apply the rule to ten-second ``received_at`` windows, recording each hit's timestamp and value in ``history``.

    An alert is upserted into `alert_table` as soon as it exceeds the hit threshold, so later micro-batches for the
    same window update the existing row. Lines are quarantined if they are invalid, or more than
    `TOLERANCE_MINUTES` older than the ``received_at`` of a previously processed hit.
    """

    def extract_hits(valid_lines: DataFrame) -> DataFrame:
        hit = concat(
            "date_time", lit("="), element_at("texts", col("signal_no").cast("int"))
        )
        return rule.hits(parse_valid_readings(valid_lines)).select(
            "received_at", *SENSOR_KEY, hit.alias("hit")
        )

    validation_query, hits = admit_in_order(
        lines,
        target,
        ALERTS_TABLE,
        reason=line_reject_reason(),
        clock="received_at",
        is_behind=lambda max_time: col("received_at")
        < max_time - _minutes_interval(TOLERANCE_MINUTES),
        reduce=extract_hits,
        every_seconds=every_seconds,
    )
    alerts = (
        hits.withColumn("time", to_instant(col("received_at")))
        .withWatermark("time", f"{TOLERANCE_MINUTES} minutes")
        .groupBy(window("time", f"{BATCH_SECONDS} seconds"), *SENSOR_KEY)
        .agg(
            F.count("*").alias("n_hits"),
            array_join(sort_array(collect_list("hit")), ";").alias("history"),
        )
        .filter(col("n_hits") > rule.min_occurs)
        .select(
            from_instant(col("window.start")).alias("batch_start"),
            *SENSOR_KEY,
            "n_hits",
            "history",
        )
    )
    table = alert_table(lines.sparkSession, target)
    trigger_seconds = min(every_seconds, FOLLOW_SECONDS)
    return [
        validation_query,
        for_each_batch(
            alerts, table.merge, target, ALERTS_TABLE, "update", trigger_seconds
        ),
    ]


def _aggregate_window_alerts(distinct_lines: DataFrame, rule: AlertRule) -> DataFrame:
    return (
        rule.signals_in(distinct_lines, col("hit_mask"))
        .groupBy("window", *SENSOR_KEY)
        .agg(F.count("*").alias("n_hits"))
        .filter(col("n_hits") > rule.min_occurs)
        .select(
            from_instant(col("window.start")).alias("window_start"),
            *SENSOR_KEY,
            "n_hits",
        )
    )


def clock_alert_table(spark: SparkSession, target: str) -> BatchTable:
    """Return the output table of `start_clock_alerts`, which holds the alerts for closed windows."""
    return BatchTable(spark, f"{target}/{CLOCK_ALERTS_TABLE}")


def start_clock_alerts(
    lines: DataFrame, rule: AlertRule, target: str, every_seconds: int = 0
) -> list[StreamingQuery]:
    """Apply the rule to ten-second event-time windows, deduplicating resent lines.

    A window's alerts are appended to `clock_alert_table` once the watermark passes its end. Until then the state
    holds one row per distinct line with a hit. Lines are quarantined if they are invalid, have no event time, exceed
    the allowed skew from arrival time, or are so far out of order that their window may have closed.
    """
    # One machine's clock may be ahead by the full tolerance while another's is behind by the same amount.
    lateness_minutes = 2 * TOLERANCE_MINUTES

    def extract_hit_masks(valid_lines: DataFrame) -> DataFrame:
        hit_readings = rule.with_hit_mask(parse_valid_readings(valid_lines)).filter(
            "hit_mask != 0"
        )
        event_time = parse_event_time().alias("clock")
        line_hash = fingerprint("line").alias("line")
        return hit_readings.select(event_time, "machine_id", "hit_mask", line_hash)

    validation_query, hit_masks = admit_in_order(
        lines,
        target,
        CLOCK_ALERTS_TABLE,
        reason=when(
            is_valid_line(col("line")), clock_reject_reason(parse_event_time())
        ).otherwise("invalid"),
        clock="clock",
        is_behind=lambda max_time: parse_event_time()
        < max_time - _minutes_interval(lateness_minutes),
        reduce=extract_hit_masks,
        every_seconds=every_seconds,
    )
    distinct_lines = (
        hit_masks.withColumn("time", to_instant(col("clock")))
        .withWatermark("time", f"{lateness_minutes} minutes 1 second")
        .groupBy(
            window("time", f"{BATCH_SECONDS} seconds"), "machine_id", "hit_mask", "line"
        )
        .agg(F.count("*").alias("copies"))
    )
    table = clock_alert_table(lines.sparkSession, target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(_aggregate_window_alerts(batch, rule), batch_id)

    trigger_seconds = min(every_seconds, FOLLOW_SECONDS)
    return [
        validation_query,
        for_each_batch(
            distinct_lines,
            write_batch,
            target,
            CLOCK_ALERTS_TABLE,
            every_seconds=trigger_seconds,
        ),
    ]


def read_clock_alerts(spark: SparkSession, rule: AlertRule, target: str) -> DataFrame:
    """Read the alerts of a stopped `start_clock_alerts` job, including open windows from the state store."""
    open_window_lines = read_aggregation_state(
        spark, target, CLOCK_ALERTS_TABLE
    ).select("key.*")
    return (
        clock_alert_table(spark, target)
        .read()
        .unionByName(_aggregate_window_alerts(open_window_lines, rule))
    )


def run_signal_alerts(
    spark: SparkSession,
    source: str,
    settings: str,
    target: str,
    ratio: float = TOLERANCE_RATIO,
    min_occurs: int = MIN_OCCURS,
) -> None:
    """Watch a directory for text files of sensor lines and raise alerts every ten seconds, until stopped.

    Alerts are written to the alerts table under the target. Restarting the job neither loses nor duplicates alerts.
    """
    rule = AlertRule.load(spark, settings, ratio, min_occurs)
    run_until_stopped(
        start_alerts(stream_signal_lines(spark, source), rule, target, BATCH_SECONDS)
    )


def run_clock_alerts(
    spark: SparkSession,
    source: str,
    settings: str,
    target: str,
    ratio: float = TOLERANCE_RATIO,
    min_occurs: int = MIN_OCCURS,
) -> None:
    """Watch a directory for text files of sensor lines and raise alerts by event time, until stopped."""
    rule = AlertRule.load(spark, settings, ratio, min_occurs)
    run_until_stopped(
        start_clock_alerts(
            stream_signal_lines(spark, source), rule, target, BATCH_SECONDS
        )
    )


def signal_alert_stream_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the stored sensor lines and raise alerts by arrival time.

    Hits are counted in ten-second tumbling windows. Returns ``batch_start``, ``machine_id``,
    ``signal_no``, ``n_hits`` and a ``history`` of the hits, each formatted as ``date_time=value``.
    """
    rule = AlertRule.load(spark, data_dir)
    target = output_folder(spark, target)
    start_queries = partial(start_alerts, rule=rule, target=target)
    backfill(
        spark,
        data_dir,
        "signal_lines",
        "received_at",
        f"{target}/backfill/{ALERTS_TABLE}",
        start_queries,
    )
    return alert_table(spark, target).publish()


def signal_alerts_event_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the stored sensor lines and raise alerts by event time.

    Unlike arrival-time alerts, these are not falsely triggered by duplicate lines or a backlog delivered in one burst.
    Returns ``window_start``, ``machine_id``, ``signal_no`` and ``n_hits``.
    """
    rule = AlertRule.load(spark, data_dir)
    target = output_folder(spark, target)
    start_queries = partial(start_clock_alerts, rule=rule, target=target)
    backfill(
        spark,
        data_dir,
        "signal_lines",
        "received_at",
        f"{target}/backfill/{CLOCK_ALERTS_TABLE}",
        start_queries,
    )
    return read_clock_alerts(spark, rule, target)
