"""Raise one alert per fault as soon as a sensor records five consecutive hits.

Whether a line raises an alert depends only on the previous few lines from the same machine. These are the only
state required and are persisted in a table. A stateful function keyed by machine would instead have to sort all
of a hot key's micro-batch rows in a single task.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.bands import TOLERANCE_RATIO
from gleanery.functions.times import from_instant
from gleanery.operators.joins import lookup_join
from gleanery.operators.ranking import top_rows
from gleanery.operators.sequences import with_lag_values, with_range_blocks
from gleanery.plans.signals.alerts import BATCH_SECONDS, MIN_OCCURS, AlertRule
from gleanery.sinks.folders import BatchTable, SnapshotTable
from gleanery.sinks.quarantine import quarantine_table
from gleanery.sources.signals import parse_valid_readings
from gleanery.streaming.backfill import backfill
from gleanery.streaming.ordering import OUT_OF_ORDER
from gleanery.streaming.runtime import for_each_batch, run_until_stopped
from gleanery.workspace import materialize, output_folder, run_concurrently

STREAK_ALERTS_TABLE = "streak_alerts"
LINE_ORDER = ["received_at", "line_id"]
HIT_RECORD_COLUMNS = ["machine_id", *LINE_ORDER, "hit_mask"]


def streak_table(spark: SparkSession, target: str) -> BatchTable:
    """Return the alert table written by `start_streak_alerts`."""
    return BatchTable(spark, f"{target}/{STREAK_ALERTS_TABLE}")


def streak_alerts(hits_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Return alerts for the ``is_new`` lines at which the number of consecutive hits first exceeds ``rule.min_occurs``.

    ``hits_df`` must contain the `LINE_ORDER` columns, ``machine_id`` and ``hit_mask`` for every valid line.
    """
    streak_length = rule.min_occurs + 1
    blocks_df = with_range_blocks(hits_df, ["machine_id", *LINE_ORDER])
    hit_record = struct("received_at", "hit_mask")
    lagged_df = with_lag_values(
        blocks_df, ["machine_id"], LINE_ORDER, col("block"), hit_record, streak_length
    )
    recent_records = [
        hit_record,
        *(col("previous")[offset] for offset in range(streak_length)),
    ]
    *streak_masks, preceding_mask = (
        zeroifnull(record["hit_mask"]) for record in recent_records
    )
    alert_mask = reduce(Column.bitwiseAND, streak_masks, bitwise_not(preceding_mask))
    return rule.signals_in(lagged_df.filter("is_new"), alert_mask).select(
        "line_id",
        "signal_no",
        "machine_id",
        recent_records[streak_length - 1]["received_at"].alias("started_at"),
        col("received_at").alias("raised_at"),
    )


def start_streak_alerts(
    lines: DataFrame, rule: AlertRule, target: str, every_seconds: int = 0
) -> list[StreamingQuery]:
    """Append `streak_alerts` to the `streak_table`.

    A line is quarantined as out of order if a previous micro-batch had a line from the same machine that sorts later
    by `LINE_ORDER`. If ``line_id`` is missing, IDs are assigned in read order within each micro-batch.
    """
    spark = lines.sparkSession
    newest_first = [desc(name) for name in LINE_ORDER]

    def get_latest_records(df: DataFrame) -> DataFrame:
        return top_rows(
            df.select(HIT_RECORD_COLUMNS),
            ["machine_id"],
            newest_first,
            rule.min_occurs + 1,
        ).select(HIT_RECORD_COLUMNS)

    alert_table = streak_table(spark, target)
    quarantine = quarantine_table(spark, target, STREAK_ALERTS_TABLE)
    state_table = SnapshotTable(spark, f"{target}/streak_tails", get_latest_records)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "line_id" not in batch_df.columns:
            batch_df = batch_df.withColumn("line_id", monotonically_increasing_id())
        hits_df = materialize(batch_df.select(*HIT_RECORD_COLUMNS, "line"))
        state_df = (
            state_table.read()
            if state_table.exists()
            else hits_df.select(HIT_RECORD_COLUMNS).limit(0)
        )
        last_seen_df = state_df.groupBy("machine_id").agg(
            F.max(struct(*LINE_ORDER)).alias("end")
        )
        reason = when(struct(*LINE_ORDER) < col("end"), OUT_OF_ORDER)
        flagged_df = lookup_join(
            hits_df, last_seen_df, ["machine_id"], "left"
        ).withColumn("reason", reason)
        valid_df = flagged_df.filter("reason IS NULL").select(HIT_RECORD_COLUMNS)
        out_of_order_df = flagged_df.filter("reason IS NOT NULL").select(
            *LINE_ORDER, "line", "reason"
        )
        combined_df = valid_df.withColumn("is_new", lit(True)).union(
            state_df.withColumn("is_new", lit(False))
        )
        # Update the state last, so that a retried batch still reads the state it started from.
        run_concurrently(
            spark,
            lambda: alert_table.append(streak_alerts(combined_df, rule), batch_id),
            lambda: quarantine.append(out_of_order_df, batch_id),
        )
        state_table.merge(valid_df, batch_id)

    readings_df = rule.with_hit_mask(parse_valid_readings(lines)).select(
        *lines.columns, "machine_id", "hit_mask"
    )
    return [
        for_each_batch(
            readings_df,
            process_batch,
            target,
            STREAK_ALERTS_TABLE,
            every_seconds=every_seconds,
            store=False,
        )
    ]


def run_streak_alerts(
    spark: SparkSession,
    source: str,
    settings: str,
    target: str,
    ratio: float = TOLERANCE_RATIO,
    min_occurs: int = MIN_OCCURS,
    every_seconds: int = BATCH_SECONDS,
) -> None:
    """Stream sensor text files from a folder until stopped, raising one alert per streak of hits.

    Lines are ordered by file modification time, then by position within the file.
    """
    modified_at = from_instant(col("_metadata.file_modification_time"))
    lines = spark.readStream.text(source).select(
        modified_at.alias("received_at"), col("value").alias("line")
    )
    rule = AlertRule.load(spark, settings, ratio, min_occurs)
    run_until_stopped(start_streak_alerts(lines, rule, target, every_seconds))


def signal_streak_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the stored sensor lines and raise one alert per streak of five or more consecutive hits.

    Returns the fifth hit's ``line_id``, the ``signal_no`` and ``machine_id``, and the arrival times of the first and
    fifth hits as ``started_at`` and ``raised_at``.
    """
    rule = AlertRule.load(spark, data_dir)
    target = output_folder(spark, target)
    start_queries = partial(start_streak_alerts, rule=rule, target=target)
    backfill(
        spark,
        data_dir,
        "signal_lines",
        "received_at",
        f"{target}/backfill/{STREAK_ALERTS_TABLE}",
        start_queries,
    )
    return streak_table(spark, target).read()
