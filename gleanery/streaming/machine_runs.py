"""Sessionize sensor lines into machine runs: periods in which a machine sends data continuously."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    lag,
    lit,
    make_dt_interval,
    session_window,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.bands import N_SIGNALS
from gleanery.functions.times import to_instant
from gleanery.operators.joins import lookup_join
from gleanery.sinks.folders import BatchTable, SnapshotTable
from gleanery.sources.signals import (
    line_reject_reason,
    stream_signal_lines,
    parse_valid_readings,
)
from gleanery.streaming.backfill import backfill
from gleanery.streaming.ordering import FOLLOW_SECONDS, admit_in_order, admitted_table
from gleanery.streaming.runtime import for_each_batch, run_until_stopped
from gleanery.workspace import materialize, output_folder

RUNS_TABLE = "runs"
SESSION_GAP_SECONDS = 60


def run_table(spark: SparkSession, target: str) -> BatchTable:
    """Return the table of closed runs."""
    return BatchTable(spark, f"{target}/{RUNS_TABLE}")


def _get_last_run_ends(runs: DataFrame) -> DataFrame:
    return runs.groupBy("machine_id").agg(
        F.max("end_at").alias("end_at"), F.sum("n_lines").alias("n_lines")
    )


def _with_previous_end(runs: DataFrame, last_ends: DataFrame | None) -> DataFrame:
    """Add ``previous_end_at``. Window partitions stay small, since a machine has at most one run per minute."""
    if last_ends is not None:
        runs = runs.unionByName(last_ends, allowMissingColumns=True)
    previous_end = lag("end_at").over(
        Window.partitionBy("machine_id").orderBy("end_at")
    )
    return runs.withColumn("previous_end_at", previous_end).filter(
        "start_at IS NOT NULL"
    )


def _parse_arrivals(lines: DataFrame) -> DataFrame:
    n_empty = N_SIGNALS - size(array_remove("texts", ""))
    time = to_instant(col("received_at"))
    return parse_valid_readings(lines).select(
        "machine_id", "received_at", time.alias("time"), n_empty.alias("n_empty")
    )


def _sessionize_runs(arrivals: DataFrame) -> DataFrame:
    sessions = arrivals.groupBy(
        "machine_id", session_window("time", f"{SESSION_GAP_SECONDS} seconds")
    )
    return sessions.agg(
        F.min("received_at").alias("start_at"),
        F.max("received_at").alias("end_at"),
        count("*").alias("n_lines"),
        F.sum("n_empty").alias("n_empty"),
    ).drop("session_window")


def start_machine_runs(
    lines: DataFrame, target: str, every_seconds: int = 0, max_delay_seconds: int = 60
) -> list[StreamingQuery]:
    """Append each run to `run_table` once its machine has been inactive for more than `SESSION_GAP_SECONDS`.

    Lines are quarantined if they are invalid, or more than ``max_delay_seconds`` out of order by ``received_at``.
    """
    spark = lines.sparkSession
    validation_query, arrivals = admit_in_order(
        lines,
        target,
        RUNS_TABLE,
        reason=line_reject_reason(),
        clock="received_at",
        is_behind=lambda max_time: col("received_at")
        < max_time - make_dt_interval(secs=lit(max_delay_seconds)),
        reduce=_parse_arrivals,
        every_seconds=every_seconds,
    )
    closed_runs = _sessionize_runs(
        arrivals.withWatermark("time", f"{max_delay_seconds + 1} seconds")
    )
    runs = run_table(spark, target)
    last_ends = SnapshotTable(spark, f"{target}/last_run_ends", _get_last_run_ends)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Append the runs before updating the end times, so that a retried batch still sees the previous end times.
        runs.append(
            _with_previous_end(batch, last_ends.read() if last_ends.exists() else None),
            batch_id,
        )
        last_ends.merge(batch, batch_id)

    return [
        validation_query,
        for_each_batch(
            closed_runs,
            write_batch,
            target,
            RUNS_TABLE,
            every_seconds=min(every_seconds, FOLLOW_SECONDS),
        ),
    ]


def read_machine_runs(spark: SparkSession, target: str) -> DataFrame:
    """Read the runs of a stopped `start_machine_runs` job.

    Open runs are rebuilt from the lines received after each machine's last closed run.
    """
    closed_runs = run_table(spark, target).read()
    last_ends = materialize(_get_last_run_ends(closed_runs))
    arrivals = lookup_join(
        admitted_table(spark, target, RUNS_TABLE).read(),
        last_ends,
        ["machine_id"],
        "left",
        "n_lines",
    )
    open_runs = _sessionize_runs(
        arrivals.filter("end_at IS NULL OR received_at > end_at")
    )
    return closed_runs.unionByName(_with_previous_end(open_runs, last_ends))


def run_machine_runs(
    spark: SparkSession, source: str, target: str, every_seconds: int = 10
) -> None:
    """Watch a directory for text files of sensor lines and record each machine's runs, until stopped."""
    run_until_stopped(
        start_machine_runs(stream_signal_lines(spark, source), target, every_seconds)
    )


def machine_run_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the stored sensor lines and sessionize them into runs per machine.

    A gap of more than one minute ends a run. Returns ``machine_id``, ``start_at``, ``end_at``, ``n_lines``,
    ``n_empty`` (the number of empty values) and ``previous_end_at`` (the end of the machine's previous run).
    """
    target = output_folder(spark, target)
    start_queries = partial(start_machine_runs, target=target)
    backfill(
        spark,
        data_dir,
        "signal_lines",
        "received_at",
        f"{target}/backfill/{RUNS_TABLE}",
        start_queries,
    )
    return read_machine_runs(spark, target)
