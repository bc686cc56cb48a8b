"""Streaming ingestion of sensor lines into the wide readings table, exposed to SQL as ``signals``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.bands import SIGNALS
from gleanery.operators.ranking import greatest_row
from gleanery.sinks.folders import SnapshotTable
from gleanery.sinks.quarantine import quarantine_table
from gleanery.sources.signals import (
    line_reject_reason,
    parse_event_time,
    stream_signal_lines,
    parse_valid_readings,
)
from gleanery.sources.tables import load_table
from gleanery.streaming.backfill import backfill
from gleanery.streaming.runtime import for_each_batch, run_until_stopped
from gleanery.workspace import output_folder, run_concurrently

ARCHIVE_TABLE = "signals"
READING_KEY = ["machine_id", "read_at"]
VALUE_COLUMNS = [f"signal_{signal_no}" for signal_no in SIGNALS]


def signal_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the snapshot table of readings, deduplicated by machine and event time.

    The latest arrival is kept. Streamed rows take precedence over historical rows, and signal values break ties.
    """
    deduplicate = partial(
        greatest_row, keys=READING_KEY, order=["received_at", "line_id", *VALUE_COLUMNS]
    )
    return SnapshotTable(spark, f"{target}/{ARCHIVE_TABLE}", deduplicate)


def _to_archive_rows(df: DataFrame) -> DataFrame:
    metadata_types = {"received_at": "timestamp_ntz", "line_id": "bigint"}
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in metadata_types.items()
        if name not in df.columns
    }
    return df.withColumns(null_columns).select(
        *READING_KEY, *VALUE_COLUMNS, *metadata_types
    )


def seed_signals(history: DataFrame, target: str) -> SnapshotTable:
    """Initialize the `signal_table` from wide historical readings if it does not exist.

    Rows without an event time are quarantined.
    """
    table = signal_table(history.sparkSession, target)
    if not table.exists():
        undated_df = history.filter("read_at IS NULL").withColumn(
            "reason", lit("undated")
        )
        quarantine_table(history.sparkSession, target, "signal_history").append(
            undated_df, batch=0
        )
        table.merge(_to_archive_rows(history.filter("read_at IS NOT NULL")))
    return table


def start_signal_archive(
    lines: DataFrame, target: str, every_seconds: int = 0
) -> list[StreamingQuery]:
    """Upsert each micro-batch into the `signal_table` and refresh its temporary view.

    Readings are keyed by the machine's event time, however far it is from the arrival time. Lines that are invalid
    or have no event time are quarantined.
    """
    spark = lines.sparkSession
    table = signal_table(spark, target)
    quarantine = quarantine_table(spark, target, ARCHIVE_TABLE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        signal_columns = {
            name: col("values")[index] for index, name in enumerate(VALUE_COLUMNS)
        }
        readings_df = parse_valid_readings(
            batch_df.filter("reason IS NULL")
        ).withColumns({"read_at": parse_event_time(), **signal_columns})
        run_concurrently(
            spark,
            lambda: table.merge(_to_archive_rows(readings_df)),
            lambda: quarantine.append(batch_df.filter("reason IS NOT NULL"), batch_id),
        )
        table.read().createOrReplaceTempView(ARCHIVE_TABLE)

    if table.exists():
        table.read().createOrReplaceTempView(ARCHIVE_TABLE)
    flagged_df = lines.withColumn(
        "reason",
        coalesce(line_reject_reason(), when(parse_event_time().isNull(), "undated")),
    )
    return [
        for_each_batch(
            flagged_df, upsert_batch, target, ARCHIVE_TABLE, every_seconds=every_seconds
        )
    ]


def run_signal_archive(
    spark: SparkSession,
    source: str,
    target: str,
    data_dir: str | None = None,
    every_seconds: int = 60,
) -> None:
    """Stream sensor text files from a folder into the readings table until stopped.

    If ``data_dir`` is given, a new table is seeded from its ``signal_history`` table.
    """
    if data_dir:
        seed_signals(load_table(spark, data_dir, "signal_history"), target)
    run_until_stopped(
        start_signal_archive(stream_signal_lines(spark, source), target, every_seconds)
    )


def signal_archive_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the readings table from history, backfill the stored sensor lines, and register the ``signals`` view.

    Returns one row per ``machine_id`` and ``read_at``, with the 19 signals and the line's ``received_at``, which is
    null for historical readings.
    """
    target = output_folder(spark, target)
    table = seed_signals(load_table(spark, data_dir, "signal_history"), target)
    start_queries = partial(start_signal_archive, target=target)
    backfill(
        spark,
        data_dir,
        "signal_lines",
        "received_at",
        f"{target}/backfill/{ARCHIVE_TABLE}",
        start_queries,
    )
    table.publish().createOrReplaceTempView(ARCHIVE_TABLE)
    return table.read().drop("line_id")
