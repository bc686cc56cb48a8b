"""Melt sensor lines to long format, quarantine invalid lines and report on machine clock quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from gleanery.functions.times import MICROS_PER_SECOND, epoch_micros
from gleanery.sinks.quarantine import write_quarantine
from gleanery.sources.signals import (
    get_invalid_lines,
    load_live_readings,
    melt,
    with_event_time,
)
from gleanery.sources.tables import load_table
from gleanery.workspace import output_folder


def summarise_clock_quality(readings: DataFrame) -> DataFrame:
    """Count the lines that event-time alerting would reject and compute delay statistics in seconds, per machine."""
    delay = (
        epoch_micros(col("received_at")) - epoch_micros(col("clock"))
    ) / MICROS_PER_SECOND
    by_machine = with_event_time(readings).groupBy("machine_id")
    return by_machine.agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("reason") == reason).alias(f"n_{reason}")
            for reason in ("undated", "late", "early")
        ),
        F.min(delay).alias("min_delay"),
        avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )


def machine_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify machines with clock skew or late-arriving data.

    Returns, per ``machine_id``, the number of valid lines, how many are undated or over ten minutes late or early, and
    the minimum, mean and maximum delay between event time and arrival.
    """
    return summarise_clock_quality(load_live_readings(spark, data_dir))


def signal_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melt each valid sensor line into one row per signal.

    Returns ``line_id``, ``signal_no``, ``machine_id``, the raw ``date_time`` and ``value`` (null if the field is
    empty).
    """
    melted = melt(
        load_live_readings(spark, data_dir), "line_id", "machine_id", "date_time"
    )
    return melted.select("line_id", "signal_no", "machine_id", "date_time", "value")


def signal_line_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid sensor lines and report the rejection reason for each.

    Returns ``line_id``, ``n_fields`` and a ``reason``: ``short``, ``bad_machine`` or ``bad_value``. For ``bad_value``,
    ``signal_no`` and ``bad_text`` identify the first invalid value.
    """
    rejects = get_invalid_lines(load_table(spark, data_dir, "signal_lines"))
    return write_quarantine(rejects, output_folder(spark, target), "signal_lines").drop(
        "received_at", "line"
    )
