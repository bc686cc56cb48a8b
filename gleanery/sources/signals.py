"""Sensor data sources: live lines (``machine,date_time,signal_1,...,signal_19``), stored history and settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    current_timestamp,
    get,
    lit,
    make_dt_interval,
    posexplode,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from gleanery.functions.bands import N_SIGNALS, TOLERANCE_RATIO, SIGNALS, ToleranceBands
from gleanery.functions.times import from_instant
from gleanery.sources.lines import repartition_if_small, stream_lines, with_parsed
from gleanery.sources.tables import load_table

N_FIELDS = 2 + N_SIGNALS
MACHINE_PATTERN = r"\d{1,18}"
VALUE_PATTERN = r"(?:[+-]?+\d++(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|NaN)?+"
CLOCK_PATTERN = r"^[^,]*,((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}),"

# Maximum allowed out-of-order delay or machine clock skew.
TOLERANCE_MINUTES = 10


def is_valid_line(line: Column) -> Column:
    """Return whether a line has an integer machine id, any timestamp text, and 19 empty, NaN or numeric values."""
    fields_pattern = ",".join([MACHINE_PATTERN, "[^,]*+", *[VALUE_PATTERN] * N_SIGNALS])
    return line.rlike(rf"^{fields_pattern}(?:,|\z)")


def parse_valid_readings(lines: DataFrame) -> DataFrame:
    """Parse valid lines, adding ``machine_id``, ``date_time``, and the signals as raw ``texts`` and numeric ``values``.

    Empty values are parsed as null.
    """
    tokenized = with_parsed(
        repartition_if_small(lines),
        "fields",
        when(is_valid_line(col("line")), split("line", ",")),
    )
    readings = tokenized.filter("fields IS NOT NULL").select(
        *lines.columns,
        get("fields", 0).try_cast("bigint").alias("machine_id"),
        get("fields", 1).alias("date_time"),
        F.slice("fields", 3, N_SIGNALS).alias("texts"),
    )
    return with_parsed(readings, "values", col("texts").try_cast("array<double>"))


def line_reject_reason() -> Column:
    """Return the first failed check for ``line`` (``short``, ``bad_machine``, ``bad_value``), or null if it is valid."""
    return (
        when(is_valid_line(col("line")), None)
        .when(size(split("line", ",")) < N_FIELDS, "short")
        .when(~col("line").rlike(f"^{MACHINE_PATTERN},"), "bad_machine")
        .otherwise("bad_value")
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their `line_reject_reason` as ``reason``, ``n_fields``, and the first invalid value."""
    fields = split("line", ",")
    valid_flags = transform(
        F.slice(fields, 3, N_SIGNALS), lambda text: text.rlike(rf"^{VALUE_PATTERN}\z")
    )
    signal_no = when(col("reason") == "bad_value", array_position(valid_flags, False))
    return (
        lines.filter(~is_valid_line(col("line")))
        .withColumns({"reason": line_reject_reason(), "n_fields": size(fields)})
        .withColumn("signal_no", signal_no)
        .withColumn("bad_text", get(fields, (col("signal_no") + 1).cast("int")))
    )


def parse_event_time() -> Column:
    """Parse the event time from ``line``. Return null unless it is a valid timestamp in the expected format."""
    return regexp_extract("line", CLOCK_PATTERN, 1).try_cast("timestamp_ntz")


def clock_reject_reason(event_time: Column) -> Column:
    """Validate an event time against ``received_at``, returning ``undated``, ``late``, ``early`` or null if valid."""
    delay = col("received_at") - event_time
    tolerance = make_dt_interval(mins=lit(TOLERANCE_MINUTES))
    reason = (
        when(F.abs(delay) <= tolerance, None)
        .when(delay > tolerance, "late")
        .when(delay < -tolerance, "early")
    )
    return reason.otherwise("undated")


def with_event_time(lines: DataFrame) -> DataFrame:
    """Add ``clock`` from `parse_event_time` and ``reason`` from `clock_reject_reason`."""
    return with_parsed(lines, "clock", parse_event_time()).withColumn(
        "reason", clock_reject_reason(col("clock"))
    )


def melt(readings: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Unpivot ``values`` into one row per signal, with the ``id_columns``, ``signal_no`` and ``value``."""
    melted = readings.select(
        *id_columns, posexplode("values").alias("signal_no", "value")
    )
    return melted.withColumn("signal_no", col("signal_no").cast("bigint") + 1)


def load_history_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical readings as ``machine_id``, ``read_at`` and ``values``."""
    values = array(*(f"signal_{signal_no}" for signal_no in SIGNALS))
    return load_table(spark, data_dir, "signal_history").select(
        "machine_id", "read_at", values.alias("values")
    )


def load_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored live lines and parse them with `parse_valid_readings`."""
    return parse_valid_readings(load_table(spark, data_dir, "signal_lines"))


def load_bands(
    spark: SparkSession, settings_dir: str, ratio: float = TOLERANCE_RATIO
) -> ToleranceBands:
    """Build tolerance bands around the nominal values in the ``signal_refs`` table."""
    refs = load_table(spark, settings_dir, "signal_refs").filter(
        col("signal_no").between(1, N_SIGNALS)
    )
    rows = refs.dropna().take(N_SIGNALS + 1)
    nominal_values = {row.signal_no: row.ref_value for row in rows}
    if len(nominal_values) < len(rows):
        raise ValueError("signal_refs gives a signal more than one nominal value")
    return ToleranceBands(nominal_values, ratio)


def stream_signal_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream each ``line`` of incoming text files, with the micro-batch's processing time as ``received_at``."""
    now = from_instant(current_timestamp())
    return stream_lines(spark, source).select(now.alias("received_at"), "line")
