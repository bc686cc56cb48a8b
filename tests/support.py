"""Helpers for building small test inputs and comparing results."""

import datetime
import gzip
import json
import math
import os
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from gleanery.crosscheck import load_crosscheck_sql
from gleanery.filesystem import FileSystem
from gleanery.sources.tables import SCHEMAS

DAY = datetime.date(2024, 1, 10)
NOON = datetime.datetime(2024, 1, 10, 12)
NOON_MS = 1_704_888_000_000
DAY_MS = 86_400_000


def day(offset: int) -> datetime.date:
    return DAY + datetime.timedelta(days=offset)


def second(offset: float) -> datetime.datetime:
    return NOON + datetime.timedelta(seconds=offset)


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def evaluate_column_function(
    spark, inputs, column_fn, input_type: str = "string"
) -> dict:
    """Apply a single-column function and return a mapping from each input to its result."""
    df = create_dataframe(
        spark, [(value,) for value in inputs], f"input {input_type}"
    ).repartition(2)
    return dict(df.select("input", column_fn(df["input"])).collect())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()


def fail_before_publish(table_name: str):
    """Return a context manager that makes writes to the given table fail just before they are published."""
    original_rename = FileSystem.rename

    def rename_or_fail(fs: FileSystem, source: str, destination: str) -> None:
        if f"/target/{table_name}/" in destination:
            raise OSError("stopped by the test")
        original_rename(fs, source, destination)

    return mock.patch.object(FileSystem, "rename", rename_or_fail)


def write_parquet(path: Path, rows, schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Corrupt a file, preserving the size and modification time that jobs use to detect already processed files."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), name)
    return str(data_dir)


def write_lines(path: Path, lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


def read_report_lines(report_dir, subdir: str = "") -> list[str]:
    """Read the lines of a report's part files in order."""
    assert Path(report_dir, "_SUCCESS").exists()
    part_files = sorted(Path(report_dir, subdir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def tweet(tweet_id, tags=(), user=1, name="ann", mentions=(), **columns) -> dict:
    """Build a ``tweets`` row. All accounts and texts in the tests are synthetic."""
    return {
        "tweet_id": tweet_id,
        "created_ms": NOON_MS,
        "author": None if user is None else {"id": user, "screen_name": name},
        "hashtags": None if tags is None else [{"text": tag} for tag in tags],
        "mentions": [{"id": mentioned_id} for mentioned_id in mentions],
        "search_name": "tyres",
        "file_day": DAY,
    } | columns


def make_capture_line(tweet_id, tags=(), user=1, name="ann", **overrides) -> str:
    """Build a synthetic captured tweet as a JSON line."""
    base_fields = {
        "id": tweet_id,
        "createdAt": NOON_MS,
        "user": {"id": user, "screenName": name},
    }
    return json.dumps(
        base_fields | {"hashtagEntities": [{"text": tag} for tag in tags]} | overrides
    )


def item(**elements) -> str:
    """Build a synthetic RSS item line. Element values must already be XML-escaped."""
    return (
        "<item>"
        + "".join(f"<{name}>{text}</{name}>" for name, text in elements.items())
        + "</item>"
    )


def offer(**overrides) -> str:
    """Build a synthetic offer as a JSON line."""
    defaults = {
        "id": "MPN: a1",
        "brand": "Acme",
        "size": "205/55 R16",
        "price": "80,00 €",
        "description": "estivi",
    }
    return json.dumps(defaults | overrides)


def make_sensor_line(machine_id=1, clock="", **overrides) -> str:
    """Build a sensor CSV line. Signals default to 10 unless overridden, e.g. ``s1=...``."""
    if isinstance(clock, datetime.datetime):
        clock = clock.isoformat(" ", "milliseconds")
    return ",".join(
        [
            str(machine_id),
            clock,
            *(str(overrides.get(f"s{signal_no}", 10)) for signal_no in range(1, 20)),
        ]
    )


def make_signal_history_row(machine_id, read_at, **overrides) -> tuple:
    """Build a ``signal_history`` row. Signals default to 10 unless overridden, e.g. ``s1=...``."""
    return (
        machine_id,
        read_at,
        *(overrides.get(f"s{signal_no}", 10.0) for signal_no in range(1, 20)),
    )


NOMINAL_SIGNAL_REFS = [(signal_no, 10.0) for signal_no in range(1, 20)]


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return repr(exact_values), float_values, repr(row)


def assert_rows(actual, expected, rel: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=rel, abs=1e-12, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the output of the named job's cross-check SQL."""
    expected = run_duckdb_query(data_dir, load_crosscheck_sql(name))
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
