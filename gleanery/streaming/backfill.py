"""Backfill a streaming job from a stored table.

Rerunning a backfill on the same target completes any interrupted load, then processes rows added since.
"""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, lpad
from pyspark.sql.streaming import StreamingQuery

from gleanery.filesystem import FileSystem
from gleanery.functions.times import epoch_micros
from gleanery.sources.files import list_file_metadata, filter_by_files
from gleanery.sources.lines import repartition_if_small
from gleanery.sources.tables import load_table, table_path
from gleanery.streaming.runtime import process_all_available, running
from gleanery.workspace import materialize, n_cores, run_concurrently

StartQueriesFn = Callable[[DataFrame], list[StreamingQuery]]

# Target micro-batch size.
ROWS_PER_CORE = 2_000_000
MIN_STEPS = 2


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    time_column: str,
    work_dir: str,
    start_queries: StartQueriesFn,
    columns: Sequence[str] = ("*",),
) -> None:
    """Replay a table's rows, unchanged and in ``time_column`` order, through the queries started by ``start_queries``.

    Stored files have no guaranteed order, so the rows are first partitioned by time range under ``work_dir``. Each
    partition (step) is one micro-batch, so watermarks advance and old state is evicted as in a live run. New rows are
    replayed after all earlier steps; a job quarantines those that are too late, as it does with live input.
    """
    df, inbox_dir = (
        load_table(spark, data_dir, table).select(*columns),
        f"{work_dir}/inbox",
    )
    fs = FileSystem(spark, work_dir)
    fs.make_folder(inbox_dir)
    with running(
        start_queries(
            spark.readStream.schema(df.schema).parquet(
                inbox_dir, recursiveFileLookup=True
            )
        )
    ) as queries:

        def replay_load(load_id: str) -> None:
            for step in fs.names(f"{work_dir}/loads/{load_id}/steps"):
                fs.rename(
                    f"{work_dir}/loads/{load_id}/steps/{step}",
                    f"{inbox_dir}/{load_id}-{step}",
                )
                process_all_available(queries)

        load_ids = fs.names(f"{work_dir}/loads")
        staging_dir = f"{work_dir}/draft-{uuid.uuid4().hex}"
        files = list_file_metadata(spark, table_path(data_dir, table))
        if load_ids:
            process_all_available(queries)
            replay_load(load_ids[-1])
            processed_rows = spark.read.schema(df.schema).parquet(
                inbox_dir, recursiveFileLookup=True
            )
            df = _find_new_rows(
                df,
                files,
                processed_rows,
                spark.read.parquet(f"{work_dir}/loads/{load_ids[-1]}/files"),
            )
        run_concurrently(
            spark,
            lambda: files.write.parquet(f"{staging_dir}/files"),
            lambda: _write_steps(df, time_column, staging_dir),
        )
        fs.rename(staging_dir, f"{work_dir}/loads/{len(load_ids):06}")
        replay_load(f"{len(load_ids):06}")


def _find_new_rows(
    df: DataFrame,
    files: DataFrame,
    processed_rows: DataFrame,
    processed_files: DataFrame,
) -> DataFrame:
    """Return the rows of new files, or a full diff against ``processed_rows`` if a file was modified or deleted."""
    if not processed_files.subtract(files).isEmpty():
        return materialize(df.exceptAll(processed_rows))
    new_files = files.subtract(processed_files)
    return (
        df.limit(0)
        if new_files.isEmpty()
        else materialize(filter_by_files(df, new_files))
    )


def _write_steps(df: DataFrame, time_column: str, load_dir: str) -> None:
    n_rows, min_us, max_us = df.select(
        count("*"), epoch_micros(F.min(time_column)), epoch_micros(F.max(time_column))
    ).first()
    if min_us is None:
        df.write.parquet(f"{load_dir}/steps/step=0")
        return
    n_steps = max(
        MIN_STEPS, math.ceil(n_rows / ROWS_PER_CORE / n_cores(df.sparkSession))
    )
    step = call_function(
        "div",
        epoch_micros(col(time_column)) - min_us,
        lit((max_us - min_us) // n_steps + 1),
    )
    with_step = repartition_if_small(df).withColumn(
        "step", lpad(step.cast("string"), 9, "0")
    )
    with_step.write.partitionBy("step").parquet(f"{load_dir}/steps")
