"""Helpers for materializing intermediate results to shared storage, where they survive executor loss."""

import atexit
import logging
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from gleanery.filesystem import FileSystem

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows are several times larger in memory than on disk, so each input split is sorted by multiple tasks.
SORT_TASKS_PER_SPLIT = 8

_folder_lock = threading.Lock()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _get_configured_folder(spark: SparkSession) -> str | None:
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder or re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        return folder
    if folder := spark.sparkContext.getCheckpointDir():
        return folder
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out. It gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            folder = _get_configured_folder(spark)
            if not folder:
                folder = tempfile.mkdtemp(prefix="gleanery-")
                atexit.register(shutil.rmtree, folder, ignore_errors=True)
            sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{_temporary_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Scope new scratch paths to a folder that is deleted on exit, bounding the disk usage of long-running jobs."""
    folder = new_scratch_path(spark, "temporary")
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs.remove(folder)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, only the one that changed the value restores it."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection.

    For a job that materializes every step, peak shuffle disk usage is then that of the largest step, not the total.
    """
    return session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return ``target`` if given; otherwise log and return a new output folder that persists after the process exits.

    New folders go in ``outputs`` under ``spark.checkpoint.dir``, separate from intermediate results. In local mode
    without that setting, they go in the system temporary directory.
    """
    if target:
        return target
    if base_folder := _get_configured_folder(spark):
        target = f"{base_folder}/outputs/{uuid.uuid4().hex}"
    else:
        target = tempfile.mkdtemp(prefix="gleanery-output-")
    log.info("writing to %s", target)
    return target


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to a new Parquet folder and reading it back.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "stage")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize` and collect global aggregate metrics in the same pass."""
    if not metrics:
        return materialize(rows), {}
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run `materialize` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def n_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, or ``spark.default.parallelism`` if set."""
    return spark.sparkContext.defaultParallelism


def n_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return spark._jconf.numShufflePartitions()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is based on actual file sizes for file sources."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def n_sort_tasks(rows: DataFrame) -> int:
    """Return the number of tasks to use for sorting ``rows``.

    Uses source sizes because `estimate_size_bytes` underestimates arrays. The split count is capped at the number
    of shuffle partitions, since Spark treats a source of unknown size as effectively infinite.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    n_splits = min(
        n_bytes / spark._jconf.filesMaxPartitionBytes(), n_shuffle_partitions(spark)
    )
    return 1 + int(SORT_TASKS_PER_SPLIT * n_splits)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
