"""Helpers for running streaming queries without losing or duplicating output on restart."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gleanery.workspace import new_scratch_path, n_cores, temporary_stages

DEFAULT_TRIGGER_SECONDS = 5

# Defaults that the session can override: keep state in RocksDB rather than on the heap, use changelog checkpointing,
# skip row counting on writes, and merge session windows before the shuffle so that a hot key cannot overload a task.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_settings_lock = threading.Lock()


@contextmanager
def _stream_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the defaults temporarily during query startup, when Spark copies the session config."""
    # Adaptive query execution cannot resize state store partitions.
    defaults = {
        **STREAM_DEFAULTS,
        **settings,
        "spark.sql.shuffle.partitions": str(n_cores(spark)),
    }
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _checkpoint_path(target: str, name: str) -> str:
    return f"{target}/checkpoints/{name}"


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every_seconds: int,
    settings: Mapping[str, str],
) -> StreamingQuery:
    with _stream_settings(spark, settings):
        return writer.trigger(processingTime=f"{every_seconds} seconds").start(
            checkpointLocation=checkpoint
        )


def append_to_folder(
    df: DataFrame, target: str, name: str, every_seconds: int = 0
) -> StreamingQuery:
    """Append a stream to the Parquet folder ``target/name``."""
    writer = df.writeStream.format("parquet").option("path", f"{target}/{name}")
    return _start_query(
        df.sparkSession, writer, _checkpoint_path(target, name), every_seconds, {}
    )


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    target: str,
    name: str,
    mode: str = "append",
    every_seconds: int = 0,
    store: bool = True,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` per micro-batch. A restart may replay the last batch with the same ID.

    If ``store`` is true, each batch is materialized first, so its stateful operators run exactly once regardless of
    the actions ``handler`` triggers, and empty batches other than the first are skipped.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark):
            if store:
                batch_df.write.parquet(staging_path := new_scratch_path(spark, "batch"))
                batch_df = spark.read.schema(batch_df.schema).parquet(staging_path)
            if not (store and batch_id and batch_df.isEmpty()):
                handler(batch_df, batch_id)

    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    # In update mode, a no-data micro-batch can only evict expired state, which the next batch with data does anyway.
    settings = (
        {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if mode == "update"
        else {}
    )
    return _start_query(
        spark, writer, _checkpoint_path(target, name), every_seconds, settings
    )


def read_aggregation_state(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the ``key`` and ``value`` of groups still awaiting the watermark in a query's last aggregation."""
    return spark.read.format("statestore").load(_checkpoint_path(target, name))


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the queries and stop them on exit, even if an exception is raised."""
    queries = list(queries)
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def process_all_available(queries: Iterable[StreamingQuery]) -> None:
    """Block until the queries have processed all available input."""
    for query in queries:
        query.processAllAvailable()


def run_until_stopped(queries: Iterable[StreamingQuery]) -> None:
    """Block until any query fails or is stopped, then stop the others."""
    with running(queries) as active_queries:
        for query in cycle(active_queries):
            if query.awaitTermination(DEFAULT_TRIGGER_SECONDS):
                return
