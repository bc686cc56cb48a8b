"""Quarantine late rows before a watermark can silently drop them.

Spark drops rows that arrive behind the watermark without recording them. An upstream validation query therefore
routes late and invalid rows to a quarantine table. The stateful query reads only the rows that passed validation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from gleanery.filesystem import FileSystem
from gleanery.sinks.folders import BatchTable
from gleanery.sinks.quarantine import quarantine_table
from gleanery.streaming.runtime import for_each_batch
from gleanery.workspace import materialize, run_concurrently

OUT_OF_ORDER = "out_of_order"
# Maximum trigger interval for queries downstream of the validation query.
FOLLOW_SECONDS = 1


def admitted_table(spark: SparkSession, target: str, name: str) -> BatchTable:
    """Return the table of rows accepted by `admit_in_order`."""
    return BatchTable(spark, f"{target}/admitted/{name}")


def admit_in_order(
    df: DataFrame,
    target: str,
    name: str,
    *,
    reason: Column,
    clock: str,
    is_behind: Callable[[Column], Column],
    reduce: Callable[[DataFrame], DataFrame],
    every_seconds: int = 0,
) -> tuple[StreamingQuery, DataFrame]:
    """Start the validation query and return it together with the stream of accepted rows.

    :param reason: the reject reason for a row, or null if the row is valid.
    :param is_behind: whether a row is too late, given the maximum ``clock`` value accepted in earlier micro-batches.
    :param reduce: transforms accepted rows into the data the job needs, which must include the ``clock`` column.
    """
    spark = df.sparkSession
    accepted, quarantine = admitted_table(spark, target, name), quarantine_table(
        spark, target, name
    )
    schema = reduce(df).schema
    time_type = schema[clock].dataType
    max_time, last_batch_id = lit(None).cast(time_type), None

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal max_time, last_batch_id
        if batch_id:
            prior_rows = (
                accepted.read(before=batch_id)
                if last_batch_id is None
                else accepted.read_batch(last_batch_id)
            )
            max_time = lit(
                prior_rows.select(
                    greatest(F.max(clock), max_time).cast("string")
                ).first()[0]
            ).cast(time_type)
        classified = batch.withColumn(
            "reason", coalesce(reason, when(is_behind(max_time), OUT_OF_ORDER))
        )
        classified = materialize(classified)
        run_concurrently(
            spark,
            lambda: quarantine.append(
                classified.filter("reason IS NOT NULL"), batch_id
            ),
            lambda: accepted.append(
                reduce(classified.filter("reason IS NULL").drop("reason")), batch_id
            ),
        )
        last_batch_id = batch_id

    FileSystem(spark, target).make_folder(accepted.path)
    stream = spark.readStream.schema(schema).parquet(
        accepted.path, recursiveFileLookup=True
    )
    return (
        for_each_batch(
            df,
            route_batch,
            target,
            f"{name}_order",
            every_seconds=every_seconds,
            store=False,
        ),
        stream,
    )
