"""Tests for table sinks, report writers, text file sources and the shared workspace."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    spark_partition_id,
    substring_index,
)

from gleanery import workspace
from gleanery.filesystem import FileSystem
from gleanery.sinks.folders import (
    MIN_CHANGES_TO_COMPACT,
    BatchTable,
    PartitionedTable,
    SnapshotTable,
)
from gleanery.sinks.reports import write_count_report, write_tsv
from gleanery.sources import lines
from tests.support import (
    assert_rows,
    create_dataframe,
    read_report_lines,
    corrupt_file_preserving_metadata,
    write_lines,
)

ROW_SCHEMA = "key int, value int"


def summed(rows):
    return rows.groupBy("key").agg(F.sum("value").cast("int").alias("value"))


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_batch_append_is_idempotent_and_key_matching_is_null_safe(spark, target):
    table = BatchTable(spark, target)
    for _ in range(2):
        table.append(create_dataframe(spark, [(1, 1), (None, 2)], ROW_SCHEMA), batch=4)
    table.append(
        table.absent(
            create_dataframe(spark, [(1, 0), (None, 0), (5, 50)], ROW_SCHEMA),
            ["key"],
            rising="key",
        )
    )
    assert_rows(spark.read.parquet(target), [(1, 1, 4), (None, 2, 4), (5, 50, 5)])
    assert_rows(table.read(after=4), [(5, 50)])
    assert_rows(table.read(before=5), [(1, 1), (None, 2)])


def test_small_batch_does_not_rewrite_snapshot(spark, target):
    table = SnapshotTable(spark, target, summed)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(create_dataframe(spark, [(1, 1), (2, 2), (None, 3)], ROW_SCHEMA))
    snapshot_files = list_data_files(target)
    for _ in range(2):
        table.merge(create_dataframe(spark, [(None, 4), (4, 40)], ROW_SCHEMA), batch=1)
    assert snapshot_files < list_data_files(target)
    assert (
        spark.read.parquet(*map(str, list_data_files(target) - snapshot_files)).count()
        == 2
    )

    expected = [(1, 1), (2, 2), (None, 7), (4, 40)]
    reopened_table = SnapshotTable(spark, target, summed)
    assert_rows(reopened_table.read(), expected)
    reopened_table.publish()
    assert_rows(spark.read.parquet(target).drop("snapshot"), expected)
    assert {path.name for path in snapshot_files} < {
        path.name for path in list_data_files(f"{target}/_replaced")
    }


def test_repeated_merges_trigger_compaction_and_remove_stale_files(spark, target):
    table = SnapshotTable(spark, target, summed)
    for batch_id in range(MIN_CHANGES_TO_COMPACT + 1):
        table.merge(create_dataframe(spark, [(batch_id % 2, 1)], ROW_SCHEMA), batch_id)
    assert {path.parent.name for path in list_data_files(target)} == {
        f"snapshot={MIN_CHANGES_TO_COMPACT}"
    }
    assert_rows(spark.read.parquet(target).drop("snapshot"), [(0, 5), (1, 4)])


def test_merge_does_not_read_unaffected_partitions(spark, target):
    table = PartitionedTable(spark, target, ROW_SCHEMA, ["key"])
    table.merge(
        create_dataframe(spark, [(1, 1), (2, 2), (None, 3)], ROW_SCHEMA), summed
    )
    [old_file] = list_data_files(f"{target}/key=1")
    corrupt_file_preserving_metadata(old_file)
    table.merge(create_dataframe(spark, [(2, 20), (None, 30)], ROW_SCHEMA), summed)
    assert list_data_files(f"{target}/key=1") == {old_file}
    assert_rows(table.read().filter("key IS DISTINCT FROM 1"), [(2, 22), (None, 33)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    failing_df = spark.range(100).selectExpr(
        "int(id) AS key", "if(id < 99, 0, raise_error('lost')) AS value"
    )
    writers = {
        "batches": BatchTable(spark, f"{tmp_path}/batches").append,
        "snapshot": SnapshotTable(spark, f"{tmp_path}/snapshot", summed).merge,
        "partitions": PartitionedTable(
            spark, f"{tmp_path}/partitions", ROW_SCHEMA, ["key"]
        ).replace,
    }
    for table_dir, write in writers.items():
        write(create_dataframe(spark, [(1, 1)], ROW_SCHEMA))
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert_rows(
            spark.read.parquet(f"{tmp_path}/{table_dir}").select("key", "value"),
            [(1, 1)],
        )


@pytest.mark.parametrize("n_renames", range(1, 6))
def test_commit_interrupted_between_renames_is_rolled_forward(
    spark, target, monkeypatch, n_renames
):
    table = PartitionedTable(spark, target, ROW_SCHEMA, ["key"])
    table.replace(create_dataframe(spark, [(1, 1), (2, 2), (3, 3)], ROW_SCHEMA))
    original_rename = FileSystem.rename
    allowed_renames = iter(range(n_renames))

    def rename_or_fail(*args) -> None:
        if next(allowed_renames, None) is None:
            raise OSError("stopped by the test")
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "rename", rename_or_fail)
        table.replace(create_dataframe(spark, [(1, 10), (2, 20)], ROW_SCHEMA))
    assert_rows(table.read(), [(1, 10), (2, 20), (3, 3)])


def test_replace_overwrites_partitions_with_special_values(spark, tmp_path):
    names, schema = [
        "plain",
        "two words",
        "#a/b=c%20+d",
        "007",
        None,
    ], "name string, value int"
    table = PartitionedTable(spark, str(tmp_path / "a table"), schema, ["name"])
    table.replace(
        create_dataframe(spark, [(name, 1) for name in [*names, "gone: 1"]], schema)
    )
    table.replace(
        create_dataframe(spark, [(name, 2) for name in names[1:]], schema),
        create_dataframe(spark, [("gone: 1", 0), (None, 0)], schema),
    )
    assert_rows(table.read(), [("plain", 1), *((name, 2) for name in names[1:])])


def test_sort_task_count_scales_with_file_size_regardless_of_projection(spark):
    materialized_df = workspace.materialize(
        spark.range(5000).selectExpr(*(f"rand({n}) AS value_{n}" for n in range(10)))
    )
    with workspace.session_setting(spark, "spark.sql.files.maxPartitionBytes", "256k"):
        n_tasks = workspace.n_sort_tasks(materialized_df)
        assert (
            workspace.n_sort_tasks(
                materialized_df.select(array(*materialized_df.columns))
            )
            == n_tasks
            > 1
        )
        assert (
            workspace.n_sort_tasks(materialized_df.union(materialized_df))
            >= 2 * n_tasks - 1
        )


def test_tsv_report_has_one_line_per_row_and_one_field_per_column(spark, target):
    df = create_dataframe(
        spark, [(' a\tb\r\n"c" ', "", None)], "text string, empty string, missing int"
    )
    write_tsv(df, target)
    assert read_report_lines(target) == [' a b  "c" \t\t\\N']


def test_count_report_is_sorted_across_part_files(spark, as_if_large, target):
    write_count_report(
        spark.range(500).selectExpr("id AS value", "id % 7 AS n"), "value", target
    )
    assert len(list(Path(target).glob("part-*"))) > 1
    assert read_report_lines(target) == [
        f"{n}\t{value}" for n in range(6, -1, -1) for value in range(n, 500, 7)
    ]


def test_read_lines_repartitions_large_gzip_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "TASK_BYTES", 500)
    write_lines(tmp_path / "large.gz", range(2000))
    write_lines(tmp_path / "a small+one.gz", range(10))
    lines_df = lines.read_lines(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    file_stats_df = lines_df.groupBy(substring_index("file_path", "/", -1)).agg(
        count("*"), count_distinct("task")
    )
    assert_rows(
        file_stats_df,
        [("large.gz", 2000, workspace.n_cores(spark)), ("a small+one.gz", 10, 1)],
    )


def test_staging_uses_checkpoint_dir_and_removes_temporary_files(spark):
    def create_staged_file() -> Path:
        return Path(
            workspace.materialize(spark.range(1))
            .inputFiles()[0]
            .removeprefix("file://")
        )

    retained_file = create_staged_file()
    with workspace.temporary_stages(spark):
        temp_files = workspace.run_concurrently(
            spark, create_staged_file, create_staged_file
        )
        assert all(path.exists() for path in temp_files)
    assert retained_file.exists() and not any(path.exists() for path in temp_files)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in [retained_file, *temp_files]
    )


def test_process_exit_keeps_default_output_and_removes_staged_files(tmp_path):
    script = """if True:
        from pyspark.sql import SparkSession
        from gleanery.workspace import materialize, output_folder
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        materialize(materialize(spark.range(1)), output_folder(spark, None) + "/report")
    """
    environment = os.environ | dict.fromkeys(
        ["TMPDIR", "SPARK_CONF_DIR"], str(tmp_path)
    )
    environment["PYTHONPATH"] = str(Path(__file__).parents[1])
    subprocess.run(
        [sys.executable, "-c", script],
        env=environment,
        cwd=tmp_path,
        check=True,
        timeout=300,
    )
    assert {path.parent.name for path in list_data_files(tmp_path)} == {"report"}


def test_session_setting_is_restored_after_exception(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    with pytest.raises(KeyError), workspace.session_setting(spark, config_key, "1m"):
        with workspace.session_setting(spark, config_key, "1m"):
            pass
        assert spark.conf.get(config_key) == "1m"
        raise KeyError
    assert spark.conf.get(config_key) == original_value
