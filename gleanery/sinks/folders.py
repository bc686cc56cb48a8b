"""Three plain Parquet layouts for mutable tables, all readable with ``spark.read.parquet(path)``.

Each change is written to a hidden staging directory and committed by a rename, so an interrupted job exposes no
partial writes. Data from earlier runs is never deleted: once superseded, it is archived under ``_replaced``, which
Spark ignores. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit
from pyspark.sql.types import DataType

from gleanery.filesystem import FileSystem
from gleanery.operators.skew import reduce_hot_keys
from gleanery.workspace import materialize, materialize_with_metrics, n_sort_tasks

CombineFn = Callable[[DataFrame], DataFrame]

# Compact once there are this many change batches and reading them costs at least half as much as the snapshot.
MIN_CHANGES_TO_COMPACT = 8
# Estimated cost of opening a directory, expressed in bytes scanned.
FILE_OPEN_COST_BYTES = 4 << 20


def _anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    other_keys = other_df.select([col(name).alias(f"other_{name}") for name in keys])
    return df.join(
        other_keys,
        [col(name).eqNullSafe(col(f"other_{name}")) for name in keys],
        "left_anti",
    )


class _FolderTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._store = FileSystem(spark, path)

    def _new_draft(self) -> str:
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def _publish(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(staging_dir := self._new_draft())
        self._store.rename(staging_dir, folder)

    def _retire(self, folder: str) -> None:
        self._store.rename(folder, f"{self.path}/_replaced/{uuid.uuid4().hex}")

    def _numbered(self, folder: str) -> dict[int, str]:
        """Return the paths of ``name=number`` subdirectories, keyed by number in ascending order."""
        return dict(
            sorted(
                (int(name.split("=")[1]), f"{folder}/{name}")
                for name in self._store.names(folder)
            )
        )


class BatchTable(_FolderTable):
    """An append-only table with one ``batch=<number>`` partition per batch."""

    def last_batch(self) -> int:
        """Return the latest batch id, or -1 if there are no batches."""
        return max(self._numbered(self.path), default=-1)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append a batch with the given id, or the next id by default. No-op if the batch already exists."""
        folder = (
            f"{self.path}/batch={self.last_batch() + 1 if batch is None else batch}"
        )
        if not self._store.exists(folder):
            self._publish(df, folder)

    def read(self, after: int = -1, before: int | None = None) -> DataFrame:
        """Read all rows, or only the batches strictly between ``after`` and ``before``."""
        df = self.spark.read.parquet(self.path).filter(col("batch") > after)
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Read one batch without listing the others."""
        return self.spark.read.parquet(f"{self.path}/batch={batch}")

    def absent(
        self, df: DataFrame, keys: Sequence[str], rising: str | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, using a null-safe anti join.

        :param rising: a key column that increases over time. Enables data skipping: Parquet statistics exclude
            stored rows outside the column's range in ``df``.
        """
        if not self._store.names(self.path, limit=1):
            return df
        existing_df = self.read()
        if rising:
            min_max = array(F.min(rising), F.max(rising)).cast("array<string>")
            df, metrics = materialize_with_metrics(df, span=min_max)
            bounds = (
                lit(bound).cast(df.schema[rising].dataType) for bound in metrics["span"]
            )
            existing_df = existing_df.filter(
                col(rising).between(*bounds) | isnull(rising)
            )
        return _anti_join(df, existing_df, keys)


class SnapshotTable(_FolderTable):
    """A merge-on-read table for updates spread across the key space, where a rewrite per batch is too expensive.

    ``snapshot=<number>`` holds the table as of that batch, and is all that plain Spark readers see. Later batches
    accumulate under ``_changes`` until they are compacted, automatically or by `publish`. `read` always includes them.

    :param combine: merges snapshot and batch rows into the table's current rows. Must be order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, combine: CombineFn):
        super().__init__(spark, path)
        self._combine, self._own_folders = combine, set()

    def _folders(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and subsequent changes, ordered by batch id."""
        snapshots = self._numbered(self.path)
        if not snapshots:
            return {}
        latest = max(snapshots)
        changes = self._numbered(f"{self.path}/_changes")
        return {latest: snapshots[latest]} | {
            batch: folder for batch, folder in changes.items() if batch > latest
        }

    def last_batch(self) -> int:
        """Return the latest batch id, or -1 if there are no batches."""
        return max(self._folders(), default=-1)

    def exists(self) -> bool:
        """Return whether at least one batch has been merged."""
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Read the current rows. The result is only valid until the next snapshot is published."""
        folders = list(self._folders().values())
        if not folders:
            raise FileNotFoundError(f"there is no table at {self.path}")
        df = self.spark.read.parquet(*folders, recursiveFileLookup=True)
        return self._combine(df) if folders[1:] else df

    def merge(self, df: DataFrame, batch: int | None = None) -> None:
        """Merge a batch with the given id, or the next id by default. No-op for ids at or below `last_batch`."""
        folders = self._folders()
        last_batch = max(folders, default=-1)
        batch = last_batch + 1 if batch is None else batch
        if batch <= last_batch:
            return
        self._write(
            self._combine(df),
            f"_changes/batch={batch}" if folders else f"snapshot={batch}",
        )
        if len(folders) >= MIN_CHANGES_TO_COMPACT:
            changed_bytes = (
                self._store.size(f"{self.path}/_changes")
                + len(folders) * FILE_OPEN_COST_BYTES
            )
            if 2 * changed_bytes >= self._store.size(folders[min(folders)]):
                self.publish()

    def publish(self) -> DataFrame:
        """Compact any pending changes into a new snapshot and return its rows."""
        folders = self._folders()
        if len(folders) > 1:
            self._write(self.read(), f"snapshot={max(folders)}")
        superseded = list(self._numbered(self.path).values())[:-1]
        for folder in [*superseded, *self._numbered(f"{self.path}/_changes").values()]:
            if folder not in self._own_folders:
                self._retire(folder)
        active_folders = {*self._folders().values()}
        for folder in self._own_folders - active_folders:
            self._store.remove(folder)
        self._own_folders &= active_folders
        return self.read()

    def _write(self, df: DataFrame, name: str) -> None:
        self._publish(df, f"{self.path}/{name}")
        self._own_folders.add(f"{self.path}/{name}")


class PartitionedTable(_FolderTable):
    """A table partitioned by ``partition_cols``, where each write overwrites only the affected partitions.

    Works like Spark's dynamic partition overwrite, except that a write is committed to disk before any partition is
    swapped. If the job fails during the renames, `read` sees the complete write, and the next write finishes them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_cols: Sequence[str]
    ):
        super().__init__(spark, path)
        self._schema = DataType.fromDDL(schema)
        self._partition = list(partition_cols)
        self._pending = f"{path}/_pending"

    def read(self) -> DataFrame:
        """Read the current rows. The result is only valid until the next write."""
        self._store.make_folder(self.path)
        df = self._scan(self.path)
        for change_type in self._store.names(self._pending):
            if change_type != "old":
                pending_df = self._scan(f"{self._pending}/{change_type}")
                df = _anti_join(
                    df, pending_df.select(self._partition).distinct(), self._partition
                )
                df = df.union(pending_df) if change_type == "new" else df
        return df

    def replace(self, df: DataFrame, covered: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``df``, and truncate any other partitions present in ``covered``."""
        self._write(df, covered)

    def merge(
        self, df: DataFrame, combine: CombineFn, keys: Sequence[str] = ()
    ) -> None:
        """Merge ``df`` with the existing rows using ``combine``, and overwrite the affected partitions.

        :param keys: the columns that ``combine`` groups by, partition columns first. Pass them when most keys have
            one row, so that the aggregation and the write share a single range-partitioning shuffle.
        """
        self._finish()
        existing_df, df = self.read(), df.select(self._schema.names)
        if self._store.names(self.path, limit=1):
            df, first_col = materialize(combine(df)), self._partition[0]
            affected = [row[0] for row in df.select(first_col).distinct().collect()]
            existing_df = existing_df.filter(
                col(first_col).isin(affected)
                | isnull(first_col) & lit(None in affected)
            )
            df = existing_df.unionByName(df)
        if keys:
            df = reduce_hot_keys(df, keys, combine).repartitionByRange(
                n_sort_tasks(df), *keys
            )
        self._write(combine(df), rebalance=not keys)

    def _write(
        self, df: DataFrame, covered: DataFrame | None = None, rebalance: bool = True
    ) -> None:
        self._finish()
        staging_dir = self._new_draft()
        typed_df = df.select(
            [col(field.name).cast(field.dataType) for field in self._schema]
        )
        output_df = (
            typed_df.hint("rebalance", *self._partition) if rebalance else typed_df
        )
        output_df.write.partitionBy(self._partition).parquet(f"{staging_dir}/new")
        if covered is not None:
            written_partitions = df.select(self._partition).distinct()
            empty_partitions = _anti_join(
                covered.groupBy(self._partition).count(),
                written_partitions,
                self._partition,
            )
            empty_partitions.write.partitionBy(self._partition).parquet(
                f"{staging_dir}/emptied"
            )
        self._store.rename(staging_dir, self._pending)
        self._finish()

    def _scan(self, folder: str) -> DataFrame:
        return (
            self.spark.read.schema(self._schema)
            .parquet(folder)
            .select(self._schema.names)
        )

    def _finish(self) -> None:
        if not self._store.exists(self._pending):
            return
        for change_type in ("new", "emptied"):
            for name in self._store.names(
                f"{self._pending}/{change_type}", len(self._partition)
            ):
                if self._store.exists(f"{self.path}/{name}"):
                    self._store.rename(
                        f"{self.path}/{name}", f"{self._pending}/old/{name}"
                    )
                if change_type == "new":
                    self._store.rename(
                        f"{self._pending}/new/{name}", f"{self.path}/{name}"
                    )
        self._retire(self._pending)
