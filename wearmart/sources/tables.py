"""Partitioned Parquet tables, modified only through Spark's built-in writers.

Parquet has no UPDATE or DELETE, so rows are modified by overwriting their partitions or by
writing a new version of the table. Concurrent writers to a table are not supported.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wearmart.folders import Folder
from wearmart.operators.frames import latest_per_key, create_empty_df, upsert
from wearmart.operators.skew import lookup_join
from wearmart.schemas import LONG, nullable_fields
from wearmart.session import parallel_map, with_session_settings, clone_session

# Marks a directory as fully written.
COMPLETE_MARKER = "_COMPLETE"

# Dummy partition column that lets otherwise unpartitioned tables be overwritten in place.
PARTITION_COLUMN = "table_part"

# Number of change batches that triggers a compaction.
CHANGES_PER_COMPACTION = 24

# Only the V2 Parquet reader can push min/max aggregates down to file statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# AQE coalesces partitions by size, which would leave one task opening hundreds of small files.
_MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}


def partition_number(partition: str) -> int:
    """Parse the integer value of the innermost partition in a partition path."""
    return int(partition.rpartition("=")[2])


def single_partition() -> dict[str, Column]:
    """Return a partition spec that puts all rows in one partition."""
    return {PARTITION_COLUMN: lit(0)}


class Table:
    """A directory of Parquet files with a declared schema.

    ``partitions`` maps each partition column to the integer expression that computes it. If
    ``order`` is set, writes are range-partitioned and sorted, which gives evenly sized files
    despite skew and enables data skipping. Sampling the range bounds evaluates the input twice,
    so with ``small_partitions`` (a few files each) writes are only rebalanced and sorted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitions: Mapping[str, Column] | None = None,
        order: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
        small_partitions: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema
        self.partitions = dict(partitions or {})
        self.order = list(order)
        self.write_options = dict(write_options or {})
        self.small_partitions = small_partitions

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.folder.has("")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.create()

    def read(self) -> DataFrame:
        """Read all rows, selecting only the declared columns."""
        return self.scan().select(self.schema.names)

    def scan(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition columns."""
        derived_columns = {
            name: LONG for name in self.partitions if name not in self.schema.names
        }
        schema = StructType(self.schema.fields + nullable_fields(**derived_columns))
        if partitions is None:
            return self.spark.read.schema(schema).parquet(self.path)
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder.child, partitions))

    def greatest(self, column: str) -> int | None:
        """Return the maximum of an integer column using only partition paths or file footers."""
        if column == next(iter(self.partitions), None):
            names = (
                name for name in self.folder.names() if name.startswith(f"{column}=")
            )
            return max(map(partition_number, names), default=None)
        session = clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        df = session.read.schema(self.schema).parquet(self.path)
        return df.agg(F.max(column)).first()[0]

    def partition_sizes(self) -> DataFrame:
        """Return the row ``count`` per partition using only file footers."""
        session = clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        df = session.read.schema(self.scan([]).schema).parquet(self.path)
        return df.groupBy(*self.partitions).count()

    def append(self, df: DataFrame, shuffle: bool = True) -> None:
        """Append rows as new files without modifying existing ones.

        Disable ``shuffle`` if the input is already balanced and each task writes few partitions.
        """
        self.create()
        if PARTITION_COLUMN in self.partitions:
            # partitionBy would sort by the constant column and write no schema for empty input.
            path = self.folder.child(f"{PARTITION_COLUMN}=0")
            options = self.write_options
            Table(self.spark, path, self.schema, None, self.order, options).append(
                df, shuffle
            )
            return
        # With the default attempt ID, the commit would also publish completed task output
        # left in the table's temporary directory by a previously killed application.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))
        }
        self._writer(df, shuffle).options(**attempt_options).mode("append").parquet(
            self.path
        )

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose key is not in the table, making reruns idempotent."""
        self.create()
        self.append(df.join(self.read(), list(key), "left_anti"))

    def overwrite_partitions(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the partitions present in ``df``, committing only if all tasks succeed."""
        if not self.partitions:
            raise ValueError(f"{self.path} has no partitions to overwrite")
        self.create()
        writer = self._writer(df, shuffle).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Return the row ``count`` per key and partition for the given keys."""
        counts_df = self.scan().groupBy(*keys_df.columns, *self.partitions).count()
        return counts_df.join(keys_df, keys_df.columns, "left_semi")

    def erase(self, keys_df: DataFrame, locations_df: DataFrame) -> None:
        """Delete rows matching the distinct keys from the partitions found by :meth:`locate`."""
        affected_partitions = self._partitions_of(locations_df)
        if affected_partitions:
            remaining_df = lookup_join(
                self.scan(affected_partitions), keys_df, keys_df.columns, "left_anti"
            )
            self._rewrite(affected_partitions, remaining_df)

    def _writer(self, df: DataFrame, shuffle: bool) -> DataFrameWriter:
        df = df.select(self.schema.names).withColumns(self.partitions)
        if self.order:
            sort_columns = [*self.partitions, *self.order]
            if shuffle and self.small_partitions:
                df = with_session_settings(df, _MAX_PARALLELISM_SETTINGS).hint(
                    "rebalance", *self.partitions
                )
            elif shuffle:
                df = df.repartitionByRange(*sort_columns)
            df = df.sortWithinPartitions(*sort_columns)
        return df.write.options(**self.write_options).partitionBy(list(self.partitions))

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths of the scanned rows."""
        partition_rows = df.select(*self.partitions).distinct().collect()
        return [
            "/".join(f"{name}={row[name]}" for name in self.partitions)
            for row in partition_rows
        ]

    def _rewrite(
        self, stale_partitions: Sequence[str], df: DataFrame, shuffle: bool = True
    ) -> None:
        """Overwrite stale partitions with ``df``, truncating any that receive no rows."""
        old_files = {
            partition: self._any_file(partition) for partition in stale_partitions
        }
        self.overwrite_partitions(df, shuffle)
        # Dynamic overwrite skips partitions that receive no rows. Detect them by their remaining
        # old files and truncate them with a static overwrite.
        skipped_partitions = [
            partition
            for partition, old_file in old_files.items()
            if old_file and self.folder.has(f"{partition}/{old_file}")
        ]
        parallel_map(self.spark, self._empty, skipped_partitions)

    def _empty(self, partition: str) -> None:
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partitions)
        empty_df.write.mode("overwrite").parquet(self.folder.child(partition))

    def _any_file(self, partition: str) -> str | None:
        names = self.folder.names(partition)
        return next((name for name in names if not name.startswith(("_", "."))), None)


class BatchTable(Table):
    """A streaming sink with one partition per micro-batch, overwritten if the batch is replayed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        batch_schema = StructType(schema.fields + nullable_fields(batch_no=LONG))
        partitions = {"batch_no": col("batch_no")}
        super().__init__(
            spark, path, batch_schema, partitions, write_options=write_options
        )

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.scan().drop("batch_no")

    def write_batch(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch, recording it even if it is empty."""
        self.overwrite_partitions(df.withColumn("batch_no", lit(batch_no)))
        if not self.has_batch(batch_no):
            self.folder.make_folder(f"batch_no={batch_no}")

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch has been written."""
        return self.folder.has(f"batch_no={batch_no}")

    def batch(self, batch_no: int) -> DataFrame:
        """Read a single batch."""
        return self.scan([f"batch_no={batch_no}"]).drop("batch_no")


class VersionedTable:
    """A table that writes each full replacement to a new numbered subdirectory.

    A version becomes visible once marked complete, so an interrupted run leaves the previous
    version current. Superseded versions from earlier runs remain until the storage retention
    policy deletes them. ``table_options`` is forwarded to each version's :class:`Table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Folder,
        schema: StructType,
        **table_options,
    ) -> None:
        self.spark = spark
        self.folder = path if isinstance(path, Folder) else Folder(spark, path)
        self.schema = schema
        self._layout = {"partitions": single_partition(), **table_options}

    def create(self) -> Table:
        """Return the current version, creating an empty one if none exists."""
        current = self._current()
        return self._table(current) if current else self.adopt(self._new_version(0))

    def version(self) -> int | None:
        """Return the current version number, or None if no version is committed."""
        current = self._current()
        return int(current.split("-")[1]) if current else None

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none."""
        current = self._current()
        return (
            self._table(current).read()
            if current
            else create_empty_df(self.spark, self.schema)
        )

    def replace(
        self, df: DataFrame, version: int | None = None, shuffle: bool = True
    ) -> None:
        """Write and commit ``df`` as a new version. It may be derived from the previous one."""
        self.adopt(self.draft(df, version, shuffle))

    def draft(
        self, df: DataFrame, version: int | None = None, shuffle: bool = True
    ) -> Table:
        """Stage ``df`` as the next version, hidden from readers until :meth:`adopt` commits it."""
        current = self.version()
        next_version = 0 if current is None else current + 1
        if version is not None and version < next_version:
            raise ValueError(
                f"version {version} is not after the current version {current}"
            )
        staged_table = self._new_version(next_version if version is None else version)
        staged_table.append(df, shuffle)
        return staged_table

    def adopt(self, staged_table: Table) -> Table:
        """Atomically commit a staged version and return it."""
        previous_name = self._current()
        new_name = _get_version_name(staged_table)
        self.folder.make_marker(f"{new_name}/{COMPLETE_MARKER}")
        # Clean up this run's older versions, but keep the previous one for in-flight readers.
        for name in filter(
            self.folder.made, set(self._names()) - {previous_name, new_name}
        ):
            self.folder.discard(name)
        return staged_table

    def abandon(self, staged_table: Table) -> None:
        """Delete an unused version staged by this run."""
        self.folder.discard(_get_version_name(staged_table))

    def all_versions(self) -> list[Table]:
        """Return all stored versions, including uncommitted ones, oldest first."""
        return [self._table(name) for name in self._names()]

    def _new_version(self, version: int) -> Table:
        name = f"version-{version:012d}-{secrets.token_hex(4)}"
        self.folder.make_folder(name)
        return self._table(name)

    def _names(self) -> list[str]:
        return sorted(
            name for name in self.folder.names() if name.startswith("version-")
        )

    def _current(self) -> str | None:
        newest_first = reversed(self._names())
        return next(
            (
                name
                for name in newest_first
                if self.folder.has(f"{name}/{COMPLETE_MARKER}")
            ),
            None,
        )

    def _table(self, name: str) -> Table:
        return Table(self.spark, self.folder.child(name), self.schema, **self._layout)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, supporting upserts without a full rewrite.

    Upserts are stored as change batches that take precedence over the current version's rows.
    They are periodically compacted into a new version.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: list[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        if self.version() is None or not self.changes().greatest("batch_no"):
            return super().read()
        latest_changes_df = latest_per_key(
            self.changes().scan(), self.key, ["batch_no"]
        )
        return upsert(super().read(), latest_changes_df.drop("batch_no"), self.key)

    def merge(self, df: DataFrame) -> None:
        """Upsert rows by key. Keys must be unique within ``df``."""
        changes_table = self.changes()
        batch_no = (changes_table.greatest("batch_no") or 0) + 1
        changes_table.write_batch(df, batch_no)
        if batch_no >= CHANGES_PER_COMPACTION:
            self.replace(self.read())

    def changes(self) -> BatchTable:
        """Return the table of upserts made since the current version was written."""
        return BatchTable(
            self.spark, f"{self.create().path}/_layers/changes", self.schema
        )


def _get_version_name(version: Table) -> str:
    return version.path.rpartition("/")[2]
