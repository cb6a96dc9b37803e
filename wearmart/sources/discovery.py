"""Discover tables under a directory by partition layout, regardless of which job wrote them."""

from collections.abc import Collection, Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wearmart.folders import Folder
from wearmart.sources.tables import Table

_IGNORED_DIRS = {"checkpoint", "_temporary"}


def find_tables_with_column(
    spark: SparkSession,
    root: str,
    column: str,
    excluded_paths: Collection[str],
    **table_options,
) -> Iterator[Table]:
    """Recursively yield partitioned tables that contain ``column``, including old versions.

    Skips ``excluded_paths`` and their subdirectories. ``table_options`` are passed to each table.
    """
    folder = Folder(spark, root)
    if folder.path in excluded_paths:
        return
    partition_cols = _partition_levels(folder)
    if (
        partition_cols
        and spark.read.schema(f"{column} string").parquet(root).inputFiles()
    ):
        schema = spark.read.parquet(root).schema
        if column in schema.names:
            yield Table(
                spark,
                root,
                schema,
                {col: F.col(col) for col in partition_cols},
                **table_options,
            )
    for name in folder.names():
        if name not in _IGNORED_DIRS and "=" not in name and folder.is_folder(name):
            yield from find_tables_with_column(
                spark, folder.child(name), column, excluded_paths, **table_options
            )


def _partition_levels(folder: Folder) -> list[str]:
    partition_cols, subpath = [], "."
    while name := next((name for name in folder.names(subpath) if "=" in name), None):
        partition_cols.append(name.partition("=")[0])
        subpath = f"{subpath}/{name}"
    return partition_cols
