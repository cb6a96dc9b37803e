"""Erase user data from all warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wearmart.folders import Folder
from wearmart.operators.frames import union_all
from wearmart.plans.reporting import DOCUMENT_FILE_OPTIONS
from wearmart.scratch import materialize
from wearmart.session import parallel_map
from wearmart.sources.discovery import find_tables_with_column
from wearmart.sources.tables import Table
from wearmart.sources.warehouse import Warehouse

ERASURE_REPORT_TABLE = "erasure_report"

_FINISHED_MARKER_PREFIX = "_FINISHED-"


class IncompleteErasure(RuntimeError):
    """Raised when a user's rows remain after erasure."""


def erase_departed_users(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Erase the users who are in customer staging but no longer in the customer table."""
    staged_users = warehouse.customer_staging.read().select("user_id").distinct()
    current_users = customers.select("user_id").distinct()
    return erase_users(
        warehouse, staged_users.join(current_users, "user_id", "left_anti")
    )


def erase_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Delete all rows for the given users, verify that none remain, and return deleted row counts.

    Covers every warehouse table with a ``user_id`` column, including superseded versions. The
    current version of customer staging is erased last, after all other tables are verified. It is
    used to detect departed users, so a rerun after an interruption or failure finds them again and
    completes the erasure. The rerun's report includes rows deleted by earlier attempts.
    """
    warehouse.events.create()
    warehouse.create_reporting_tables()
    users = materialize(users.select("user_id").distinct(), "erased-users")
    staging = warehouse.customer_staging.create()
    other_tables = [
        table for table in _list_user_tables(warehouse) if table.path != staging.path
    ]

    def locate_users(table: Table) -> tuple[str, DataFrame]:
        return table.path, materialize(table.locate(users), "located-users")

    def erase_and_verify(tables: Sequence[Table]) -> None:
        parallel_map(
            warehouse.spark,
            lambda table: table.erase(users, matches[table.path]),
            tables,
        )
        if not union_all(
            *(table.locate(users).select("user_id") for table in tables)
        ).isEmpty():
            raise IncompleteErasure(
                f"erased users remain in {[table.path for table in tables]}"
            )

    matches = dict(
        parallel_map(warehouse.spark, locate_users, [*other_tables, staging])
    )
    row_counts = _count_rows_per_user(
        users,
        events_removed=matches[warehouse.events.path],
        snapshot_rows_removed=matches[staging.path],
        mart_rows_removed=warehouse.mart.count_located(users, matches),
    )
    report_dir = Folder(warehouse.spark, warehouse.location(ERASURE_REPORT_TABLE))
    last_version = warehouse.published_version(ERASURE_REPORT_TABLE)
    if last_version is not None and not report_dir.has(
        f"{_FINISHED_MARKER_PREFIX}{last_version}"
    ):
        row_counts = _max_counts_per_user(
            row_counts.union(warehouse.published(ERASURE_REPORT_TABLE))
        )
    report = warehouse.publish(ERASURE_REPORT_TABLE, row_counts)
    erase_and_verify(other_tables)
    erase_and_verify([staging])
    report_dir.make_marker(
        f"{_FINISHED_MARKER_PREFIX}{warehouse.published_version(ERASURE_REPORT_TABLE)}"
    )
    return report


def _list_user_tables(warehouse: Warehouse) -> list[Table]:
    """List the core tables with their own layouts, plus any discovered ``user_id`` tables."""
    hourly_tables = [warehouse.telemetry_staging, warehouse.mart]
    staging = warehouse.customer_staging
    tables = [warehouse.events, *staging.all_versions()]
    tables += [
        stored_table
        for table in hourly_tables
        for stored_table in table.stored_tables()
    ]
    excluded_paths = {
        table.folder.path for table in (warehouse.events, staging, *hourly_tables)
    }
    excluded_paths.add(warehouse.location(ERASURE_REPORT_TABLE))
    layout = {"order": ["user_id"], "write_options": DOCUMENT_FILE_OPTIONS}
    for root in (warehouse.root, *warehouse.locations.values()):
        tables += find_tables_with_column(
            warehouse.spark, root, "user_id", excluded_paths, **layout
        )
    return list({table.path: table for table in reversed(tables)}.values())


def _count_rows_per_user(users: DataFrame, **matches: DataFrame) -> DataFrame:
    """Return row counts per user, with one column per table."""
    for column, counts in matches.items():
        users = users.unionByName(
            counts.select("user_id", col("count").alias(column)),
            allowMissingColumns=True,
        )
    totals = (coalesce(F.sum(column), lit(0)).alias(column) for column in matches)
    return users.groupBy("user_id").agg(*totals)


def _max_counts_per_user(counts: DataFrame) -> DataFrame:
    max_counts = (
        F.max(column).alias(column) for column in counts.drop("user_id").columns
    )
    return counts.groupBy("user_id").agg(*max_counts)
