"""Hourly table storage optimized for overwrites by hour and reads by user.

Individual hours are written to hourly partitions. Whole months are written as an *edition*: a
versioned snapshot, partitioned by month and user bucket, that supersedes all earlier data for those
months. Later hourly writes go to hourly partitions inside the edition and override its base
snapshot. A correction therefore never touches another hour's files, and a report reads only one
bucket per month plus the hourly partitions.
"""

import secrets
import zlib
from calendar import monthrange
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from wearmart.folders import Folder
from wearmart.functions.time import month_key
from wearmart.operators.frames import create_empty_df, union_all
from wearmart.periods import ALL_TIME, HourSet, Period, TimeFilter
from wearmart.rules import Rules
from wearmart.schemas import HOURLY_KEY, LONG, DEVICE_KEY, TEXT, required_fields
from wearmart.scratch import materialize
from wearmart.session import can_broadcast
from wearmart.sources.revisions import RevisionLog
from wearmart.sources.tables import COMPLETE_MARKER, Table, partition_number
from wearmart.sources.time_table import PARTITION_LEVELS, TimePartitionedTable

# Session config for the bucket count of new editions. Aim for a few files per bucket per month.
USER_BUCKETS = "spark.wearmart.userBuckets"
_DEFAULT_BUCKETS = "16"

# Maximum number of users to look up with an IN filter, which allows data skipping in the scan.
_MAX_LISTED_USERS = 256

_VERSIONS_DIR = "_editions"
_TIME_COLUMN = "period_start"
_SORT_COLUMNS = [*DEVICE_KEY, _TIME_COLUMN]
_OPEN = "open"
_USER_COUNTS_SCHEMA = StructType(required_fields(user_id=TEXT, count=LONG))


class HourlyTable:
    """A table with one row per hour and device key, built using the given ``rules``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, rules: Rules = Rules()
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = schema
        self.rules = rules
        self._before_editions = _Edition(self, self.path, ALL_TIME, buckets=0)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.folder.has("")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._before_editions.hours.create()

    def read(
        self, time_filter: TimeFilter = ALL_TIME, users: Collection[str] | None = None
    ) -> DataFrame:
        """Read rows whose ``period_start`` matches ``time_filter``, optionally only for ``users``."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        dfs = [edition.read(span, users) for edition, span in self._spans(time_filter)]
        df = union_all(*dfs) if dfs else create_empty_df(self.spark, self.schema)
        return df if users is None else df.filter(col("user_id").isin(list(users)))

    def read_users(
        self, users: DataFrame, time_filter: TimeFilter = ALL_TIME
    ) -> DataFrame:
        """Read rows for ``users``, with bucket pruning for small sets and a semi join for large ones."""
        users = users.select("user_id").distinct()
        user_ids = [row.user_id for row in users.take(_MAX_LISTED_USERS + 1)]
        if len(user_ids) <= _MAX_LISTED_USERS:
            return self.read(time_filter, user_ids)
        return self.read(time_filter).join(
            materialize(users, "users"), "user_id", "left_semi"
        )

    def read_pairs(self, devices_df: DataFrame) -> DataFrame:
        """Inner join the table to a materialized DataFrame with one row per device key."""
        # Prefiltering by many users would add a shuffle that is skewed by large accounts.
        is_small = can_broadcast(devices_df) or devices_df.count() <= _MAX_LISTED_USERS
        return (self.read_users(devices_df) if is_small else self.read()).join(
            devices_df, DEVICE_KEY
        )

    def replace(
        self, df: DataFrame, time_filter: TimeFilter = ALL_TIME, shuffle: bool = True
    ) -> None:
        """Overwrite the whole hours in ``time_filter``, clearing any that have no rows in ``df``.

        Rows outside the filter are ignored. Whole-month overwrites are atomic.
        """
        self.create()
        if time_filter.is_whole_months:
            self._add_edition(df.filter(time_filter.holds(_TIME_COLUMN)), time_filter)
        else:
            for edition, span, source_df in self._spans_to_write(df, time_filter):
                edition.hours.replace(source_df, span, shuffle)
                edition.leave_to_hour_folders(span)

    def clear(self, time_filter: TimeFilter) -> None:
        """Delete all rows for the whole hours in ``time_filter``."""
        for edition, span in self._spans(time_filter):
            edition.hours.clear(span)
            edition.leave_to_hour_folders(span)

    def revise(
        self, df: DataFrame, time_filter: TimeFilter, shuffle: bool = True
    ) -> None:
        """Upsert rows by appending to the revision log, without rewriting existing files.

        ``shuffle`` can be disabled for evenly partitioned input; each task adds a file per month.
        """
        self.create()
        for edition, span, source_df in self._spans_to_write(df, time_filter):
            edition.revisions.add(source_df.filter(span.holds(_TIME_COLUMN)), shuffle)

    def revised_hours(self) -> HourSet:
        """Return the hours that have active revisions."""
        revision_dfs = [create_empty_df(self.spark, self.schema)]
        revision_dfs += [
            edition.revisions.latest(span) for edition, span in self._spans(ALL_TIME)
        ]
        return HourSet.of(
            union_all(*(df for df in revision_dfs if df is not None)), _TIME_COLUMN
        )

    def settle(self) -> HourSet:
        """Compact revisions into hourly partitions to avoid merge-on-read; return those hours."""
        hours = self.revised_hours()
        self.replace(self.read(hours), hours)
        return hours

    def stored_tables(self) -> list[Table]:
        """Return all underlying tables with partitions on disk, including superseded ones."""
        editions = [
            self._before_editions,
            *map(self._edition, self.folder.names(_VERSIONS_DIR)),
        ]
        layers = [layer for edition in editions for layer in edition.parts()]
        return [
            layer
            for layer in layers
            if any("=" in name for name in layer.folder.names())
        ]

    def count_located(
        self, users: DataFrame, matches_by_path: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return partial ``count`` values that sum to each user's current row count.

        ``matches_by_path`` holds the :meth:`Table.locate` result for each of :meth:`stored_tables`.
        """
        spans = self._spans(ALL_TIME)
        return union_all(
            *(
                edition.count_located(span, users, matches_by_path)
                for edition, span in spans
            )
        )

    def _spans(self, time_filter: TimeFilter) -> list[tuple["_Edition", TimeFilter]]:
        """Split the filter into spans, each paired with the latest committed edition covering it."""
        newest_first = sorted(self.folder.names(_VERSIONS_DIR), reverse=True)
        committed = (
            n
            for n in newest_first
            if self.folder.has(f"{_VERSIONS_DIR}/{n}/{COMPLETE_MARKER}")
        )
        spans, remaining = [], [time_filter]
        for edition in [*map(self._edition, committed), self._before_editions]:
            spans += [
                (edition, overlap)
                for span in remaining
                if (overlap := span.during(edition.months))
            ]
            complement = edition.months.outside()
            remaining = [
                overlap
                for span in remaining
                for period in complement
                if (overlap := span.during(period))
            ]
        return spans

    def _spans_to_write(self, df: DataFrame, time_filter: TimeFilter) -> list[tuple]:
        spans = self._spans(time_filter)
        if len(spans) > 1:
            df = materialize(df.filter(time_filter.holds(_TIME_COLUMN)), "hours")
        return [(edition, span, df) for edition, span in spans]

    def _add_edition(self, df: DataFrame, months: Period) -> None:
        edition_numbers = (
            int(name.split("_")[0]) for name in self.folder.names(_VERSIONS_DIR)
        )
        bounds = (
            bound.date() if bound else _OPEN for bound in (months.start, months.end)
        )
        buckets = int(self.spark.conf.get(USER_BUCKETS, _DEFAULT_BUCKETS))
        name_parts = (
            f"{max(edition_numbers, default=0) + 1:09d}",
            *bounds,
            buckets,
            secrets.token_hex(4),
        )
        name = "_".join(map(str, name_parts))
        edition = self._edition(name)
        edition.by_user.append(df)
        edition.hours.create()
        self.folder.make_marker(f"{_VERSIONS_DIR}/{name}/{COMPLETE_MARKER}")

    def _edition(self, name: str) -> "_Edition":
        _, start, end, buckets, _ = name.split("_")
        months = Period.between(
            *(None if bound == _OPEN else bound for bound in (start, end))
        )
        return _Edition(
            self, self.folder.child(f"{_VERSIONS_DIR}/{name}"), months, int(buckets)
        )


class _Edition:
    """A base snapshot of a month range, overridden by hourly partitions and then by revisions."""

    def __init__(
        self, table: HourlyTable, path: str, months: Period, buckets: int
    ) -> None:
        self.months = months
        self._spark = table.spark
        self._schema = table.schema
        self._path = path
        self._buckets = buckets

    @cached_property
    def by_user(self) -> Table:
        """The base snapshot, partitioned by month and user bucket."""
        bucket = crc32("user_id") % self._buckets
        partition_exprs = {
            "period_month": month_key(col(_TIME_COLUMN)),
            "user_bucket": bucket,
        }
        path = f"{self._path}/_layers/by_user"
        return Table(
            self._spark,
            path,
            self._schema,
            partition_exprs,
            _SORT_COLUMNS,
            small_partitions=True,
        )

    @cached_property
    def hours(self) -> TimePartitionedTable:
        """Hourly partitions written after the snapshot. Even an empty one overrides its hour."""
        return TimePartitionedTable(
            self._spark, self._path, self._schema, _TIME_COLUMN, _SORT_COLUMNS
        )

    @cached_property
    def revisions(self) -> RevisionLog:
        """Row-level upserts made since each hour was last overwritten."""
        return RevisionLog(self._spark, f"{self._path}/_layers/revisions", self._schema)

    def parts(self) -> list[Table]:
        """Return the base snapshot, hourly and revision layers."""
        return [self.by_user, self.hours, self.revisions]

    def read(self, time_filter: TimeFilter, users: Collection[str] | None) -> DataFrame:
        """Merge the layers into the current rows, pruning buckets by ``users`` if given."""
        df = self.hours.read(time_filter)
        if partitions := self._bucket_folders(time_filter, users):
            overwritten_hours = HourSet(
                tuple(
                    map(
                        _parse_partition_hour, self.hours.stored_partitions(time_filter)
                    )
                )
            )
            base_df = self.by_user.scan(partitions).filter(
                time_filter.may_hold(_TIME_COLUMN) & time_filter.holds(_TIME_COLUMN)
            )
            df = df.union(
                base_df.filter(~overwritten_hours.holds(_TIME_COLUMN)).select(
                    self._schema.names
                )
            )
        return self.revisions.laid_over(df, time_filter)

    def count_located(
        self, months: Period, users: DataFrame, matches_by_path: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Count the users' current rows, rescanning only if the layers may overlap."""
        base_months = set(self._stored_months(months))
        hourly_months = {
            partition_number(hour) // 10_000
            for hour in self.hours.stored_partitions(months)
        }
        if base_months & hourly_months or self.revisions.latest(months) is not None:
            return (
                self.read(months, None)
                .groupBy("user_id")
                .count()
                .join(users, "user_id")
            )
        count_dfs = [create_empty_df(self._spark, _USER_COUNTS_SCHEMA)]
        for layer, layer_months in (
            (self.by_user, base_months),
            (self.hours, hourly_months),
        ):
            if layer_months:
                current_df = matches_by_path[layer.path].filter(
                    col("period_month").isin(layer_months)
                )
                count_dfs.append(current_df.select(_USER_COUNTS_SCHEMA.names))
        return union_all(*count_dfs)

    def leave_to_hour_folders(self, time_filter: TimeFilter) -> None:
        """Make the hourly layer authoritative for ``time_filter``, including hours with no rows."""
        existing_hours = set(
            map(partition_number, self.hours.stored_partitions(time_filter))
        )
        for month in self._stored_months(time_filter):
            days = range(1, monthrange(*divmod(month, 100))[1] + 1)
            hours = [
                (month * 100 + day) * 100 + hour for day in days for hour in range(24)
            ]
            for hour in (
                time_filter.overlapped(hours, PARTITION_LEVELS["hour"].of_time)
                - existing_hours
            ):
                day = hour // 100
                self.hours.folder.make_folder(
                    f"period_month={month}/period_day={day}/period_hour={hour}"
                )
        self.revisions.cancel(time_filter)

    def _stored_months(self, time_filter: TimeFilter) -> list[int]:
        names = self.by_user.folder.names() if self._buckets else []
        months = [
            partition_number(name) for name in names if name.startswith("period_month=")
        ]
        return sorted(time_filter.overlapped(months, PARTITION_LEVELS["month"].of_time))

    def _bucket_folders(
        self, time_filter: TimeFilter, users: Collection[str] | None
    ) -> list[str]:
        month_dirs = [
            f"period_month={month}" for month in self._stored_months(time_filter)
        ]
        if users is None or not month_dirs:
            return month_dirs
        bucket_dirs = {
            f"user_bucket={zlib.crc32(user.encode()) % self._buckets}" for user in users
        }
        entries = (
            (month, name)
            for month in month_dirs
            for name in self.by_user.folder.names(month)
        )
        return [f"{month}/{name}" for month, name in entries if name in bucket_dirs]


def _parse_partition_hour(partition: str) -> datetime:
    return datetime.strptime(f"{partition_number(partition):010d}", "%Y%m%d%H")
