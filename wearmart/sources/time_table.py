"""Time-partitioned tables that support overwriting any set of hours."""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wearmart.folders import Folder
from wearmart.functions.time import day_key, hour_key, month_key
from wearmart.operators.frames import create_empty_df
from wearmart.periods import ALL_TIME, CalendarKey, TimeFilter
from wearmart.sources.tables import Table, partition_number

Grain = Literal["month", "day", "hour"]

_GRAIN_MARKER = "_GRAIN_"


class _PartitionLevel(NamedTuple):
    """Functions that derive one level's partition key from a time column or a Python datetime."""

    of_column: Callable[[Column], Column]
    of_time: CalendarKey


PARTITION_LEVELS: dict[Grain, _PartitionLevel] = {
    "month": _PartitionLevel(month_key, lambda ts: int(f"{ts:%Y%m}")),
    "day": _PartitionLevel(day_key, lambda ts: int(f"{ts:%Y%m%d}")),
    "hour": _PartitionLevel(hour_key, lambda ts: int(f"{ts:%Y%m%d%H}")),
}
GRAINS = list(PARTITION_LEVELS)


class TimePartitionedTable(Table):
    """A table partitioned by month, then by day and hour, down to its ``grain``.

    The grain is the smallest unit a correction must rewrite, so it is hourly except for summary
    and append-only tables. An existing table keeps the grain it was created with.

    Time-filtered operations list only the matching directories, so their cost does not grow
    with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str,
        order: Sequence[str],
        grain: Grain = "hour",
    ) -> None:
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
        folder = Folder(spark, path)
        self.grain = next(
            (
                candidate
                for candidate in GRAINS
                if folder.has(_GRAIN_MARKER + candidate)
            ),
            grain,
        )
        self.time_column = time_column
        grains = GRAINS[: GRAINS.index(self.grain) + 1]
        self._levels = {f"period_{level}": PARTITION_LEVELS[level] for level in grains}
        timestamp = col(time_column).cast("timestamp_ntz")
        partitions = {
            name: level.of_column(timestamp) for name, level in self._levels.items()
        }
        is_hourly = self.grain == "hour"
        super().__init__(
            spark, path, schema, partitions, order, small_partitions=is_hourly
        )

    def create(self) -> None:
        """Create an empty table if it does not exist, and record its grain."""
        if not self.folder.has(_GRAIN_MARKER + self.grain):
            self.folder.make_marker(_GRAIN_MARKER + self.grain)

    def read(self, time_filter: TimeFilter = ALL_TIME) -> DataFrame:
        """Read the rows matching ``time_filter``."""
        paths = self._folders(time_filter, down_to_partitions=False)
        pruned_df = self.scan(paths).filter(time_filter.may_hold(self.time_column))
        return pruned_df.filter(time_filter.holds(self.time_column)).select(
            self.schema.names
        )

    def append_new(
        self, df: DataFrame, key: Sequence[str], time_filter: TimeFilter = ALL_TIME
    ) -> None:
        """Append rows with new keys, checking for existing keys only within ``time_filter``."""
        self.create()
        self.append(df.join(self.read(time_filter), list(key), "left_anti"))

    def replace(
        self, df: DataFrame, time_filter: TimeFilter = ALL_TIME, shuffle: bool = True
    ) -> None:
        """Overwrite the rows matching ``time_filter`` with ``df``, which may be empty.

        Outside the filter, input rows are ignored and existing rows are preserved. If the time
        range has no data yet, which is the usual case, no existing file is modified.
        """
        self.create()
        in_range = time_filter.holds(self.time_column)
        new_df = self._those_within(df, time_filter)
        stale_partitions, boundary_partitions = self._covered_and_cut(time_filter)
        if boundary_partitions:
            stale_partitions += self._partitions_of(
                self.scan(boundary_partitions).filter(in_range)
            )
        if stale_partitions:
            retained_df = (
                self.scan(boundary_partitions)
                .filter(~in_range)
                .select(self.schema.names)
            )
            self._rewrite(stale_partitions, retained_df.union(new_df), shuffle)
        else:
            self.append(new_df, shuffle)

    def clear(self, time_filter: TimeFilter) -> None:
        """Delete the rows matching ``time_filter``."""
        if self.stored_partitions(time_filter):
            self.replace(create_empty_df(self.spark, self.schema), time_filter)

    def stored_partitions(self, time_filter: TimeFilter = ALL_TIME) -> list[str]:
        """Return the sorted paths of the partitions that overlap ``time_filter``."""
        return self._folders(time_filter, down_to_partitions=True)

    def _folders(self, time_filter: TimeFilter, down_to_partitions: bool) -> list[str]:
        """List matching directories, expanding fully covered ones only if ``down_to_partitions``."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        covered_paths, parents, adjacent_times = [], [""], time_filter.neighbours()
        for column, level in self._levels.items():
            children = {
                partition_number(name): f"{parent}/{name}".lstrip("/")
                for parent in parents
                for name in self.folder.names(parent)
                if name.startswith(f"{column}=")
            }
            keys = time_filter.overlapped(children, level.of_time)
            keys_to_expand = (
                keys
                if down_to_partitions
                else keys & set(map(level.of_time, adjacent_times))
            )
            covered_paths += [children[key] for key in sorted(keys - keys_to_expand)]
            parents = [children[key] for key in sorted(keys_to_expand)]
        return covered_paths + parents

    def _those_within(self, df: DataFrame, time_filter: TimeFilter) -> DataFrame:
        return df.filter(time_filter.holds(self.time_column)).select(self.schema.names)

    def _covered_and_cut(self, time_filter: TimeFilter) -> tuple[list[str], list[str]]:
        """Return the existing partitions fully covered by the filter and those partially covered."""
        boundary_keys = set(
            map(PARTITION_LEVELS[self.grain].of_time, time_filter.neighbours())
        )
        partitions = self.stored_partitions(time_filter)
        boundary_partitions = [
            path for path in partitions if partition_number(path) in boundary_keys
        ]
        return sorted(set(partitions) - set(boundary_partitions)), boundary_partitions
