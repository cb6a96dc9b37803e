"""Merge-on-read log of row-level upserts to hourly tables."""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from wearmart.functions.time import month_key
from wearmart.operators.frames import latest_per_key, upsert
from wearmart.periods import ALL_TIME, EPOCH, HOUR, HourSet, TimeFilter
from wearmart.schemas import HOURLY_KEY, LONG, DEVICE_KEY, required_fields
from wearmart.session import can_broadcast
from wearmart.sources.tables import Table, partition_number
from wearmart.sources.time_table import PARTITION_LEVELS

_TIME = "period_start"
_NUMBER = "revision_no"
_MONTH = "period_month"

# Tombstone prefixes. They invalidate revisions up to a given number, globally or for one hour.
_RETIRED = "_RETIRED_"
_SUPERSEDED = "_SUPERSEDED_"


class RevisionLog(Table):
    """A log of upserted rows, partitioned by revision number and month.

    A revision may update a few rows in each of thousands of hours, so hours share files. When an
    hour is overwritten, a tombstone invalidates its revisions without rewriting the shared files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        log_schema = StructType(schema.fields + required_fields(revision_no=LONG))
        partition_exprs = {_NUMBER: col(_NUMBER), _MONTH: month_key(col(_TIME))}
        super().__init__(
            spark,
            path,
            log_schema,
            partition_exprs,
            [*DEVICE_KEY, _TIME],
            small_partitions=True,
        )
        self._columns = schema.names

    def add(self, df: DataFrame, shuffle: bool = True) -> None:
        """Append rows as a new revision. Keys must be unique within ``df``."""
        revision_no = (self.greatest(_NUMBER) or 0) + 1
        self.append(df.withColumn(_NUMBER, lit(revision_no).cast("long")), shuffle)

    def latest(self, time_filter: TimeFilter) -> DataFrame | None:
        """Return the latest active revision per key in the filter, or None if no partitions match."""
        if (revisions_df := self._in_force(time_filter)) is None:
            return None
        return self._latest_of(revisions_df)

    def laid_over(self, base_df: DataFrame, time_filter: TimeFilter) -> DataFrame:
        """Merge the latest active revisions in ``time_filter`` into ``base_df``.

        Small revision sets are broadcast. Larger ones are merged in one shuffle by device key, which
        a downstream customer join can reuse. A device key has at most one row per hour and revision.
        """
        if (revisions_df := self._in_force(time_filter)) is None:
            return base_df
        if can_broadcast(revisions_df):
            return upsert(base_df, self._latest_of(revisions_df), HOURLY_KEY)
        revision_window = Window.partitionBy(*DEVICE_KEY, _TIME).orderBy(
            desc_nulls_last(_NUMBER)
        )
        newer_revision_no = F.max(_NUMBER).over(
            revision_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            base_df.unionByName(revisions_df, allowMissingColumns=True)
            .repartition(*DEVICE_KEY)
            .withColumn("replaced_by", newer_revision_no)
            .filter(col("replaced_by").isNull())
            .select(self._columns)
        )

    def cancel(self, time_filter: TimeFilter) -> None:
        """Invalidate existing revisions for the whole hours in ``time_filter``."""
        revisions_df = self._in_force(time_filter)
        revision_no = self.greatest(_NUMBER)
        if revisions_df is None or not (hours := HourSet.of(revisions_df, _TIME)):
            return
        if self._in_force(ALL_TIME).filter(~hours.holds(_TIME)).isEmpty():
            self.folder.make_marker(f"{_RETIRED}{revision_no}")
        else:
            for start in hours.starts:
                self.folder.make_marker(
                    f"{_SUPERSEDED}{revision_no}_{(start - EPOCH) // HOUR}"
                )

    def _latest_of(self, revisions_df: DataFrame) -> DataFrame:
        return latest_per_key(revisions_df, HOURLY_KEY, [_NUMBER]).select(self._columns)

    def _in_force(self, time_filter: TimeFilter) -> DataFrame | None:
        names = self.folder.names()
        max_retired = max(map(int, _extract_suffixes(_RETIRED, names)), default=0)
        active_revisions = (
            n
            for n in map(int, _extract_suffixes(f"{_NUMBER}=", names))
            if n > max_retired
        )
        if not (
            partitions := [
                path for n in active_revisions for path in self._months(n, time_filter)
            ]
        ):
            return None
        df = self.scan(partitions).filter(
            time_filter.may_hold(_TIME) & time_filter.holds(_TIME)
        )
        for revision_no, hours in _superseded_hours(names).items():
            if revision_no > max_retired:
                df = df.filter((col(_NUMBER) > revision_no) | ~hours.holds(_TIME))
        return df.select(self.schema.names)

    def _months(self, revision_no: int, time_filter: TimeFilter) -> list[str]:
        revision_dir = f"{_NUMBER}={revision_no}"
        stored_months = (
            partition_number(name)
            for name in self.folder.names(revision_dir)
            if "=" in name
        )
        months = sorted(
            time_filter.overlapped(stored_months, PARTITION_LEVELS["month"].of_time)
        )
        return [f"{revision_dir}/{_MONTH}={month}" for month in months]


def _superseded_hours(names: list[str]) -> dict[int, HourSet]:
    """Map each tombstoned revision number to the hours where it and earlier ones are superseded."""
    hours_by_revision: dict[int, list[datetime]] = defaultdict(list)
    for suffix in _extract_suffixes(_SUPERSEDED, names):
        revision_no, epoch_hour = map(int, suffix.split("_"))
        hours_by_revision[revision_no].append(EPOCH + epoch_hour * HOUR)
    return {
        revision_no: HourSet(tuple(sorted(hours)))
        for revision_no, hours in hours_by_revision.items()
    }


def _extract_suffixes(prefix: str, names: list[str]) -> list[str]:
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
