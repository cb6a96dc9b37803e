"""Time filters for jobs: a contiguous period or an arbitrary set of clock hours."""

from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wearmart.functions.predicates import any_of, isin_longs
from wearmart.functions.time import bucket_start, hour_number_sql, time_literal

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# Timestamps before this come from devices whose clock was reset.
EARLIEST_PLAUSIBLE = datetime(2024, 1, 1)

# Maximum number of time ranges that can be pushed down cheaply to file and database scans.
_MAX_PUSHED_RANGES = 16

# Spark recomputes a derived column for every bound it is compared with. Beyond a few ranges, the
# generated code grows too large for the JVM to compile, and a set lookup is much faster.
_MAX_COMPARED_RANGES = 2

TimestampLike = datetime | str

# Maps a timestamp to a monotonically increasing month, day or hour key.
CalendarKey = Callable[[datetime], int]


def to_utc(moment: TimestampLike) -> datetime:
    """Convert a datetime or ISO string to naive UTC. Values without an offset are assumed UTC.

    Raises ``ValueError`` if the string cannot be parsed.
    """
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


@dataclass(frozen=True)
class Period:
    """The half-open range ``[start, end)`` in UTC. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def between(
        cls, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> Self:
        """Create a period from optional bounds in any time zone."""
        return cls(
            *(None if bound is None else to_utc(bound) for bound in (start, end))
        )

    @classmethod
    def hour(cls, start: TimestampLike) -> Self:
        """Create a one-hour period beginning at ``start``."""
        return cls(to_utc(start), to_utc(start) + HOUR)

    @classmethod
    def days(cls, first_day: date, last_day: date) -> Self:
        """Create a period from ``first_day`` to ``last_day``, inclusive."""
        return cls(
            datetime.combine(first_day, time()),
            datetime.combine(last_day, time()) + DAY,
        )

    @property
    def is_bounded(self) -> bool:
        """Whether both bounds are set."""
        return self.start is not None and self.end is not None

    @property
    def is_whole_hours(self) -> bool:
        """Whether the period is non-empty and aligned to hour boundaries."""
        return self._is_made_of(HOUR)

    @property
    def is_whole_days(self) -> bool:
        """Whether the period is non-empty and aligned to day boundaries."""
        return self._is_made_of(DAY)

    @property
    def is_whole_months(self) -> bool:
        """Whether the period is non-empty and aligned to month boundaries."""
        bounds = filter(None, (self.start, self.end))
        return self.is_whole_days and all(bound.day == 1 for bound in bounds)

    @property
    def is_clock_hour(self) -> bool:
        """Whether the period is exactly one clock hour."""
        return self.is_bounded and self.is_whole_hours and self.end - self.start == HOUR

    def holds(self, column: str) -> Column:
        """Return a predicate matching timestamps in the period. Supports predicate pushdown."""
        ts = col(column)
        from_start = lit(True) if self.start is None else ts >= time_literal(self.start)
        before_end = lit(True) if self.end is None else ts < time_literal(self.end)
        return from_start & before_end

    def may_hold(self, column: str) -> Column:
        """Return a pushdown predicate for data skipping; for a period it is exact."""
        return self.holds(column)

    def overlapped(self, keys: Iterable[int], key_func: CalendarKey) -> set[int]:
        """Return the month, day or hour keys that overlap the period."""
        return {
            key
            for key in keys
            if (self.start is None or key >= key_func(self.start))
            and (self.end is None or key <= key_func(_previous_instant(self.end)))
        }

    def neighbours(self) -> list[datetime]:
        """Return the timestamps immediately before and after the period, where bounded."""
        before = [] if self.start is None else [_previous_instant(self.start)]
        return before if self.end is None else [*before, self.end]

    def during(self, other: Self) -> Self | None:
        """Return the intersection with another period, or ``None`` if they do not overlap."""
        start = max(filter(None, (self.start, other.start)), default=None)
        end = min(filter(None, (self.end, other.end)), default=None)
        return None if start and end and start >= end else type(self)(start, end)

    def outside(self) -> list[Self]:
        """Return the complement: the periods before and after this one, if any."""
        before = [] if self.start is None else [type(self)(end=self.start)]
        return before if self.end is None else [*before, type(self)(start=self.end)]

    def _is_made_of(self, unit: timedelta) -> bool:
        bounds = [bound for bound in (self.start, self.end) if bound is not None]
        is_aligned = not any((bound - EPOCH) % unit for bound in bounds)
        return is_aligned and (not self.is_bounded or self.start < self.end)


ALL_TIME = Period()


@dataclass(frozen=True)
class HourSet:
    """A set of clock hours, stored as start timestamps in ascending order.

    The set is held on the driver so that it can prune scans. Its size is bounded by the calendar
    (under 9,000 hours per year), regardless of data volume.
    """

    starts: tuple[datetime, ...]

    # Hours are always processed individually, even if they cover whole months.
    is_whole_months = False

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Collect the distinct hours of a timestamp column."""
        hour_rows = df.select(bucket_start(column)).distinct().collect()
        return cls(tuple(sorted(row[0] for row in hour_rows)))

    @classmethod
    def of_each(cls, df: DataFrame, *columns: str) -> list[Self]:
        """Collect the distinct hours of each timestamp column in a single pass."""
        unpivoted_df = df.unpivot([], list(columns), "name", "time")
        hour_rows = (
            unpivoted_df.select("name", bucket_start("time")).distinct().collect()
        )
        return [
            cls(tuple(sorted(start for name, start in hour_rows if name == column)))
            for column in columns
        ]

    def __len__(self) -> int:
        return len(self.starts)

    def __sub__(self, other: Self) -> Self:
        return type(self)(tuple(sorted(set(self.starts) - set(other.starts))))

    def holds(self, column: str) -> Column:
        """Return an exact predicate matching timestamps in these hours."""
        if len(self._gaps()) < _MAX_COMPARED_RANGES:
            return self.may_hold(column)
        epoch_hours = ((start - EPOCH) // HOUR for start in self.starts)
        return isin_longs(hour_number_sql(column), epoch_hours)

    def may_hold(self, column: str) -> Column:
        """Return a coarse pushdown predicate: a few covering ranges, split at the widest gaps."""
        gaps_by_width = sorted(self._gaps(), key=lambda gap: gap.end - gap.start)
        ranges = self._ranges_around(gaps_by_width[1 - _MAX_PUSHED_RANGES :])
        return any_of(period.holds(column) for period in ranges)

    def overlapped(self, keys: Iterable[int], key_func: CalendarKey) -> set[int]:
        """Return the month, day or hour keys that overlap these hours."""
        return set(keys) & set(map(key_func, self.starts))

    def neighbours(self) -> list[datetime]:
        """Return the timestamps immediately before and after each contiguous range of hours."""
        return [
            ts
            for period in self._ranges_around(self._gaps())
            for ts in period.neighbours()
        ]

    def during(self, period: Period) -> Self:
        """Return the hours that start within ``period``."""
        low = bisect_left(self.starts, period.start) if period.start else 0
        high = bisect_left(self.starts, period.end) if period.end else len(self)
        return type(self)(self.starts[low:high])

    def span(self) -> Period:
        """Return the period from the first hour through the last. The set must not be empty."""
        (period,) = self._ranges_around([])
        return period

    def _gaps(self) -> list[Period]:
        return [Period(a + HOUR, b) for a, b in pairwise(self.starts) if b - a > HOUR]

    def _ranges_around(self, gaps: list[Period]) -> list[Period]:
        if not self.starts:
            return []
        starts = [self.starts[0], *sorted(gap.end for gap in gaps)]
        # The end of the last hour of year 9999 would overflow datetime, so leave it unbounded.
        last_end = (
            self.starts[-1] + HOUR if self.starts[-1] <= datetime.max - HOUR else None
        )
        ends = [*sorted(gap.start for gap in gaps), last_end]
        return [Period(start, end) for start, end in zip(starts, ends, strict=True)]


TimeFilter = Period | HourSet


def _previous_instant(moment: datetime) -> datetime:
    return moment if moment == datetime.min else moment - timedelta.resolution
