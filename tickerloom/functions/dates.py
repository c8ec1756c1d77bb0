"""Date and time helpers. All timestamps are TIMESTAMP_NTZ, and callers supply the current time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    expr,
    lit,
    make_date,
    month,
    quarter,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from tickerloom.functions.columns import ColumnOrName, as_column

EXCHANGE_ZONE = "America/New_York"
MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59
NANOSECONDS_PER_DAY = 86_400 * 10**9
PERIOD_EXTRACTORS = {
    "year": F.year,
    "quarter": quarter,
    "month": month,
    "week": weekofyear,
}


def clock_literal(moment: date | datetime) -> Column:
    """Build a DATE or TIMESTAMP_NTZ literal. `lit` would shift a datetime by the system zone."""
    if not isinstance(moment, datetime):
        return expr(f"DATE '{moment.isoformat()}'")
    if moment.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {moment}")
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of dates or timestamps. None leaves that side unbounded."""

    start: date | datetime | None = None
    end: date | datetime | None = None

    @classmethod
    def trailing(
        cls, run_time: datetime, days: int, from_midnight: bool = True
    ) -> TimeRange:
        """Return a range starting `days` days before `run_time`, with no upper bound."""
        start = run_time - timedelta(days=days)
        return cls(datetime.combine(start.date(), time.min) if from_midnight else start)

    @classmethod
    def days_back(cls, run_time: datetime, near_days: int, far_days: int) -> TimeRange:
        """Return the range from `far_days` to `near_days` days before `run_time`."""
        if near_days > far_days:
            raise ValueError(f"near_days ({near_days}) exceeds far_days ({far_days})")
        return cls(
            run_time - timedelta(days=far_days), run_time - timedelta(days=near_days)
        )

    def contains(self, column: ColumnOrName) -> Column:
        return self._between(as_column(column), clock_literal)

    def overlaps_year(self, column: ColumnOrName) -> Column:
        return self._between(as_column(column), lambda bound: lit(bound.year))

    def _between(self, value: Column, to_literal: Callable[[date], Column]) -> Column:
        in_range = lit(True)
        if self.start is not None:
            in_range &= value >= to_literal(self.start)
        if self.end is not None:
            in_range &= value <= to_literal(self.end)
        return in_range


ALL_TIME = TimeRange()


def time_to_date(column: ColumnOrName) -> Column:
    return as_column(column).cast("date")


def epoch_to_time(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside the years 1970 to 9999."""
    seconds = as_column(seconds)
    timestamp = clock_literal(datetime(1970, 1, 1)) + seconds * expr(
        "INTERVAL 1 SECOND"
    )
    return when(seconds.between(0, MAX_EPOCH_SECONDS), timestamp)


def year_to_epoch_ns(year: ColumnOrName) -> Column:
    """Return 1 January 00:00 UTC of `year` in epoch nanoseconds."""
    return unix_date(make_date(year, lit(1), lit(1))).cast("long") * NANOSECONDS_PER_DAY


def forecast_date(last_date: ColumnOrName) -> Column:
    """Return the calendar day after `last_date`, without skipping weekends."""
    return date_add(last_date, 1)


def exchange_time_to_utc(column: ColumnOrName, zone: str = EXCHANGE_ZONE) -> Column:
    """Convert a local timestamp in `zone` to UTC.

    Times in the spring DST gap are treated as standard time. Ambiguous times in the autumn
    overlap resolve to the earlier occurrence.
    """
    return convert_timezone(lit(zone), lit("UTC"), column)


def period_start(day: ColumnOrName, grain: str) -> Column:
    """Truncate `day` to the start of its year, quarter, month or ISO week."""
    if grain not in PERIOD_EXTRACTORS:
        raise ValueError(
            f"grain must be one of {', '.join(PERIOD_EXTRACTORS)}, not {grain!r}"
        )
    return trunc(day, grain)


def period_number(day: ColumnOrName, grain: str) -> Column:
    """Extract the year, quarter, month or ISO week number from `day`."""
    return PERIOD_EXTRACTORS[grain](day)
