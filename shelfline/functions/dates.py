"""Date ranges and date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    last_day,
    lit,
    sequence,
    transform,
    trunc,
    unix_seconds,
)

from shelfline.functions.measures import column

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"A period cannot end ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def of_event(cls, start: date, duration_days: int) -> Period:
        """Return the period covering `start` plus `duration_days` more days, so a duration of 4 spans five days."""
        return cls(start, start + timedelta(days=duration_days))

    @classmethod
    def ending(cls, end: date, days: int) -> Period:
        """Return the period of `days` days up to and including `end`."""
        return cls(end - timedelta(days=days - 1), end)

    @classmethod
    def after(cls, day: date, days: int) -> Period:
        """Return the period of `days` days immediately after `day`."""
        return cls(day + timedelta(days=1), day + timedelta(days=days))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    def lookback(self, days: int) -> Period:
        """Return the period of `days` days immediately before this one."""
        return Period.ending(self.start - timedelta(days=1), days)

    def with_lookback(self, days: int) -> Period:
        """Return this period extended backwards by `days` days."""
        return Period(self.start - timedelta(days=days), self.end)

    def whole_months(self) -> Period:
        """Return this period expanded to full calendar months."""
        return Period(
            self.start.replace(day=1),
            self.end.replace(day=monthrange(self.end.year, self.end.month)[1]),
        )

    def covers(self, day: Column | str) -> Column:
        """Return a predicate for `day` falling within the period. Supports predicate pushdown to the file scan."""
        return column(day).between(self.start, self.end)

    def each_day(self) -> Column:
        """Explode the period into one row per day."""
        return each_day(lit(self.start), lit(self.end))

    def offset_of(self, day: Column | str) -> Column:
        """Return the number of days from the start of the period to `day`."""
        return datediff(day, lit(self.start))

    def day_at(self, offset: Column | str) -> Column:
        """Return the date `offset` days after the start of the period. Inverse of `offset_of`."""
        return date_add(lit(self.start), column(offset).cast("int"))


def each_day(start: Column | str, end: Column | str) -> Column:
    """Explode into one row per day from `start` to `end`, inclusive."""
    return explode(sequence(start, end))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def explode_month_ends(start: Column | str, end: Column | str) -> Column:
    """Explode into one month-end date per month, from the month of `start` through the month of `end`."""
    months = sequence(month_start(start), month_start(end), expr("interval 1 month"))
    return explode(transform(months, lambda month: last_day(month)))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return trunc(day, "week")


def date_from_epoch(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / _SECONDS_PER_DAY).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_epoch(unix_seconds(timestamp))
