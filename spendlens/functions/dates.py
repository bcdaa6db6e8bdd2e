"""Helpers for dates, periods and the Monday-start and Sunday-start weeks used in reports."""

import datetime as dt
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    next_day,
    trunc,
    unix_date,
    when,
)

from spendlens.functions.sql_text import quote_name

DateLike = dt.date | str

GRAINS = ("day", "week", "month", "quarter", "year")

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: DateLike) -> dt.date:
    """Convert a date or strict ``yyyy-MM-dd`` string to a date; otherwise raise ``ValueError``."""
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(_ISO_DATE, value):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real date: {error}") from None


def parse_date_column(text_col: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd``, returning null for invalid values."""
    text = col(text_col)
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def truncate_to_date(date_col: str) -> Column:
    """Cast a date or timestamp column to date, so that ranges include their whole last day."""
    return col(date_col).cast("date")


def in_range(
    date_col: str, since: DateLike | None = None, before: DateLike | None = None
) -> Column:
    """Check whether a date is in ``[since, before)``; ``None`` leaves that side unbounded."""
    predicate = lit(True)
    if since is not None:
        predicate &= truncate_to_date(date_col) >= date_literal(since)
    if before is not None:
        predicate &= truncate_to_date(date_col) < date_literal(before)
    return predicate


def date_literal(value: DateLike) -> Column:
    """Return a date literal that is independent of the time zone and the JVM calendar."""
    return expr(f"DATE '{parse_date(value).isoformat()}'")


def period_start(date_col: str, grain: str) -> Column:
    """Truncate to the start of the calendar day, week (Monday), month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, got {grain!r}")
    return truncate_to_date(date_col) if grain == "day" else trunc(date_col, grain)


def week_start(date_col: str = "ir_date") -> Column:
    """Return the Monday on or before the date. Cohorts and trends use Monday-start weeks."""
    return period_start(date_col, "week").alias("week_start")


def week_end(date_col: str = "ir_date") -> Column:
    """Return the first Sunday strictly after the date. Weekly metrics run Sunday to Saturday."""
    return next_day(date_col, "sunday").alias("week_enddate")


def in_days(date_col: str, epoch_days: Collection[int]) -> Column:
    """Check whether a date is one of ``epoch_days``. Supports predicate pushdown."""
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in epoch_days)
    return (
        expr(f"{quote_name(date_col)} IN ({dates_sql})") if epoch_days else lit(False)
    )


def in_weeks(date_col: str, week_ends: Collection[int]) -> Column:
    """Check whether a date's ``week_end`` is in ``week_ends``, given as days since the Unix epoch.

    An explicit range filter on the outer bounds is added because it can be pushed down to the scan.
    """
    if not week_ends:
        return lit(False)
    start = date_from_unix_date(lit(min(week_ends) - 7))
    end = date_from_unix_date(lit(max(week_ends) - 1))
    return truncate_to_date(date_col).between(start, end) & unix_date(
        week_end(date_col)
    ).isin(*week_ends)


def week_number(date_col: str = "ir_date") -> Column:
    """Number Monday-start weeks consecutively, offset because 1970-01-01 was a Thursday."""
    return floor((unix_date(truncate_to_date(date_col)) + 3) / 7).cast("int")


@dataclass(frozen=True)
class Period:
    """An inclusive date range, which is empty if ``end`` precedes ``start``."""

    start: DateLike
    end: DateLike

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", parse_date(self.start))
        object.__setattr__(self, "end", parse_date(self.end))

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return max((self.end - self.start).days + 1, 0)

    def holds(self, date_col: str = "ir_date") -> Column:
        """Check whether a row's date falls within the period."""
        return truncate_to_date(date_col).between(
            date_literal(self.start), date_literal(self.end)
        )


@dataclass(frozen=True)
class Periods:
    """A baseline period (``good``) and a suspected drop-off period (``bad``), in either order.

    Overlapping days count as good, and days between the periods belong to neither.
    """

    good: Period
    bad: Period

    def __str__(self) -> str:
        return f"{self.good},{self.bad}"

    @property
    def span(self) -> Period:
        """The period from the earlier start to the later end."""
        return Period(
            min(self.good.start, self.bad.start), max(self.good.end, self.bad.end)
        )

    @property
    def longest(self) -> int:
        """The number of days in the longer period."""
        return max(self.good.days, self.bad.days)

    def holds(self, date_col: str = "ir_date") -> Column:
        """Check whether a row's date falls within either period. Supports predicate pushdown."""
        return self.good.holds(date_col) | self.bad.holds(date_col)

    def is_good(self, date_col: str = "ir_date") -> Column:
        """Return true for dates in the good period, false in the bad period and null otherwise."""
        return when(self.good.holds(date_col), True).when(
            self.bad.holds(date_col), False
        )
