"""Customer activity metrics for the good and bad periods, and drop-off predicates."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count_if,
    lit,
    pmod,
    size,
    try_divide,
    when,
)

from spendlens.functions.dates import week_number
from spendlens.functions.measures import zero_if_null

# A range of this many days spans at most 64 Monday-start weeks, one per bit of a bigint.
BITMASK_DAYS = 63 * 7 + 1


class Activity(NamedTuple):
    """Per-period counts of transactions and active Monday-start weeks, as columns or aggregates."""

    txns_good: Column
    txns_bad: Column
    weeks_good: Column
    weeks_bad: Column

    @classmethod
    def aggregate(
        cls, is_good: Column, max_days: int, date_col: str = "ir_date"
    ) -> "Activity":
        """Build aggregates over rows where ``is_good`` is true (good) or false (bad), not null.

        ``max_days`` is the number of days in the longer period.
        """
        week, is_bad = week_number(date_col), ~is_good
        return cls(
            count_if(is_good),
            count_if(is_bad),
            count_distinct_weeks(when(is_good, week), max_days),
            count_distinct_weeks(when(is_bad, week), max_days),
        )

    @classmethod
    def columns(cls, prefix: str = "") -> "Activity":
        """Reference the four metric columns of an already aggregated DataFrame."""
        return cls(*(col(prefix + name) for name in cls._fields))

    def named(self, prefix: str = "") -> list[Column]:
        """Return the four metrics aliased to their field names, with an optional prefix."""
        return [metric.alias(prefix + name) for name, metric in zip(self._fields, self)]


def count_distinct_weeks(week: Column, span_days: int) -> Column:
    """Return the exact count of distinct weeks, which must fall within a range of ``span_days``.

    Unlike ``count_distinct``, this avoids a second shuffle and supports streaming. Per-group state
    is one bit per week or, for long periods, a set bounded by the number of weeks in the period.
    """
    if span_days > BITMASK_DAYS:
        return size(collect_set(week)).cast("bigint")
    return count_weeks_in_bitmask(week_bit(week))


def week_bit(week: Column) -> Column:
    """Encode the week as a single bit of a bigint, unique within any ``BITMASK_DAYS`` range."""
    return call_function("shiftleft", lit(1).cast("bigint"), pmod(week, lit(64)))


def count_weeks_in_bitmask(bitmask: Column) -> Column:
    """Return an aggregate that counts the weeks whose bit is set in any row."""
    return zero_if_null(bit_count(bit_or(bitmask))).cast("bigint")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for identifying power users and detecting their drop-off.

    ``min_txns`` applies to both periods combined. ``max_txn_ratio`` is exclusive and
    ``max_week_ratio`` is inclusive. Neither is normalized by period length. Pass a column instead
    of a number for a per-row threshold.
    """

    min_txns: int | Column = 5
    max_txn_ratio: float | Column = 0.1
    max_week_ratio: float | Column = 0.33

    def power_user(self, activity: Activity) -> Column:
        """Check for good-period activity and at least ``min_txns`` transactions overall."""
        return (activity.txns_good > 0) & (
            activity.txns_good + activity.txns_bad >= self.min_txns
        )

    def went_quiet(self, activity: Activity) -> Column:
        """Check that both bad-to-good ratios are within bounds; null without good-period rows."""
        few_txns = (
            try_divide(activity.txns_bad, activity.txns_good) < self.max_txn_ratio
        )
        few_weeks = (
            try_divide(activity.weeks_bad, activity.weeks_good) <= self.max_week_ratio
        )
        return few_txns & few_weeks

    def dropped(self, activity: Activity) -> Column:
        """Check whether the customer is a power user whose activity dropped off."""
        return self.power_user(activity) & self.went_quiet(activity)
