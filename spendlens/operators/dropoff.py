"""Frequent customers of a merchant who almost vanish from one period to another."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_distinct,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    months_between,
    sequence,
    size,
    struct,
    trunc,
    upper,
    when,
)

from spendlens.functions.activity import BITMASK_DAYS, Activity, Thresholds, week_bit
from spendlens.functions.columns import ColumnOrName
from spendlens.functions.constants import constant_array, constant_frame
from spendlens.functions.dates import (
    DateLike,
    Period,
    Periods,
    date_literal,
    period_start,
    week_number,
    week_start,
)
from spendlens.functions.measures import dollars, safe_divide, total
from spendlens.functions.rules import MATCH_NOTHING, Condition, as_column
from spendlens.operators.capture import filter_tagged
from spendlens.operators.drafts import filter_by_sql_condition
from spendlens.scaling.joins import left_join_fill_zeros

MEMBER_KEYS = ("unique_mem_id", "cobrand_id")


class MerchantRows(NamedTuple):
    """A merchant's transactions, and whether its ``tag`` or its ``rule`` selected them."""

    rows: DataFrame
    source: str


def select_merchant(
    txns: DataFrame,
    merchant: str | None,
    fallback: Condition | None,
    span: Period,
    where: Condition | None = None,
    date_col: str = "ir_date",
) -> MerchantRows:
    """The rows of the span that carry the merchant's tag, in any case, or else match its rule.

    It is all or nothing: a single tagged row turns the fallback off. Finding out runs one job,
    which stops at the first such row. The rule sees the raw description.
    """
    scoped = txns.where(span.holds(date_col))
    if where is not None:
        scoped = scoped.where(as_column(where))
    if merchant is not None:
        tagged = filter_by_tag(scoped, merchant)
        if not tagged.isEmpty():
            return MerchantRows(tagged, "tag")
    if isinstance(fallback, str):
        return MerchantRows(filter_by_sql_condition(scoped, fallback), "rule")
    rule = MATCH_NOTHING if fallback is None else fallback
    return MerchantRows(scoped.where(as_column(rule)), "rule")


def filter_by_tag(txns: DataFrame, merchant: str) -> DataFrame:
    """The rows whose tag is the merchant, ignoring case but not spaces."""
    return txns.where(upper("primary_merchant_name") == upper(lit(merchant)))


def label_periods(
    txns: DataFrame, periods: Periods, date_col: str = "ir_date"
) -> DataFrame:
    """The rows in either period, with their ``period_type`` and their Monday ``week_start``."""
    label = when(periods.good.holds(date_col), "GOOD_PERIOD").otherwise("BAD_PERIOD")
    inside = txns.where(periods.holds(date_col))
    return inside.select("*", label.alias("period_type"), week_start(date_col))


def compute_period_activity(
    txns: DataFrame,
    periods: Periods,
    keys: Sequence[ColumnOrName],
    date_col: str = "ir_date",
) -> DataFrame:
    """Each group's transactions and distinct weeks in both periods, in a single shuffle."""
    activity = Activity.aggregate(periods.is_good(date_col), periods.longest, date_col)
    return txns.where(periods.holds(date_col)).groupBy(*keys).agg(*activity.named())


def compute_user_period_stats(
    txns: DataFrame,
    periods: Periods,
    keys: Sequence[ColumnOrName] = MEMBER_KEYS,
    date_col: str = "ir_date",
) -> DataFrame:
    """``period_activity`` together with the mean amount (``dpt``) in each period."""
    is_good = col("period_type") == "GOOD_PERIOD"
    means = [
        safe_divide(dollars(where=inside), count(when(inside, col("amount")))).alias(
            name
        )
        for name, inside in (("dpt_good", is_good), ("dpt_bad", ~is_good))
    ]
    activity = Activity.aggregate(is_good, periods.longest, date_col)
    return (
        label_periods(txns, periods, date_col)
        .groupBy(*keys)
        .agg(*activity.named(), *means)
    )


def compute_merchant_activity(txns: DataFrame, periods: Periods) -> DataFrame:
    """``period_activity`` of every member and cobrand at every tagged merchant."""
    return compute_period_activity(
        filter_tagged(txns), periods, ["merchant", *MEMBER_KEYS]
    )


def filter_dropoff_users(
    stats: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """The groups that dropped off."""
    return stats.where(thresholds.dropped(Activity.columns()))


def count_dropoffs(cohort: DataFrame) -> DataFrame:
    """The cohort's size in rows, so that a member who dropped in two cobrands counts twice."""
    return cohort.agg(count("*").alias("cohort_rows"))


def find_dropoff_members(
    txns: DataFrame,
    merchant: str,
    periods: Periods,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """The distinct known members who dropped off a tagged merchant in some cobrand."""
    activity = compute_period_activity(
        filter_by_tag(txns, merchant), periods, MEMBER_KEYS
    )
    cohort = filter_dropoff_users(activity, thresholds)
    return cohort.select("unique_mem_id").dropna().distinct()


def compute_rates_by_cobrand(
    activity: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Each merchant's drop-off rate in each cobrand, beside the rate in its other cobrands.

    A high rate in one cobrand alone points at that source's feed rather than at lost customers.
    """
    rates = _compute_dropoff_rates(activity, ["merchant", "cobrand_id"], thresholds)
    dropped, power_users = (
        F.sum(name).over(Window.partitionBy("merchant"))
        for name in ("dropped", "power_users")
    )
    others_rate = safe_divide(
        dropped - col("dropped"), power_users - col("power_users")
    )
    return rates.withColumns({"merchant_dropped": dropped, "others_rate": others_rate})


def compute_rolling_rates(
    txns: DataFrame,
    first_cut: DateLike,
    last_cut: DateLike,
    good_months: int = 6,
    bad_months: int = 3,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Each merchant's drop-off rate at the start of every month from the first cut's to the last's.

    The months before a cut are its good period, and those from it on its bad one. Rows are tallied
    once, by customer and month, and each cut is read off the customer's short list of tallies, so
    no task holds anything for each customer and cut.
    """
    if min(good_months, bad_months) < 1:
        raise ValueError("each period must have at least one month")
    first, last = (trunc(date_literal(cut), "month") for cut in (first_cut, last_cut))
    earliest = add_months(first, -good_months)
    after = add_months(last, bad_months)
    customer = ["merchant", *MEMBER_KEYS]
    days = 31 * max(good_months, bad_months)
    week = week_number()
    # A period with more weeks than a bigint has bits needs a tally for each week.
    by_week = [week.alias("week")] if days > BITMASK_DAYS else []
    zero = lit(0).cast("bigint")

    def within(since: int, before: int) -> Column:
        start = col("cut") + since
        end = col("cut") + before
        return F.filter(
            "tallies", lambda tally: (tally["month"] >= start) & (tally["month"] < end)
        )

    def rows(period: str) -> Column:
        return aggregate(period, zero, lambda so_far, tally: so_far + tally["rows"])

    def weeks(period: str) -> Column:
        if by_week:
            return size(array_distinct(col(period)["week"])).cast("bigint")
        bits = aggregate(
            period, zero, lambda so_far, tally: so_far.bitwiseOR(tally["weeks"])
        )
        return bit_count(bits).cast("bigint")

    def month_number(month_start: Column) -> Column:
        return months_between(month_start, first).cast("int")

    tallies = (
        filter_tagged(
            txns.where((col("ir_date") >= earliest) & (col("ir_date") < after))
        )
        .groupBy(*customer, period_start("ir_date", "month").alias("month"), *by_week)
        .agg(count("*").alias("rows"), bit_or(week_bit(week)).alias("weeks"))
    )
    tally = struct(*tallies.drop(*customer).columns)
    cuts = sequence(lit(0), month_number(last))
    periods = {"good": within(-good_months, 0), "bad": within(0, bad_months)}
    activity = (
        tallies.withColumn("month", month_number(col("month")))
        .groupBy(*customer)
        .agg(collect_list(tally).alias("tallies"), total("rows").alias("txns"))
        .withColumn("cut", explode(cuts))
        .withColumn("cut_date", add_months(first, "cut"))
        .where(
            col("cut_date").between(first, last) & (col("txns") >= thresholds.min_txns)
        )
        .withColumns(periods)
        .select(
            *customer,
            "cut_date",
            *Activity(*map(rows, periods), *map(weeks, periods)).named()
        )
    )
    return _compute_dropoff_rates(activity, ["merchant", "cut_date"], thresholds)


def evaluate_threshold_grid(
    activity: DataFrame,
    min_txns: Sequence[int],
    max_txn_percents: Sequence[int],
    max_week_percents: Sequence[int],
) -> DataFrame:
    """The size of all cohorts together under every combination of the three thresholds."""
    schema = "min_txns int, max_txn_percent int, max_week_percent int"
    combinations = sorted(set(product(min_txns, max_txn_percents, max_week_percents)))
    grid = constant_frame(activity.sparkSession, combinations, schema)
    loosest = Thresholds(
        min(min_txns), max(max_txn_percents) / 100, max(max_week_percents) / 100
    )
    each = Thresholds(
        col("min_txns"), col("max_txn_percent") / 100, col("max_week_percent") / 100
    )
    candidates = filter_dropoff_users(activity, loosest)
    tried = candidates.select("*", inline(constant_array(combinations, schema)))
    cohorts = filter_dropoff_users(tried, each)
    sizes = cohorts.groupBy(*grid.columns).agg(
        count("*").alias("cohort_rows"),
        count_distinct("unique_mem_id").alias("members"),
        count_distinct("merchant").alias("merchants"),
    )
    return left_join_fill_zeros(grid, sizes)


def _compute_dropoff_rates(
    activity: DataFrame, keys: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    figures = Activity.columns()
    return (
        activity.where(thresholds.power_user(figures))
        .groupBy(*keys)
        .agg(
            count("*").alias("power_users"),
            count_if(thresholds.went_quiet(figures)).alias("dropped"),
        )
        .withColumn("dropoff_rate", safe_divide("dropped", "power_users"))
    )
