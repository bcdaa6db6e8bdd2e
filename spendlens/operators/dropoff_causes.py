"""Diagnose a cohort's drop-off: panel attrition, spend moving elsewhere, or changed descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    when,
)

from spendlens.functions import matching
from spendlens.functions.activity import Activity, Thresholds
from spendlens.functions.dates import Periods
from spendlens.functions.measures import dollars, sum_amount_or_zero, safe_divide
from spendlens.functions.rules import TagFilter
from spendlens.functions.text import distinct_words, is_tagged, merchant_tag
from spendlens.operators.dropoff import (
    MEMBER_KEYS,
    filter_dropoff_users,
    compute_period_activity,
)
from spendlens.operators.history import filter_by_users
from spendlens.operators.metrics import VERSIONS
from spendlens.scaling.ranking import get_top_n_per_group


def classify_attrition(
    txns: DataFrame, periods: Periods, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Label each merchant's drop-offs with a ``cause`` of ``left_panel`` or ``left_merchant``.

    A customer left the panel if their overall transaction count, including untagged rows, also
    fell below the ratio threshold.
    """
    activity = compute_period_activity(txns, periods, [merchant_tag(), *MEMBER_KEYS])
    # Each window partition has one row per merchant the member visited, not one per transaction.
    member_window = Window.partitionBy(*MEMBER_KEYS)
    member_totals = {
        f"all_{period}": F.sum(f"txns_{period}").over(member_window)
        for period in ("good", "bad")
    }
    left_panel = safe_divide("all_bad", "all_good") < thresholds.max_txn_ratio
    return (
        filter_dropoff_users(activity.withColumns(member_totals), thresholds)
        .where(col("merchant").isNotNull())
        .withColumn("cause", when(left_panel, "left_panel").otherwise("left_merchant"))
    )


def compute_spend_shift(
    txns: DataFrame, members: DataFrame, periods: Periods
) -> DataFrame:
    """Compute the members' total and daily spend per merchant in each period."""
    period_flags = {"good": periods.is_good(), "bad": ~periods.is_good()}
    days = {"good": periods.good.days, "bad": periods.bad.days}
    debits = filter_by_users(
        txns.where(periods.holds() & (col("type") == "debit")), members
    )
    per_member = debits.groupBy(merchant_tag(), "unique_mem_id").agg(
        *(
            dollars(where=flag).alias(f"dollars_{period}")
            for period, flag in period_flags.items()
        ),
        *(
            bool_or(flag).alias(f"seen_{period}")
            for period, flag in period_flags.items()
        ),
    )
    per_merchant = per_member.groupBy("merchant").agg(
        *(
            sum_amount_or_zero(f"dollars_{period}").alias(f"dollars_{period}")
            for period in period_flags
        ),
        *(
            count_if(f"seen_{period}").alias(f"members_{period}")
            for period in period_flags
        ),
    )
    return per_merchant.withColumns(
        {
            f"daily_{period}": safe_divide(f"dollars_{period}", lit(days[period]))
            for period in period_flags
        }
    )


def find_replacement_words(
    txns: DataFrame,
    members: DataFrame,
    periods: Periods,
    top_n: int = 20,
    min_length: int = 5,
) -> DataFrame:
    """Return the most common new words in the members' untagged bad-period rows, per cobrand.

    A word is new to a member if it appears in none of their good-period rows. A new word shared by
    many members is probably the merchant's new spelling.
    """
    is_good = periods.is_good()
    relevant_txns = txns.where(periods.holds() & (is_good | ~is_tagged()))
    word_usage = (
        filter_by_users(relevant_txns, members)
        .withColumn("word", explode(distinct_words(min_length)))
        .groupBy("unique_mem_id", "word", "cobrand_id")
        .agg(bool_or(is_good).alias("known"), count("*").alias("rows"))
    )
    # Each window partition has one row per cobrand in which the member used the word.
    known_in_any_cobrand = bool_or("known").over(
        Window.partitionBy("unique_mem_id", "word")
    )
    new_words = (
        word_usage.withColumn("known", known_in_any_cobrand)
        .where(~col("known"))
        .groupBy("cobrand_id", "word")
        .agg(count("*").alias("members"), F.sum("rows").alias("transactions"))
    )
    sort_cols = [desc("members"), desc("transactions"), "word"]
    ranked = get_top_n_per_group(new_words, ["cobrand_id"], sort_cols, top_n)
    return ranked.select("cobrand_id", "word", "position", "members", "transactions")


def find_changed_words(
    txns: DataFrame,
    periods: Periods,
    min_members: int = 5,
    factor: int = 10,
    min_length: int = 5,
) -> DataFrame:
    """Find words whose member count in a cobrand changes more than ``factor``-fold between periods."""
    is_good = periods.is_good()
    per_member = (
        txns.where(periods.holds() & col("unique_mem_id").isNotNull())
        .withColumn("word", explode(distinct_words(min_length)))
        .groupBy("cobrand_id", "word", "unique_mem_id")
        .agg(
            bool_or(is_good).alias("in_good"),
            bool_or(~is_good).alias("in_bad"),
            F.min("ir_date").alias("first_seen"),
            F.max("ir_date").alias("last_seen"),
        )
    )
    word_stats = per_member.groupBy("cobrand_id", "word").agg(
        count_if("in_good").alias("members_good"),
        count_if("in_bad").alias("members_bad"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    good = col("members_good")
    bad = col("members_bad")
    is_large_change = (good + bad >= min_members) & (
        factor * least(good, bad) < greatest(good, bad)
    )
    change = when(good > bad, "vanished").otherwise("appeared").alias("change")
    return word_stats.where(is_large_change).select(
        "cobrand_id", "word", change, *word_stats.columns[2:]
    )


def compute_rule_recovery(
    prepared: DataFrame,
    filters: Sequence[TagFilter],
    periods: Periods,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count drop-offs under each filter's old and new rule, and how many the new rule recovers.

    A customer is recovered if they dropped off only under the old rule and have more bad-period
    rows under the new one.
    """
    aggregates = []
    for version in VERSIONS:
        is_good = when(col(f"{version}_rule"), periods.is_good())
        aggregates += Activity.aggregate(is_good, periods.longest).named(f"{version}_")
    old = Activity.columns("old_")
    new = Activity.columns("new_")
    dropped_old = thresholds.dropped(old)
    dropped_new = thresholds.dropped(new)
    recovered = dropped_old & ~dropped_new & (new.txns_bad > old.txns_bad)
    return (
        prepared.where(periods.holds())
        .select(*MEMBER_KEYS, "ir_date", inline(matching.evaluate_all_filters(filters)))
        .groupBy("filter_id", *MEMBER_KEYS)
        .agg(*aggregates)
        .where(dropped_old | dropped_new)
        .groupBy("filter_id", "cobrand_id")
        .agg(
            count_if(dropped_old).alias("dropped_old"),
            count_if(dropped_new).alias("dropped_new"),
            count_if(recovered).alias("recovered"),
        )
    )
