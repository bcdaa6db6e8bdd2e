"""Merchant growth and retention metrics that control for panel turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    months_between,
    struct,
    unix_date,
    when,
)

from spendlens.functions.dates import DateLike, date_literal, in_range, period_start
from spendlens.functions.measures import (
    dollars,
    sum_amount_or_zero,
    zero_if_null,
    safe_divide,
)
from spendlens.functions.text import merchant_tag
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin
from spendlens.session import bind_to_session, with_settings

# With many groups, object hash aggregation falls back to a sort that stores each row's key twice.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def steady_growth(txns: DataFrame, start: DateLike) -> DataFrame:
    """Compute monthly year-over-year sales growth per merchant, for all and for steady members.

    Steady members have a transaction in both the month and the same month a year earlier. Results
    run from a year after ``start`` to the panel's last month. Growth is null unless the prior-year
    amount is positive.
    """
    monthly_spend = _aggregate_member_months(txns.where(in_range("ir_date", start)))
    calendar_month_window = Window.partitionBy("unique_mem_id", F.month("month_start"))
    with_active_months = monthly_spend.withColumn(
        "present", collect_set("month_start").over(calendar_month_window)
    )

    def build_period_struct(month_offset: int, comparison_offset: int) -> Column:
        return struct(
            add_months("month_start", month_offset).alias("month_start"),
            lit(month_offset > 0).alias("is_prior"),
            array_contains(
                "present", add_months("month_start", comparison_offset)
            ).alias("is_steady"),
        )

    # Emit each total twice: for its own month, and as the prior-year value 12 months later.
    periods = inline(array(build_period_struct(0, -12), build_period_struct(12, 12)))
    exploded = pin(with_active_months).select(
        "unique_mem_id", "merchant", "amount", periods
    )
    is_prior = col("is_prior")
    is_steady = col("is_steady")
    steady_members = count_distinct(when(is_steady, col("unique_mem_id")))
    current_by_month = exploded.where(~is_prior).groupBy("month_start")
    member_counts = pin(current_by_month.agg(steady_members.alias("steady_members")))
    last_month = member_counts.agg(F.max(unix_date("month_start"))).first()[0]

    sales = (
        exploded.where(isnotnull("merchant") & (unix_date("month_start") <= last_month))
        .where(col("month_start") >= add_months(date_literal(start), 12))
        .groupBy("merchant", "month_start")
        .agg(
            sum_amount_or_zero(where=~is_prior).alias("dollars"),
            sum_amount_or_zero(where=is_prior).alias("prior_dollars"),
            sum_amount_or_zero(where=is_steady & ~is_prior).alias("steady_dollars"),
            sum_amount_or_zero(where=is_steady & is_prior).alias(
                "steady_prior_dollars"
            ),
        )
    )
    return lookup_join(sales, member_counts, ["month_start"], "left").select(
        *sales.columns[:4],
        zero_if_null("steady_members").alias("steady_members"),
        *sales.columns[4:],
        _growth_rate("dollars", "prior_dollars").alias("growth"),
        _growth_rate("steady_dollars", "steady_prior_dollars").alias("steady_growth"),
    )


def compute_retention_cohorts(txns: DataFrame) -> DataFrame:
    """Compute monthly retention per merchant, with cohorts defined by first purchase month.

    ``retention`` is the number of cohort members who bought from the merchant in a month, divided
    by the number who had any transaction in that month.
    """
    distinct_months = collect_set("month_start")
    # Spark merges this grouping with the monthly one, so a task shuffles one row per customer.
    activity = (
        _aggregate_member_months(txns)
        .groupBy("unique_mem_id", "merchant")
        .agg(distinct_months.alias("months"))
    )
    activity = bind_to_session(
        txns.sparkSession, pin(with_settings(activity, _SORT_AGGREGATE_SETTINGS))
    )
    member_months = activity.select(
        "unique_mem_id", explode("months").alias("month_start")
    )
    active_months = member_months.groupBy("unique_mem_id").agg(
        distinct_months.alias("present")
    )
    customers = activity.where(isnotnull("merchant")).withColumnRenamed(
        "months", "buying"
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_counts = (
        customers.join(active_months, "unique_mem_id")
        .withColumn("cohort_month", array_min("buying"))
        .withColumn("month", explode("present"))
        .where(col("month") >= col("cohort_month"))
        .groupBy("merchant", "cohort_month", months_since)
        .agg(
            count("*").alias("present_members"),
            count_if(array_contains("buying", col("month"))).alias("buying_members"),
        )
    )
    # All cohort members are active in the first month, so the maximum is the cohort size.
    cohort_size = F.max("present_members").over(
        Window.partitionBy("merchant", "cohort_month")
    )
    return cohort_counts.select(
        *cohort_counts.columns[:3],
        cohort_size.alias("cohort_size"),
        *cohort_counts.columns[3:],
        safe_divide("buying_members", "present_members").alias("retention"),
    )


def _aggregate_member_months(txns: DataFrame) -> DataFrame:
    """Sum amounts by non-null member and month, and by ``merchant`` (null for non-debit rows)."""
    merchant = when(col("type") == "debit", merchant_tag()).alias("merchant")
    month = period_start("ir_date", "month").alias("month_start")
    valid_txns = txns.dropna(subset=["unique_mem_id", "ir_date"])
    return valid_txns.groupBy("unique_mem_id", month, merchant).agg(
        dollars().alias("amount")
    )


def _growth_rate(current_col: str, prior_col: str) -> Column:
    return when(
        col(prior_col) > 0, safe_divide(col(current_col) - col(prior_col), prior_col)
    )
