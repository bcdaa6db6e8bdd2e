"""Dollars, transactions and users (DTU) metrics, their ratios, and the impact of rule changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    when,
)

from spendlens.functions.columns import ColumnOrName
from spendlens.functions.dates import DateLike, in_range, week_end
from spendlens.functions.measures import AMOUNT_TYPE, dollars, zero_if_null, safe_divide

# Maps each metric's column name to its label in long format.
METRICS = {
    "dollars": "Dollars",
    "transactions": "Transactions",
    "users": "Users",
    "dpt": "DPT",
    "dpu": "DPU",
    "tpu": "TPU",
}

VERSIONS = ("old", "new")


def dtu_aggregates(user_col: str = "unique_mem_id") -> list[Column]:
    """Return aggregate expressions for total amount, row count and exact distinct user count."""
    return [
        dollars().alias("dollars"),
        count("*").alias("transactions"),
        count_distinct(user_col).alias("users"),
    ]


def compute_dtu_metrics(
    txns: DataFrame,
    keys: Sequence[ColumnOrName],
    sort: bool = False,
    prefix: str = "",
    user_col: str = "unique_mem_id",
) -> DataFrame:
    """Compute each group's DTU totals, dollars per transaction, dollars per user and transactions
    per user. ``sort`` orders by dollars descending; ``prefix`` is prepended to the metric names.
    """
    metrics = (
        txns.groupBy(*keys).agg(*dtu_aggregates(user_col)).withColumns(_ratio_columns())
    )
    if sort:
        metrics = metrics.orderBy(desc("dollars"), *metrics.columns[: len(keys)])
    return metrics.withColumnsRenamed({name: prefix + name for name in METRICS})


def unpivot_metrics(
    metrics: DataFrame,
    keys: Sequence[str],
    prefix: str = "",
    value_col: str = "metric_value",
) -> DataFrame:
    """Unpivot the six metrics to one row per group and ``metric_name``, with double values."""
    metric_cols = [
        col(prefix + name).cast("double").alias(label)
        for name, label in METRICS.items()
    ]
    return metrics.unpivot(list(keys), metric_cols, "metric_name", value_col)


def compute_metrics_by_version(
    diff: DataFrame, keys: Sequence[ColumnOrName], user_col: str = "unique_mem_id"
) -> DataFrame:
    """Compute each group's ``old_`` and ``new_`` metrics, null where a rule matches no rows.

    Both versions are computed in one pass. Pre-aggregating by user spreads skewed groups across
    tasks and turns both distinct counts into plain counts.
    """
    user_aggs, group_aggs = [], []
    for version in VERSIONS:
        is_matched = col(f"{version}_rule")
        dollars_col = f"{version}_dollars"
        count_col = f"{version}_transactions"
        user_aggs += [
            dollars(where=is_matched).alias(dollars_col),
            F.sum(when(is_matched, 1)).alias(count_col),
        ]
        is_user = when(col(count_col) > 0, col(user_col).isNotNull().cast("int"))
        group_aggs += [
            dollars(dollars_col).alias(dollars_col),
            F.sum(count_col).alias(count_col),
            F.sum(is_user).alias(f"{version}_users"),
        ]
    user_totals = diff.groupBy(*keys, user_col).agg(*user_aggs)
    active_users = user_totals.where(
        coalesce("old_transactions", "new_transactions").isNotNull()
    )
    key_names = user_totals.columns[: len(keys)]
    metrics = (
        active_users.groupBy(*key_names)
        .agg(*group_aggs)
        .withColumns(_ratio_columns("old_") | _ratio_columns("new_"))
    )
    return metrics.select(
        *key_names, *(f"{version}_{name}" for version in VERSIONS for name in METRICS)
    )


def compare_metrics(
    diff: DataFrame,
    keys: Sequence[ColumnOrName],
    undefined_as_null: bool = False,
    user_col: str = "unique_mem_id",
) -> DataFrame:
    """Compare old and new values per group and metric, with ``pct_delta`` = old/new - 1.

    ``side`` indicates which rules match rows in the group. Null keys never compare equal, so a
    group with a null key gets separate rows for each side. Missing values become 0, as does a delta
    with a zero denominator unless ``undefined_as_null`` is set.
    """
    metrics = compute_metrics_by_version(diff, keys, user_col)
    key_names = metrics.columns[: len(keys)]
    has_old, has_new = (
        col(f"{version}_transactions").isNotNull() for version in VERSIONS
    )
    is_paired = has_old & has_new
    for name in key_names:
        is_paired &= col(name).isNotNull()
    sides = when(is_paired, array(lit("both"))).otherwise(
        array(when(has_old, "old"), when(has_new, "new"))
    )

    def metric_sql(version: str, name: str) -> str:
        value_sql = f"IF(side IN ('both', '{version}'), double({version}_{name}), NULL)"
        return f"coalesce({value_sql}, 0) AS {version}_metric"

    metric_structs = [
        expr(
            f"struct('{label}' AS metric_name, {metric_sql('old', name)}, {metric_sql('new', name)})"
        )
        for name, label in METRICS.items()
    ]
    delta = F.round(safe_divide("old_metric", "new_metric") - 1, 4)
    return (
        metrics.withColumn("side", explode(sides))
        .where(col("side").isNotNull())
        .select(*key_names, "side", inline(array(*metric_structs)))
        .select(*key_names, "metric_name", "side", "old_metric", "new_metric")
        .withColumn("pct_delta", delta if undefined_as_null else zero_if_null(delta))
    )


def weekly_comparison(
    diff: DataFrame, date_col: str = "ir_date", user_col: str = "unique_mem_id"
) -> DataFrame:
    """Run ``compare_metrics`` by type, cobrand and week, ordered by cobrand and week."""
    comparison = compare_metrics(
        diff, ["type", "cobrand_id", week_end(date_col)], user_col=user_col
    )
    return comparison.orderBy(
        "cobrand_id", "week_enddate", "type", "metric_name", "side"
    )


def compute_weekly_wide(
    diff: DataFrame,
    keys: Sequence[str] = ("type", "cobrand_id"),
    since: DateLike | None = None,
    keep_new_only: bool = False,
) -> DataFrame:
    """Compute the old and new metrics by ``keys`` and week, then sum them to one row per week.

    Ratios are summed too, and a user in two groups counts twice; use ``compute_weekly_impact`` for
    true weekly totals. Weeks matched only by the new rule are dropped unless ``keep_new_only``.
    """
    metrics = compute_metrics_by_version(diff, [*keys, week_end()])
    agg_exprs = [
        F.sum(f"{v}_{name}").alias(f"{v}_{name}") for v in VERSIONS for name in METRICS
    ]
    weekly_totals = (
        metrics.where(in_range("week_enddate", since))
        .groupBy("week_enddate")
        .agg(*agg_exprs)
        .withColumns(
            {f"{v}_dollars": col(f"{v}_dollars").cast(AMOUNT_TYPE) for v in VERSIONS}
        )
    )
    return (
        weekly_totals
        if keep_new_only
        else weekly_totals.where(col("old_transactions").isNotNull())
    )


def compute_weekly_impact(diff: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute true weekly totals for both rules, with ``dollars_delta`` = (old - new) / new."""
    total_cols = [
        f"{v}_{name}" for name in ("dollars", "transactions", "users") for v in VERSIONS
    ]
    weekly_totals = compute_metrics_by_version(diff, [*keys, week_end()]).select(
        *keys, "week_enddate", *(zero_if_null(name).alias(name) for name in total_cols)
    )
    dollar_difference = col("old_dollars") - col("new_dollars")
    return weekly_totals.withColumn(
        "dollars_delta", safe_divide(dollar_difference, "new_dollars")
    )


def _ratio_columns(prefix: str = "") -> dict[str, Column]:
    dollars_col, count_col, users_col = (
        prefix + name for name in ("dollars", "transactions", "users")
    )
    return {
        f"{prefix}dpt": safe_divide(dollars_col, count_col),
        f"{prefix}dpu": safe_divide(dollars_col, users_col),
        f"{prefix}tpu": safe_divide(count_col, users_col),
    }
