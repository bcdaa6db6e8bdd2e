"""Time series of transaction counts. Periods with no rows are omitted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from spendlens.functions.dates import (
    GRAINS,
    DateLike,
    truncate_to_date,
    in_range,
    period_start,
)
from spendlens.operators.capture import TXN_TYPES, label_by_version, filter_by_types


def count_transactions_per_period(
    txns: DataFrame,
    grain: str = "week",
    debits_only: bool = False,
    credits_only: bool = False,
    keys: Sequence[str] = (),
    date_col: str = "ir_date",
) -> DataFrame:
    """Count rows with a non-null date per ``period_start``, optionally only debits or credits."""
    if debits_only and credits_only:
        raise ValueError("debits_only and credits_only exclude each other")
    if debits_only or credits_only:
        txns = filter_by_types(txns, ["debit" if debits_only else "credit"])
    return (
        txns.where(col(date_col).isNotNull())
        .groupBy(*keys, period_start(date_col, grain).alias("period_start"))
        .agg(count("*").alias("transactions"))
    )


def compute_capture_trend(
    diff: DataFrame,
    grain: str = "week",
    since: DateLike | None = None,
    debits_only: bool = False,
    credits_only: bool = False,
    date_col: str = "ir_date",
) -> DataFrame:
    """Count ``old`` and ``new`` rule matches per period, as two series for charting."""
    matches = label_by_version(diff.where(in_range(date_col, since)), "series")
    return count_transactions_per_period(
        matches, grain, debits_only, credits_only, ["series"], date_col
    )


def compute_all_series(txns: DataFrame, date_col: str = "ir_date") -> DataFrame:
    """Count transactions at every ``grain`` for the scopes ``all``, ``debit`` and ``credit``.

    Rows are counted once by day, and all fifteen series are rolled up from the daily counts.
    """
    known_type = when(col("type").isin(*TXN_TYPES), col("type"))
    daily_counts = (
        txns.where(col(date_col).isNotNull())
        .groupBy(truncate_to_date(date_col).alias("day"), known_type.alias("type"))
        .count()
    )
    periods = [
        struct(
            lit(grain).alias("grain"), period_start("day", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return (
        daily_counts.withColumn("scope", explode(array(lit("all"), "type")))
        .where(col("scope").isNotNull())
        .select("scope", "count", inline(array(*periods)))
        .groupBy("grain", "scope", "period_start")
        .agg(F.sum("count").alias("transactions"))
    )
