"""Baseline forecasts of each merchant's weekly transaction count, assuming no drop-off.

A forecast is the merchant's exponentially smoothed share of the panel times the panel's recent
weekly volume, so a long history stabilizes small merchants' estimates without bias from panel
growth. Recent weeks dominate when they deviate from that estimate by more than random noise. The
decay half-life is selected by backtesting on the last weeks before the cutoff.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    transform,
    when,
)

from spendlens.functions.dates import DateLike, date_literal, parse_date
from spendlens.functions.measures import zero_if_null, safe_divide, total
from spendlens.operators.capture import filter_tagged
from spendlens.scaling.lineage import pin

RECENT_WEEKS = 8

# Candidate half-lives in weeks. None uses the unweighted mean of the recent weeks and wins ties.
_HALF_LIVES = (None, 2, 4, 8, 16, 32)
# Purchases are bursty, so the variance of a count is several times its mean.
_OVERDISPERSION = 4


class Baseline(NamedTuple):
    """Weekly forecasts and the half-life selected by the backtest."""

    weeks: DataFrame
    half_life: int | None


def weekly_baseline(txns: DataFrame, cutoff: DateLike, horizon: int = 16) -> Baseline:
    """Compute weekly ``actual``, ``recent_mean`` and ``expected`` transactions from ``cutoff`` on.

    The cutoff must be a Monday. ``expected`` uses only rows dated before it, and merchants with no
    such rows are omitted.
    """
    if parse_date(cutoff).weekday() != 0:
        raise ValueError(f"the cut must be a Monday, got {cutoff}")
    week = (
        floor(datediff("ir_date", date_literal(cutoff)) / 7).cast("int").alias("week")
    )
    counts = pin(
        filter_tagged(txns).where(week < horizon).groupBy("merchant", week).count()
    )

    # Sum errors as decimals so that the selected half-life does not depend on row order.
    error_aggs = [
        zero_if_null(
            F.sum(F.abs(col("forecasts")[index] - col("actual")).cast("decimal(28,6)"))
        )
        for index in range(len(_HALF_LIVES))
    ]
    backtest_errors = (
        _build_forecasts(counts, -horizon, horizon).agg(*error_aggs).first()
    )
    best_index = backtest_errors.index(min(backtest_errors))
    forecast_df = _build_forecasts(counts, 0, horizon).select(
        "merchant",
        date_add(date_literal(cutoff), 7 * col("ahead")).alias("week_start"),
        "actual",
        (col("recent") / RECENT_WEEKS).alias("recent_mean"),
        col("forecasts")[best_index].alias("expected"),
    )
    return Baseline(forecast_df, _HALF_LIVES[best_index])


def _build_forecasts(counts: DataFrame, origin: int, horizon: int) -> DataFrame:
    """Return one row per merchant and week from ``origin``, with a forecast for each half-life."""
    age = origin - 1 - col("week")
    recent_count = total("count", where=age.between(0, RECENT_WEEKS - 1))
    smoothed_counts = [
        (
            recent_count
            if half_life is None
            else total(_decay_weight(age, half_life) * col("count"))
        )
        for half_life in _HALF_LIVES
    ]
    panel_recent, *panel_smoothed = counts.agg(recent_count, *smoothed_counts).first()
    baseline_counts = [
        zero_if_null(safe_divide(merchant_total, lit(panel_total)) * panel_recent)
        for merchant_total, panel_total in zip(smoothed_counts, panel_smoothed)
    ]
    actuals = [
        total("count", where=col("week") == origin + step) for step in range(horizon)
    ]
    return (
        counts.groupBy("merchant")
        .agg(
            F.max(age).alias("oldest"),
            recent_count.alias("recent"),
            array(*baseline_counts).alias("usual"),
            array(*actuals).alias("actuals"),
        )
        .where(col("oldest") >= 0)
        .withColumn("forecasts", transform("usual", _estimate_weekly_level))
        .select(
            "merchant",
            "recent",
            "forecasts",
            posexplode("actuals").alias("ahead", "actual"),
        )
    )


def _estimate_weekly_level(usual: Column) -> Column:
    """Estimate the weekly level by shrinking the recent count toward the baseline ``usual``.

    The recent count gets more weight as the residual grows relative to the expected noise.
    """
    residual = col("recent") - usual
    noise_variance = _OVERDISPERSION * greatest(usual, col("recent"))
    recent_weight = zero_if_null(safe_divide(residual**2, residual**2 + noise_variance))
    return (usual + recent_weight * residual) / RECENT_WEEKS


def _decay_weight(age: Column, half_life: int) -> Column:
    """Return a past week's decay weight in integer thousandths, to keep weighted sums exact."""
    return when(age >= 0, F.round(1000 * F.pow(0.5, age / half_life)).cast("bigint"))
