"""Jobs that prepare, validate and aggregate the transaction panel."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from spendlens.functions.dates import in_range, week_end
from spendlens.functions.measures import dollars
from spendlens.functions.text import is_blank
from spendlens.operators import loyalty, metrics, quality, series, sketches
from spendlens.operators.capture import filter_by_types, filter_tagged
from spendlens.plans.panel import LatestPanel, run_quality_gate, store_prepared
from spendlens.plans.weekly import WeeklyMetrics
from spendlens.queries.defaults import AUDIT_START
from spendlens.sources.tables import read_with_stored_schema, read_table
from spendlens.sources.workspace import Workspace


def prepare_panel(
    spark: SparkSession,
    data_dir: str,
    start: str = AUDIT_START,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write the cleaned panel partitioned by month, and summarize each partition."""
    panel = read_table(spark, data_dir, "panel_txns")
    stored = store_prepared(panel, workspace or Workspace.scratch(spark), start)
    return stored.groupBy("month_start").agg(
        count("*").alias("transactions"),
        dollars().alias("dollars"),
        count_distinct("description").alias("descriptions"),
        count_if(is_blank("description")).alias("blank_descriptions"),
    )


def panel_quality_gate(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine rows with missing or invalid fields, and count validation failures by cobrand."""
    panel = read_with_stored_schema(spark, data_dir, "panel_txns")
    return run_quality_gate(panel, workspace or Workspace.scratch(spark))


def panel_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    since: str | None = None,
    load_starts: Sequence[str] = ("2023-01-01", "2023-07-01"),
    replays: Sequence[int] = (2,),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert the panel in batches into a table holding the latest record per transaction.

    Rows loaded on or after ``since`` are split into batches at each date in ``load_starts``.
    The batches listed in ``replays`` (1-based) are merged again to simulate redelivery.
    """
    if not all(1 <= batch_num <= len(load_starts) + 1 for batch_num in replays):
        raise ValueError(
            f"cannot replay {list(replays)} among {len(load_starts) + 1} loads"
        )
    panel = read_table(spark, data_dir, "panel_txns").where(
        in_range("loaded_at", since)
    )
    bounds = pairwise([None, *load_starts, None])
    batches = [panel.where(in_range("loaded_at", start, end)) for start, end in bounds]
    latest = LatestPanel(workspace or Workspace.scratch(spark))
    for batch in [*batches, *(batches[batch_num - 1] for batch_num in replays)]:
        latest.merge(batch)
    return latest.read()


def weekly_dtu_late_refresh(
    spark: SparkSession,
    data_dir: str,
    published_on: str = "2023-10-01",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Refresh weekly metrics with rows loaded since ``published_on``, and flag restated weeks."""
    panel = read_table(spark, data_dir, "panel_txns")
    weekly = WeeklyMetrics(workspace or Workspace.scratch(spark))
    if not weekly.table.exists():
        weekly.refresh(panel, loaded_before=published_on)
    weekly.refresh(panel, loaded_since=published_on)
    return weekly.restatements(published_on)


def merchant_weekly_dtu(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Compute the six weekly metrics for each tagged merchant, one row per metric."""
    panel = read_table(spark, data_dir, "panel_txns")
    tagged = filter_tagged(filter_by_types(panel.where(in_range("ir_date", start))))
    weekly = metrics.compute_dtu_metrics(tagged, ["merchant", week_end()])
    return metrics.unpivot_metrics(weekly, ["merchant", "week_enddate"])


def period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all transactions, debits and credits by day, week, month, quarter and year."""
    return series.compute_all_series(read_table(spark, data_dir, "panel_txns"))


def constant_panel_growth(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Compute each merchant's year-over-year growth among members active in both periods."""
    return loyalty.steady_growth(read_table(spark, data_dir, "panel_txns"), start)


def merchant_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention for each merchant, to establish its baseline churn."""
    return loyalty.compute_retention_cohorts(read_table(spark, data_dir, "panel_txns"))


def cobrand_feed_gaps(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Find outages in each cobrand's feed, which could be mistaken for customer drop-off."""
    return quality.find_feed_gaps(read_table(spark, data_dir, "panel_txns"), min_days)


def cobrand_arrival_curve(
    spark: SparkSession,
    data_dir: str,
    waits: Sequence[int] = (1, 3, 7, 14, 30, 60, 120),
) -> DataFrame:
    """Measure each cobrand's delivery lag, to determine when a period's data is complete."""
    return quality.compute_arrival_curve(
        read_table(spark, data_dir, "panel_txns"), waits
    )


def approx_merchant_users(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write monthly member sketches per merchant, and estimate distinct users from them alone."""
    monthly = sketches.monthly_user_sketches(read_table(spark, data_dir, "panel_txns"))
    stored = (workspace or Workspace.scratch(spark)).overwrite(
        "monthly_user_sketches", monthly
    )
    return sketches.estimate_users(stored)


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, cap: int = 1500
) -> DataFrame:
    """Estimate the quantiles of each merchant's debit amounts, to evaluate an amount cap."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "panel_txns"), cap
    )


def approx_frequent_descriptions(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate the most frequent descriptions for each cobrand."""
    return sketches.estimate_frequent_descriptions(
        read_table(spark, data_dir, "panel_txns"), share
    )


def approx_member_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the member overlap between each pair of large merchants."""
    return sketches.estimate_member_overlap(read_table(spark, data_dir, "panel_txns"))
