"""Streaming jobs over the input tables.

Each job processes the available files and returns its output table. With a trigger interval such as
``every="5 minutes"`` it keeps running instead. Reusing a workspace resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.dates import Periods
from spendlens.queries.defaults import AUDITED_FILTER, AUDIT_START, PERIODS
from spendlens.sources.settings import load_filter, load_filters
from spendlens.sources.tables import read_table
from spendlens.sources.workspace import Workspace
from spendlens.streaming import jobs
from spendlens.streaming.arrivals import replay_table, choose_state_partitions


def stream_rule_changes(
    spark: SparkSession,
    data_dir: str,
    start: str = AUDIT_START,
    every: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Log each incoming row on which a filter's old and new rules disagree."""
    workspace = workspace or Workspace.scratch(spark)
    filters = load_filters(read_table(spark, data_dir, "tag_filters"))
    stream_df = _read_input_stream(workspace, data_dir, "panel_txns", every)
    return jobs.log_rule_changes(stream_df, workspace, filters, start, every).finish()


def stream_weekly_dtu(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = AUDIT_START,
    every: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Update a filter's weekly totals under its old and new rules on each micro-batch."""
    workspace = workspace or Workspace.scratch(spark)
    tag_filter = load_filter(read_table(spark, data_dir, "tag_filters"), filter_id)
    stream_df = _read_input_stream(workspace, data_dir, "panel_txns", every)
    return jobs.track_weekly_metrics(
        stream_df, workspace, tag_filter, start, every
    ).finish()


def stream_dropoff_cohort(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = PERIODS,
    every: str | None = None,
    state_partitions: int | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Update every merchant's drop-off cohort on each micro-batch."""
    workspace = workspace or Workspace.scratch(spark)
    stream_df = _read_input_stream(workspace, data_dir, "panel_txns", every)
    num_partitions = state_partitions or choose_state_partitions(
        read_table(spark, data_dir, "panel_txns")
    )
    return jobs.track_dropoff_cohorts(
        stream_df, workspace, periods, every=every, state_partitions=num_partitions
    ).finish()


def stream_reconcile_daily(
    spark: SparkSession,
    data_dir: str,
    every: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Update the daily reconciliation of the two tagged tables as either receives new data."""
    workspace = workspace or Workspace.scratch(spark)
    corp_df = _read_input_stream(workspace, data_dir, "corp_tagged", every)
    restaurant_df = _read_input_stream(workspace, data_dir, "restaurant_tagged", every)
    return jobs.track_daily_gaps(
        corp_df, restaurant_df, workspace, every=every
    ).finish()


def stream_dedupe_panel(
    spark: SparkSession,
    data_dir: str,
    every: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Deduplicate the panel transaction stream by dropping identical redeliveries."""
    workspace = workspace or Workspace.scratch(spark)
    stream_df = _read_input_stream(workspace, data_dir, "panel_txns", every)
    return jobs.deduplicate_stream(stream_df, workspace, every).finish()


def _read_input_stream(
    workspace: Workspace, data_dir: str, table: str, every: str | None
) -> DataFrame:
    """Read a table as a stream. A polling job must not size its batches by the initial backlog."""
    return replay_table(workspace, data_dir, table, batches=1 if every else 3)
