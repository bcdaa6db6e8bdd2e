"""Streaming versions of the audit, drop-off test, reconciliation and deduplication jobs.

Rows can arrive months late and must still be counted, so none of these jobs sets a watermark. Each
micro-batch is aggregated before the shuffle, and batch writes are idempotent, so a job restarted
on the same workspace resumes without losing or duplicating rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, unix_date, year

from spendlens.functions.activity import Activity, Thresholds
from spendlens.functions.dates import DateLike, Periods, in_days, week_end, week_number
from spendlens.functions.measures import dollars
from spendlens.functions.rules import RuleChange, TagFilter
from spendlens.operators import capture
from spendlens.operators.dropoff import MEMBER_KEYS, compute_merchant_activity
from spendlens.operators.reconcile import MarkerPatterns, daily_gaps
from spendlens.operators.tagging import compute_rule_diffs
from spendlens.plans.id_blocks import ROWS_PER_BLOCK, id_block, find_existing_rows
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import cached, pin
from spendlens.sources.snapshots import MAX_FOLDERS_PER_PART
from spendlens.sources.workspace import Workspace, checked_name
from spendlens.streaming.arrivals import RunningJob, start, with_state_partitions


def log_rule_changes(
    stream_df: DataFrame,
    workspace: Workspace,
    filters: Sequence[TagFilter],
    since: DateLike | None = None,
    every: str | None = None,
) -> RunningJob:
    """Append rows gained or lost by any filter's new rule to a log. The query is stateless."""
    diffs_df = compute_rule_diffs(
        capture.prepare_transactions(stream_df, since), filters
    )
    changes_df = capture.get_changed_rows(diffs_df).select(
        "filter_id", "change", "txn_id", "ir_date", "amount", "description"
    )
    name = "rule_change_log"
    writer = changes_df.writeStream.format("parquet").option(
        "path", workspace.path(name)
    )
    reader = workspace.spark.read.schema(changes_df.schema)
    return RunningJob(
        start(writer, workspace, name, every),
        lambda: reader.parquet(workspace.path(name)),
    )


def track_weekly_metrics(
    stream_df: DataFrame,
    workspace: Workspace,
    rule_change: RuleChange,
    since: DateLike | None = None,
    every: str | None = None,
) -> RunningJob:
    """Maintain weekly dollars, transactions and exact user counts for a filter's old and new rules.

    A week's set of members is too large for one state entry. Instead, each batch's per-member
    totals are stored partitioned by week, and only the affected weeks are re-aggregated.
    """
    name = f"weekly_metrics_{checked_name(rule_change.filter_id)}"
    keys = ["version", "type", "week_enddate"]
    key_schema = "version string, type string, week_enddate date"
    totals_schema = "dollars decimal(28,2), transactions bigint"
    member_totals_table = workspace.updatable(
        f"{name}_members",
        f"{key_schema}, unique_mem_id string, {totals_schema}",
        week_number("week_enddate"),
    )
    metrics_table = workspace.updatable(
        name, f"{key_schema}, {totals_schema}, users bigint"
    )
    sum_exprs = [
        dollars("dollars").alias("dollars"),
        F.sum("transactions").alias("transactions"),
    ]

    def aggregate_by_member(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "unique_mem_id").agg(*sum_exprs)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_by_member(batch_df)) as batch_totals_df:
            week_ends = (
                batch_totals_df.select(unix_date("week_enddate")).distinct().collect()
            )
            partitions = member_totals_table.parts_of(batch_totals_df)
            member_totals_table.append_batch(batch_totals_df, batch_id)
        is_affected = in_days("week_enddate", [row[0] for row in week_ends])
        affected_df = member_totals_table.read(partitions).where(is_affected)
        totals_df = affected_df.groupBy(*keys).agg(
            *sum_exprs, count_distinct("unique_mem_id").alias("users")
        )
        metrics_table.replace_where(is_affected, totals_df)
        member_totals_table.compact(MAX_FOLDERS_PER_PART, fold=aggregate_by_member)

    diff_df = capture.candidate_diff(
        capture.prepare_transactions(stream_df, since), rule_change
    )
    matched_df = capture.label_by_version(diff_df).select("*", week_end())
    metric_cols = col("amount").alias("dollars"), lit(1).alias("transactions")
    writer = matched_df.select(
        *keys, "unique_mem_id", *metric_cols
    ).writeStream.foreachBatch(write_batch)
    return RunningJob(start(writer, workspace, name, every), metrics_table.read)


def track_dropoff_cohorts(
    stream_df: DataFrame,
    workspace: Workspace,
    periods: Periods,
    thresholds: Thresholds = Thresholds(),
    every: str | None = None,
    state_partitions: int | None = None,
) -> RunningJob:
    """Maintain each merchant's drop-off cohort as customers qualify or late rows disqualify them.

    The state is four integers per customer and merchant; rows outside the periods add no state.
    Each batch appends the power users it updated, and reads use each customer's latest row.
    Periodic compaction keeps only the latest rows of current cohort members.
    """
    name = "dropoff_cohorts"
    keys = ["merchant", *MEMBER_KEYS]
    activity_df = compute_merchant_activity(
        with_state_partitions(stream_df, state_partitions), periods
    )
    changelog = workspace.updatable(name, activity_df.schema.toDDL())

    def get_cohort_members(df: DataFrame) -> DataFrame:
        # Counts never decrease, so the maximum is the latest value.
        latest_df = df.groupBy(*keys).agg(
            *(F.max(field).alias(field) for field in Activity._fields)
        )
        return latest_df.where(thresholds.dropped(Activity.columns()))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even an already written batch: its state commits only if it is consumed.
        changelog.append_batch(pin(batch_df), batch_id)
        changelog.compact(MAX_FOLDERS_PER_PART, fold=get_cohort_members)

    # Power-user status is never lost, so customers filtered out here were never in a cohort.
    power_users_df = activity_df.where(thresholds.power_user(Activity.columns()))
    writer = power_users_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return RunningJob(
        start(writer, workspace, name, every),
        lambda: get_cohort_members(changelog.read()),
    )


def track_daily_gaps(
    corp_df: DataFrame,
    restaurant_df: DataFrame,
    workspace: Workspace,
    markers: MarkerPatterns = MarkerPatterns(),
    every: str | None = None,
    state_partitions: int = 8,
) -> RunningJob:
    """Maintain the daily reconciliation of the two tagged tables, even if either stream lags.

    The state is one row per brand and day, so it stays small regardless of transaction volume.
    """
    name = "daily_gaps"
    gaps_df = with_state_partitions(
        daily_gaps(corp_df, restaurant_df, markers), state_partitions
    )
    table = workspace.updatable(name, gaps_df.schema.toDDL(), year("ir_date"))
    writer = gaps_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, ["merchant", "ir_date"])
    )
    return RunningJob(start(writer, workspace, name, every), table.read)


def deduplicate_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    every: str | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> RunningJob:
    """Append new records, deduplicating on every column except ``loaded_at``.

    A duplicate can arrive arbitrarily late, so streaming state would have to hold the whole panel.
    Instead, each batch is anti-joined against only the stored rows that share its transaction IDs.
    """
    name = "distinct_deliveries"
    records_df = stream_df.drop("loaded_at")
    schema = records_df.schema.toDDL()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_struct = struct(*batch_df.columns).alias("delivery")
        with cached(batch_df.distinct()) as distinct_df:
            partition_expr = id_block(workspace, name, distinct_df, rows_per_block)
            table = workspace.updatable(name, schema, partition_expr, ["txn_id"])
            existing_df = find_existing_rows(distinct_df, table).select(row_struct)
            new_df = lookup_join(
                distinct_df.select(row_struct), existing_df, ["delivery"], "left_anti"
            )
            table.append_batch(new_df.select("delivery.*"), batch_id)
        table.compact(MAX_FOLDERS_PER_PART)

    query = start(
        records_df.writeStream.foreachBatch(write_batch), workspace, name, every
    )
    return RunningJob(query, workspace.updatable(name, schema).read)
