"""Jobs that audit a rule change for a single filter."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from spendlens.functions.constants import constant_frame
from spendlens.functions.measures import dollars
from spendlens.functions.rules import Condition, Rule, RuleChange, as_text
from spendlens.operators import capture, descriptions, drafts, metrics, series
from spendlens.operators.capture import TXN_TYPES
from spendlens.plans import audit
from spendlens.queries.defaults import AUDIT_START, AUDITED_FILTER, PANEL_TABLE
from spendlens.sources.reports import read_report
from spendlens.sources.settings import load_filter
from spendlens.sources.tables import read_table
from spendlens.sources.workspace import Workspace, checked_name

# (wide pattern, transaction types, refresh flag) for each ``wide_capture_reuse`` run, in order.
CAPTURE_RUNS = (
    ("BRULVANTO", ["debit"], False),
    ("BRUL ?V", ["debit", "credit"], False),
    ("BRUL ?V", ["debit", "credit"], True),
    ("BRULVANTO ?ON", ["credit"], False),
)


def rule_audit_report(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = AUDIT_START,
    types: Sequence[str] = TXN_TYPES,
    refresh: bool = False,
    report_dir: str | None = None,
    file_format: str = "parquet",
    table: str = PANEL_TABLE,
    text_col: str = "description",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Publish the seven-dataset audit report for a rule change and summarize each dataset."""
    workspace = workspace or Workspace.scratch(spark)
    report_dir = report_dir or workspace.path("reports", checked_name(filter_id))
    rule_change = load_filter(read_table(spark, data_dir, "tag_filters"), filter_id)
    is_default_source = (table, text_col) == (PANEL_TABLE, "description")
    capture_name = (
        filter_id if is_default_source else f"{filter_id}_{_digest(table, text_col)}"
    )
    panel_df = read_table(spark, data_dir, table)
    audit.run_audit(
        panel_df,
        workspace,
        rule_change,
        report_dir,
        start,
        types,
        refresh,
        file_format,
        text_col,
        capture_name,
    )
    return audit.summarize_report(read_report(spark, report_dir))


def sql_rule_audit_report(
    spark: SparkSession,
    data_dir: str,
    name: str = "draft",
    wide: Condition = "description RLIKE 'BRUL ?V'",
    old: Condition = "description RLIKE 'BRUL ?VANTO' AND amount <= 1500",
    new: Condition = "description RLIKE 'BRULVANT' AND description NOT RLIKE 'ARENA'",
    start: str = AUDIT_START,
    types: Sequence[str] = TXN_TYPES,
    refresh: bool = False,
    file_format: str = "parquet",
    table: str = PANEL_TABLE,
    text_col: str = "description",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Publish the audit report for ad hoc SQL conditions not yet saved as a filter.

    The capture name is a hash of its inputs, so only audits with the same candidates reuse it.
    """
    workspace = workspace or Workspace.scratch(spark)
    report_dir = workspace.path("reports", checked_name(name))
    panel_df = read_table(spark, data_dir, table)
    rule_change = RuleChange(name, wide, old, new)
    drafts.require_valid_conditions(panel_df, wide=wide, old=old, new=new)
    capture_name = _digest(table, text_col, as_text(wide, text_col), start)
    audit.run_audit(
        panel_df,
        workspace,
        rule_change,
        report_dir,
        start,
        types,
        refresh,
        file_format,
        text_col,
        capture_name,
    )
    return audit.summarize_report(read_report(spark, report_dir))


def wide_capture_table(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = AUDIT_START,
    types: Sequence[str] = TXN_TYPES,
    refresh: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Materialize a filter's candidate rows and return those of the given transaction types."""
    workspace = workspace or Workspace.scratch(spark)
    wide_rule = load_filter(read_table(spark, data_dir, "tag_filters"), filter_id).wide
    panel_df = read_table(spark, data_dir, "panel_txns")
    wide_capture = audit.get_or_create_capture(
        panel_df, workspace, filter_id, wide_rule, start, types, refresh
    )
    return wide_capture.candidates.drop("loaded_at")


def wide_capture_reuse(
    spark: SparkSession,
    data_dir: str,
    start: str = AUDIT_START,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run a sequence of wide patterns against one capture table and report which rebuilt it."""
    workspace = workspace or Workspace.scratch(spark)
    panel_df = read_table(spark, data_dir, "panel_txns")
    run_results = []
    for run_number, (pattern, types, refresh) in enumerate(CAPTURE_RUNS, start=1):
        wide_rule = Rule([pattern])
        wide_capture = audit.get_or_create_capture(
            panel_df, workspace, "trial", wide_rule, start, types, refresh
        )
        # Collect the totals eagerly, because a later run may overwrite the table.
        candidate_totals = wide_capture.candidates.agg(count("*"), dollars()).first()
        run_results.append(
            [
                run_number,
                wide_capture.rebuilt,
                wide_capture.saved.count(),
                *candidate_totals,
            ]
        )
    return constant_frame(
        spark,
        run_results,
        "run int, rebuilt boolean, saved_rows bigint, selected_rows bigint,"
        " selected_dollars decimal(28,2)",
    )


def capture_set_flags(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = AUDIT_START,
) -> DataFrame:
    """Return the old and new rule results and the five capture set flags for each candidate."""
    flags = [
        capture.in_set(name).alias(name.removesuffix("s"))
        for name in capture.CAPTURE_SETS
    ]
    diff_df = _load_candidate_diff(spark, data_dir, filter_id, start)
    return diff_df.select(
        "txn_id", "amount", "description", "old_rule", "new_rule", *flags
    )


def audit_dtu_comparison(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = AUDIT_START,
) -> DataFrame:
    """Compare weekly metrics under the old and new rules, by transaction type and cobrand."""
    return metrics.weekly_comparison(
        _load_candidate_diff(spark, data_dir, filter_id, start)
    )


def audit_weekly_wide(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = AUDIT_START,
    keep_new_only: bool = False,
) -> DataFrame:
    """Return the old and new metrics in wide format, with one row per week."""
    diff_df = _load_candidate_diff(spark, data_dir, filter_id, start)
    return metrics.compute_weekly_wide(diff_df, keep_new_only=keep_new_only)


def audit_description_metrics(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = AUDIT_START,
) -> DataFrame:
    """Return metrics for the descriptions that the new rule matches, rejects, adds and removes.

    Rows are sorted by descending spend within each capture set.
    """
    metrics_df = descriptions.description_metrics(
        _load_candidate_diff(spark, data_dir, filter_id, start)
    )
    return metrics_df.orderBy("capture_set", desc("dollars"), "description")


def audit_description_pivot(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = AUDIT_START,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Count transactions by description and cobrand for the suggested and possible sets."""
    diff_df = _load_candidate_diff(spark, data_dir, filter_id, start)
    return audit.publish_profiles(
        diff_df, workspace or Workspace.scratch(spark), filter_id
    )


def audit_capture_trend(
    spark: SparkSession,
    data_dir: str,
    filter_id: str = AUDITED_FILTER,
    start: str = "2023-01-01",
    grain: str = "week",
    debits_only: bool = False,
    credits_only: bool = False,
) -> DataFrame:
    """Return a time series of matched transaction counts per rule, for charting the change."""
    diff_df = _load_candidate_diff(spark, data_dir, filter_id, start)
    trend_df = series.compute_capture_trend(
        diff_df, grain, debits_only=debits_only, credits_only=credits_only
    )
    return trend_df.withColumnRenamed("period_start", f"{grain}_start")


def _load_candidate_diff(
    spark: SparkSession, data_dir: str, filter_id: str, start: str
) -> DataFrame:
    rule_change = load_filter(read_table(spark, data_dir, "tag_filters"), filter_id)
    prepared_df = capture.prepare_transactions(
        read_table(spark, data_dir, "panel_txns"), start
    )
    return capture.candidate_diff(prepared_df, rule_change)


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]
