"""Jobs that apply, audit and deploy all tag filters."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.rules import TagFilter
from spendlens.operators import descriptions, drafts, metrics, rule_checks, tagging
from spendlens.operators.capture import prepare_transactions
from spendlens.plans import retag
from spendlens.queries.defaults import AUDIT_START
from spendlens.sources.reports import read_csv_export, write_csv_export
from spendlens.sources.settings import load_filters
from spendlens.sources.tables import read_repartitioned, read_table, table_version
from spendlens.sources.workspace import Workspace


def tag_panel_all_filters(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the transactions that match the new rules to the ``tagged_panel`` table."""
    workspace = workspace or Workspace.scratch(spark)
    tagged = tagging.tag_transactions(
        _read_prepared_panel(spark, data_dir, None), _read_filters(spark, data_dir)
    )
    saved = workspace.overwrite("tagged_panel", tagged)
    return saved.select("txn_id", "ir_date", "amount", "description", "filter_ids")


def audit_all_filters(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Summarize the impact of every filter's pending rule change in a single scan."""
    filters = _read_filters(spark, data_dir)
    diffs = tagging.compute_rule_diffs(
        _read_prepared_panel(spark, data_dir, start), filters
    )
    return tagging.summarize_changes(diffs, filters)


def audit_weekly_impact(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Compute each filter's exact weekly totals under its old and new rules."""
    diffs = tagging.compute_rule_diffs(
        _read_prepared_panel(spark, data_dir, start), _read_filters(spark, data_dir)
    )
    return metrics.compute_weekly_impact(diffs, ["filter_id"])


def audit_member_impact(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Count the members that each filter's rule change would add or remove entirely."""
    diffs = tagging.compute_rule_diffs(
        _read_prepared_panel(spark, data_dir, start), _read_filters(spark, data_dir)
    )
    return tagging.compute_member_impact(diffs)


def audit_review_sample(
    spark: SparkSession,
    data_dir: str,
    start: str = AUDIT_START,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of each filter's added and removed transactions."""
    diffs = tagging.compute_rule_diffs(
        _read_prepared_panel(spark, data_dir, start), _read_filters(spark, data_dir)
    )
    return descriptions.sample_for_review(diffs, size, seed)


def audit_csv_export(
    spark: SparkSession,
    data_dir: str,
    start: str = AUDIT_START,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Export each filter's changed descriptions as CSV for spreadsheets, and read them back."""
    export_dir = (workspace or Workspace.scratch(spark)).path(
        "exports", "changed_descriptions"
    )
    filters = _read_filters(spark, data_dir)
    diffs = tagging.compute_rule_diffs(
        _read_prepared_panel(spark, data_dir, start), filters
    )
    rules = {
        f.filter_id: {"old_rule": f.old.sql(), "new_rule": f.new.sql()} for f in filters
    }
    write_csv_export(
        export_dir, descriptions.changed_descriptions(diffs), "filter_id", rules
    )
    return read_csv_export(spark, export_dir)


def wide_coverage_check(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Check for rows that match a filter's rule but not its wide pattern."""
    return rule_checks.compute_wide_coverage(
        _read_prepared_panel(spark, data_dir, start), _read_filters(spark, data_dir)
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Find pairs of filters that would double-count transactions."""
    prepared = _read_prepared_panel(spark, data_dir, start)
    return rule_checks.find_overlapping_filters(
        prepared, _read_filters(spark, data_dir)
    )


def rule_clause_impact(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Count the rows each rule clause rejects, to identify redundant clauses."""
    return rule_checks.compute_clause_impact(
        _read_prepared_panel(spark, data_dir, start), _read_filters(spark, data_dir)
    )


def rule_tag_agreement(
    spark: SparkSession, data_dir: str, start: str = AUDIT_START
) -> DataFrame:
    """Compute each rule's precision and recall against the provider's merchant tag."""
    return rule_checks.compute_tag_agreement(
        _read_prepared_panel(spark, data_dir, start), _read_filters(spark, data_dir)
    )


def rule_review_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against its reviewed descriptions."""
    reviews = read_table(spark, data_dir, "description_reviews")
    return rule_checks.build_review_scorecard(reviews, _read_filters(spark, data_dir))


def untagged_top_descriptors(
    spark: SparkSession, data_dir: str, top: int = 100
) -> DataFrame:
    """Rank description stems with no tag or matching rule by spend, to suggest new filters."""
    return tagging.find_uncovered_stems(
        _read_prepared_panel(spark, data_dir, None), _read_filters(spark, data_dir), top
    )


def sql_condition_capture(
    spark: SparkSession,
    data_dir: str,
    start: str = AUDIT_START,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Validate the draft SQL rules and count the rows that each valid draft matches."""
    validated_drafts = _read_validated_drafts(
        spark, data_dir, workspace or Workspace.scratch(spark)
    )
    return drafts.measure_drafts(
        _read_prepared_panel(spark, data_dir, start), validated_drafts
    )


def sql_condition_changes(
    spark: SparkSession,
    data_dir: str,
    start: str = AUDIT_START,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Count the rows each SQL draft adds and removes relative to its filter's previous draft."""
    validated_drafts = _read_validated_drafts(
        spark, data_dir, workspace or Workspace.scratch(spark)
    )
    return drafts.compare_drafts(
        _read_prepared_panel(spark, data_dir, start), validated_drafts
    )


def retag_merge(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Migrate stored account transaction tags from the old to the new rules, logging changes."""
    filters = _read_filters(spark, data_dir)
    account_txns = prepare_transactions(
        read_repartitioned(spark, data_dir, "account_txns")
    )
    table = retag.TagTable(workspace or Workspace.scratch(spark))
    input_version = table_version(spark, data_dir, "account_txns")
    if not table.tags.exists():
        table.roll_out(account_txns, filters, "old", input_version)
    table.roll_out(account_txns, filters, "new", input_version)
    return table.last_merge()


def _read_filters(spark: SparkSession, data_dir: str) -> list[TagFilter]:
    return load_filters(read_table(spark, data_dir, "tag_filters"))


def _read_prepared_panel(
    spark: SparkSession, data_dir: str, start: str | None
) -> DataFrame:
    return prepare_transactions(
        read_repartitioned(spark, data_dir, "panel_txns"), start
    )


def _read_validated_drafts(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> list[drafts.Draft]:
    validated_drafts = drafts.load_drafts(read_table(spark, data_dir, "sql_conditions"))
    errors = {
        draft.condition_id: draft.problem for draft in validated_drafts if draft.problem
    }
    workspace.report("invalid_conditions", problems=errors)
    return validated_drafts
