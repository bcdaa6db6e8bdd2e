"""Queries that identify frequent customers who dropped off and analyze the causes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlens.functions.activity import Activity, Thresholds
from spendlens.functions.dates import Periods
from spendlens.functions.rules import Condition
from spendlens.operators import drafts, dropoff, dropoff_causes, history
from spendlens.operators.capture import prepare_transactions, filter_tagged
from spendlens.operators.studies import load_studies
from spendlens.plans.dropoff import run_dropoff, run_studies
from spendlens.queries.defaults import (
    PANEL_TABLE,
    PERIODS,
    STUDIED_MERCHANT,
    UNTAGGED_MERCHANT,
)
from spendlens.sources.settings import load_filter, load_filters
from spendlens.sources.tables import read_repartitioned, read_table
from spendlens.sources.workspace import Workspace


def dropoff_cohort_tagged(
    spark: SparkSession,
    data_dir: str,
    merchant: str = STUDIED_MERCHANT,
    periods: Periods = PERIODS,
    min_txns: int = 5,
    filter_id: str | None = None,
    fallback: str | None = None,
    institutions: Sequence[str] | None = None,
    extra_keys: Sequence[str] = ("cobrand_id",),
    table: str = PANEL_TABLE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Find a merchant's drop-off cohort by its tag, with a fallback rule.

    ``fallback`` is a SQL condition. If omitted, the current rule of ``filter_id`` is used;
    ``filter_id`` defaults to the upper-cased merchant name.
    """
    panel_df = read_table(spark, data_dir, table)
    fallback_rule = fallback
    if fallback is None:
        filters_df = read_table(spark, data_dir, "tag_filters")
        fallback_rule = load_filter(filters_df, filter_id or merchant.upper()).old
    else:
        drafts.require_valid_conditions(panel_df, fallback=fallback)
    return _find_cohort(
        panel_df,
        workspace,
        merchant,
        fallback_rule,
        periods,
        min_txns,
        institutions,
        extra_keys,
    )


def dropoff_cohort_fallback(
    spark: SparkSession,
    data_dir: str,
    merchant: str = UNTAGGED_MERCHANT,
    periods: Periods = PERIODS,
    min_txns: int = 5,
    filter_id: str | None = None,
    fallback: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Find an untagged merchant's drop-off cohort using its filter or a SQL condition."""
    return dropoff_cohort_tagged(
        spark,
        data_dir,
        merchant,
        periods,
        min_txns,
        filter_id,
        fallback,
        workspace=workspace,
    )


def sql_dropoff_drilldown(
    spark: SparkSession,
    data_dir: str,
    table: str = PANEL_TABLE,
    merchant: str = UNTAGGED_MERCHANT,
    fallback: str | None = None,
    condition_id: int = 507,
    periods: Periods = PERIODS,
    min_txns: int = 5,
    institutions: Sequence[str] | None = ("1", "2", "13"),
    extra_keys: Sequence[str] = ("cobrand_id", "institution_code"),
    since: str | None = "2023-01-01",
    before: str | None = "2023-11-01",
    pattern: str | None = "KOIN|KNVRQ",
    ascending: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Find a cohort from the given settings, then search its members' full history for a pattern.

    ``fallback`` is a SQL condition. If omitted, the draft ``condition_id`` is used. A missing or
    invalid draft matches no rows. Tables are saved in the workspace's format.
    """
    workspace = workspace or Workspace.scratch(spark)
    panel_df = read_table(spark, data_dir, table)
    if fallback is None:
        fallback = _load_draft_condition(
            read_table(spark, data_dir, "sql_conditions"), condition_id, workspace
        )
    else:
        drafts.require_valid_conditions(panel_df, fallback=fallback)
    keys = ["unique_mem_id", *extra_keys]
    dropoff_df = _find_cohort(
        panel_df,
        workspace,
        merchant,
        fallback,
        periods,
        min_txns,
        institutions,
        keys[1:],
    )
    cohort_df = dropoff_df.select(*keys, *Activity._fields)
    txns_df = panel_df.select(
        "unique_mem_id", "txn_id", "ir_date", "amount", "description"
    )
    matches_df = history.find_history(txns_df, cohort_df, since, before, pattern)
    return history.join_cohort_history(cohort_df, matches_df, keys, ascending)


def dropoff_account_group(
    spark: SparkSession,
    data_dir: str,
    where: (
        str | None
    ) = "filter_group = 'PETS' AND institution_code IN ('2') AND amount > 0",
    user_col: str = "customer",
    extra_keys: Sequence[str] = ("institution_code",),
    periods: Periods = PERIODS,
) -> DataFrame:
    """Find the drop-off cohort in account transactions matching a condition, such as a sector."""
    account_txns_df = read_table(spark, data_dir, "account_txns")
    filtered_df = account_txns_df if where is None else account_txns_df.where(where)
    return dropoff.filter_dropoff_users(
        dropoff.compute_user_period_stats(filtered_df, periods, [user_col, *extra_keys])
    )


def dropoff_study_batch(
    spark: SparkSession,
    data_dir: str,
    study_ids: Sequence[int] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run all configured studies, or only ``study_ids``, and store their cohorts by study."""
    studies_df = read_table(spark, data_dir, "dropoff_studies")
    if study_ids is not None:
        studies_df = studies_df.where(col("study_id").isin(list(study_ids)))
    return run_studies(
        read_table(spark, data_dir, "panel_txns"),
        workspace or Workspace.scratch(spark),
        load_studies(studies_df),
        load_filters(read_table(spark, data_dir, "tag_filters")),
    )


def member_period_stats(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = PERIODS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Save activity per member and merchant for both periods, without applying thresholds."""
    tagged_df = filter_tagged(read_table(spark, data_dir, "panel_txns"))
    stats_df = dropoff.compute_user_period_stats(
        tagged_df, periods, ["merchant", *dropoff.MEMBER_KEYS]
    )
    return (workspace or Workspace.scratch(spark)).overwrite(
        "member_period_stats", stats_df
    )


def dropoff_rate_by_cobrand(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Compare each merchant's drop-off rate in one cobrand with its rate in the others."""
    panel_df = read_table(spark, data_dir, "panel_txns")
    return dropoff.compute_rates_by_cobrand(
        dropoff.compute_merchant_activity(panel_df, periods)
    )


def dropoff_threshold_grid(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = PERIODS,
    min_txns: Sequence[int] = (3, 5, 12, 20),
    max_txn_percents: Sequence[int] = (5, 10, 25),
    max_week_percents: Sequence[int] = (10, 33, 50),
) -> DataFrame:
    """Compute cohort sizes for every combination of the given thresholds."""
    activity_df = dropoff.compute_merchant_activity(
        read_table(spark, data_dir, "panel_txns"), periods
    )
    return dropoff.evaluate_threshold_grid(
        activity_df, min_txns, max_txn_percents, max_week_percents
    )


def dropoff_rolling_months(
    spark: SparkSession,
    data_dir: str,
    first_cut: str = "2023-01-01",
    last_cut: str = "2023-11-01",
) -> DataFrame:
    """Compute drop-off rates at the start of each month to identify when a decline began."""
    panel_df = read_table(spark, data_dir, "panel_txns")
    return dropoff.compute_rolling_rates(panel_df, first_cut, last_cut)


def dropoff_panel_attrition(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Distinguish customers who churned from a merchant from those inactive across the panel."""
    return dropoff_causes.classify_attrition(
        read_table(spark, data_dir, "panel_txns"), periods
    )


def dropoff_rule_recovery(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Count drop-off customers who are still active under each filter's new rule."""
    prepared_df = prepare_transactions(
        read_repartitioned(spark, data_dir, "panel_txns")
    )
    filters = load_filters(read_table(spark, data_dir, "tag_filters"))
    return dropoff_causes.compute_rule_recovery(prepared_df, filters, periods)


def dropoff_cohort_history(
    spark: SparkSession,
    data_dir: str,
    merchant: str = STUDIED_MERCHANT,
    periods: Periods = PERIODS,
    since: str = "2023-01-01",
) -> DataFrame:
    """Return recent transactions across all merchants for one merchant's drop-off cohort."""
    panel_df = read_table(spark, data_dir, "panel_txns").drop("loaded_at")
    members_df = dropoff.find_dropoff_members(panel_df, merchant, periods)
    return history.with_day_rank(history.find_history(panel_df, members_df, since))


def dropoff_spend_shift(
    spark: SparkSession,
    data_dir: str,
    merchant: str = STUDIED_MERCHANT,
    periods: Periods = PERIODS,
) -> DataFrame:
    """Compare a cohort's spend at each merchant before and after the drop-off."""
    panel_df = read_table(spark, data_dir, "panel_txns")
    members_df = dropoff.find_dropoff_members(panel_df, merchant, periods)
    return dropoff_causes.compute_spend_shift(panel_df, members_df, periods)


def dropoff_replacement_words(
    spark: SparkSession,
    data_dir: str,
    merchant: str = STUDIED_MERCHANT,
    periods: Periods = PERIODS,
    top: int = 20,
) -> DataFrame:
    """Rank new words in a cohort's untagged transactions to detect merchant spelling changes."""
    panel_df = read_table(spark, data_dir, "panel_txns")
    members_df = dropoff.find_dropoff_members(panel_df, merchant, periods)
    return dropoff_causes.find_replacement_words(panel_df, members_df, periods, top)


def descriptor_changes(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Find words added to or removed from a cobrand's descriptors between the two periods."""
    return dropoff_causes.find_changed_words(
        read_table(spark, data_dir, "panel_txns"), periods
    )


def _find_cohort(
    panel_df: DataFrame,
    workspace: Workspace | None,
    merchant: str,
    fallback: Condition | None,
    periods: Periods,
    min_txns: int,
    institutions: Sequence[str] | None,
    extra_keys: Sequence[str],
) -> DataFrame:
    workspace = workspace or Workspace.scratch(panel_df.sparkSession)
    thresholds = Thresholds(min_txns)
    where = (
        None
        if institutions is None
        else col("institution_code").isin(list(institutions))
    )
    scope_kwargs = {"extra_keys": extra_keys, "where": where}
    return run_dropoff(
        panel_df, workspace, merchant, fallback, periods, thresholds, **scope_kwargs
    ).rows


def _load_draft_condition(
    sql_conditions: DataFrame, condition_id: int, workspace: Workspace
) -> str | None:
    """Return a draft's SQL. If it is missing or invalid, report why and return ``None``."""
    matches = drafts.load_drafts(
        sql_conditions.where(col("condition_id") == condition_id)
    )
    if problem := matches[0].problem if matches else "there is no such draft":
        workspace.report("invalid_conditions", problems={condition_id: problem})
        return None
    return matches[0].text
