"""Jobs that reconcile the corporate-level and restaurant-level tagged tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from spendlens.functions.measures import dollars
from spendlens.operators import reconcile
from spendlens.operators.reconcile import MarkerPatterns
from spendlens.plans.reconcile import run_reconciliation
from spendlens.queries.defaults import RECONCILED_BRAND
from spendlens.sources.tables import read_table
from spendlens.sources.workspace import Workspace


def reconcile_daily_table(
    spark: SparkSession,
    data_dir: str,
    target: str = "daily_reconciliation",
    corp_marker: str = MarkerPatterns.corp_channel,
    restaurant_marker: str = MarkerPatterns.restaurant_merchant,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Join and save both tables' daily first-party totals, one row per restaurant tag and day."""
    workspace = workspace or Workspace.scratch(spark)
    markers = MarkerPatterns(corp_marker, restaurant_marker)
    return run_reconciliation(
        *_read_tagged_tables(spark, data_dir), workspace, target, markers
    ).rows


def reconcile_daily_regrouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-party totals by brand and day, and add a reconciliation status."""
    return reconcile.with_status(
        reconcile.daily_gaps(*_read_tagged_tables(spark, data_dir))
    )


def reconcile_break_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each brand's runs of consecutive days on which the tables differ by more than 1%."""
    return reconcile.find_break_runs(
        reconcile.daily_gaps(*_read_tagged_tables(spark, data_dir))
    )


def reconcile_channels(
    spark: SparkSession, data_dir: str, brand: str = RECONCILED_BRAND
) -> DataFrame:
    """Compare one brand's spend per channel between the two tables."""
    return reconcile.join_channel_totals(*_load_channel_totals(spark, data_dir, brand))


def reconcile_totals_gap(
    spark: SparkSession, data_dir: str, brand: str = RECONCILED_BRAND
) -> DataFrame:
    """Compare one brand's grand totals; the gap includes corporate spend with a null channel."""
    return reconcile.compare_grand_totals(*_load_channel_totals(spark, data_dir, brand))


def reconcile_brand_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each brand's gap by channel, including spend with a null channel."""
    return reconcile.compare_brand_channels(*_read_tagged_tables(spark, data_dir))


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions that are missing, duplicated or mismatched between the two tables."""
    return reconcile.find_mismatched_transactions(*_read_tagged_tables(spark, data_dir))


def reconcile_tag_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brand and channel mismatches between the tables, to identify faulty rules."""
    return reconcile.count_tag_mismatches(*_read_tagged_tables(spark, data_dir))


def table_replace_and_describe(
    spark: SparkSession,
    data_dir: str,
    target: str = "corp_totals",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write channel totals, overwrite them with daily totals, and return the catalog metadata."""
    workspace = workspace or Workspace.scratch(spark)
    corp = read_table(spark, data_dir, "corp_tagged")
    workspace.overwrite(
        target, corp.groupBy("secondary_merchant").agg(dollars().alias("dollars"))
    )
    daily_totals = corp.groupBy("merchant", "ir_date").agg(
        dollars().alias("corp_dollars"), count("*").alias("corp_transactions")
    )
    workspace.overwrite(target, daily_totals)
    return workspace.describe(target)


def _read_tagged_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("corp_tagged", "restaurant_tagged")
    ]


def _load_channel_totals(
    spark: SparkSession, data_dir: str, brand: str
) -> list[DataFrame]:
    corp, restaurant = _read_tagged_tables(spark, data_dir)
    return [
        reconcile.compute_channel_totals(corp, brand),
        reconcile.compute_channel_totals(restaurant, brand, drop_null=True),
    ]
