"""Customer and member drill-down jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.dates import Period, parse_date
from spendlens.functions.rules import Condition
from spendlens.operators import history, members
from spendlens.plans.history import run_requests
from spendlens.queries.defaults import EXTRACT_PERIOD, EXTRACT_RULE, PANEL_TABLE
from spendlens.sources.tables import read_table
from spendlens.sources.workspace import Workspace


def member_history(
    spark: SparkSession,
    data_dir: str,
    members: Sequence[str] = ("9000000000000000000004471",),
    since: str | None = "2023-01-01",
    before: str | None = None,
    pattern: str | None = None,
    ascending: bool = False,
    table: str = PANEL_TABLE,
    user_col: str = "unique_mem_id",
) -> DataFrame:
    """Return transactions in a date range for a short list of IDs, newest first by default.

    To query account customers, pass the corresponding ``table`` and ``user_col``.
    """
    date_bounds = [
        None if date_str is None else parse_date(date_str)
        for date_str in (since, before)
    ]
    txns_df = read_table(spark, data_dir, table)
    return history.get_user_history(
        txns_df, members, *date_bounds, pattern, ascending, user_col
    )


def customer_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Process all valid history requests in a single scan and quarantine the invalid ones."""
    return run_requests(
        read_table(spark, data_dir, "account_txns"),
        read_table(spark, data_dir, "history_requests"),
        workspace or Workspace.scratch(spark),
    )


def customer_history_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "W ?U ?F ?F|WFFNDR|G ?R ?O ?O ?M",
    since: str = "2021-03-02",
    before: str = "2023-11-01",
) -> DataFrame:
    """Search each requested customer's history by regex and number the matches oldest first."""
    account_txns_df = read_table(spark, data_dir, "account_txns").drop(
        "institution_code", "filter_group"
    )
    requests_df = read_table(spark, data_dir, "history_requests")
    matches_df = history.find_history(
        account_txns_df, requests_df, since, before, pattern, user_col="customer"
    )
    return history.with_date_position(matches_df, "customer", ascending=True).select(
        "txn_id", "customer", "position", "ir_date", "amount", "description"
    )


def merchant_extract(
    spark: SparkSession,
    data_dir: str,
    rule: Condition = EXTRACT_RULE,
    period: Period = EXTRACT_PERIOD,
) -> DataFrame:
    """Extract a merchant's transactions for the given period from the account history."""
    return history.extract_merchant(
        read_table(spark, data_dir, "account_txns"), rule, period
    )


def merchant_top_customers(
    spark: SparkSession,
    data_dir: str,
    rule: Condition = EXTRACT_RULE,
    period: Period = EXTRACT_PERIOD,
) -> DataFrame:
    """Rank all of a merchant's customers by total spend."""
    return history.get_top_customers(merchant_extract(spark, data_dir, rule, period))


def top_customer_drilldown(
    spark: SparkSession,
    data_dir: str,
    rule: Condition = EXTRACT_RULE,
    period: Period = EXTRACT_PERIOD,
    top: int = 3,
    since: str = "2023-11-01",
) -> DataFrame:
    """Return recent transactions for a merchant's top spenders at each institution."""
    account_txns_df = read_table(spark, data_dir, "account_txns")
    merchant_txns_df = history.extract_merchant(account_txns_df, rule, period)
    top_customers_df = history.get_top_customers_per_institution(merchant_txns_df, top)
    recent_txns_df = history.find_history(
        account_txns_df, top_customers_df, since, user_col="customer"
    )
    return history.with_date_position(recent_txns_df, "customer").select(
        "txn_id", "customer", "position", *account_txns_df.columns[2:]
    )


def top_members_all_merchants(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each merchant's top spenders with their share of total spend at that merchant."""
    return members.get_top_members(read_table(spark, data_dir, "panel_txns"), top)


def linked_members(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Group members linked by at least ``min_shared`` matching transactions into households."""
    links_df = members.find_member_links(
        read_table(spark, data_dir, "panel_txns"), min_shared
    )
    return members.assign_households(links_df)
