"""Tests for reconciling the corporate and restaurant tagged tables."""

import pytest

from spendlens.operators import reconcile
from spendlens.operators.reconcile import MarkerPatterns
from spendlens.plans.reconcile import run_reconciliation
from spendlens.queries.reconcile import table_replace_and_describe
from tests.support import day, frame, collect_sorted_rows, write_tables

MARKERS = MarkerPatterns(corp_channel="OWN", restaurant_merchant="_direct")


def tagged(spark, rows):
    return frame(spark, "corp_tagged", ({"merchant": "ACME", **row} for row in rows))


@pytest.mark.parametrize(
    ("regroup", "expected"), [(False, [(4, 10), (6, 10)]), (True, [(10, 10)])]
)
def test_multiple_brand_tags_duplicate_corp_total_unless_regrouped(
    spark, workspace, regroup, expected
):
    corp_df = tagged(spark, [{"secondary_merchant": "OWN"}])
    restaurant_df = tagged(
        spark,
        (
            {"merchant": f"ACME_DIRECT_{suffix}", "amount": amount}
            for suffix, amount in (("WEB", 4), ("APP", 6))
        ),
    )
    saved_table = run_reconciliation(
        corp_df, restaurant_df, workspace, "daily", MARKERS, regroup
    )
    assert (
        collect_sorted_rows(saved_table.rows, "restaurant_dollars", "corp_dollars")
        == expected
    )
    assert saved_table.metadata["Provider"] == "parquet"
    assert saved_table.metadata["Location"].endswith("/tables/daily")


def test_gap_includes_corp_spend_with_null_channel(spark):
    corp_df = tagged(spark, [{"secondary_merchant": "WEB"}, {"amount": 5}])
    totals_df = reconcile.compute_channel_totals(corp_df, "acme")
    non_null_df = reconcile.compute_channel_totals(corp_df, "acme", drop_null=True)
    assert collect_sorted_rows(
        reconcile.compare_grand_totals(totals_df, non_null_df)
    ) == [(15, 10, 5)]
    assert collect_sorted_rows(
        reconcile.compare_grand_totals(totals_df, non_null_df.limit(0))
    ) == [(15, None, None)]
    assert collect_sorted_rows(reconcile.join_channel_totals(totals_df, totals_df)) == [
        (None, None, None, 5),
        (None, 5, None, None),
        ("WEB", 10, "WEB", 10),
    ]


def test_break_run_ends_on_gap_equal_to_tolerance_or_missing_day(spark):
    daily_spend = {
        f"2023-03-0{n}": spend
        for n, spend in {1: 90, 2: 105, 3: 99, 4: 0, 6: 0}.items()
    }
    first_party_row = {"secondary_merchant": "OWN", "amount": 100}
    corp_df = tagged(
        spark, (first_party_row | {"ir_date": date} for date in daily_spend)
    )
    restaurant_df = tagged(
        spark,
        (
            {"merchant": "ACME_DIRECT", "ir_date": d, "amount": a}
            for d, a in daily_spend.items()
        ),
    )
    runs_df = reconcile.find_break_runs(
        reconcile.daily_gaps(corp_df, restaurant_df, MARKERS)
    )
    assert collect_sorted_rows(runs_df, "first_date", "days", "gap", "largest_gap") == [
        (day("2023-03-01"), 2, 5, 10),
        (day("2023-03-04"), 1, 100, 100),
        (day("2023-03-06"), 1, 100, 100),
    ]


def test_table_replace_overwrites_schema_and_data(spark, tmp_path, workspace):
    rows = [
        {"merchant": "ACME"},
        {"merchant": "ACME"},
        {"amount": None},
        {"ir_date": None},
    ]
    data_dir = write_tables(tmp_path, corp_tagged=rows)
    metadata_df = table_replace_and_describe(spark, data_dir, workspace=workspace)
    assert collect_sorted_rows(metadata_df.drop("location")) == [
        ("corp_dollars", 3, "decimal(28,2)", 2, 3, "parquet"),
        ("corp_transactions", 4, "bigint", 3, 3, "parquet"),
        ("ir_date", 2, "date", 2, 3, "parquet"),
        ("merchant", 1, "string", 1, 3, "parquet"),
    ]
