"""Tests for customer transaction history and ranking."""

import pytest

from spendlens.operators import history
from spendlens.plans.history import REJECTED_REQUESTS_TABLE, run_requests
from spendlens.queries.customers import member_history
from tests.support import (
    frame,
    make_panel_df,
    physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_history_is_filtered_by_date_and_pattern_and_sorted(spark):
    dates = ["2023-03-02", "2023-03-04", "2023-03-01", "2023-03-03", None]
    member_rows = [{"ir_date": date, "description": date} for date in dates]
    panel_df = make_panel_df(spark, [*member_rows, {"unique_mem_id": "m1 "}])

    def get_txn_ids(**options):
        return [
            row.txn_id
            for row in history.get_user_history(
                panel_df, ["m1", "m9"], **options
            ).collect()
        ]

    assert get_txn_ids() == [2, 4, 1, 3, 5]
    assert get_txn_ids(since="2023-03-02", before="2023-03-04", ascending=True) == [
        1,
        4,
    ]
    assert get_txn_ids(pattern="0[14]$") == [2, 3]


@pytest.mark.parametrize("since", ["", "01/01/2023"])
def test_invalid_start_date_is_rejected_before_reading(spark, tmp_path, since):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        member_history(spark, str(tmp_path / "absent"), since=since)


def test_member_and_date_filters_are_pushed_down(spark, configure, sample_dir):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(member_history(spark, sample_dir, "m1"))
    assert "EqualTo(unique_mem_id,m1)" in plan
    assert "GreaterThanOrEqual(ir_date,2023-01-01)" in plan


def test_invalid_requests_are_quarantined_with_reasons(spark, workspace):
    requests = [{}, {"customer": ""}, {"since_text": "2023-02-30", "before_text": ""}]
    txns_df = frame(spark, "account_txns", [{}, {"customer": ""}])
    history_df = run_requests(
        txns_df, frame(spark, "history_requests", requests), workspace
    )
    assert collect_sorted_values(history_df, "request_id") == [1]
    assert collect_sorted_rows(
        workspace.read(REJECTED_REQUESTS_TABLE), "request_id", "reason"
    ) == [
        (2, "no_customer"),
        (3, "bad_since_date,bad_before_date"),
    ]


def test_top_customers_are_sorted_by_spend_with_ties_broken_by_lowest_key(spark):
    spend_by_customer = {"d": None, "c": 9, "a": -1, "b": 9}
    txns_df = frame(
        spark,
        "account_txns",
        ({"customer": c, "amount": a} for c, a in spend_by_customer.items()),
    )
    rankings = [
        (row.customer, row.spend_rank)
        for row in history.get_top_customers(txns_df).collect()
    ]
    assert rankings == [("b", 1), ("c", 1), ("a", 3), ("d", 4)]
    assert collect_sorted_values(
        history.get_top_customers(txns_df, count=1), "customer"
    ) == ["b"]
