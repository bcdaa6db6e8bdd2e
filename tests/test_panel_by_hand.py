"""Tests for the customer and panel jobs using small inputs with hand-computed results."""

from spendlens.queries import customers, panel
from tests.support import day, collect_sorted_rows, collect_stage_metrics, write_tables


def make_records(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_top_members_break_ties_by_string_id_then_cobrand_nulls_first(spark, tmp_path):
    txns = [
        ("9", 1, 20, "Acme"),
        ("10", 1, 20, "ACME"),
        *[("10", None, 10, "acme")] * 2,
    ]
    txns += [
        ("1", 1, 0, "Acme"),
        ("9", 1, -5, "Acme"),
        (None, 1, 99, "Acme"),
        ("1", 1, 9, ""),
    ]
    rows = make_records("unique_mem_id cobrand_id amount primary_merchant_name", txns)
    top_df = customers.top_members_all_merchants(
        spark, write_tables(tmp_path, panel_txns=rows), top=2
    )
    assert collect_sorted_rows(top_df) == [
        ("ACME", 1, "10", None, 20, 2, 1 / 3),
        ("ACME", 2, "10", 1, 20, 1, 1 / 3),
    ]


def test_households_require_three_purchases_shared_by_at_most_five_members(
    spark, tmp_path
):
    member_groups = (
        ["ab"] * 3 + ["bc"] * 3 + ["cdd"] * 2 + ["efghi"] * 3 + ["uvwxyz"] * 3
    )
    txns = [
        (member, amount)
        for amount, members in enumerate(member_groups)
        for member in members
    ]
    rows = make_records(
        "unique_mem_id amount", [*txns, ("c", None), ("d", None), (None, 8)]
    )
    assert collect_sorted_rows(
        customers.linked_members(spark, write_tables(tmp_path, panel_txns=rows))
    ) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        *[(member, "e", 5, 4) for member in "efghi"],
    ]


def test_drilldown_does_not_duplicate_rows_for_top_customer_of_two_institutions(
    spark, tmp_path
):
    purchases = [
        ("a", "1", 5),
        ("a", None, 5),
        ("b", "1", 5),
        ("c", "2", None),
        (None, "1", 9),
    ]
    rows = [
        row | {"description": "WUFF ENDRA", "ir_date": "2023-10-01"}
        for row in make_records("customer institution_code amount", purchases)
    ]
    later_txns = [
        ("a", "2023-10-31"),
        *[("a", "2023-11-01")] * 2,
        *zip("abc", ["2023-12-01"] * 3),
    ]
    data_dir = write_tables(
        tmp_path, account_txns=rows + make_records("customer ir_date", later_txns)
    )
    result_df = customers.top_customer_drilldown(spark, data_dir, top=1)
    assert collect_sorted_rows(result_df, "position", "txn_id") == [
        (1, 9),
        (2, 7),
        (3, 8),
    ]


def test_history_search_has_exclusive_bounds_and_ignores_duplicate_requests(
    spark, tmp_path
):
    history = [("a", "2023-10-31", "W UF F"), *[("a", "2021-03-02", "GROOM")] * 2]
    history += [("a", date, "WUFF") for date in ("2021-03-01", "2023-11-01", None)]
    history += [(customer, "2022-01-01", "WUFF") for customer in (None, "A")]
    history += [("a", "2022-01-01", "wuff")]
    data_dir = write_tables(
        tmp_path,
        account_txns=make_records("customer ir_date description", history),
        history_requests=[{"customer": customer} for customer in ("a", "a", None)],
    )
    result_df = customers.customer_history_search(spark, data_dir)
    assert collect_sorted_rows(result_df, "position", "txn_id") == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]


def test_period_series_handles_year_starting_on_sunday(spark, tmp_path):
    txns = [*[("2023-01-01", "debit")] * 2, ("2023-01-01", None), (None, "credit")]
    data_dir = write_tables(tmp_path, panel_txns=make_records("ir_date type", txns))
    period_starts = dict.fromkeys(
        ["day", "month", "quarter", "week", "year"], day("2023-01-01")
    )
    assert collect_sorted_rows(panel.period_series(spark, data_dir)) == [
        (grain, scope, start, txn_count)
        for grain, start in (period_starts | {"week": day("2022-12-26")}).items()
        for scope, txn_count in (("all", 3), ("debit", 2))
    ]


def test_feed_gaps_use_three_day_minimum_and_seven_day_lookback(spark, tmp_path):
    activity = [
        (1, 1, "early"),
        (1, 2, "a"),
        (1, 5, None),
        *[(1, 8, "b")] * 2,
        (1, 12, "a"),
    ]
    activity += [(2, 8, "a"), (None, 30, "a")]
    txns = [
        (cobrand, f"2023-03-{day_of_month:02}", member)
        for cobrand, day_of_month, member in activity
    ]
    data_dir = write_tables(
        tmp_path, panel_txns=make_records("cobrand_id ir_date unique_mem_id", txns)
    )
    assert collect_sorted_rows(panel.cobrand_feed_gaps(spark, data_dir)) == [
        (1, day("2023-03-09"), day("2023-03-11"), 3, False, 2),
        (2, day("2023-03-09"), day("2023-03-12"), 4, True, 1),
    ]


def test_arrival_curve_measures_lag_in_whole_days(spark, tmp_path):
    loads = [
        *[(None, "2023-03-01", "2023-03-02T23:59")] * 2,
        (None, "2023-03-01", "2023-03-03"),
    ]
    rows = make_records(
        "cobrand_id ir_date loaded_at", [*loads, (None, None, "2023-03-01")]
    )
    curve_df = panel.cobrand_arrival_curve(
        spark, write_tables(tmp_path, panel_txns=rows), [1, 2]
    )
    assert collect_sorted_rows(curve_df) == [(None, 1, 2, 3, 2 / 3), (None, 2, 3, 3, 1)]


SALES = make_records(
    "unique_mem_id ir_date type amount primary_merchant_name",
    [
        ("leaves", "2017-12-31", "debit", 99, "Acme"),
        ("leaves", "2018-01-01", "debit", 20, "Acme"),
        *[("stays", "2018-01-31", "debit", 10, "acme")] * 2,
        ("lapses", "2018-01-15", "debit", 40, "Acme"),
        ("lapses", "2018-01-15", "debit", -3, "Beta"),
        ("stays", "2018-02-01", "debit", None, "Acme"),
        ("stays", "2019-01-01", "debit", 30, "Acme"),
        ("lapses", "2019-01-01", "credit", 5, "Acme"),
        ("joins", "2019-01-31", "debit", 90, "Acme"),
        (None, "2019-02-01", "debit", 7, "Acme"),
        ("stays", None, "debit", 7, "Acme"),
    ],
)


def test_constant_panel_growth_excludes_joiners_and_leavers(spark, tmp_path):
    growth_df = panel.constant_panel_growth(
        spark, write_tables(tmp_path, panel_txns=SALES)
    )
    assert collect_sorted_rows(growth_df) == [
        ("ACME", day("2019-01-01"), 120, 80, 2, 30, 60, 0.5, -0.5),
        ("BETA", day("2019-01-01"), 0, -3, 2, 0, -3, None, None),
    ]


def test_retention_counts_only_active_panel_members(spark, tmp_path):
    cohorts_df = panel.merchant_retention_cohorts(
        spark, write_tables(tmp_path, panel_txns=SALES)
    )
    assert collect_sorted_rows(cohorts_df) == [
        ("ACME", day("2017-12-01"), 0, 1, 1, 1, 1),
        ("ACME", day("2017-12-01"), 1, 1, 1, 1, 1),
        ("ACME", day("2018-01-01"), 0, 2, 2, 2, 1),
        ("ACME", day("2018-01-01"), 1, 2, 1, 1, 1),
        ("ACME", day("2018-01-01"), 12, 2, 2, 1, 0.5),
        ("ACME", day("2019-01-01"), 0, 1, 1, 1, 1),
        ("BETA", day("2018-01-01"), 0, 1, 1, 1, 1),
        ("BETA", day("2018-01-01"), 12, 1, 1, 0, 0),
    ]


def test_retention_counts_non_sale_rows_as_panel_activity_only(spark, tmp_path):
    def collect_cohorts(rows):
        txns = make_records("unique_mem_id ir_date type primary_merchant_name", rows)
        data_dir = write_tables(
            tmp_path, panel_txns=[txn | {"txn_id": 1} for txn in txns]
        )
        return collect_sorted_rows(panel.merchant_retention_cohorts(spark, data_dir))

    non_sale_rows = [
        ("", "1969-11-30", "credit", "Acme"),
        ("", "1970-01-01", None, "Acme"),
        ("", "1970-02-01", "debit", ""),
        ("", "2069-12-01", "debit", None),
        ("", None, "debit", "Acme"),
        (None, "1970-01-01", "debit", "Acme"),
    ]
    assert collect_cohorts([]) == collect_cohorts(non_sale_rows) == []
    assert collect_cohorts(
        [*non_sale_rows, ("", "1969-12-31", "debit", "Acme")] * 2
    ) == [
        ("ACME", day("1969-12-01"), 0, 1, 1, 1, 1),
        *(
            ("ACME", day("1969-12-01"), month_offset, 1, 1, 0, 0)
            for month_offset in (1, 2, 1200)
        ),
    ]


def test_retention_shuffle_size_scales_with_members_not_months(spark, tmp_path):
    num_members, num_months = 100, 12
    dates = [f"2023-{month + 1:02d}-01" for month in range(num_months)]
    sales = [
        (str(member), date, "Acme") for member in range(num_members) for date in dates
    ]
    rows = make_records("unique_mem_id ir_date primary_merchant_name", sales)
    data_dir = write_tables(tmp_path, panel_txns=rows)

    def run_job():
        cohorts_df = panel.merchant_retention_cohorts(spark, data_dir)
        assert (
            collect_sorted_rows(cohorts_df, "buying_members")
            == [(num_members,)] * num_months
        )

    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, run_job)
        )
        < 4 * num_members
    )
