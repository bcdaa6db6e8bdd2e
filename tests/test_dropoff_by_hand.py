"""Tests for the drop-off analysis jobs against manually calculated results for a few members."""

import pytest
from pyspark.sql.functions import broadcast, col

from spendlens.operators.dropoff import compute_rolling_rates
from spendlens.queries import dropoff
from tests.support import (
    day,
    make_panel_df,
    collect_sorted_rows,
    collect_stage_metrics,
    write_tables,
)

SHOP = "BRULVANTO"


def make_transactions(member_id, cobrand_id, dates, **fields):
    defaults = {"primary_merchant_name": "Brulvanto", "description": SHOP}
    overrides = {"unique_mem_id": member_id, "cobrand_id": cobrand_id, **fields}
    return [defaults | overrides | {"ir_date": date} for date in dates]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    mondays = [f"2023-01-{monday:02}" for monday in (2, 9, 16, 23, 30)]
    changed_descriptor = {
        "description": "brlvx shop brulvanto",
        "primary_merchant_name": "",
        "amount": 27,
    }
    base_filter = {
        "filter_id": "F",
        "wide_pattern": "UNUSED",
        "old_excludes": [],
        "new_excludes": [],
    }
    return write_tables(
        tmp_path_factory.mktemp("dropoff"),
        tag_filters=[
            base_filter | {"old_includes": ["^BRULV"], "new_includes": ["BRULV|BRLVX"]}
        ],
        panel_txns=[
            *make_transactions("gone", 1, ["2023-06-14"] * 5, txn_id=1),
            *make_transactions("gone", None, ["2023-01-01"] * 5, txn_id=2, amount=None),
            *make_transactions(
                "gone", 1, ["2023-06-15"] * 2, txn_id=3, **changed_descriptor
            ),
            *make_transactions(
                "exactly a tenth", 1, [*mondays, *mondays, "2023-09-30"]
            ),
            *make_transactions("one too few", 2, ["2023-03-01"] * 4 + [None]),
            *make_transactions(None, 2, ["2023-03-01"] * 5),
        ],
    )


EXPECTED = {
    dropoff.dropoff_rate_by_cobrand: [
        (SHOP, None, 1, 1, 1, 3, 2 / 3),
        (SHOP, 1, 2, 1, 1 / 2, 3, 1),
        (SHOP, 2, 1, 1, 1, 3, 2 / 3),
    ],
    dropoff.dropoff_rolling_months: [
        *[(SHOP, day(f"2023-{month}-01"), 2, 2, 1) for month in ("02", "03")],
        *[(SHOP, day(f"2023-{month}-01"), 3, 3, 1) for month in ("04", "05", "06")],
        (SHOP, day("2023-07-01"), 4, 3, 3 / 4),
        *[(SHOP, day(f"2023-{month}-01"), 2, 2, 1) for month in ("08", "09")],
        *[(SHOP, day(f"2023-{month}-01"), 1, 1, 1) for month in ("10", "11")],
    ],
    dropoff.dropoff_panel_attrition: [
        (SHOP, None, 2, 5, 0, 1, 0, 5, 0, "left_panel"),
        (SHOP, "gone", None, 5, 0, 1, 0, 5, 0, "left_panel"),
        (SHOP, "gone", 1, 5, 0, 1, 0, 5, 2, "left_merchant"),
    ],
    dropoff.dropoff_rule_recovery: [
        ("F", None, 1, 1, 0),
        ("F", 1, 1, 0, 1),
        ("F", 2, 1, 1, 0),
    ],
    dropoff.dropoff_spend_shift: [
        (None, 0, 54, 0, 1, 0, 54 / 108),
        (SHOP, 50, 0, 1, 0, 50 / 165, 0),
    ],
    dropoff.dropoff_replacement_words: [(1, "BRLVX", 1, 1, 2)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert collect_sorted_rows(job(spark, data_dir)) == EXPECTED[job]


def test_threshold_grid_has_exclusive_txn_limit_and_inclusive_week_limit(
    spark, data_dir
):
    grid = {
        "min_txns": [5, 6],
        "max_txn_percents": [10, 11],
        "max_week_percents": [19, 20],
    }
    assert collect_sorted_rows(
        dropoff.dropoff_threshold_grid(spark, data_dir, **grid)
    ) == [
        (5, 10, 19, 3, 1, 1),
        (5, 10, 20, 3, 1, 1),
        (5, 11, 19, 3, 1, 1),
        (5, 11, 20, 4, 2, 1),
        (6, 10, 19, 0, 0, 0),
        (6, 10, 20, 0, 0, 0),
        (6, 11, 19, 0, 0, 0),
        (6, 11, 20, 1, 1, 1),
    ]


def test_history_is_not_duplicated_for_dropoff_in_multiple_cobrands(spark, data_dir):
    history_df = dropoff.dropoff_cohort_history(spark, data_dir)
    assert (
        collect_sorted_rows(history_df, "txn_id", "day_rank")
        == [(1, 2)] * 5 + [(2, 3)] * 5 + [(3, 1)] * 2
    )


def test_descriptor_change_requires_five_members_and_under_ten_percent_in_other_period(
    spark, tmp_path
):
    def make_rows(description, member_ids, date):
        return [
            row
            for member_id in member_ids
            for row in make_transactions(
                member_id, None, [date], description=description
            )
        ]

    rows = make_rows("OLDER TENTH", "abcdefghij", "2023-01-01") + make_rows(
        "tenth", "a", "2023-06-15"
    )
    rows += make_rows("OLDER", "a", "2023-06-14") + make_rows(
        "OLDER", "b", "2023-10-01"
    )
    rows += make_rows("newer1shop", "abcde" * 2, "2023-09-30") + make_rows(
        None, "a", "2023-07-01"
    )
    rows += make_rows("FEWER", [*"abcd", None], "2023-07-01")
    assert collect_sorted_rows(
        dropoff.descriptor_changes(spark, write_tables(tmp_path, panel_txns=rows))
    ) == [
        (None, "NEWER", "appeared", 0, 5, day("2023-09-30"), day("2023-09-30")),
        (None, "OLDER", "vanished", 10, 0, day("2023-01-01"), day("2023-06-14")),
    ]


def test_rolling_rates_support_periods_longer_than_64_weeks(spark):
    # These good-period Mondays come in pairs that are 64 weeks apart.
    good_dates = ["2021-01-04", "2022-03-28", "2021-01-11", "2022-04-04"] * 3
    panel_df = make_panel_df(
        spark, make_transactions("m1", 1, [*good_dates, "2023-01-02"])
    )
    rates_df = compute_rolling_rates(
        panel_df, "2023-01-01", "2023-01-01", good_months=24
    )
    assert collect_sorted_rows(rates_df, "power_users", "dropped") == [(1, 1)]


def test_rolling_rates_peak_memory_does_not_grow_with_cutoff_count(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    members_df = spark.range(20_000).select(
        col("id").cast("string").alias("unique_mem_id")
    )
    template_txns_df = make_panel_df(
        spark, make_transactions("m1", 1, ["2020-12-01"] * 5)
    ).drop("unique_mem_id")
    panel_df = members_df.crossJoin(broadcast(template_txns_df))

    def measure_peak_memory(last_cutoff, num_cutoffs):
        rates_df = compute_rolling_rates(
            panel_df, "2021-01-01", last_cutoff, good_months=60
        )
        actual_rows = []
        stages = collect_stage_metrics(
            spark,
            lambda: actual_rows.extend(
                collect_sorted_rows(rates_df, "power_users", "dropped")
            ),
        )
        assert actual_rows == [(20_000, 20_000)] * num_cutoffs
        return max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)

    assert measure_peak_memory("2025-12-01", 60) < 1.2 * measure_peak_memory(
        "2021-01-01", 1
    )


@pytest.mark.parametrize(
    "draft, is_valid", [("9 / amount > 0", True), ("amount >", False)]
)
def test_drilldown_returns_matches_per_dropoff_group_newest_first(
    spark, tmp_path, draft, is_valid
):
    def make_drilldown_rows(txn_id, date, description="KOIN"):
        return make_transactions(
            "m1",
            9,
            [date],
            txn_id=txn_id,
            description=description,
            institution_code="02",
        )

    rows = [
        row
        for member_id in ("m1", "m2", None)
        for row in make_transactions(member_id, 1, ["2023-03-01"] * 5)
    ]
    rows += make_transactions("m2", 1, ["2023-07-01"], amount=0)
    rows += (
        make_drilldown_rows(91, "2023-01-01") * 2
        + make_drilldown_rows(92, "2023-10-31")
        + make_drilldown_rows(93, "2023-11-01")
    )
    rows += make_drilldown_rows(94, "2023-05-01", "koin") + make_transactions(
        None, 1, ["2023-10-02"], description="KOIN"
    )
    conditions = [{"condition_id": 507, "condition_text": draft}]
    data_dir = write_tables(tmp_path, panel_txns=rows, sql_conditions=conditions)
    actual_rows = dropoff.sql_dropoff_drilldown(spark, data_dir).collect()
    expected = [
        (None, 5, None),
        ("m1", 5, 92),
        ("m1", 5, 91),
        ("m1", 5, 91),
        ("m2", 5, None),
    ]
    assert [
        (row.unique_mem_id, row.txns_good, row.txn_id) for row in actual_rows
    ] == expected * is_valid
