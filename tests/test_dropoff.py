"""Tests for periods, thresholds and the drop-off jobs."""

import datetime as dt

import pytest
from pyspark.sql.functions import lit

from spendlens import Period, Periods, Rule, Thresholds
from spendlens.functions.activity import Activity
from spendlens.operators import dropoff
from spendlens.operators.studies import Study, StudyList, study_cohorts
from spendlens.plans.dropoff import run_dropoff, run_studies
from spendlens.queries.defaults import PERIODS
from tests.support import (
    day,
    make_panel_df,
    physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)


@pytest.mark.parametrize(
    ("activity", "min_txns", "dropped"),
    [
        ((0, 6, 0, 3), 5, False),
        ((5, 0, 1, 0), 5, True),
        ((4, 0, 4, 0), 5, False),
        ((11, 1, 4, 1), 12, True),
        ((10, 1, 10, 1), 5, False),
        ((11, 1, 3, 1), 5, False),
        ((1000, 33, 100, 33), 5, True),
    ],
)
def test_filter_dropoff_users_applies_thresholds(spark, activity, min_txns, dropped):
    stats_df = spark.range(1).select(*map(lit, activity)).toDF(*Activity._fields)
    assert (
        dropoff.filter_dropoff_users(stats_df, Thresholds(min_txns)).count() == dropped
    )


def test_periods_are_inclusive_and_good_period_takes_precedence_on_overlap(spark):
    panel_df = make_panel_df(spark, ({"ir_date": f"2024-01-0{n}"} for n in range(1, 8)))

    def get_labels(good, bad):
        periods = Periods(
            *(
                Period(f"2024-01-0{start}", f"2024-01-0{end}")
                for start, end in (good, bad)
            )
        )
        labelled_rows = collect_sorted_rows(
            dropoff.label_periods(panel_df, periods), "txn_id", "period_type"
        )
        return " ".join(f"{txn_id}{label[0]}" for txn_id, label in labelled_rows)

    assert get_labels(good=(2, 4), bad=(4, 6)) == "2G 3G 4G 5B 6B"
    assert get_labels(good=(5, 6), bad=(1, 2)) == "1B 2B 5G 6G"
    assert get_labels(good=(4, 2), bad=(3, 3)) == "3B"


def test_period_includes_entire_end_date_for_timestamps(spark):
    panel_df = make_panel_df(
        spark, [{"loaded_at": "2023-06-14 23:59:59"}, {"loaded_at": "2023-06-15"}]
    )
    stats_df = dropoff.compute_user_period_stats(
        panel_df, PERIODS, ["unique_mem_id"], date_col="loaded_at"
    )
    assert collect_sorted_rows(stats_df) == [("m1", 1, 1, 1, 1, 10, 10)]


@pytest.mark.parametrize("days", [442, 443, 900])
def test_week_count_is_exact_for_any_period_length(spark, days):
    dates = [day("1969-06-01") + dt.timedelta(n) for n in range(days)]
    periods = Periods(Period(dates[0], dates[-1]), PERIODS.bad)
    stats_df = dropoff.compute_period_activity(
        make_panel_df(spark, ({"ir_date": d} for d in dates)), periods, []
    )
    assert collect_sorted_rows(stats_df) == [
        (days, 0, len({d.isocalendar()[:2] for d in dates}), 0)
    ]


def test_user_period_stats_plan_has_one_shuffle_and_no_expand(spark):
    plan = physical_plan(
        dropoff.compute_user_period_stats(make_panel_df(spark, [{}]), PERIODS)
    )
    assert plan.count("Exchange") == 1
    assert "Expand" not in plan


def test_single_tagged_row_in_date_range_disables_fallback(spark):
    def get_source_and_count(overrides, merchant="acme", where=None):
        panel_df = make_panel_df(
            spark, [{}] * 9 + [{"primary_merchant_name": "Acme", **overrides}]
        )
        selection = dropoff.select_merchant(
            panel_df, merchant, Rule("ACME"), PERIODS.span, where
        )
        return selection.source, selection.rows.count()

    assert get_source_and_count({}) == ("tag", 1)
    assert get_source_and_count({"ir_date": "2023-10-01"}) == ("rule", 9)
    assert get_source_and_count(
        {"institution_code": "02"}, where="institution_code = '2'"
    ) == ("rule", 9)
    assert get_source_and_count({}, merchant=None) == ("rule", 10)


def test_run_dropoff_saves_intermediate_tables_and_reports_cohort_row_count(
    spark, workspace
):
    multi_cobrand_rows = [{"cobrand_id": 1}, {"cobrand_id": 2}] * 5
    panel_df = make_panel_df(spark, [*multi_cobrand_rows, {"unique_mem_id": "m2"}])
    cohort = run_dropoff(panel_df, workspace, "Acme", "description = 'ACME'", PERIODS)
    assert (cohort.size, cohort.source) == (2, "rule")
    assert workspace.summary("cohort_acme")["cohort_rows"] == 2
    assert workspace.read("rule_matches_acme").count() == 11
    assert workspace.read("period_stats_acme").count() == 3

    member_level_cohort = run_dropoff(
        panel_df, workspace, "Acme", Rule("ACME"), PERIODS, extra_keys=[]
    )
    assert collect_sorted_rows(member_level_cohort.rows) == [
        ("m1", "rule", 10, 0, 1, 0, 10, None)
    ]


@pytest.mark.parametrize(
    "merchant", ["", "two words", "a.b", "../up", "x`; DROP TABLE y", "a\n"]
)
def test_rejects_merchant_that_is_invalid_in_table_name(spark, workspace, merchant):
    with pytest.raises(ValueError, match="unfit"):
        run_dropoff(make_panel_df(spark, []), workspace, merchant, None, PERIODS)


@pytest.mark.parametrize(
    "text", ["", "2023-1-1", "20230101", "2023-02-30", "2023-01-01\n", None]
)
def test_period_rejects_malformed_date(text):
    with pytest.raises(ValueError):
        Period(text, "2023-12-31")


def test_tagged_row_between_periods_disables_study_fallback(spark):
    periods_with_gap = Periods(PERIODS.good, Period("2023-08-01", "2023-09-30"))
    gap_row = {
        "primary_merchant_name": "Acme",
        "ir_date": "2023-07-01",
        "institution_code": "9",
    }
    studies = [
        Study(1, "ACME", "F", periods_with_gap, 5),
        Study(2, "ACME", "F", periods_with_gap, 5, ["2"]),
    ]
    cohorts_df = study_cohorts(
        make_panel_df(spark, [{}] * 5 + [gap_row]), studies, {"F": Rule("ACME")}
    )
    assert collect_sorted_rows(cohorts_df, "study_id", "source") == [(2, "rule")]


def test_rerunning_studies_replaces_only_their_own_rows(spark, workspace):
    panel_df = make_panel_df(spark, [{"primary_merchant_name": "Acme"}] * 5)

    def run(min_txns_by_study, skipped):
        studies = [
            Study(study_id, "ACME", None, PERIODS, min_txns)
            for study_id, min_txns in min_txns_by_study.items()
        ]
        return collect_sorted_values(
            run_studies(panel_df, workspace, StudyList(studies, skipped), []),
            "study_id",
        )

    assert run({1: 5, 2: 5, 3: 5, 4097: 5}, {}) == [1, 2, 3, 4097]
    assert run({1: 6, 2: 5}, {3: ["bad_end"]}) == [2, 4097]
    [skipped_study] = workspace.summary("skipped_studies")["studies"]
    assert skipped_study == {"study_id": 3, "missing": ["bad_end"]}
