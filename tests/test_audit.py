"""Tests for capture sets, their metrics and the audit job."""

import pytest
from pyspark.sql.functions import col, lit, raise_error

from spendlens import Rule, RuleChange, Workspace
from spendlens.functions.dates import week_end, week_start
from spendlens.operators import capture, descriptions, metrics, series
from spendlens.plans import audit
from spendlens.queries.audit import sql_rule_audit_report
from spendlens.queries.filters import audit_review_sample
from spendlens.queries.filters_sql import CHANGED_ROWS
from spendlens.sources.reports import read_manifest, read_report
from tests.support import (
    day,
    query_duckdb,
    make_panel_df,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)

RULE_CHANGE = RuleChange(
    "ACME", wide=Rule("ACME"), old=Rule("OLD", max_amount=100), new=Rule("NEW")
)
OLD = "ACME OLD"
NEW = "ACME NEW"
BOTH = "ACME OLD NEW"
NEITHER = "ACME"


def compute_candidate_diff(spark, rows):
    return capture.candidate_diff(
        capture.prepare_transactions(make_panel_df(spark, rows)), RULE_CHANGE
    )


def test_prepare_transactions_trims_only_spaces_and_is_idempotent(spark):
    rows = [
        {"description": "  \tcafé  straße #1 "},
        {"description": None},
        {"ir_date": None},
    ]
    prepared_df = capture.prepare_transactions(make_panel_df(spark, rows), "2023-03-01")
    assert collect_sorted_values(prepared_df, "description") == [
        None,
        "\tCAFÉ  STRASSE #1",
    ]
    assert collect_sorted_rows(
        capture.prepare_transactions(prepared_df)
    ) == collect_sorted_rows(prepared_df)


def test_capture_sets_exclude_null_rule_results_and_keep_duplicates(spark):
    rows = [
        {"description": text}
        for text in (OLD, NEW, BOTH, NEITHER, None, "NEW ELSEWHERE")
    ]
    rows += [{"description": BOTH, "amount": None}, {"description": NEW, "txn_id": 2}]
    diff_df = compute_candidate_diff(spark, rows)
    ids_by_set = {
        name: collect_sorted_values(capture.capture_set(diff_df, name), "txn_id")
        for name in capture.CAPTURE_SETS
    }
    assert ids_by_set == {
        "captured": [1, 3],
        "suggested": [2, 2, 3, 7],
        "possible": [1, 4],
        "additions": [2, 2],
        "removals": [1],
    }


def test_sunday_maps_to_previous_monday_week_start_and_next_sunday_week_end(spark):
    weekend_df = make_panel_df(
        spark, [{"ir_date": "2024-01-06"}, {"ir_date": "2024-01-07"}]
    )
    assert collect_sorted_rows(weekend_df.select(week_start(), week_end())) == [
        (day("2024-01-01"), day("2024-01-07")),
        (day("2024-01-01"), day("2024-01-14")),
    ]


def test_metrics_can_be_sorted_prefixed_and_unpivoted(spark):
    rows = [
        {},
        {"amount": None},
        {"cobrand_id": 2, "amount": 30, "unique_mem_id": None},
    ]
    metrics_df = metrics.compute_dtu_metrics(
        make_panel_df(spark, rows), ["cobrand_id"], sort=True, prefix="old_"
    )
    assert [tuple(row) for row in metrics_df.collect()] == [
        (2, 30, 1, 0, 30.0, None, None),
        (1, 10, 2, 1, 5.0, 10.0, 2.0),
    ]
    unpivoted_df = metrics.unpivot_metrics(metrics_df, ["cobrand_id"], "old_").where(
        "cobrand_id = 2"
    )
    assert dict(collect_sorted_rows(unpivoted_df, "metric_name", "metric_value")) == {
        "Dollars": 30,
        "Transactions": 1,
        "Users": 0,
        "DPT": 30,
        "DPU": None,
        "TPU": None,
    }


@pytest.mark.parametrize(("undefined_as_null", "undefined"), [(False, 0), (True, None)])
def test_delta_is_relative_to_new_value(spark, undefined_as_null, undefined):
    txns = [(1, OLD, 3), (1, NEW, 2), (2, NEW, 2), (3, OLD, 3), (None, BOTH, 4)]
    diff_df = compute_candidate_diff(
        spark, ({"cobrand_id": c, "description": d, "amount": a} for c, d, a in txns)
    )
    comparison_df = metrics.compare_metrics(diff_df, ["cobrand_id"], undefined_as_null)
    assert collect_sorted_rows(
        comparison_df.where("metric_name = 'Dollars'").drop("metric_name")
    ) == [
        (None, "new", 0, 4, -1),
        (None, "old", 4, 0, undefined),
        (1, "both", 3, 2, 0.5),
        (2, "new", 0, 2, -1),
        (3, "old", 3, 0, undefined),
    ]


def test_weekly_wide_sums_groups_and_weekly_impact_counts_distinct_users(spark):
    credit_row = {"description": OLD, "type": "credit", "amount": 30}
    diff_df = compute_candidate_diff(spark, [{"description": OLD}, credit_row])
    wide_df = metrics.compute_weekly_wide(diff_df)
    assert collect_sorted_rows(wide_df, "old_users", "old_dpt", "new_users") == [
        (2, 40, None)
    ]
    assert collect_sorted_rows(
        metrics.compute_weekly_impact(diff_df), "old_users", "new_users"
    ) == [(1, 0)]


def test_keep_new_only_retains_weeks_matched_only_by_new_rule(spark):
    diff_df = compute_candidate_diff(
        spark, [{"description": NEW}, {"description": OLD, "ir_date": "2020-01-01"}]
    )
    assert metrics.compute_weekly_wide(diff_df, since="2023-01-01").isEmpty()
    assert (
        metrics.compute_weekly_wide(
            diff_df, since="2023-01-01", keep_new_only=True
        ).count()
        == 1
    )


def test_series_filters_by_transaction_type_and_validates_options(spark):
    diff_df = compute_candidate_diff(
        spark, [{"description": BOTH}, {"description": NEW, "type": "credit"}]
    )
    trend_df = series.compute_capture_trend(diff_df, "quarter", credits_only=True)
    assert collect_sorted_rows(trend_df) == [("new", day("2023-01-01"), 1)]
    with pytest.raises(ValueError, match="exclude each other"):
        series.count_transactions_per_period(
            diff_df, debits_only=True, credits_only=True
        )
    with pytest.raises(ValueError, match="grain"):
        series.count_transactions_per_period(diff_df, "fortnight")


def test_saved_capture_is_reused_without_reading_panel(spark, workspace):
    panel_df = make_panel_df(spark, [{}, {"description": "ACNE"}, {"type": "credit"}])
    failing_df = panel_df.where(raise_error(lit("the panel was read")).isNull())

    def run_capture(source_df, pattern, **options):
        result = audit.get_or_create_capture(
            source_df, workspace, "ACME", Rule(pattern), **options
        )
        return result.rebuilt, collect_sorted_values(result.candidates, "txn_id")

    assert run_capture(panel_df, "ACME", types=["debit"]) == (True, [1])
    assert run_capture(failing_df, "AC[MN]E") == (False, [1, 3])
    assert run_capture(panel_df, "AC[MN]E", refresh=True) == (True, [1, 2, 3])


def test_reused_capture_applies_later_start_date_and_reports_provenance(
    spark, workspace, tmp_path
):
    panel_df = make_panel_df(
        spark,
        [{"description": NEW, "ir_date": f"{year}-06-01"} for year in (2019, 2023)],
    )
    audit.run_audit(
        panel_df, workspace, RULE_CHANGE, str(tmp_path / "first"), "2018-01-01"
    )
    widened_change = RuleChange(RULE_CHANGE.filter_id, "true", "false", "true")
    output = str(tmp_path / "later")
    manifest = audit.run_audit(
        panel_df, workspace, widened_change, output, "2023-01-01"
    )
    assert ("desc_additions", 1, 1) in collect_sorted_rows(
        audit.summarize_report(read_report(spark, output))
    )
    assert not manifest["capture_rebuilt"]
    assert manifest["capture_built_from"] == {
        "wide_rule": RULE_CHANGE.wide.sql(),
        "start": "2018-01-01",
    }


def test_sql_audits_in_same_workspace_do_not_share_capture(spark, workspace, tmp_path):
    data_dir = write_tables(tmp_path, panel_txns=[{}, *[{"description": "KOIN"}] * 2])
    for name, txn_count in (("ACME", 1), ("KOIN", 2)):
        rules = {"wide": f"description = '{name}'", "old": "false", "new": "true"}
        summary_df = sql_rule_audit_report(
            spark, data_dir, **rules, workspace=workspace
        )
        assert ("desc_additions", 1, txn_count) in collect_sorted_rows(summary_df)
    with pytest.raises(ValueError, match="new: .*Unclosed group"):
        sql_rule_audit_report(spark, data_dir, new="description RLIKE '('")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_contains_seven_sorted_datasets(spark, workspace, tmp_path, file_format):
    rows = [
        {
            "description": f"{NEW} {n}",
            "amount": n * 7 % 11,
            "cobrand_id": [None, 9, 5][n % 3],
        }
        for n in range(9)
    ]
    change = RuleChange(
        "ACME", col("description").contains("ACME"), "amount > 99", RULE_CHANGE.new
    )
    output = str(tmp_path / "report")
    audit.run_audit(
        make_panel_df(spark, rows), workspace, change, output, file_format=file_format
    )

    manifest = read_manifest(spark, output)
    report = read_report(spark, output)
    assert (manifest["old_rule"], manifest["new_rule"]) == (
        "amount > 99",
        RULE_CHANGE.new.sql(),
    )
    assert len(report) == 7
    pivot_df = report["suggested_pivot_desc"]
    assert pivot_df.columns == [
        "description",
        "cobrand_5",
        "cobrand_9",
        "no_cobrand",
        "total",
    ]
    assert collect_sorted_rows(pivot_df)[0] == (f"{NEW} 0", 0, 0, 1, 1)
    amounts = [row.dollars for row in report["desc_additions"].collect()]
    assert amounts == sorted((row["amount"] for row in rows), reverse=True)
    cobrand_ids = [row.cobrand_id for row in report["dtu_comparison"].collect()]
    assert cobrand_ids == [None] * 6 + [5] * 6 + [9] * 6
    assert ("desc_removals", 0, 0) in collect_sorted_rows(
        audit.summarize_report(report)
    )


def test_audit_supports_custom_text_column(spark, workspace, tmp_path):
    panel_df = make_panel_df(spark, [{"description": "acme new"}]).withColumnRenamed(
        "description", "memo"
    )
    output = str(tmp_path / "report")
    manifest = audit.run_audit(
        panel_df, workspace, RULE_CHANGE, output, text_col="memo"
    )
    assert manifest["new_rule"] == "`memo` RLIKE 'NEW'"
    assert collect_sorted_values(
        read_report(spark, output)["desc_additions"], "memo"
    ) == [NEW]


def test_rerun_after_failure_reuses_capture_and_completes_report(
    spark, workspace, tmp_path, monkeypatch
):
    panel_df = make_panel_df(spark, [{"description": NEW}])
    output = str(tmp_path / "report")
    failing_df = spark.range(1).select(
        raise_error(lit("stopped")).cast("int").alias("value")
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(audit, "weekly_comparison", lambda diff_df: failing_df)
        audit.run_audit(panel_df, workspace, RULE_CHANGE, output)
    with pytest.raises(LookupError):
        read_report(spark, output)

    restarted_workspace = Workspace(
        spark, workspace.folder, f"{workspace.namespace}_restarted"
    )
    assert not audit.run_audit(panel_df, restarted_workspace, RULE_CHANGE, output)[
        "capture_rebuilt"
    ]
    assert ("desc_additions", 1, 1) in collect_sorted_rows(
        audit.summarize_report(read_report(spark, output))
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_review_sample_fills_every_stratum_without_id_bias(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT filter_id, change, list_sort(list(DISTINCT txn_id))
        FROM {CHANGED_ROWS} GROUP BY 1, 2"""
    sampled_rows = collect_sorted_rows(audit_review_sample(spark, data_dir))
    below_median = []
    for filter_id, change, ids in query_duckdb(data_dir, sql)[1]:
        stratum_sample = [
            row[2:] for row in sampled_rows if row[:2] == (filter_id, change)
        ]
        assert len(set(stratum_sample)) == len(stratum_sample) == min(20, len(ids))
        assert all(
            txn_id in ids and stratum_size == len(ids)
            for txn_id, stratum_size in stratum_sample
        )
        if len(ids) > 40:
            below_median += [
                txn_id < ids[len(ids) // 2] for txn_id, _ in stratum_sample
            ]
    assert 0.35 < sum(below_median) / len(below_median) < 0.65


def test_review_sample_ignores_row_order_and_duplicates(spark):
    diff_df = compute_candidate_diff(spark, [{"description": NEW}] * 50).withColumn(
        "filter_id", lit("ACME")
    )
    shuffled_df = diff_df.union(diff_df.limit(9)).repartition(7)
    original_sample, shuffled_sample = (
        collect_sorted_rows(descriptions.sample_for_review(df))
        for df in (diff_df, shuffled_df)
    )
    assert original_sample == shuffled_sample
