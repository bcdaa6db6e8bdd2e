"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from spendlens import cli
from tests.support import (
    make_arrow_table,
    make_panel_df,
    collect_sorted_rows,
    write_tables,
)

ACME_FILTER = {
    "filter_id": "ACME",
    "wide_pattern": "ACME",
    **dict.fromkeys(["old_includes", "new_includes"], ["ACME"]),
    **dict.fromkeys(["old_excludes", "new_excludes"], []),
}


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in cli.jobs().items())


def test_options_are_passed_to_job(spark, tmp_path, workspace):
    rows = [{"primary_merchant_name": "Acme", "ir_date": "2020-01-31"}] * 2
    cli.main(
        [
            "dropoff_cohort_tagged",
            f"--data={write_tables(tmp_path, panel_txns=rows)}",
            f"--workspace={workspace.folder}",
            f"--namespace={workspace.namespace}",
            f"--output={tmp_path}/cohort",
            "--merchant=acme",
            "--periods=2020-01-01..2020-01-31,2020-02-01..2020-02-29",
            "--min-txns=2",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/cohort"), "source", "txns_good"
    ) == [("tag", 2)]
    assert workspace.is_complete("period_stats_acme")


@pytest.mark.parametrize(
    "job", ["member_period_stats", "panel_quality_gate", "stream_dedupe_panel"]
)
def test_reads_input_tables_from_catalog(spark, tmp_path, workspace, job):
    workspace.overwrite(
        "panel_txns", make_panel_df(spark, [{"primary_merchant_name": "Acme"}])
    )
    cli.main(
        [job, f"--data=catalog:{workspace.namespace}", f"--output={tmp_path}/result"]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "cobrand_id"
    ) == [(1,)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the tables in ``tmp_path`` and reads its output."""

    def run_job(job_name, *options):
        cli.main(
            [job_name, f"--data={tmp_path}", f"--output={tmp_path}/result", *options]
        )
        return spark.read.parquet(f"{tmp_path}/result")

    return run_job


def test_cohort_supports_sql_fallback_institution_filter_extra_keys_and_orc(
    run, tmp_path, workspace
):
    write_tables(
        tmp_path,
        panel_txns=[{"institution_code": code} for code in ("1", "2", "3")] * 5,
    )
    cohort_df = run(
        "dropoff_cohort_tagged",
        *[
            "--merchant=Acme",
            "--fallback=description = 'ACME'",
            "--institutions",
            "1",
            "3",
        ],
        *["--extra-keys=institution_code", "--table-format=orc"],
        *[f"--workspace={workspace.folder}", f"--namespace={workspace.namespace}"],
    )
    assert collect_sorted_rows(cohort_df, "institution_code", "source") == [
        ("1", "rule"),
        ("3", "rule"),
    ]
    assert workspace.metadata("period_stats_acme")["Provider"] == "orc"


def test_fallback_filter_lookup_ignores_merchant_case(run, tmp_path):
    write_tables(tmp_path, panel_txns=[{}] * 5, tag_filters=[ACME_FILTER])
    assert collect_sorted_rows(
        run("dropoff_cohort_fallback", "--merchant=Acme"), "txns_good"
    ) == [(5,)]


def test_member_history_filters_by_members_date_range_and_pattern(run, tmp_path):
    rows = [
        {"customer": name, "ir_date": f"2023-03-0{5 - n}"}
        for n, name in enumerate("aabz")
    ]
    write_tables(
        tmp_path, account_txns=[*rows, {"customer": "a", "description": "OTHER"}]
    )
    history_df = run(
        "member_history",
        *["--table=account_txns", "--user-col=customer", "--members", "a", "b"],
        *["--before=2023-03-05", "--pattern=ACM", "--ascending"],
    )
    assert [row.txn_id for row in history_df.collect()] == [3, 2]


def test_audit_supports_custom_table_and_text_column(run, tmp_path):
    write_tables(tmp_path, tag_filters=[ACME_FILTER])
    cards_table = make_arrow_table("panel_txns", [{}]).rename_columns(
        {"description": "memo"}
    )
    pq.write_table(cards_table, tmp_path / "cards.parquet")
    summary_df = run(
        "rule_audit_report", "--filter-id=ACME", "--table=cards", "--text-col=memo"
    )
    assert ("suggested_grouped_desc", 1, 1) in collect_sorted_rows(summary_df)


def test_malformed_period_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["merchant_extract", "--data=unused", "--period=2023-01-01..soon"])
    assert "invalid period" in capsys.readouterr().err
