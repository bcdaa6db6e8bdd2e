"""Tests for draft rules written as SQL conditions. The invalid drafts are intentional."""

import re

import pytest

from spendlens.operators import drafts
from spendlens.queries.filters import sql_condition_capture, sql_condition_changes
from tests.support import (
    day,
    frame,
    make_panel_df,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "text",
    [
        "true",
        '\nDESCRIPTION rlike "(?<!OLD )ACME"\n\nand Amount <= 1500\n',
        "amount > 0 -- refunds are negative",
        "description RLIKE 'SELECT|\\\\('",
        "regexp_extract(description, '#([0-9]+)') IN ('1', '2')",
        "regexp_replace(description, '(A)(?<rest>B)', '$1${rest}') = description",
        "exists(array('A', 'B'), word -> contains(description, word))",
        "description LIKE ANY ('A%', 'B%')",
        "description ILIKE 'acme(%' AND amount BETWEEN 1 AND 2",
    ],
)
def test_valid_conditions_pass_validation(spark, text):
    assert drafts.validate_condition(spark, text) is None


@pytest.mark.parametrize(
    "text",
    [
        None,
        " \n",
        "(amount > 0",
        "description RLIKE 'ACME' AND",
        "amount > 0 AS positive",
        "amount > 0) OR (amount < 0",
        "amount > 0, amount < 9",
        "amount + 1",
        "NULL",
        "*",
        "type = 'debit'",
        "description RLIKE 'AC(ME'",
        "true OR description RLIKE concat('AC', '(ME')",
        "regexp_count(description, '[') > 0",
        "regexp_substr(description, '*') IS NULL",
        "size(split(description, '(')) > 1",
        r"description LIKE 'ACME\\d'",
        r"description ILIKE 'ACME\\d'",
        "regexp_extract(description, 'ACME', 1) = 'ACME'",
        "size(regexp_extract_all(description, '(A)', -1)) > 0",
        "regexp_extract(description, '(A)', int(amount)) = 'A'",
        "regexp_replace(description, 'ACME', '$2') = ''",
        "description RLIKE description",
        "description LIKE description",
        "assert_true(amount > 0) IS NULL",
        "description = url_decode('%')",
        "amount > :least",
        "max(amount) > 0",
        "row_number() OVER (ORDER BY amount) = 1",
        "amount IN (SELECT id FROM range(3))",
        "reflect('java.lang.System', 'lineSeparator') = description",
        "try_reflect('java.lang.System', 'lineSeparator') = description",
    ],
)
def test_invalid_conditions_return_error_message(spark, text):
    assert drafts.validate_condition(spark, text)


def test_row_level_errors_in_one_draft_do_not_fail_other_drafts(spark):
    expressions = ["10 / amount > 1", "CAST(description AS int) = 7", "amount >= 0"]
    conditions_df = frame(
        spark, "sql_conditions", ({"condition_text": text} for text in expressions)
    )
    loaded_drafts = drafts.load_drafts(conditions_df)
    panel_df = make_panel_df(spark, [{"amount": 0, "description": "7"}, {"amount": 5}])
    assert collect_sorted_rows(drafts.measure_drafts(panel_df, loaded_drafts)) == [
        (1, True, 1, 0, 1, 5),
        (2, True, 1, 0, 1, 0),
        (3, True, 2, 0, 0, 5),
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_error_raised_regardless_of_ansi_mode_marks_only_failing_row_undecided(spark):
    expressions = [f"url_decode(description) = '{n}'" for n in (7, 8)]
    expressions += ["to_number(description, '9') = 7", "amount > 0"]
    conditions_df = frame(
        spark, "sql_conditions", ({"condition_text": text} for text in expressions)
    )
    panel_df = make_panel_df(
        spark, [{"description": "7"}, {"description": "50% OFF"}]
    ).repartition(2)
    metrics_df = drafts.measure_drafts(panel_df, drafts.load_drafts(conditions_df))
    outcome_counts = collect_sorted_rows(
        metrics_df, "condition_id", "taken", "rejected", "undecided"
    )
    assert outcome_counts == [(1, 1, 0, 1), (2, 0, 1, 1), (3, 1, 0, 1), (4, 2, 0, 0)]
    assert collect_sorted_rows(
        drafts.filter_by_sql_condition(panel_df, " OR ".join(expressions[:2])),
        "description",
    ) == [("7",)]


def test_capture_and_changes_jobs_report_drafts_that_would_abort_scan(
    spark, tmp_path, workspace
):
    invalid_expressions = [
        "regexp_extract(description,'ACME',1) = 'ACME'",
        "description RLIKE description",
    ]
    conditions = [
        {"filter_id": "A", "condition_text": text}
        for text in ["false", *invalid_expressions, "true"]
    ]
    rows = [{"description": "ACME ("}]
    data_dir = write_tables(tmp_path, panel_txns=rows, sql_conditions=conditions)

    metrics_df = sql_condition_capture(spark, data_dir)
    assert collect_sorted_rows(metrics_df, "condition_id", "taken") == [
        (1, 0),
        (2, None),
        (3, None),
        (4, 1),
    ]
    changes_df = sql_condition_changes(spark, data_dir, workspace=workspace)
    assert collect_sorted_rows(changes_df) == [(4, 1, "A", 1, 0, 10, 0)]
    errors = workspace.summary("invalid_conditions")["problems"]
    assert "no group 1" in errors["2"] and "constant" in errors["3"]


def _regex_predicate(pattern):
    return lambda row: (
        None if row["text"] is None else bool(re.search(pattern, row["text"]))
    )


def _is_arena_or_refund(row):
    results = {
        _regex_predicate("ARENA")(row),
        None if row["amount"] is None else row["amount"] < 0,
    }
    return True if True in results else None if None in results else False


# (filter ID, SQL condition, equivalent Python predicate or None if the SQL is invalid)
DRAFTS = [
    ("A", r"description RLIKE 'BRUL\\W*V'", _regex_predicate(r"BRUL\W*V")),
    ("B", "true", lambda row: True),
    ("A", "description RLIKE '('", None),
    ("A", r"description RLIKE 'BRUL\W*V'", _regex_predicate("BRULW*V")),
    (None, "false", lambda row: False),
    ("A", "description RLIKE 'ARENA' OR amount < 0", _is_arena_or_refund),
    (None, "true", lambda row: True),
    ("B", "true", lambda row: True),
]


def test_counts_and_changes_match_row_by_row_evaluation(
    spark, awkward_dir, tmp_path, workspace
):
    raw_rows = read_stored_rows(awkward_dir, "panel_txns")
    conditions = [
        {"filter_id": filter_id, "condition_text": text}
        for filter_id, text, _ in DRAFTS
    ]
    data_dir = write_tables(tmp_path, panel_txns=raw_rows, sql_conditions=conditions)
    prepared_rows = [
        row | {"text": row["description"] and row["description"].upper().strip(" ")}
        for row in raw_rows
        if row["ir_date"] and row["ir_date"] >= day("2018-01-01")
    ]

    def filter_by_outcomes(outcomes):
        return [
            row
            for row in prepared_rows
            if all(DRAFTS[n - 1][2](row) is outcome for n, outcome in outcomes.items())
        ]

    def sum_amounts(rows):
        amounts = [row["amount"] for row in rows if row["amount"] is not None]
        return sum(amounts) if amounts else None

    expected = []
    for condition_id, (_, _, predicate) in enumerate(DRAFTS, start=1):
        groups = (
            [
                filter_by_outcomes({condition_id: outcome})
                for outcome in (True, False, None)
            ]
            if predicate
            else []
        )
        metrics = (
            [*map(len, groups), sum_amounts(groups[0])] if predicate else [None] * 4
        )
        expected.append((condition_id, predicate is not None, *metrics))
    assert (
        collect_sorted_rows(sql_condition_capture(spark, data_dir, workspace=workspace))
        == expected
    )
    assert list(workspace.summary("invalid_conditions")["problems"]) == ["3"]

    expected = []
    for new_id, old_id, filter_id in [(4, 1, "A"), (6, 4, "A"), (8, 2, "B")]:
        added = filter_by_outcomes({old_id: False, new_id: True})
        removed = filter_by_outcomes({old_id: True, new_id: False})
        spend_totals = [sum_amounts(added) or 0, sum_amounts(removed) or 0]
        expected.append(
            (new_id, old_id, filter_id, len(added), len(removed), *spend_totals)
        )
    assert collect_sorted_rows(sql_condition_changes(spark, data_dir)) == expected
