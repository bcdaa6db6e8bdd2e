"""Tests for jobs that run across all filters, using ten rows with manually calculated results."""

from decimal import Decimal

import pytest

from spendlens.queries import filters
from tests.support import day, collect_sorted_rows, write_tables

OVER_CAP = Decimal("100.01")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_row(description, amount, merchant_tag, member_id="m1", **overrides):
        base_row = {
            "description": description,
            "amount": amount,
            "primary_merchant_name": merchant_tag,
        }
        return base_row | {"unique_mem_id": member_id, **overrides}

    base_filter = {"old_excludes": [], "new_excludes": []}
    acme_filter = base_filter | {
        "filter_id": "A",
        "merchant": "Acme",
        "wide_pattern": "ACME",
    }
    acme_filter |= {
        "old_includes": ["ACM"],
        "old_excludes": ["ARENA"],
        "old_max_amount": 100,
    }
    acme_filter |= {"new_includes": ["ACME", "WEB"]}
    web_filter = base_filter | {"filter_id": "B", "wide_pattern": "WEB"}
    web_filter |= {"old_includes": ["NOWHERE"], "new_includes": ["WEB"]}
    reviews = [("A", " acme web", True)] * 2 + [
        ("A", "ACME WEB", False),
        ("A", None, True),
    ]
    reviews += [("A", "ACME SHOP", False), ("A", "ACME", None), ("a", "ACME", True)]
    return write_tables(
        tmp_path_factory.mktemp("filters"),
        tag_filters=[web_filter, acme_filter],
        description_reviews=[
            {"filter_id": filter_id, "description": description, "belongs": belongs}
            for filter_id, description, belongs in reviews
        ],
        panel_txns=[
            *[make_row(" acme web ", 100, "ACME", txn_id=1, ir_date="2018-01-01")] * 2,
            make_row("ACME WEB", OVER_CAP, None, "m2"),
            make_row("ACME WEB", None, "", "m3"),
            make_row("ACME SHOP", 7, "Acme ", "m4", type="credit"),
            make_row("ACME ARENA", 500, "acme"),
            make_row("ACME WEB", 9, "Other", ir_date="2017-12-31"),
            make_row(None, 1, None),
            make_row("ACM 12", 3, None, type="pending"),
            make_row("corner #1 shop", OVER_CAP, None, None),
        ],
    )


EXPECTED = {
    filters.audit_all_filters: [
        ("A", 6, 3, 4, 2, 1, 1, 1, OVER_CAP, 7),
        ("B", 4, 0, 4, 0, 4, 0, 0, 200 + OVER_CAP, 0),
    ],
    filters.audit_member_impact: [("A", 1, 1, 2, 1), ("B", 1, 0, 3, 0)],
    filters.tag_panel_all_filters: [
        *[(1, day("2018-01-01"), 100, "ACME WEB", ["A", "B"])] * 2,
        (3, day("2023-03-01"), OVER_CAP, "ACME WEB", ["A", "B"]),
        (4, day("2023-03-01"), None, "ACME WEB", ["A", "B"]),
        (7, day("2017-12-31"), 9, "ACME WEB", ["A", "B"]),
    ],
    filters.wide_coverage_check: [
        ("A", "new", 4, 0, 0, None, True),
        ("A", "old", 4, 1, 3, "ACM 12", False),
        ("B", "new", 4, 0, 0, None, True),
        ("B", "old", 0, 0, 0, None, True),
    ],
    filters.rule_overlap: [("A", "B", 4, 200 + OVER_CAP, False)],
    filters.rule_clause_impact: [
        ("A", "new", "include", 1, 0, 0, 0),
        ("A", "new", "include", 2, 2, 2, 507),
        ("A", "old", "cap", 1, 2, 1, OVER_CAP),
        ("A", "old", "exclude", 1, 1, 0, 0),
        ("A", "old", "include", 1, 0, 0, 0),
        ("B", "new", "include", 1, 0, 0, 0),
        ("B", "old", "include", 1, 4, 4, 200 + OVER_CAP),
    ],
    filters.rule_tag_agreement: [
        ("A", "new", 2, 2, 1, 1 / 2, 2 / 3),
        ("A", "old", 2, 2, 1, 1 / 2, 2 / 3),
    ],
    filters.rule_review_scorecard: [
        ("A", "new", 2, 1, 1, 1, 2 / 3, 2 / 3),
        ("A", "old", 2, 2, 1, 0, 1 / 2, 2 / 3),
        ("B", "new", 0, 0, 0, 0, None, None),
        ("B", "old", 0, 0, 0, 0, None, None),
    ],
    filters.untagged_top_descriptors: [
        ("ACME WEB", 1, OVER_CAP, 2, 2),
        ("CORNER SHOP", 2, OVER_CAP, 1, 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert collect_sorted_rows(job(spark, data_dir)) == EXPECTED[job]
