"""Tests for the reconciliation jobs using nine transactions with hand-computed results."""

from decimal import Decimal

import pytest

from spendlens.queries import reconcile
from tests.support import day, collect_sorted_rows, write_tables

OWN = "FIRST_PARTY_RESTAURANT_ONLINE"
FIRST = day("2023-03-01")
SECOND = day("2023-03-02")

CORP_ROWS = [
    (1, "ACME", OWN, FIRST, 10),
    *[(2, "ACME", OWN, SECOND, 10)] * 2,
    (3, "ACME", None, FIRST, None),
    (4, "BETA", f"{OWN}_APP", FIRST, 5),
    (5, None, OWN, FIRST, 10),
    (6, "ACME", "KIOSK", FIRST, 10),
    (7, "ACME", None, FIRST, 10),
    (8, "ACME", None, None, 10),
]
RESTAURANT_ROWS = [
    (1, "ACME_1st_Party", OWN, FIRST, 10),
    (2, "ACME_1ST_PARTY_WEB", OWN, SECOND, 20),
    (3, "ACME_IN_STORE", None, FIRST, None),
    (4, "beta_1ST_PARTY", f"{OWN}_APP", FIRST, 5),
    (6, "ACME", None, FIRST, 10),
    (7, "ACME", None, FIRST, "10.01"),
    (8, "ACME", None, FIRST, 10),
    (9, "ACME", None, FIRST, -4),
]

EXPECTED = {
    reconcile.reconcile_daily_regrouped: [
        ("ACME", FIRST, 10, 10, 1, 1, 0, "equal"),
        ("ACME", SECOND, 20, 20, 2, 1, 0, "different"),
        ("BETA", FIRST, 5, 0, 1, 0, 5, "corp_only"),
        ("beta", FIRST, 0, 5, 0, 1, -5, "restaurant_only"),
    ],
    reconcile.reconcile_brand_channels: [
        ("ACME", None, 20, Decimal("26.01"), Decimal("-6.01"), Decimal("3.99")),
        ("ACME", OWN, 30, 30, 0, Decimal("3.99")),
        ("ACME", "KIOSK", 10, 0, 10, Decimal("3.99")),
        ("BETA", f"{OWN}_APP", 5, 5, 0, 0),
    ],
    reconcile.reconcile_transactions: [
        (2, "repeated", 2, 1, 20, 20),
        (4, "merchant", 1, 1, 5, 5),
        (5, "corp_only", 1, 0, 10, None),
        (6, "channel", 1, 1, 10, 10),
        (7, "amount", 1, 1, 10, Decimal("10.01")),
        (8, "date", 1, 1, 10, 10),
        (9, "restaurant_only", 0, 1, None, -4),
    ],
    reconcile.reconcile_tag_confusions: [
        ("channel", "KIOSK", None, 1, 10),
        ("merchant", "BETA", "beta", 1, 5),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, tmp_path, job):
    columns = ["txn_id", "merchant", "secondary_merchant", "ir_date", "amount"]
    corp, restaurant = (
        [dict(zip(columns, row)) for row in rows]
        for rows in (CORP_ROWS, RESTAURANT_ROWS)
    )
    data_dir = write_tables(tmp_path, corp_tagged=corp, restaurant_tagged=restaurant)
    assert collect_sorted_rows(job(spark, data_dir)) == EXPECTED[job]
