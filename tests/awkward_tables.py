"""Small edge-case tables with many nulls, ties, duplicates and boundary values.

All IDs and strings are synthetic, and some strings are deliberately malformed.
"""

import datetime as dt
import random
from typing import Any

Rows = list[dict[str, Any]]

_MERCHANT_NAMES = [
    "BRULVANTO",
    "brulvanto",
    "BRUL VANTO",
    "BRULVANTA",
    "BRULVANT",
    "XBRULVANTOO",
    "BRLVNTO",
    "KOINVARQ",
    "Koinvarq",
    "WUFFENDRA",
    "WUFF ENDRA",
    "CAFÉBRULVANTO",
    "GROOMING",
    "",
]
_DESCRIPTION_SUFFIXES = [
    "",
    " ONLINE",
    "ONLINE",
    " ONDRAVALE",
    " ARENA",
    " APP 12",
    ' ON "A", B\\',
    " ON\nNEXT",
    " ON\r\nNEXT",
    "\tON\t",
    " ON 茶屋",
    "   ",
]
_TAGS = [
    "Brulvanto",
    "BRULVANTO",
    "Brulvanto ",
    "Wuffendra",
    "Wüffendra",
    "Other",
    "",
    " ",
    None,
]
_BOUNDARY_DATES = [
    "2017-12-31",
    "2018-01-01",
    "2021-03-01",
    "2021-03-02",
    "2022-06-30",
    "2022-07-01",
    "2022-12-31",
    "2023-01-01",
    "2023-06-14",
    "2023-06-15",
    "2023-09-30",
    "2023-10-01",
    "2023-10-02",
    "2023-10-31",
    "2023-11-01",
    "2024-01-31",
    "2024-02-01",
]
_AMOUNTS = [
    "10.00",
    "10.00",
    "0.00",
    "-10.00",
    "7.33",
    "1500.00",
    "1500.01",
    "9876543.21",
    None,
]
_LOAD_TIMESTAMPS = [
    "2022-12-31 23:59:59.999999",
    "2023-01-01",
    "2023-07-01",
    "2023-10-01",
    "2024-03-01",
]
_INSTITUTION_CODES = ["2", "2", "02", "13", None]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = random.Random(seed)
    corp_rows, restaurant_rows = _make_tagged_tables(rng)
    return {
        "panel_txns": _make_panel_rows(rng),
        "account_txns": _make_account_rows(rng),
        "corp_tagged": corp_rows,
        "restaurant_tagged": restaurant_rows,
        "history_requests": _make_request_rows(rng),
        "description_reviews": _make_review_rows(rng),
        "tag_filters": _make_filter_rows(),
        "dropoff_studies": _make_study_rows(),
    }


def _text(rng: random.Random) -> str | None:
    text = (
        rng.choice(["", " ", "POS "])
        + rng.choice(_MERCHANT_NAMES)
        + rng.choice(_DESCRIPTION_SUFFIXES)
    )
    return None if rng.random() < 0.05 else text


def _random_date(rng: random.Random, quits: bool = False) -> dt.date | str | None:
    """Pick a date, usually in 2023. For a churned customer (``quits``), usually before mid-June."""
    if rng.random() < (0.1 if quits else 0.3):
        return rng.choice([*_BOUNDARY_DATES, None])
    return dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(170 if quits else 365))


def _make_panel_rows(rng: random.Random) -> Rows:
    members = [None, "9000000000000000000004471", "", " ", *(f"m{n}" for n in range(8))]
    rows = []
    for txn_id in range(1400):
        member_idx = rng.randrange(len(members))
        tag = rng.choice(_TAGS)
        rows.append(
            {
                "txn_id": txn_id - 100,
                "unique_mem_id": members[member_idx],
                "cobrand_id": rng.choice([1, 1, 1, -2, None]),
                "institution_code": rng.choice(_INSTITUTION_CODES),
                "ir_date": _random_date(
                    rng,
                    quits=member_idx % 3 == 0 or (member_idx % 3 == 1 and bool(tag)),
                ),
                "type": rng.choice(
                    ["debit", "debit", "debit", "credit", "DEBIT", None]
                ),
                "amount": rng.choice(_AMOUNTS),
                "description": _text(rng),
                "primary_merchant_name": tag,
                "loaded_at": rng.choice(_LOAD_TIMESTAMPS),
            }
        )
    for row in rng.sample(rows, 150):
        overrides = [
            {},
            {"loaded_at": rng.choice(_LOAD_TIMESTAMPS)},
            {"amount": rng.choice(_AMOUNTS)},
        ]
        rows.append(row | rng.choice([*overrides, {"description": None}]))
    for holders in ("ab", "bc", "cd", "efghi", "ijklmn", "yz"):
        for amount in range(2 if holders == "yz" else 3):
            joint_txn = {"amount": amount, "description": f"JOINT {holders}"}
            rows += [joint_txn | {"unique_mem_id": holder} for holder in holders * 2]
    rng.shuffle(rows)
    return rows


def _make_account_rows(rng: random.Random) -> Rows:
    customers = [None, "", *(f"c{n}" for n in range(8))]
    return [
        {
            "customer": customers[customer_idx],
            "institution_code": rng.choice(_INSTITUTION_CODES),
            "ir_date": _random_date(rng, quits=customer_idx % 2 == 0),
            "amount": rng.choice(_AMOUNTS),
            "description": _text(rng),
            "filter_group": rng.choice(["PETS", "PETS", "pets", None]),
        }
        for customer_idx in rng.choices(range(len(customers)), k=700)
    ]


def _make_tagged_tables(rng: random.Random) -> tuple[Rows, Rows]:
    online = "FIRST_PARTY_RESTAURANT_ONLINE"
    column_values = {
        "merchant": ["DRAVOLZI", "DRAVOLZI", "dravolzi", "TWO_PART", "", None],
        "secondary_merchant": [
            online,
            online,
            f"{online}_APP",
            online.lower(),
            "",
            None,
        ],
        "ir_date": [*(f"2023-03-{n:02}" for n in range(1, 15)), None],
        "amount": _AMOUNTS,
    }
    corp_rows, restaurant_rows = [], []
    for txn_id in range(400):
        row = {"txn_id": txn_id} | {
            name: rng.choice(values) for name, values in column_values.items()
        }
        corp_rows += [row] * rng.choice([0, 1, 1, 1, 1, 2])
        changed_col = rng.choice(list(column_values))
        row = row | {changed_col: rng.choice(column_values[changed_col])}
        if row["merchant"] is not None:
            row["merchant"] += rng.choice(
                ["_1ST_PARTY_WEB", "_1st_Party", "_IN_STORE", ""]
            )
        restaurant_rows += [row] * rng.choice([0, 1, 1, 1, 1, 2])
    return corp_rows, restaurant_rows


def _make_request_rows(rng: random.Random) -> Rows:
    valid_dates = [
        None,
        None,
        "2023-01-01",
        "2023-06-15",
        "0001-01-01",
        "9999-12-31",
        "2024-02-29",
    ]
    invalid_dates = [
        "",
        "2023-02-29",
        "2023-1-01",
        " 2023-01-01",
        "2023-01-01\n",
        "0000-01-01",
        "2023",
    ]
    return [
        {
            "customer": rng.choice(["c1", "c2", "c3", "C1", "c1 ", "", None]),
            "since_text": rng.choice(valid_dates * 3 + invalid_dates),
            "before_text": rng.choice(valid_dates * 3 + invalid_dates),
        }
        for _ in range(120)
    ]


def _make_review_rows(rng: random.Random) -> Rows:
    filter_ids = [
        *(row["filter_id"] for row in _make_filter_rows()[:-1]),
        "UNKNOWN",
        "BRULVANTO_",
        None,
    ]
    return [
        {
            "filter_id": rng.choice(filter_ids),
            "description": _text(rng),
            "belongs": rng.choice([True, False, False, None]),
        }
        for _ in range(500)
    ]


def _make_filter_rows() -> Rows:
    def make_row(
        filter_id: str,
        merchant: str | None,
        wide_pattern: str,
        old_rule: tuple,
        new_rule: tuple,
    ) -> dict:
        row = {
            "filter_id": filter_id,
            "merchant": merchant,
            "wide_pattern": wide_pattern,
        }
        for version, rule in (("old", old_rule), ("new", new_rule)):
            columns = (
                f"{version}_{name}" for name in ("includes", "excludes", "max_amount")
            )
            row |= zip(columns, rule)
        return row

    online_rule = (["BRUL ?VANTO", r"ONLINE|\sAPP\s"], ["ARENA"], 1500)
    return [
        make_row(
            "BRULVANTO_ONLINE",
            "BRULVANTO",
            "BRUL ?V",
            online_rule,
            (["VANTO?.ON"], ["DRAV"], 2000),
        ),
        make_row(
            "BRULVANTO",
            "Brulvanto",
            "BRULV",
            (["BRULVANT"], [], None),
            (["BRU?LV"], [], None),
        ),
        make_row(
            "KOINVARQ",
            "BRULVANTO",
            "KOIN",
            (["KOINVARQ"], [], 1500),
            (["(?i)koin"], [], None),
        ),
        make_row("NO CLAUSES", "", "", ([], [], 0), ([], [], None)),
        make_row(
            "", None, "ON", ([], ["WUFF|GROOM"], None), (['"A", B\\\\'], [], None)
        ),
        make_row(
            "it's/odd",
            None,
            "茶|FF",
            (["茶屋"], [], None),
            (["(WUFF|GROOM)+"], ["^POS"], -1),
        ),
        make_row(
            "IDLE", "IDLE", "NOWHERE", (["NOWHERE"], [], None), (["NOWHERE"], [], None)
        ),
    ]


def _make_study_rows() -> Rows:
    defaults = {
        "merchant": "brulvanto",
        "filter_id": "KOINVARQ",
        "good_start": "2023-01-01",
        "good_end": "2023-06-14",
        "bad_start": "2023-06-15",
        "bad_end": "2023-09-30",
        "min_txns": 3,
    }
    overrides = [
        {},
        {"merchant": ""},
        {"merchant": None},
        {"merchant": "NOBODY", "filter_id": "NO CLAUSES"},
        {"merchant": "NOBODY", "filter_id": "UNKNOWN"},
        {"merchant": "NOBODY", "filter_id": None},
        {"institution_codes": []},
        {"institution_codes": ["2", None]},
        {"good_end": "2023-07-31"},
        {"good_start": "2023-06-14", "good_end": "2023-01-01"},
        {"bad_start": "2023-09-30", "bad_end": "2023-06-15"},
        {"good_start": "2017-01-01", "bad_end": "9999-12-31", "min_txns": 0},
        {"bad_start": "2021-01-01", "bad_end": "2022-12-31"},
        {"bad_end": None},
        {"min_txns": None},
        {"study_id": 4097, "min_txns": 12},
    ]
    return [defaults | override for override in overrides]
