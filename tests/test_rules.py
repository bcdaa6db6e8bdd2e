"""Tests for rule evaluation, keyword extraction and multi-filter matching."""

import random
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, rlike, size

from spendlens import Rule, TagFilter
from spendlens.functions import matching, patterns
from spendlens.functions.rules import as_column
from spendlens.functions.sql_text import quote_text
from spendlens.operators.capture import capture_rule
from spendlens.operators.tagging import compute_rule_diffs
from spendlens.sources.settings import (
    MAX_SETTINGS_ROWS,
    load_filter,
    collect_settings_rows,
)
from tests.support import (
    frame,
    make_panel_df,
    collect_sorted_rows,
    collect_sorted_values,
)

_REGEX_ATOMS = [
    "A",
    "B",
    "C",
    "ABC",
    "BCA",
    "CAB",
    "AAB",
    " ",
    ".",
    r"\W",
    r"\.",
    "[AB]",
    "[^C]",
]


def _random_pattern(rng: random.Random, depth: int = 2) -> str:
    def random_term() -> str:
        draw = rng.random()
        if draw < 0.08:
            return rng.choice(["^", "$", r"\b", "(?<!AB)", "(?=C)", "(?!ABC)"])
        if draw < 0.25 and depth:
            group_prefix = rng.choice(["(", "(?:"])
            return f"{group_prefix}{_random_pattern(rng, depth - 1)}){rng.choice(['', '', '?'])}"
        return rng.choice(_REGEX_ATOMS) + rng.choice(
            ["", "", "", "", "?", "*", "+", "{0,2}", "+?"]
        )

    alternatives = [
        "".join(random_term() for _ in range(rng.randint(1, 4)))
        for _ in range(rng.randint(1, 2))
    ]
    for _ in range(rng.choice([0, 0, 6])):
        word = "".join(rng.choices(["A", "B", "C", " ", r"\."], k=rng.randint(2, 5)))
        alternatives.insert(rng.randint(0, len(alternatives)), word)
    return "|".join(alternatives)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("ACME ?SHOPS", {"SHOPS"}),
        (r"\b(ACME|BOLT)\b", {"ACME", "BOLT"}),
        (r"ACME\.EX|ACME", {"ACME"}),
        ("(?<!LONGWORD)AB", {"AB"}),
        ("(LONGWORD)?AB", {"AB"}),
        ("AB[)|]C", {"AB"}),
        ("ACME|", {""}),
        (r"ACME|\d+", {""}),
        ("(?i)acme", {""}),
        (r"\QA|B\E", {""}),
        ("[]ACME]", {""}),
        ("[A[B]CDE]", {""}),
        (r"\x41CME", {""}),
        (r"\p{Upper}", {""}),
    ],
)
def test_keywords(pattern, expected):
    assert patterns.keywords(pattern) == expected


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.integers(), st.lists(st.text("ABC .", max_size=12), min_size=20, max_size=20))
def test_every_match_contains_a_keyword(seed, texts):
    pattern = _random_pattern(random.Random(seed))
    for text in texts:
        if re.search(pattern, text):
            assert any(word in text for word in patterns.keywords(pattern))


def test_keyword_prefilter_preserves_rule_matches(spark):
    rng = random.Random(7)
    rules = {f"r{n:03}": Rule([_random_pattern(rng)]) for n in range(300)}
    texts = ["".join(rng.choices("AABBCC .", k=rng.randrange(14))) for _ in range(300)]
    df = make_panel_df(spark, ({"description": text} for text in [*texts, None]))
    named_patterns = [(name, rule.includes[0]) for name, rule in rules.items()]
    patterns_df = spark.createDataFrame(named_patterns, ["id", "pattern"])
    expected_df = df.join(patterns_df, rlike("description", "pattern")).select(
        "txn_id", "id"
    )
    result_df = df.select("txn_id", explode(matching.matching_rule_names(rules)))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df) != []


def test_matches_keyword_at_end_of_long_text(spark):
    df = make_panel_df(spark, [{"description": "MEMO " * 5000 + "ACME"}])
    assert df.select(matching.matching_rule_names({"acme": Rule(["ACME$"])})).first()[
        0
    ] == ["acme"]


def test_matches_long_alternations_with_escaped_punctuation(spark):
    long_word, punctuated = "AB" * 2000, [
        "A-B",
        "A&B",
        "A&&",
        "A^B",
        "A]B",
        "A\\B",
        "A#B",
        "A|B",
    ]
    alternation = "|".join(
        [*(f"SHOP{n}X" for n in range(3000)), *map(re.escape, punctuated), long_word]
    )
    expected = ["SHOP2999X", f"POS {long_word}", *punctuated]
    df = make_panel_df(
        spark,
        ({"description": text} for text in [*expected, long_word[1:], "A.B", "SHOP"]),
    )
    rule = Rule([alternation])
    assert collect_sorted_values(capture_rule(df, rule), "description") == sorted(
        expected
    )
    assert df.where(
        size(matching.matching_rule_names({"list": rule})) == 1
    ).count() == len(expected)


def test_two_thousand_filters_run_in_one_scan(spark):
    names = [f"SHOP{n}X" for n in range(2000)]
    filters = [
        TagFilter(name, Rule(name), Rule(name, "OLD"), Rule(name)) for name in names
    ]
    df = make_panel_df(
        spark, [{"description": "OLD SHOP7X SHOP1999X"}, {"description": "SHOP"}]
    )
    assert collect_sorted_rows(
        compute_rule_diffs(df, filters), "filter_id", "old_rule", "new_rule"
    ) == [
        ("SHOP1999X", False, True),
        ("SHOP7X", False, True),
    ]


def test_rule_uses_three_valued_logic(spark):
    cases = [
        ("ACME WEB", "50.00", True),
        ("ACME WEB", "50.01", False),
        ("ACME WEB", None, None),
        ("ACME", None, False),
        ("acme web", 1, False),
        ("OLD ACME WEB", 1, False),
        (None, 1, None),
        (None, 99, False),
    ]
    df = make_panel_df(
        spark, ({"description": text, "amount": amount} for text, amount, _ in cases)
    )
    rule = Rule(["ACME", "WEB"], ["^OLD"], Decimal("5E1"))
    for condition in (rule, rule.sql()):
        results = collect_sorted_rows(df.select("txn_id", as_column(condition)))
        assert [result for _, result in results] == [expected for *_, expected in cases]


@pytest.mark.parametrize(
    "condition",
    [Rule([r"A\WB"]), r"description RLIKE 'A\\WB'", r'DESCRIPTION rlike "A\\WB"'],
)
def test_backslashes_are_unescaped_only_in_sql_strings(spark, condition):
    df = make_panel_df(spark, [{"description": "A-B"}, {"description": "AWB"}])
    assert collect_sorted_values(capture_rule(df, condition), "description") == ["A-B"]


def test_text_column_is_configurable(spark):
    df = make_panel_df(spark, [{}, {"description": "OTHER"}]).withColumnRenamed(
        "description", "a memo"
    )
    assert collect_sorted_values(
        capture_rule(df, Rule("ACME"), "a memo"), "txn_id"
    ) == [1]


def test_quoted_text_round_trips_through_sql_parser(spark):
    texts = ["it's", "\\'", r"\%\_A", "${spark.app.name}", "a\nb", "茶😀", ""]
    assert list(spark.range(1).selectExpr(*map(quote_text, texts)).first()) == texts


def test_missing_filter_matches_no_rows(spark):
    missing_filter = load_filter(frame(spark, "tag_filters", []), "ACME")
    assert capture_rule(
        make_panel_df(spark, [{}, {"description": ""}]), missing_filter.wide
    ).isEmpty()


def test_oversized_settings_raise_instead_of_truncating(spark, configure):
    configure(MAX_SETTINGS_ROWS[0], 5)
    with pytest.raises(ValueError, match="may hold 5 rows"):
        collect_settings_rows(spark.range(6))
