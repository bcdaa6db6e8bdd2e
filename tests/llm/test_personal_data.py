"""Personal data is detected in plain and obfuscated text. All identifiers here are synthetic."""

import hashlib
import re

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import queries
from spendlens.llm.deobfuscation import IDENTIFIER_PREFILTER_PATTERN, DeobfuscatedText
from spendlens.llm.personal_data import find_spans, mask_personal_data
from tests.llm.corpus import documents, stored, write_documents
from tests.support import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PLAIN_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1.",
    "255.",
    "256",
    "4111",
    "1111",
]
OBFUSCATED_FRAGMENTS = " at |[at]| dot |_DOT_|one|two|ｏ|＠|\u200b|о|ne|x| ".split("|")


def find_reference_spans(text):
    def is_valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        luhn_terms = (digit * (1 + n % 2) for n, digit in enumerate(reversed(digits)))
        if kind == "card":
            return (
                14 <= len(digits) <= 19
                and sum(d - 9 * (d > 9) for d in luhn_terms) % 10 == 0
            )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PLAIN_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_plain_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim dot lee AT mail DOT example DOT org"),
        ("email", "kim(at)example.org"),
        ("email", "kim_at_example_dot_org"),
        ("email", "kіm＠ехаmрlе．оrg"),
        ("email", "kim@\u200bexample.\u200borg"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "４１１１-١١١١-𝟏𝟏𝟏𝟏-1111"),
        ("phone", "plus one (two zero two) five five five dash zero one four two"),
    ],
)
def test_obfuscated_span_maps_to_exact_source_offsets(kind, disguised):
    text = f"🙂 Ｎｏ one\u200b asked: {disguised}; two went on."
    [span] = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguised,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "we met at noon. Someone left",
        "look at the dot com years",
        "one two three, at home",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


@settings(deadline=None, max_examples=30)
@given(
    st.lists(
        st.lists(st.sampled_from(OBFUSCATED_FRAGMENTS), max_size=6).map("".join),
        min_size=40,
    )
)
def test_prefilter_has_no_false_negatives(texts):
    for text, is_candidate in zip(
        texts, pc.match_substring_regex(texts, IDENTIFIER_PREFILTER_PATTERN)
    ):
        assert is_candidate.as_py() or not re.search(
            "[0-9@]", DeobfuscatedText(text).text
        )


def test_masks_edge_case_rows(spark):
    long_text = "a" * 300_000 + " " + "7" * 300_000
    rows = [
        (None, "é kim at example dot org!"),
        (1, None),
        (2, ""),
        (3, "192.0.2.7@example.org and +1 202 555 0142"),
        *[(4, f"{long_text} x 192.0.2.7")] * 2,
    ]
    assert collect_sorted_rows(
        documents(spark, rows).select("doc_id", mask_personal_data())
    ) == [
        (None, "é <EMAIL>!"),
        (1, None),
        (2, ""),
        (3, "<EMAIL> and <PHONE>"),
        *[(4, f"{long_text} x <IP>")] * 2,
    ]
    assert documents(spark, []).select(mask_personal_data()).collect() == []


def test_job_counts_plain_spans_and_lists_all_spans(spark, tmp_path):
    write_documents(
        tmp_path / "documents.parquet", [(1, "k [at] b.org 1.2.3.4"), (2, None)]
    )
    result_df = queries.personal_data(spark, str(tmp_path))
    assert collect_sorted_rows(result_df.drop("base_sha256")) == [
        (1, 0, 1, 0, 0, "email:0:12,ip:13:20", 1),
        (2, 0, 0, 0, 0, "", 0),
    ]


def test_job_matches_reference_patterns(spark, sample_dir):
    def build_expected_row(doc):
        spans = find_reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        )

    expected = sorted(map(build_expected_row, stored(sample_dir, "documents")))
    assert collect_sorted_rows(queries.personal_data(spark, sample_dir)) == expected
