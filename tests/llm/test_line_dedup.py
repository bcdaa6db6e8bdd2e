"""Later occurrences of three-line windows are removed."""

from spendlens.llm.line_dedup import (
    line_dedup_report,
    remove_repeated_lines,
    find_repeated_line_ranges,
)
from tests.llm.corpus import assert_columns_preserved, documents, words
from tests.support import collect_sorted_rows


def lines(tokens):
    return "\n".join(tokens).replace("_", "")


def test_removes_repeated_windows_and_keeps_first_occurrence(spark):
    before_and_after = {
        None: ("abcn", "n"),
        1: ("abcde", "abcde"),
        2: ("xabcdey", "xy"),
        3: ("abxcd", "abxcd"),
        4: ("abczbcd", "z"),
        5: ("pqrpqr", "pqr"),
        6: ("mmmmm", "m"),
        7: ("u____v", "u____v"),
        8: ("ABC", "ABC"),
        9: ("ab", "ab"),
    }
    docs_df = documents(
        spark, [(doc_id, lines(pair[0])) for doc_id, pair in before_and_after.items()]
    )
    assert collect_sorted_rows(line_dedup_report(docs_df)) == [
        (doc_id, len(before), len(before) - len(after), lines(after))
        for doc_id, (before, after) in before_and_after.items()
    ]


def test_merges_repeated_line_positions_into_ranges(spark):
    docs_df = documents(spark, [(1, lines("abcd")), (2, lines("abcdabcxbcd"))])
    assert collect_sorted_rows(find_repeated_line_ranges(docs_df), "ranges") == [
        ([(0, 7), (8, 11)],)
    ]


def test_handles_edge_case_rows(spark, without_broadcasts):
    long_text = lines(words(30_000, 1))
    unchanged_rows = [(1, None), (2, ""), (3, long_text), *[(4, lines("abc"))] * 30]
    docs_df = documents(
        spark, [*unchanged_rows, (5, long_text), (6, lines("abcx")), (6, lines("yabc"))]
    )
    cleaned_df = remove_repeated_lines(docs_df)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        *unchanged_rows,
        (6, "x"),
        (6, "y"),
    ]
    assert_columns_preserved(cleaned_df)


def test_handles_empty_table(spark):
    assert line_dedup_report(documents(spark, [])).collect() == []
