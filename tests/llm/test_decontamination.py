"""Tests for detecting, counting and removing benchmark contamination."""

import numpy as np
import pytest

from spendlens.llm import decontamination
from spendlens.llm.words import Words
from tests.llm.corpus import assert_columns_preserved, documents, generate_text
from tests.support import collect_sorted_rows

QUESTION = "a b c d e f g h i j k l"
LONG_TEXT = generate_text(40_000, 1)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, "Ünï, K L!"),
    (11, None),
    (12, "?!"),
    (None, "unnamed"),
]
DOCUMENTS = [
    (None, "unnamed"),
    (1, None),
    (2, ""),
    (3, "é: A,b;c d\ne f g h i J. end"),
    (4, "a b c d e f g h i x k l"),
    (5, f"{QUESTION} Ünï k l ünï k l"),
    (6, "a b c d e"),
    (7, "f g h i j"),
    *[(8, f"{LONG_TEXT} c d e f g h i j k l")] * 2,
]


@pytest.fixture
def benchmark(spark):
    return documents(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_index_bytes", [decontamination.MAX_INDEX_BYTES, 500])
def test_matches_are_independent_of_index_sharding(spark, benchmark, max_index_bytes):
    result_df = decontamination.find_contamination(
        documents(spark, DOCUMENTS), benchmark, max_index_bytes=max_index_bytes
    )
    assert collect_sorted_rows(result_df.drop("runs")) == [
        (None, 1, 1, []),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 12, 10, ["9"]),
        (4, 12, 0, []),
        (5, 18, 15, ["10", "9"]),
        (6, 5, 0, []),
        (7, 5, 0, []),
        *[(8, 40_010, 10, ["9"])] * 2,
    ]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    filtered_df = decontamination.drop_contaminated(
        documents(spark, DOCUMENTS), benchmark
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (2,), (4,), (6,), (7,)]
    cleaned_df = decontamination.remove_contaminated_spans(
        documents(spark, DOCUMENTS), benchmark
    )
    cleaned_texts = {None: "", 3: "é: . end", 5: " ünï k l", 8: f"{LONG_TEXT} "}
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (doc_id, cleaned_texts.get(doc_id, text)) for doc_id, text in DOCUMENTS
    ]
    assert_columns_preserved(filtered_df)
    assert_columns_preserved(cleaned_df)


def test_hash_collisions_do_not_cause_false_matches(spark, benchmark, monkeypatch):
    monkeypatch.setattr(
        Words, "ngrams", lambda self, _: np.zeros(len(self.rows), np.uint64)
    )
    result_df = decontamination.find_contamination(
        documents(spark, DOCUMENTS[3:5]), benchmark
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_hit") == [(3, 10), (4, 0)]


def test_handles_empty_tables(spark, benchmark):
    assert (
        decontamination.find_contamination(documents(spark, []), benchmark).collect()
        == []
    )
    result_df = decontamination.find_contamination(
        documents(spark, DOCUMENTS[3:4]), benchmark.limit(0)
    )
    assert collect_sorted_rows(result_df) == [(3, 12, 0, [], [])]
