"""Compact windows cover every subsequence, and repeated passages are detected and removed."""

import random
from collections import defaultdict

import numpy as np
import pytest

from spendlens.llm import queries
from spendlens.llm.compact_windows import PassageSearch, cartesian_nodes
from spendlens.llm.substring_dedup import find_passages, passage_report, remove_passages
from spendlens.llm.tables import read_table
from spendlens.llm.words import mix
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    to_lowercase_bytes,
    generate_text,
    stored,
)
from tests.support import collect_sorted_rows


def word_ngrams(text: bytes, length: int) -> set[tuple]:
    words = text.split()
    return {tuple(words[n : n + length]) for n in range(len(words) - length + 1)}


@pytest.mark.parametrize("distinct_tokens", [1, 4, 10**6])
def test_each_long_subsequence_maps_to_one_window_with_matching_min_hash(
    distinct_tokens,
):
    hashes = mix(
        np.random.default_rng(1).integers(distinct_tokens, size=150, dtype=np.uint64)
    )
    left_bounds = np.array([0, 60, 60, 66])
    right_bounds = np.array([56, 56, 62, 150])
    subsequences = [
        (first, last, hashes[centre])
        for left, centre, right in cartesian_nodes(
            hashes, left_bounds, right_bounds, 7
        ).T
        for first in range(left, centre + 1)
        for last in range(max(centre, first + 6), right)
    ]
    assert sorted(subsequences) == [
        (first, last, hashes[first : last + 1].min())
        for left, right in zip(left_bounds, right_bounds)
        for first in range(left, right)
        for last in range(first + 6, right)
    ]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = generate_text(50, 1)
    long_passage = generate_text(200, 2)
    cases = {
        1: (f"{passage} . {long_passage}", False),
        2: (passage.replace("b", "B").replace(" ", "\n"), True),
        3: (generate_text(49, 1), False),
        4: (replace_words(long_passage, 40, 80, 120, 160), True),
        5: (replace_words(long_passage, *range(0, 200, 12), mark=5), False),
        6: (f"{generate_text(60, 3)} {generate_text(60, 3)}", False),
    }

    def build_text(doc_id, snippet):
        return f"{generate_text(70, 10 + doc_id)} {snippet} {generate_text(70, 20 + doc_id)}"

    docs_df = documents(
        spark,
        [
            (doc_id, build_text(doc_id, snippet))
            for doc_id, (snippet, _) in cases.items()
        ],
    )
    report_df = passage_report(docs_df, find_passages(docs_df))
    assert collect_sorted_rows(report_df) == [
        (
            doc_id,
            removed or doc_id == 1,
            removed * len(snippet.encode()),
            [1] * removed,
            build_text(doc_id, snippet * (not removed)),
        )
        for doc_id, (snippet, removed) in cases.items()
    ]


def test_widely_shared_passage_produces_one_link_per_document(
    spark, without_broadcasts
):
    rows = [
        (
            n,
            f"{generate_text(n % 40, 10 + n)} {generate_text(55, 1)} {generate_text(9, 999 + n)}",
        )
        for n in range(300)
    ]
    passages_df = find_passages(documents(spark, rows).repartition(3))
    assert collect_sorted_rows(passages_df, "doc_id", "source_id", "n_words") == [
        (n, 0, 55) for n in range(1, 300)
    ]


def test_detects_passage_despite_earlier_partial_quotes(spark, without_broadcasts):
    passage = generate_text(50, 1)
    quotes = [" ".join(passage.split()[part]) for part in (slice(49), slice(-45, None))]
    snippets = enumerate([*quotes, passage, passage, passage])
    rows = [
        (n, f"{generate_text(70, 10 + n)} {snippet} {generate_text(70, 20 + n)}")
        for n, snippet in snippets
    ]
    # Add synthetic texts so that every shingle of the passage is a min-hash in one of them.
    rows += [(-1 - n, " ".join(passage.split()[n : n + 5] * 12)) for n in range(46)]
    docs_df = documents(spark, rows).repartition(3)
    report_df = passage_report(docs_df, find_passages(docs_df)).where("shares_passage")
    n_bytes = len(passage.encode())
    assert collect_sorted_rows(
        report_df, "doc_id", "n_removed_bytes", "source_ids"
    ) == [
        (2, 0, []),
        (3, n_bytes, [2]),
        (4, n_bytes, [2]),
    ]


def test_detects_every_repeated_substring_when_all_shingles_are_common(spark):
    rng = random.Random(1)
    search = PassageSearch(min_words=12, shingle_words=3)
    texts = [" ".join(rng.choices("aaabc", k=rng.randint(10, 60))) for _ in range(150)]
    texts += [" ".join("d" * n) for n in (11, 12, 300, 40)]
    matched_offsets = defaultdict(set)
    source_ids = set()
    for match in find_passages(documents(spark, enumerate(texts)), search).collect():
        matched_offsets[match.doc_id].update(range(match.start, match.end))
        source_ids.add(match.source_id)
        passage = texts[match.doc_id][match.start : match.end]
        shingles = word_ngrams(passage, 3)
        source_shingles = word_ngrams(
            texts[match.source_id][match.source_start : match.source_end], 3
        )
        assert (
            match.source_id < match.doc_id
            and len(passage.split()) == match.n_words >= 12
        )
        assert (
            len(shingles & source_shingles) / len(shingles | source_shingles)
            == match.similarity
            >= 0.8
        )
    first_id_by_substring, width = {}, 2 * 12 - 1
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text) - width + 1, 2):
            if (
                first_id := first_id_by_substring.setdefault(
                    text[start : start + width], doc_id
                )
            ) < doc_id:
                assert (
                    matched_offsets[doc_id].issuperset(range(start, start + width))
                    and first_id in source_ids
                )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(40_000, 1)
    repetitive_text = " ".join(["la"] * 20_000)
    unchanged_rows = [
        (None, long_text),
        (1, None),
        (2, ""),
        *[(3, long_text)] * 2,
        (4, repetitive_text),
    ]
    docs_df = documents(
        spark, [*unchanged_rows, (5, "a"), *[(5, long_text)] * 2, (6, repetitive_text)]
    )
    cleaned_df = remove_passages(docs_df, find_passages(docs_df))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        *unchanged_rows,
        (5, ""),
        (5, ""),
        (5, "a"),
        (6, ""),
    ]
    assert_columns_preserved(cleaned_df)


def test_handles_empty_table(spark):
    docs_df = documents(spark, [])
    assert passage_report(docs_df, find_passages(docs_df)).collect() == []


def test_sample_passages_meet_length_and_similarity_thresholds(spark, sample_dir):
    texts = {
        doc["doc_id"]: to_lowercase_bytes(doc["text"])
        for doc in stored(sample_dir, "documents")
    }
    matches = find_passages(read_table(spark, sample_dir, "documents")).collect()
    assert matches
    for match in matches:
        passage = texts[match.doc_id][match.start : match.end]
        shingles = word_ngrams(passage, 5)
        source_shingles = word_ngrams(
            texts[match.source_id][match.source_start : match.source_end], 5
        )
        assert (
            match.source_id < match.doc_id
            and len(passage.split()) == match.n_words >= 50
        )
        assert (
            len(shingles & source_shingles) / len(shingles | source_shingles)
            == match.similarity
            >= 0.8
        )


def test_job_deduplicates_fifty_word_ngrams_across_documents(spark, sample_dir):
    texts = {
        doc["doc_id"]: to_lowercase_bytes(doc["text"])
        for doc in stored(sample_dir, "documents")
    }
    doc_ids_by_hash = defaultdict(set)
    for row in queries.repeated_passages(spark, sample_dir).collect():
        for ngram in word_ngrams(to_lowercase_bytes(row.text), 50) & word_ngrams(
            texts.pop(row.doc_id), 50
        ):
            doc_ids_by_hash[hash(ngram)].add(row.doc_id)
    assert not texts and max(map(len, doc_ids_by_hash.values())) == 1
