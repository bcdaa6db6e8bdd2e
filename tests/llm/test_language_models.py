"""The context-tree model and the unigram baseline match their textbook definitions."""

import math
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from spendlens.llm import context_tree, key_tables, queries
from tests.llm.corpus import (
    documents,
    to_lowercase_bytes,
    generate_text,
    stored,
    write_documents,
)
from tests.support import collect_sorted_rows


def bits_with_context(text, depth):
    """Yield ``(prefix within the byte, context, bit)`` per bit, most recent context byte first."""
    data = b"\xff" * depth + to_lowercase_bytes(text) + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - depth : offset][::-1], bits[n]) for n in range(8)
        )


def weighted_probability(events, depth):
    """Return the exact context-tree probability of ``(context, bit)`` events at the given depth."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if depth == 0:
        return kt_estimate
    child_probabilities = (
        weighted_probability(
            [(c[1:], bit) for c, bit in events if c[0] == byte], depth - 1
        )
        for byte in {context[0] for context, _ in events}
    )
    return (kt_estimate + math.prod(child_probabilities)) / 2


def exact_score(text, training_texts, depth):
    training_events = [
        decision
        for sample in training_texts
        for decision in bits_with_context(sample, depth)
    ]
    score = 0.0
    for prefix, *event in bits_with_context(text, depth):
        events = [
            train_event
            for train_prefix, *train_event in training_events
            if train_prefix == prefix
        ]
        before, after = (
            weighted_probability(sequence, depth)
            for sequence in (events, [*events, event])
        )
        score += math.log10(after / before)
    return score


def compute_baseline_metrics(rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2

    tokenized = [
        (doc_id, [*to_lowercase_bytes(text).split(), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), n_in_vocab, total, pytest.approx(score, rel=1e-9)


@pytest.mark.parametrize("depth, max_broadcast_keys", [(2, 0), (4, 12), (6, 10**6)])
def test_scores_match_exact_context_tree_weighting(
    spark, monkeypatch, depth, max_broadcast_keys
):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_BUCKET", 20)
    monkeypatch.setattr(key_tables, "_TALLY_KEYS", 4)
    training_texts = ["Abracadabra abra", "abra é cadabra", "abra é cadabra", None]
    texts = [*training_texts, "cabra ABRA", "zé", ""]
    docs_df = documents(spark, enumerate(texts))
    is_training = col("doc_id") < len(training_texts)
    scored_df = context_tree.context_tree_scores(
        docs_df, is_training, depth, max_broadcast_keys
    )
    expected = [
        pytest.approx(exact_score(text, training_texts, depth), rel=1e-9)
        for text in texts
    ]
    assert collect_sorted_rows(scored_df, "document.doc_id", "score") == list(
        enumerate(expected)
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = context_tree.context_tree_scores(
        documents(spark, [(1, "abc")]), lit(None) > 0
    )
    assert scored_df.first().bits_per_byte == pytest.approx(8)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, "A b"),
            (1, None),
            (2, ""),
            (3, "a\x0bÉ\xa0é"),
            (4, "a"),
            (4, "a"),
            (4, "a b c"),
        ]
        + [
            (doc_id, generate_text(5_000 * doc_id, doc_id % 3))
            for doc_id in range(5, 12)
        ],
    ],
    ids=["empty", "odd"],
)
def test_job_scores_every_row(spark, tmp_path, rows):
    write_documents(tmp_path / "documents.parquet", rows)
    scored_rows = collect_sorted_rows(
        queries.language_model_scores(spark, str(tmp_path))
    )
    assert [row[:6] for row in scored_rows] == list(compute_baseline_metrics(rows))
    assert all(-math.inf < row[6] < 0 for row in scored_rows)


def test_job_compresses_held_out_texts(spark, sample_dir):
    scored_rows = collect_sorted_rows(queries.language_model_scores(spark, sample_dir))
    rows = sorted(
        (doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents")
    )
    assert [row[:6] for row in scored_rows] == list(compute_baseline_metrics(rows))
    held_out_scores = sorted(row[-1] for row in scored_rows if row[1])
    assert held_out_scores[len(held_out_scores) // 2] < 2.6
