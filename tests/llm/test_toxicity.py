"""The classifier learns from its training labels only, and generalises. The insults are made up."""

import math
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlens.llm import queries, toxicity
from spendlens.llm.ftrl import FtrlParams, FtrlLearner
from tests.llm.corpus import assert_columns_preserved, documents, generate_text, stored
from tests.support import collect_sorted_rows, collect_sorted_values


def fit(spark, examples, **options):
    docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in examples])
    labels = [(doc_id, label) for doc_id, _, label in examples]
    return toxicity.fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int"), **options
    )


def test_ftrl_updates_match_published_rule():
    params = FtrlParams(alpha=0.5, beta=1, l1=0.6, l2=0.1)
    rng = np.random.default_rng(1)
    learner = FtrlLearner(4, params)
    z = [0.0] * 4
    n = [0.0] * 4

    def compute_weight(i):
        if abs(z[i]) <= params.l1:
            return 0.0
        denominator = (params.beta + math.sqrt(n[i])) / params.alpha + params.l2
        return -(z[i] - math.copysign(params.l1, z[i])) / denominator

    for features in rng.random((50, 4)) * [1, 1, 1, 0.01]:
        label = features[0] > features[1]
        weights = [compute_weight(i) for i in range(4)]
        learner.learn(np.arange(4), features, label)
        for i, gradient in enumerate(
            (1 / (1 + math.exp(-features @ weights)) - label) * features
        ):
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / params.alpha
            z[i], n[i] = z[i] + gradient - sigma * weights[i], n[i] + gradient**2
    expected = {i: compute_weight(i) for i in range(4) if compute_weight(i)}
    assert dict(zip(*learner.sparse_weights())) == pytest.approx(expected)
    assert 3 not in expected


def test_learns_word_order_from_skip_grams(spark):
    def make_example(n):
        first, last = ("you", "blorp") if n % 2 else ("blorp", "you")
        return (
            n,
            f"{generate_text(5, n)} {first} filler{n} {last} {generate_text(5, -n - 1000)}",
            n % 2,
        )

    model = fit(spark, [make_example(n) for n in range(300)])
    held_out_df = documents(spark, [make_example(n)[:2] for n in range(300, 310)])
    assert collect_sorted_values(
        toxicity.drop_toxic(held_out_df, model), "doc_id"
    ) == list(range(300, 310, 2))
    assert model.weights.count() < 50


def test_handles_edge_case_rows(spark):
    examples = [
        (n, f"{generate_text(8, n)} {'zarnak' * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(99)
    ]
    edge_cases = [
        (None, "calm", 1),
        (100, None, 0),
        (101, "", 0),
        (102, "calm", None),
        *examples[:9],
    ]
    model = fit(spark, examples + edge_cases, max_training_docs=90)
    non_toxic_rows = [
        (None, "calm"),
        (1, None),
        (2, ""),
        *[(3, generate_text(60_000, 1) + " zarnak")] * 2,
    ]
    filtered_df = toxicity.drop_toxic(
        documents(spark, [*non_toxic_rows, (4, "You ZARNAK!")]), model
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == non_toxic_rows
    assert_columns_preserved(filtered_df)
    assert toxicity.drop_toxic(documents(spark, []), model).collect() == []


def test_model_without_training_examples_scores_zero(spark):
    assert collect_sorted_rows(
        documents(spark, [(1, "zarnak")]).select(fit(spark, []).score())
    ) == [(0.0,)]


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_rows = collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))
    labels = {row["doc_id"]: row["toxic"] for row in stored(sample_dir, "labels")}
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, *_ in scored_rows
    )
    assert all(
        0 <= score <= 1 and pred == (score >= 0.5) for *_, score, pred in scored_rows
    )
    held_out_preds = {
        doc_id: pred
        for doc_id, is_held_out, _, pred in scored_rows
        if is_held_out and doc_id in labels
    }
    outcomes = [(labels[doc_id], pred) for doc_id, pred in held_out_preds.items()]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )

    flipped_labels = [
        {"doc_id": doc_id, "toxic": label ^ (doc_id in held_out_preds)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert (
        collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path)))
        == scored_rows
    )
