"""Tests for model quality on held-out data and for leakage from held-out or future data."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spendlens import Rule, TagFilter
from spendlens.functions.activity import Activity
from spendlens.learning import baseline, discovery, risk, rule_proposal, segments
from spendlens.queries import learned
from spendlens.queries.defaults import PERIODS
from spendlens.queries.shared_sql import MERCHANT, IS_INACTIVE, activity
from spendlens.sources.tables import read_table
from tests.support import (
    day,
    query_duckdb,
    frame,
    make_panel_df,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)

CUSTOMER_ACTIVITY_SQL = f"""
    SELECT {MERCHANT} AS merchant, unique_mem_id, {activity()} FROM panel_txns
    WHERE merchant IS NOT NULL AND unique_mem_id IS NOT NULL GROUP BY 1, 2
    HAVING txns_good + txns_bad > 0"""


def test_tagger_predicts_held_out_labels(spark, sample_dir, workspace):
    results = collect_sorted_rows(
        learned.learned_merchant_tagger(spark, sample_dir, workspace)
    )
    predicted = {row[0]: row[3] for row in results}
    held_out = Counter()
    unlabelled = Counter()
    num_correct = 0
    for row in read_stored_rows(sample_dir, "panel_txns"):
        text = (row["description"] or "").upper().strip(" ")
        label = (row["primary_merchant_name"] or "").upper().strip(" ")
        if text and not label:
            unlabelled[text] += 1
        elif text and row["txn_id"] % 5 == 0:
            held_out[text] += 1
            num_correct += predicted[text] == label
    counts = sorted(
        (text, held_out[text], unlabelled[text]) for text in held_out | unlabelled
    )
    assert [row[:3] for row in results] == counts
    assert all(0 < row[4] < 1 for row in results)
    assert (
        workspace.summary("merchant_tagger")["accuracy"]
        == num_correct / held_out.total()
        > 0.95
    )


def test_tagger_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out = {"txn_id": 5, "description": "#123", "primary_merchant_name": "Hidden"}
    data_dir = write_tables(tmp_path, panel_txns=[held_out])
    untrained_df = learned.learned_merchant_tagger(spark, data_dir)
    assert collect_sorted_rows(untrained_df) == [("#123", 1, 0, None, None)]
    data_dir = write_tables(
        tmp_path, panel_txns=[held_out, {"primary_merchant_name": " Acme"}]
    )
    trained_df = learned.learned_merchant_tagger(spark, data_dir)
    assert collect_sorted_rows(trained_df.drop("confidence")) == [
        ("#123", 1, 0, "ACME")
    ]


def test_review_labels_are_predicted_from_text_only(
    spark, sample_dir, tmp_path, workspace
):
    reviews = read_stored_rows(sample_dir, "description_reviews")
    # Synthetic reviews for an unseen filter: three case/whitespace variants and an empty description.
    variants = [
        (-5, "zzqq", True),
        (-10, " ZZQQ ", True),
        (-11, "Zzqq", None),
        (-15, "", False),
    ]
    reviews += [
        {
            "review_id": review_id,
            "filter_id": "NEW",
            "description": text,
            "belongs": label,
        }
        for review_id, text, label in variants
    ]
    data_dir = write_tables(tmp_path, description_reviews=reviews)
    results = collect_sorted_rows(
        learned.learned_capture_verdicts(spark, data_dir, workspace)
    )
    assert [row[0] for row in results] == sorted(
        row["review_id"]
        for row in reviews
        if None not in (row["filter_id"], row["description"])
        and (row["belongs"] is None or row["review_id"] % 5 == 0)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in results
    )
    assert len({row[3] for row in results if row[0] in (-5, -10, -11)}) == 1
    correct = [
        label == predicted for _, _, label, _, predicted in results if label is not None
    ]
    assert (
        workspace.summary("capture_verdicts")["accuracy"]
        == sum(correct) / len(correct)
        > 0.9
    )
    assert workspace.summary("capture_verdicts")["iterations"] > 20


def test_held_out_review_labels_do_not_leak_into_scores(spark, tmp_path):
    # Synthetic reviews: each word's label depends on the filter, and all held-out labels are flipped.
    cases = [
        ("A", "WEB", True),
        ("A", "SHOP", False),
        ("B", "WEB", False),
        ("B", "SHOP", True),
    ]
    reviews = [
        {
            "review_id": n,
            "filter_id": filter_id,
            "description": text,
            "belongs": label != (n % 5 == 0),
        }
        for n, (filter_id, text, label) in enumerate(cases * 100)
    ]
    reviews += [
        {"review_id": -5},
        {"review_id": -10, "filter_id": "A", "description": None},
    ]
    data_dir = write_tables(tmp_path, description_reviews=reviews)
    results = learned.learned_capture_verdicts(spark, data_dir).collect()
    assert len(results) == 80
    assert all(abs(row.score - row.belongs) > 0.9 for row in results)


def test_risk_model_flags_already_inactive_members(spark, tmp_path):
    churned_dates = ["2023-01-10", "2023-02-10"] * 3
    active_dates = ["2023-02-10", "2023-06-10", "2023-07-10"] * 3
    rows = [
        {
            "primary_merchant_name": "A",
            "unique_mem_id": member,
            "ir_date": date,
            "cobrand_id": None,
        }
        for i, member in enumerate([*map(str, range(40)), None, ""])
        for date in [*(churned_dates if i % 2 else active_dates), None]
    ]
    results = learned.learned_dropoff_risk(
        spark, write_tables(tmp_path, panel_txns=rows)
    ).collect()
    assert len(results) == 8
    assert all(
        row.dropped == row.unique_mem_id.endswith("5") == (row.risk > 0.5)
        for row in results
    )


def test_churned_members_have_higher_risk_scores(spark, sample_dir, workspace):
    results = collect_sorted_rows(
        learned.learned_dropoff_risk(spark, sample_dir, workspace=workspace)
    )
    sql = f"""
        SELECT merchant, unique_mem_id, txns_good, {IS_INACTIVE} FROM ({CUSTOMER_ACTIVITY_SQL})
        WHERE txns_good >= 5 AND unique_mem_id[-1] IN ('0', '5')"""
    assert [row[:4] for row in results] == sorted(query_duckdb(sample_dir, sql)[1])
    churned, retained = (
        np.array([row[4] for row in results if row[3] is label])
        for label in (True, False)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc > 0.6
    assert workspace.summary("dropoff_risk")["area_under_roc"] == pytest.approx(auc)


def test_risk_features_ignore_rows_after_good_period(spark, awkward_dir):
    txns_df = read_table(spark, awkward_dir, "panel_txns")
    full_df = risk.build_risk_examples(txns_df, PERIODS)
    good_period_df = risk.build_risk_examples(
        txns_df.where(PERIODS.good.holds()), PERIODS
    )
    assert (
        collect_sorted_rows(full_df.drop("dropped"))
        == collect_sorted_rows(good_period_df.drop("dropped"))
        != []
    )


def test_segments_have_low_variance_and_are_saved_with_sizes(
    spark, sample_dir, workspace
):
    results = collect_sorted_rows(
        learned.learned_customer_segments(spark, sample_dir, workspace=workspace)
    )
    assert [row[:6] for row in results] == sorted(
        query_duckdb(sample_dir, CUSTOMER_ACTIVITY_SQL)[1]
    )
    points = np.log1p([row[2:6] for row in results])
    labels = np.array([row[6] for row in results])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() < 0.15 * total_sum_of_squares
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.99
    saved = np.array(collect_sorted_rows(workspace.read("customer_segments")))
    assert saved[:, 1].tolist() == np.bincount(labels).tolist()
    assert saved[:, 2:] == pytest.approx(centroids, abs=0.01)


def test_segments_have_low_variance_with_thousands_of_distinct_points(spark):
    rng = np.random.default_rng(1)
    segment_rates = np.array([[3, 1], [40, 1], [1, 40], [40, 40], [400, 300]])
    rates = segment_rates[rng.integers(5, size=9000)]
    txns = rng.poisson(rates * rng.lognormal(0, 0.4, rates.shape))
    counts = np.hstack([txns, np.minimum(txns, rng.integers(15, 25, size=txns.shape))])
    assert len(np.unique(counts, axis=0)) > 4000
    activity_df = spark.createDataFrame(counts.tolist(), list(Activity._fields))
    results = np.array(
        activity_df.withColumn(
            "segment", segments.fit_segments(activity_df).nearest()
        ).collect()
    )
    points = np.log1p(results[:, :4])
    labels = results[:, 4]
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * len(points) * points.var(
        axis=0
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_segment_count_is_capped_at_distinct_point_count(spark):
    activity_df = spark.createDataFrame(
        [(1, 0, 1, 0)] * 3 + [(9, 9, 4, 4)], list(Activity._fields)
    )
    assert sorted(segments.fit_segments(activity_df).sizes) == [1, 3]


def test_forecast_matches_constant_weekly_volume(spark, tmp_path):
    mondays = [day("2023-06-05") - dt.timedelta(weeks=n) for n in range(40)]
    rows = [
        {"primary_merchant_name": "Acme", "ir_date": date}
        for date in [*mondays, None] * 3
    ]
    rows += [{}, {"primary_merchant_name": "Newcomer", "ir_date": "2023-06-12"}]
    result_df = learned.learned_weekly_baseline(
        spark, write_tables(tmp_path, panel_txns=rows)
    )
    assert collect_sorted_rows(result_df.drop("week_start")) == [("ACME", 0, 3, 3)] * 16


def test_forecast_error_is_comparable_to_recent_mean(spark, sample_dir, workspace):
    results = collect_sorted_rows(
        learned.learned_weekly_baseline(spark, sample_dir, workspace=workspace)
    )
    cutoff = day("2023-06-12")
    counts = Counter(
        (row["primary_merchant_name"].upper(), (row["ir_date"] - cutoff).days // 7)
        for row in read_stored_rows(sample_dir, "panel_txns")
        if row["primary_merchant_name"] and row["ir_date"]
    )
    assert [row[:4] for row in results] == [
        (name, cutoff + dt.timedelta(weeks=n), counts[name, n], recent_mean)
        for name in sorted({name for name, week in counts if week < 0})
        for recent_mean in [sum(counts[name, week] for week in range(-8, 0)) / 8]
        for n in range(16)
    ]
    actual, recent_means, forecast = np.array([row[2:] for row in results]).T
    summary = workspace.summary("weekly_baseline")
    assert (forecast >= 0).all()
    assert summary["expected_error"] == pytest.approx(abs(forecast - actual).sum())
    assert summary["expected_error"] < 1.05 * abs(recent_means - actual).sum()


def test_forecast_ignores_rows_on_or_after_cutoff(spark, awkward_dir):
    txns_df = read_table(spark, awkward_dir, "panel_txns")
    full_df, pre_cutoff_df = (
        baseline.weekly_baseline(df, "2023-06-12").weeks.drop("actual")
        for df in (txns_df, txns_df.where(col("ir_date") < day("2023-06-12")))
    )
    assert collect_sorted_rows(full_df) == collect_sorted_rows(pre_cutoff_df) != []


def test_proposed_rule_uses_discriminative_words(spark):
    signed_counts = {
        "ACME WEB": 9,
        "ACME APP": 5,
        "ACME STORE": -20,
        "ACME TIRES WEB": -3,
        "ACME X": 1,
    }
    rows = [
        {"filter_id": "ACME", "description": text, "belongs": count > 0}
        for text, count in signed_counts.items()
        for _ in range(abs(count))
    ]
    current_rule = Rule("STORE", max_amount=99)
    filters = [
        TagFilter(name, Rule("ACM"), current_rule, current_rule)
        for name in ("ACME", "UNCHECKED")
    ]
    proposals = rule_proposal.propose_rules(
        frame(spark, "description_reviews", rows), filters
    )
    whole_word_pattern = "(?<![A-Z])({})(?![A-Z])".format
    expected = Rule(
        ["ACM", whole_word_pattern("WEB|APP")],
        [whole_word_pattern("TIRES")],
        max_amount=99,
    )
    assert [f.new for f in proposals] == [expected, current_rule]


def propose_and_evaluate_rule(spark, current_rule, examples):
    rows = [
        {"filter_id": "A", "description": text, "belongs": label}
        for text, label in examples
    ]
    reviews_df = frame(spark, "description_reviews", rows)
    filters = [TagFilter("A", Rule("ACME"), current_rule, current_rule)]
    [proposal] = rule_proposal.propose_rules(reviews_df, filters)
    return (
        proposal.new,
        reviews_df.where(proposal.new.column() != col("belongs")).count(),
    )


def test_proposed_rule_matches_learned_word_followed_by_digits(spark):
    examples = [("ACME ONLINE123", True)] * 50 + [("ACME STORE", False)] * 20
    _, num_errors = propose_and_evaluate_rule(
        spark, Rule("WEB"), examples + [("OTHER ONLINE", False)] * 99
    )
    assert num_errors == 0


def test_mostly_correct_rule_is_refined_not_replaced(spark):
    examples = [("ACME ONLINE123", True)] * 50 + [("ACME STORE9", False)] * 20
    refined_rule = Rule("ACME", excludes="(?<![A-Z])(STORE)(?![A-Z])")
    assert propose_and_evaluate_rule(spark, Rule("ACME"), examples) == (refined_rule, 0)


def test_rule_is_unchanged_without_sufficient_evidence(spark):
    examples = [("ACME ONLINE", True)] * 50 + [("ACME STORE", False)] * 6
    assert propose_and_evaluate_rule(spark, Rule("ACME"), examples) == (Rule("ACME"), 6)


def test_proposed_rules_generalize_to_held_out_reviews(spark, sample_dir):
    results = learned.learned_rule_proposal(spark, sample_dir).collect()
    assert len(results) == len(read_stored_rows(sample_dir, "tag_filters"))
    most_reviewed = max(results, key=lambda row: row.held_out_verdicts)
    assert most_reviewed.proposed_accuracy > 0.85
    assert most_reviewed.suggested > 0
    scored = [row for row in results if row.held_out_verdicts]
    assert sum(row.proposed_accuracy - row.current_accuracy for row in scored) >= 0


def test_discovery_handles_prefixes_locations_and_typos(spark, tmp_path):
    tagged_rows = [
        {"description": f"POS {name} {town}", "primary_merchant_name": name}
        for name in ("BIGMART", "FUELCO", "GRILLHUT")
        for town in ("OAKTON", "ELMVALE")
    ]
    new_texts = ["POS ZORBLAT CAFÉ OAKTON", "ZORBLAT CAFÉ #12 ELMVALE"] * 2 + [
        "ZORBLET CAFÉ"
    ]
    new_texts += ["QUENDIX OAKTON", "POS QUENDIX ELMVALE", "QUENDIX 7"]
    ignored_texts = [
        "POS BIGMART",
        "BIGMORT OAKTON",
        "RULED SHOP",
        "POS 12",
        None,
    ] * 3 + ["ONEOFF"]
    rows = tagged_rows + [{"description": text} for text in new_texts + ignored_texts]
    tag_filter = {
        "filter_id": "RULED",
        "wide_pattern": "RULED",
        "old_excludes": [],
        "new_excludes": [],
    }
    tag_filter |= {"old_includes": ["RULED"], "new_includes": ["RULED"]}
    data_dir = write_tables(tmp_path, panel_txns=rows, tag_filters=[tag_filter])
    result_df = learned.learned_merchant_discovery(spark, data_dir)
    assert dict(collect_sorted_rows(result_df, "description", "merchant")) == {
        text: "QUENDIX" if "QUENDIX" in text else "ZORBLAT CAFÉ" for text in new_texts
    }


def test_discovery_tolerates_label_noise_and_flags_bank_entries(spark):
    rows = [{"description": f"ZORBLAT #{n}"} for n in range(200)]
    rows += [
        {"description": "ZORBLAT #1", "primary_merchant_name": tag}
        for tag in ("Acme", "Bet")
    ]
    rows += [{"description": "TRANSFER TO SAVINGS"}] * 3
    result_df = discovery.discover_merchants(make_panel_df(spark, rows), [])
    assert collect_sorted_rows(
        result_df.groupBy("merchant", "is_bank_entry").count()
    ) == [
        ("TRANSFER SAVINGS", True, 1),
        ("ZORBLAT", False, 200),
    ]


def test_discovery_recovers_held_out_merchants(spark, sample_dir, workspace):
    learned.learned_merchant_discovery(spark, sample_dir, workspace=workspace)
    metrics = workspace.summary("merchant_discovery")
    assert (
        metrics["hidden_merchants"] > 20
        and min(metrics["recall"], metrics["purity"]) > 0.8
    )
