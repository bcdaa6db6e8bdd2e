"""Check filters for coverage gaps, overlaps, redundant clauses and agreement with other labels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    inline,
    posexplode,
    size,
    upper,
    when,
)

from spendlens.functions import matching
from spendlens.functions.columns import is_true
from spendlens.functions.constants import constant_frame
from spendlens.functions.measures import dollars, sum_amount_or_zero, safe_divide, total
from spendlens.functions.rules import Rule, TagFilter
from spendlens.functions.text import clean_text
from spendlens.operators.capture import TXN_TYPES, label_by_version, filter_by_types
from spendlens.operators.metrics import VERSIONS
from spendlens.operators.tagging import tag_transactions
from spendlens.scaling.joins import left_join_fill_zeros


def compute_wide_coverage(
    prepared: DataFrame, filters: Sequence[TagFilter]
) -> DataFrame:
    """Count each rule's matches, and those that its wide pattern would exclude from an audit."""
    matches = label_by_version(
        prepared.select("*", inline(matching.evaluate_all_filters(filters)))
    )
    is_missed = col("is_missed")
    # min() on a string needs a sort aggregate, so reduce the row count with a hash aggregate first.
    pre_aggregated = (
        matches.withColumn("is_missed", ~is_true("wide"))
        .groupBy(
            "filter_id",
            "version",
            is_missed,
            when(is_missed, col("description")).alias("text"),
        )
        .agg(count("*").alias("rows"), dollars().alias("dollars"))
    )
    coverage = pre_aggregated.groupBy("filter_id", "version").agg(
        total("rows").alias("taken"),
        total("rows", where=is_missed).alias("missed"),
        sum_amount_or_zero("dollars", where=is_missed).alias("missed_dollars"),
        F.min("text").alias("first_missed"),
    )
    return (
        _build_rules_df(prepared.sparkSession, filters)
        .drop("merchant")
        .join(coverage, ["filter_id", "version"], "left")
        .fillna(0)
        .withColumn("covered", col("missed") == 0)
    )


def find_overlapping_filters(
    prepared: DataFrame, filters: Sequence[TagFilter], types: Sequence[str] = TXN_TYPES
) -> DataFrame:
    """Find filter pairs whose new rules match the same rows, with the double-counted totals.

    Rows are pre-aggregated by their set of matching filters, so pairs are generated once per set
    rather than once per row.
    """
    overlaps = (
        tag_transactions(filter_by_types(prepared, types), filters)
        .where(size("filter_ids") > 1)
        .groupBy("filter_ids")
        .agg(count("*").alias("rows"), dollars().alias("dollars"))
    )
    pairs = (
        overlaps.withColumn("filter_a", explode("filter_ids"))
        .withColumn("filter_b", explode("filter_ids"))
        .where(col("filter_a") < col("filter_b"))
        .groupBy("filter_a", "filter_b")
        .agg(
            total("rows").alias("transactions"),
            sum_amount_or_zero("dollars").alias("dollars"),
        )
    )
    target_merchants = constant_frame(
        prepared.sparkSession,
        ([f.filter_id, f.merchant] for f in filters),
        "id string, aim string",
    )
    return (
        pairs.join(target_merchants.toDF("filter_a", "aim_a"), "filter_a")
        .join(target_merchants.toDF("filter_b", "aim_b"), "filter_b")
        .select(
            *pairs.columns, is_true(col("aim_a") == col("aim_b")).alias("same_merchant")
        )
    )


def compute_clause_impact(
    prepared: DataFrame, filters: Sequence[TagFilter], types: Sequence[str] = TXN_TYPES
) -> DataFrame:
    """Count the candidates each clause rejects, and those that would match if only it were removed.

    Rows are pre-aggregated by their clause outcomes, so only the aggregated rows are exploded.
    """
    evaluations = inline(
        matching.evaluate_candidate_filters(filters, _clause_outcomes_sql)
    )
    outcomes = (
        filter_by_types(prepared, types)
        .select("amount", evaluations)
        .groupBy("filter_id", "old_rule", "new_rule")
        .agg(count("*").alias("rows"), dollars().alias("dollars"))
        .unpivot(
            ["filter_id", "rows", "dollars"],
            [col(f"{version}_rule").alias(version) for version in VERSIONS],
            "version",
            "outcomes",
        )
    )
    is_single_failure = size(F.filter("outcomes", lambda passed: ~is_true(passed))) == 1
    rejections = (
        outcomes.select("*", posexplode("outcomes").alias("clause", "passed"))
        .where(~col("passed"))
        .groupBy("filter_id", "version", "clause")
        .agg(
            total("rows").alias("rejected"),
            total("rows", where=is_single_failure).alias("sole_rejected"),
            sum_amount_or_zero("dollars", where=is_single_failure).alias(
                "sole_dollars"
            ),
        )
    )
    all_clauses = constant_frame(
        prepared.sparkSession,
        (
            [f.filter_id, version, index, clause.kind, clause.position]
            for f in filters
            for version, rule in f.versions().items()
            for index, clause in enumerate(rule.clauses())
        ),
        "filter_id string, version string, clause int, kind string, position int",
    )
    return left_join_fill_zeros(all_clauses, rejections).drop("clause")


def compute_tag_agreement(
    prepared: DataFrame, filters: Sequence[TagFilter]
) -> DataFrame:
    """Compute each rule's precision and recall with the provider's merchant tag as ground truth."""
    filters = [f for f in filters if f.merchant is not None]
    raw_rules = _build_rules_df(prepared.sparkSession, filters)
    rules = raw_rules.withColumn("merchant", upper("merchant"))
    txns = prepared.withColumn("merchant", upper("primary_merchant_name"))
    tag_counts = txns.groupBy("merchant").agg(count("*").alias("tagged"))
    match_counts = (
        label_by_version(
            txns.select("merchant", inline(matching.evaluate_all_filters(filters)))
        )
        .groupBy("filter_id", "version", col("merchant").alias("tag"))
        .count()
        .join(rules, ["filter_id", "version"])
        .groupBy("filter_id", "version")
        .agg(
            total("count").alias("taken"),
            total("count", where=col("tag") == col("merchant")).alias("agreed"),
        )
    )
    return left_join_fill_zeros(
        left_join_fill_zeros(rules, match_counts), tag_counts
    ).select(
        "filter_id",
        "version",
        "agreed",
        (col("taken") - col("agreed")).alias("rule_only"),
        (col("tagged") - col("agreed")).alias("tag_only"),
        *_precision_and_recall("agreed", "taken", "tagged"),
    )


def build_review_scorecard(
    reviews: DataFrame, filters: Sequence[TagFilter]
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall from its filter's review labels.

    Reviews have no amount, so amount caps are ignored. A null description is never accepted.
    """
    uncapped_filters = [
        replace(
            f, old=replace(f.old, max_amount=None), new=replace(f.new, max_amount=None)
        )
        for f in filters
    ]
    label = col("belongs")
    prediction = is_true("accepted") & col("description").isNotNull()
    confusion_counts = (
        reviews.where(label.isNotNull())
        .withColumn("description", clean_text())
        .select(
            "description",
            "belongs",
            inline(matching.evaluate_filter_by_id(uncapped_filters)),
        )
        .unpivot(
            ["filter_id", "description", "belongs"],
            [col(f"{version}_rule").alias(version) for version in VERSIONS],
            "version",
            "accepted",
        )
        .groupBy("filter_id", "version")
        .agg(
            count_if(prediction & label).alias("hits"),
            count_if(prediction & ~label).alias("false_hits"),
            count_if(~prediction & label).alias("misses"),
            count_if(~prediction & ~label).alias("right_rejections"),
        )
    )
    true_positives = col("hits")
    scores = _precision_and_recall(
        true_positives,
        true_positives + col("false_hits"),
        true_positives + col("misses"),
    )
    rules = _build_rules_df(reviews.sparkSession, filters).drop("merchant")
    return left_join_fill_zeros(rules, confusion_counts).select("*", *scores)


def _clause_outcomes_sql(rule: Rule) -> str:
    return f"CAST(array({', '.join(clause.sql for clause in rule.clauses())}) AS array<boolean>)"


def _build_rules_df(spark: SparkSession, filters: Sequence[TagFilter]) -> DataFrame:
    rows = ([f.filter_id, version, f.merchant] for f in filters for version in VERSIONS)
    return constant_frame(
        spark, rows, "filter_id string, version string, merchant string"
    )


def _precision_and_recall(
    true_positives: Column | str,
    predicted_positives: Column | str,
    actual_positives: Column | str,
) -> list[Column]:
    return [
        safe_divide(true_positives, predicted_positives).alias("rule_precision"),
        safe_divide(true_positives, actual_positives).alias("rule_recall"),
    ]
