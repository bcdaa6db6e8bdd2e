"""Evaluate all tag filters over the panel in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, desc, inline, size

from spendlens.functions import matching
from spendlens.functions.columns import is_true, evaluate_once
from spendlens.functions.constants import constant_frame
from spendlens.functions.measures import sum_amount_or_zero, zero_if_null
from spendlens.functions.rules import TagFilter
from spendlens.functions.text import is_tagged, stem
from spendlens.operators.capture import CAPTURE_SETS, TXN_TYPES, in_set, filter_by_types
from spendlens.operators.metrics import dtu_aggregates
from spendlens.scaling.joins import left_join_fill_zeros
from spendlens.scaling.ranking import get_top_n_per_group


def compute_rule_diffs(
    prepared: DataFrame, filters: Sequence[TagFilter], types: Sequence[str] = TXN_TYPES
) -> DataFrame:
    """Return each filter's candidates, with ``filter_id``, ``old_rule`` and ``new_rule`` added."""
    return filter_by_types(prepared, types).select(
        "*", inline(matching.evaluate_candidate_filters(filters))
    )


def tag_transactions(
    prepared: DataFrame, filters: Sequence[TagFilter], version: str = "new"
) -> DataFrame:
    """Return the rows that match any filter, listing all matching filters in ``filter_ids``.

    A filter matches a row if its wide pattern matches and its rule for ``version`` is true.
    """
    matching_ids = matching.matching_rule_names(
        {f.filter_id: f.wide & f.versions()[version] for f in filters}
    )
    return prepared.withColumn("filter_ids", evaluate_once(matching_ids)).where(
        size("filter_ids") > 0
    )


def summarize_changes(diffs: DataFrame, filters: Sequence[TagFilter]) -> DataFrame:
    """Return each filter's capture set sizes and dollars added and removed; zeros if no candidates."""
    has_null_result = col("old_rule").isNull() | col("new_rule").isNull()
    totals = diffs.groupBy("filter_id").agg(
        count("*").alias("candidates"),
        *(count_if(in_set(name)).alias(name) for name in CAPTURE_SETS),
        count_if(has_null_result).alias("undecided"),
        sum_amount_or_zero(where=in_set("additions")).alias("added_dollars"),
        sum_amount_or_zero(where=in_set("removals")).alias("removed_dollars"),
    )
    id_rows = ([f.filter_id] for f in filters)
    all_filters = constant_frame(diffs.sparkSession, id_rows, "filter_id string")
    return left_join_fill_zeros(all_filters, totals)


def compute_member_impact(diffs: DataFrame) -> DataFrame:
    """Count the members that each filter's new rule retains, gains and loses entirely, by cobrand.

    Lost spend may be spread across many members, but a lost member later shows up as a drop-off.
    """
    old, new = col("old_rule"), col("new_rule")
    return (
        diffs.where(col("unique_mem_id").isNotNull() & (old | new))
        .groupBy("filter_id", "cobrand_id", "unique_mem_id")
        .agg(
            bool_or(is_true(old)).alias("old_rule"),
            bool_or(is_true(new)).alias("new_rule"),
        )
        .groupBy("filter_id", "cobrand_id")
        .agg(
            count_if(old & new).alias("members_kept"),
            count_if(~old).alias("members_gained"),
            count_if(~new).alias("members_lost"),
        )
    )


def find_uncovered_stems(
    prepared: DataFrame, filters: Sequence[TagFilter], top_n: int = 100
) -> DataFrame:
    """Return the top stems by debit spend that is not covered by a tag or any current rule."""
    matching_ids = matching.matching_rule_names({f.filter_id: f.old for f in filters})
    totals = (
        filter_by_types(prepared, ["debit"])
        .where(~is_tagged())
        .withColumn("taken_by", evaluate_once(matching_ids))
        .where(size("taken_by") == 0)
        .withColumn("stem", evaluate_once(stem()))
        .where(col("stem") != "")
        .groupBy("stem")
        .agg(*dtu_aggregates())
        .withColumn("dollars", zero_if_null("dollars"))
    )
    ranked = get_top_n_per_group(totals, [], [desc("dollars"), "stem"], top_n)
    return ranked.select("stem", "position", "dollars", "transactions", "users")
