"""Propose a new rule for each filter from its reviewed descriptions."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    sqrt,
    struct,
    when,
)

from spendlens.functions import matching
from spendlens.functions.columns import is_true
from spendlens.functions.constants import constant_frame
from spendlens.functions.measures import safe_divide
from spendlens.functions.rules import Rule, TagFilter
from spendlens.functions.text import clean_text
from spendlens.learning.word_cover import greedy_cover, aggregate_word_sets
from spendlens.operators.rule_checks import build_review_scorecard
from spendlens.operators.tagging import compute_rule_diffs, summarize_changes
from spendlens.scaling.concurrency import run_concurrently
from spendlens.scaling.joins import Lookup
from spendlens.scaling.lineage import pin
from spendlens.sources.settings import collect_settings_rows

# A word needs a margin of more than one verdict to allow for label noise. A bad exclusion drops
# real sales, so each correct description it removes is weighted 3x.
_INCLUDE_GAIN = "right - wrong - 1"
_EXCLUDE_GAIN = "wrong - 3 * right - 1"
# Sign test threshold: to replace the current rule, a rule must lead by this many standard
# deviations on the reviews where the two disagree.
_REQUIRED_EVIDENCE = 2


def propose_rules(
    reviews: DataFrame, filters: Sequence[TagFilter], max_words: int = 8
) -> list[TagFilter]:
    """Return the filters with ``new`` set to a learned rule, falling back to the current rule.

    Two rules are trained on 75% of a filter's reviewed candidates. One adds exclusion words to the
    current rule. The other adds both exclusion and inclusion words to the wide pattern, where at
    least one inclusion word must match. The better rule is selected only if it significantly
    outperforms the current rule on the 25% validation split. Verdicts carry no information about
    amounts, so the current amount cap is kept.
    """
    is_validation = col("review_id") % 4 == 0
    training = _evaluate_rules_on_reviews(
        reviews.where(~is_validation), filters, {f.filter_id: f.wide for f in filters}
    )
    candidates = pin(training.where("new_rule"))
    learners = (_refine_current_rules, _learn_new_rules)
    rule_sets = run_concurrently(
        reviews.sparkSession,
        (partial(learn, candidates, filters, max_words) for learn in learners),
    )
    best = {f.filter_id: (0, f.old) for f in filters}
    for rules in rule_sets:
        for filter_id, margin in _find_clear_improvements(
            _evaluate_rules_on_reviews(reviews.where(is_validation), filters, rules)
        ):
            if margin > best[filter_id][0]:
                best[filter_id] = (margin, rules[filter_id])
    return [
        replace(tag_filter, new=best[tag_filter.filter_id][1]) for tag_filter in filters
    ]


def evaluate_proposals(
    proposals: Sequence[TagFilter], held_out: DataFrame, prepared: DataFrame
) -> DataFrame:
    """Report each proposed rule, its accuracy versus the current rule, and its panel impact."""
    rules = constant_frame(
        prepared.sparkSession,
        (
            [f.filter_id, f.new.includes, f.new.excludes, f.new.max_amount]
            for f in proposals
        ),
        "filter_id string, new_includes array<string>, new_excludes array<string>,"
        " new_max_amount decimal(18,2)",
    )
    num_correct = col("hits") + col("right_rejections")
    num_verdicts = num_correct + col("false_hits") + col("misses")
    accuracies = [
        F.max(
            when(col("version") == version, safe_divide(num_correct, num_verdicts))
        ).alias(name)
        for version, name in (("old", "current_accuracy"), ("new", "proposed_accuracy"))
    ]
    scores = (
        build_review_scorecard(held_out, proposals)
        .groupBy("filter_id")
        .agg(F.max(num_verdicts).alias("held_out_verdicts"), *accuracies)
        .withColumn(
            "is_better", is_true(col("proposed_accuracy") > col("current_accuracy"))
        )
    )
    impact = summarize_changes(
        compute_rule_diffs(prepared, proposals), proposals
    ).select(
        "filter_id",
        "suggested",
        "additions",
        "removals",
        "added_dollars",
        "removed_dollars",
    )
    return rules.join(scores, "filter_id").join(impact, "filter_id")


def _evaluate_rules_on_reviews(
    reviews: DataFrame, filters: Sequence[TagFilter], rules: Mapping[str, Rule]
) -> DataFrame:
    """Flag whether each labelled review matches its filter's current rule and the given rule."""

    def remove_amount_cap(rule: Rule) -> Rule:
        return replace(rule, max_amount=None)

    filters_with_rules = (f for f in filters if f.filter_id in rules)
    uncapped_filters = [
        replace(
            f, old=remove_amount_cap(f.old), new=remove_amount_cap(rules[f.filter_id])
        )
        for f in filters_with_rules
    ]
    return (
        reviews.dropna(subset=["description", "belongs"])
        .withColumn("description", clean_text())
        .select(
            "description",
            "belongs",
            inline(matching.evaluate_filter_by_id(uncapped_filters)),
        )
    )


def _refine_current_rules(
    candidates: DataFrame, filters: Sequence[TagFilter], max_words: int
) -> dict[str, Rule]:
    matched = aggregate_word_sets(candidates.where("old_rule"))
    excludes = _build_patterns(
        _collect_word_lists(greedy_cover(matched, _EXCLUDE_GAIN, max_words))
    )
    current = {f.filter_id: f.old for f in filters}
    return {
        filter_id: current[filter_id] & Rule(excludes=pattern)
        for filter_id, pattern in excludes.items()
    }


def _learn_new_rules(
    candidates: DataFrame, filters: Sequence[TagFilter], max_words: int
) -> dict[str, Rule]:
    word_sets = pin(aggregate_word_sets(candidates))
    include_words = Lookup(
        _collect_word_lists(greedy_cover(word_sets, _INCLUDE_GAIN, max_words))
    )
    matched = include_words.join(word_sets, ["filter_id"]).where(
        arrays_overlap("words", "chosen")
    )
    exclude_words = _collect_word_lists(
        greedy_cover(matched.drop("chosen"), _EXCLUDE_GAIN, max_words)
    )
    includes = _build_patterns(include_words.frame)
    excludes = _build_patterns(exclude_words)
    return {
        filter_id: f.wide
        & Rule(includes[filter_id], excludes.get(filter_id, ()), f.old.max_amount)
        for f in filters
        if (filter_id := f.filter_id) in includes
    }


def _find_clear_improvements(evaluated: DataFrame) -> list[Row]:
    """Return the filters whose new rule is significantly better, with its lead in verdicts."""
    margin = F.sum(when(col("new_rule") == col("belongs"), 1).otherwise(-1)).alias(
        "lead"
    )
    disagreements = evaluated.where("old_rule != new_rule").groupBy("filter_id")
    scored = disagreements.agg(
        margin, (_REQUIRED_EVIDENCE * sqrt(count("*"))).alias("required")
    )
    return collect_settings_rows(
        scored.where("lead >= required").select("filter_id", "lead")
    )


def _collect_word_lists(cover: DataFrame) -> DataFrame:
    ordered_words = sort_array(collect_list(struct("step", "word")))["word"]
    return cover.groupBy("filter_id").agg(ordered_words.alias("chosen"))


def _build_patterns(word_lists: DataFrame) -> dict[str, str]:
    """Build a regex of each filter's selected words, bounded by non-letters as in tokenization."""
    rows = collect_settings_rows(word_lists)
    return {
        row.filter_id: f"(?<![A-Z])({'|'.join(row.chosen)})(?![A-Z])" for row in rows
    }
