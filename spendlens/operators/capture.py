"""Find the transactions that a rule change captures, adds and removes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from spendlens.functions.columns import is_true, evaluate_once
from spendlens.functions.dates import DateLike, in_range
from spendlens.functions.rules import Condition, RuleChange, as_column
from spendlens.functions.text import clean_text, is_tagged, merchant_tag

TXN_TYPES = ("debit", "credit")

# Each set is a predicate on the two nullable rule results rather than a set difference. This
# avoids a shuffle, preserves duplicate rows and excludes rows where the predicate is null.
CAPTURE_SETS = {
    "captured": "old_rule",
    "suggested": "new_rule",
    "possible": "NOT new_rule",
    "additions": "NOT old_rule AND new_rule",
    "removals": "old_rule AND NOT new_rule",
}


def prepare_transactions(
    txns: DataFrame,
    start: DateLike | None = None,
    text_col: str = "description",
    date_col: str = "ir_date",
) -> DataFrame:
    """Keep rows dated on or after ``start`` and normalize their text for upper-case patterns."""
    return txns.where(in_range(date_col, start)).withColumn(
        text_col, clean_text(text_col)
    )


def filter_by_types(txns: DataFrame, types: Sequence[str] = TXN_TYPES) -> DataFrame:
    """Keep rows whose type exactly matches one of ``types``."""
    return txns.where(col("type").isin(list(types)))


def filter_tagged(txns: DataFrame) -> DataFrame:
    """Keep rows tagged by the provider and add the upper-cased tag as ``merchant``."""
    return txns.where(is_tagged()).withColumn("merchant", merchant_tag())


def capture_rule(
    txns: DataFrame, rule: Condition, text_col: str = "description"
) -> DataFrame:
    """Keep rows that match ``rule``, given as a rule, SQL expression or column."""
    # Prevent the text cleaning expression from being re-evaluated for each clause.
    return txns.withColumn(text_col, evaluate_once(col(text_col))).where(
        as_column(rule, text_col)
    )


def select_candidates(
    prepared_txns: DataFrame,
    prefilter: Condition,
    types: Sequence[str] = TXN_TYPES,
    text_col: str = "description",
) -> DataFrame:
    """Prefilter transactions so that expensive rules run only on a small set of candidates."""
    return filter_by_types(capture_rule(prepared_txns, prefilter, text_col), types)


def with_rule_results(
    candidates: DataFrame,
    old_rule: Condition,
    new_rule: Condition,
    text_col: str = "description",
) -> DataFrame:
    """Add the nullable boolean columns ``old_rule`` and ``new_rule``."""
    return candidates.withColumns(
        {
            "old_rule": as_column(old_rule, text_col),
            "new_rule": as_column(new_rule, text_col),
        }
    )


def candidate_diff(
    prepared_txns: DataFrame,
    change: RuleChange,
    types: Sequence[str] = TXN_TYPES,
    text_col: str = "description",
) -> DataFrame:
    """Select a rule change's candidates and evaluate its old and new rules on them."""
    candidates = select_candidates(prepared_txns, change.wide, types, text_col)
    return with_rule_results(candidates, change.old, change.new, text_col)


def in_set(name: str) -> Column:
    """Return a non-null predicate on the rule results for membership in the named capture set."""
    if name not in CAPTURE_SETS:
        raise ValueError(
            f"unknown capture set {name!r}; expected one of {', '.join(CAPTURE_SETS)}"
        )
    return is_true(expr(CAPTURE_SETS[name]))


def capture_set(diff: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named capture set."""
    return diff.where(in_set(name))


def label_sets(diff: DataFrame, labels: Mapping[str, str], label_col: str) -> DataFrame:
    """Explode each row into one labelled row per capture set in ``labels`` that it belongs to."""
    memberships = array(*(when(in_set(name), label) for name, label in labels.items()))
    return diff.withColumn(label_col, explode(memberships)).where(
        col(label_col).isNotNull()
    )


def label_by_version(diff: DataFrame, label_col: str = "version") -> DataFrame:
    """Return the rows matched by each rule, labelled ``old`` or ``new``."""
    return label_sets(diff, {"captured": "old", "suggested": "new"}, label_col)


def get_changed_rows(diff: DataFrame) -> DataFrame:
    """Return rows where the rules disagree, with ``change`` set to ``addition`` or ``removal``."""
    return label_sets(diff, {"additions": "addition", "removals": "removal"}, "change")
