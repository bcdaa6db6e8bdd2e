"""Tagging rules that assign transactions to merchants."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spendlens.functions import patterns
from spendlens.functions.sql_text import quote_name, quote_text

# Above this many keywords, the substring prefilter costs as much as the regex itself.
_MAX_GUARD_WORDS = 8


class Clause(NamedTuple):
    """A single rule predicate (``include``, ``exclude`` or ``cap``), numbered within its kind."""

    kind: str
    position: int
    sql: str


@dataclass(frozen=True)
class Rule:
    """Selects rows that match every include and no exclude, with ``amount <= max_amount``.

    Patterns are case-sensitive, unanchored Java regexes. Evaluation uses three-valued logic: false
    if any clause is false, else null if any clause has a null text or amount, else true.
    """

    includes: Sequence[str] = ()
    excludes: Sequence[str] = ()
    max_amount: Decimal | int | None = None

    def __post_init__(self) -> None:
        for name in ("includes", "excludes"):
            value = getattr(self, name)
            object.__setattr__(
                self, name, (value,) if isinstance(value, str) else tuple(value)
            )

    def __str__(self) -> str:
        return self.sql()

    def __and__(self, other: "Rule") -> "Rule":
        caps = [cap for cap in (self.max_amount, other.max_amount) if cap is not None]
        return Rule(
            [*self.includes, *other.includes],
            [*self.excludes, *other.excludes],
            min(caps, default=None),
        )

    def clauses(self, text_col: str = "description") -> list[Clause]:
        """Return the rule's individual SQL predicates."""
        quoted_col = quote_name(text_col)
        clauses = [
            Clause(kind, position, f"{quoted_col} {operator} {quote_text(pattern)}")
            for kind, operator, regexes in (
                ("include", "RLIKE", self.includes),
                ("exclude", "NOT RLIKE", self.excludes),
            )
            for position, pattern in enumerate(regexes, start=1)
        ]
        if self.max_amount is not None:
            clauses.append(
                Clause("cap", 1, f"amount <= {Decimal(str(self.max_amount)):f}")
            )
        return clauses

    def sql(self, text_col: str = "description") -> str:
        """Return the rule as a single boolean Spark SQL expression."""
        return " AND ".join(clause.sql for clause in self.clauses(text_col)) or "true"

    def keywords(self) -> frozenset[str]:
        """Return literals, at least one of which appears in any text that the rule matches.

        Uses the first include pattern that has keywords, since that usually names the merchant.
        """
        keyword_sets = (patterns.keywords(pattern) for pattern in self.includes)
        return next(
            (words for words in keyword_sets if words != patterns.ANY_TEXT),
            patterns.ANY_TEXT,
        )

    def quickened(self) -> "Rule":
        """Return an equivalent rule with faster but less readable patterns."""
        includes, excludes = (
            [patterns.optimize_word_alternation(pattern) for pattern in regexes]
            for regexes in (self.includes, self.excludes)
        )
        return Rule(includes, excludes, self.max_amount)

    def column(self, text_col: str = "description") -> Column:
        """Return the rule as a boolean column, with a keyword prefilter where worthwhile."""
        rule_sql = self.quickened().sql(text_col)
        words = self.keywords()
        if words == patterns.ANY_TEXT or len(words) > _MAX_GUARD_WORDS:
            return expr(rule_sql)
        prefilters = (
            f"contains({quote_name(text_col)}, {quote_text(w)})" for w in sorted(words)
        )
        return expr(f"({' OR '.join(prefilters)}) AND {rule_sql}")


MATCH_NOTHING = Rule(includes=["(?!)"])

Condition = Rule | str | Column


def as_column(condition: Condition, text_col: str = "description") -> Column:
    """Convert a rule, SQL string or column to a boolean column. SQL strings are used as is."""
    if isinstance(condition, Rule):
        return condition.column(text_col)
    return expr(condition) if isinstance(condition, str) else condition


def as_text(condition: Condition, text_col: str = "description") -> str:
    """Format a rule, SQL string or column as text for reports."""
    return condition.sql(text_col) if isinstance(condition, Rule) else str(condition)


@dataclass(frozen=True)
class RuleChange:
    """A current and a proposed condition, plus a broad one that selects candidates for both."""

    filter_id: str
    wide: Condition
    old: Condition
    new: Condition


@dataclass(frozen=True)
class TagFilter(RuleChange):
    """A rule change built from ``Rule`` objects, so that many can be evaluated in a single pass."""

    wide: Rule
    old: Rule
    new: Rule
    merchant: str | None = None

    def versions(self) -> dict[str, Rule]:
        """Return the old and new rules, keyed by the version labels used in results."""
        return {"old": self.old, "new": self.new}
