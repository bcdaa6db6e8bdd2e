"""Spark jobs for panels of consumer card and bank transactions.

The library audits changes to merchant tagging rules, reconciles differently tagged tables, finds
frequent customers who drop off and extracts their histories. See the README for an overview.
"""

from spendlens.functions.activity import Thresholds
from spendlens.functions.dates import Period, Periods
from spendlens.functions.rules import Rule, RuleChange, TagFilter
from spendlens.sources.workspace import Workspace

__all__ = [
    "Period",
    "Periods",
    "Rule",
    "RuleChange",
    "TagFilter",
    "Thresholds",
    "Workspace",
]
