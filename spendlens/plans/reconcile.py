"""Reconcile the daily totals of the two tagged tables and save them for downstream queries."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from spendlens.operators import reconcile
from spendlens.operators.reconcile import MarkerPatterns
from spendlens.sources.workspace import Workspace


class SavedComparison(NamedTuple):
    """The comparison read back from its saved table, and that table's catalog metadata."""

    rows: DataFrame
    metadata: dict[str, str]


def run_reconciliation(
    corp: DataFrame,
    restaurant: DataFrame,
    workspace: Workspace,
    target: str,
    markers: MarkerPatterns = MarkerPatterns(),
    regroup: bool = False,
) -> SavedComparison:
    """Join both tables' daily totals for ``markers`` and overwrite the ``target`` table."""
    comparison = reconcile.join_daily_totals(
        reconcile.compute_channel_daily_totals(corp, markers.corp_channel),
        reconcile.compute_prefix_daily_totals(
            restaurant, markers.restaurant_merchant, regroup=regroup
        ),
    )
    saved = workspace.overwrite(target, comparison)
    metadata = workspace.metadata(target)
    workspace.report(target, catalog=metadata)
    return SavedComparison(saved, metadata)
