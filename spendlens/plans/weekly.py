"""Published weekly merchant metrics, restated incrementally for late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, unix_date, when, year

from spendlens.functions.dates import (
    DateLike,
    date_literal,
    in_range,
    in_weeks,
    week_end,
)
from spendlens.operators.capture import filter_by_types, filter_tagged
from spendlens.operators.metrics import dtu_aggregates
from spendlens.sources.workspace import Workspace

_KEYS = ["merchant", "week_enddate"]
_SCHEMA = (
    "merchant string, week_enddate date, dollars decimal(28,2), transactions bigint, users bigint,"
    " added_transactions bigint, loaded_since date"
)


class WeeklyMetrics:
    """Dollars, transactions and users for each tagged merchant and week."""

    def __init__(self, workspace: Workspace) -> None:
        self.table = workspace.updatable(
            "weekly_metrics", _SCHEMA, year("week_enddate")
        )

    def refresh(
        self,
        panel_df: DataFrame,
        loaded_since: DateLike | None = None,
        loaded_before: DateLike | None = None,
    ) -> None:
        """Upsert metrics for the merchant weeks affected by rows loaded in the given date range.

        Distinct user counts are not additive, so affected weeks are recomputed from all their rows.
        This also makes the refresh idempotent. Unaffected weeks are not aggregated.
        """
        loaded_df = panel_df.dropna(subset="ir_date").where(
            in_range("loaded_at", before=loaded_before)
        )
        tagged_df = filter_tagged(filter_by_types(loaded_df)).select("*", week_end())
        is_added = in_range("loaded_at", loaded_since)
        if loaded_since is not None:
            affected_weeks = (
                tagged_df.where(is_added)
                .select(unix_date("week_enddate"))
                .distinct()
                .collect()
            )
            tagged_df = tagged_df.where(
                in_weeks("ir_date", [week[0] for week in affected_weeks])
            )
        updates_df = (
            tagged_df.groupBy(*_KEYS)
            .agg(*dtu_aggregates(), count_if(is_added).alias("added_transactions"))
            .where(col("added_transactions") > 0)
        )
        loaded_since_col = (
            lit(None).cast("date")
            if loaded_since is None
            else date_literal(loaded_since)
        )
        self.table.upsert(
            updates_df.withColumn("loaded_since", loaded_since_col), _KEYS
        )

    def read(self) -> DataFrame:
        """Return the published metrics without the load metadata columns."""
        return self.table.read().drop("added_transactions", "loaded_since")

    def restatements(self, loaded_since: DateLike) -> DataFrame:
        """Return the metrics with each merchant week marked as new, restated or unchanged.

        The status describes the latest refresh, identified by its ``loaded_since`` date.
        """
        in_load = col("loaded_since") == date_literal(loaded_since)
        added_count = when(in_load, col("added_transactions")).otherwise(0)
        status = when(added_count == 0, "unchanged").when(
            added_count == col("transactions"), "new"
        )
        change_cols = {
            "added_transactions": added_count,
            "status": status.otherwise("restated"),
        }
        return self.table.read().withColumns(change_cols).drop("loaded_since")
