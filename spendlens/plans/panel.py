"""Validate, clean and deduplicate the transaction panel."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from spendlens.functions.dates import DateLike, period_start
from spendlens.operators import quality
from spendlens.operators.capture import prepare_transactions
from spendlens.plans.id_blocks import (
    ROWS_PER_BLOCK,
    id_block,
    compute_id_range,
    find_existing_rows,
)
from spendlens.scaling.concurrency import run_concurrently
from spendlens.scaling.lineage import pin
from spendlens.sources.tables import SCHEMAS, require_schema
from spendlens.sources.workspace import Workspace


def store_prepared(
    panel: DataFrame, workspace: Workspace, start: DateLike | None
) -> DataFrame:
    """Overwrite ``prepared_panel`` with the cleaned rows, partitioned by ``month_start``."""
    prepared = prepare_transactions(panel, start)
    with_month = prepared.withColumn("month_start", period_start("ir_date", "month"))
    return workspace.overwrite(
        "prepared_panel", with_month, partition_by=["month_start"]
    )


def run_quality_gate(panel: DataFrame, workspace: Workspace) -> DataFrame:
    """Split the panel into ``accepted_txns`` and ``quarantined_txns``, and summarize both."""
    require_schema(panel, SCHEMAS["panel_txns"])
    checked = quality.with_quality_checks(panel)
    is_valid = col("problems") == quality.NO_PROBLEMS
    accepted, quarantined = run_concurrently(
        workspace.spark,
        [
            partial(
                workspace.overwrite,
                "accepted_txns",
                checked.where(is_valid).drop("problems"),
            ),
            partial(workspace.overwrite, "quarantined_txns", checked.where(~is_valid)),
        ],
    )
    accepted = accepted.withColumn("problems", lit(quality.NO_PROBLEMS))
    return quality.summarize_problems(accepted.unionByName(quarantined))


class LatestPanel:
    """A stored panel that holds only the latest record for each transaction."""

    NAME = "latest_panel"

    def __init__(
        self, workspace: Workspace, rows_per_block: int = ROWS_PER_BLOCK
    ) -> None:
        self.workspace = workspace
        self.rows_per_block = rows_per_block

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch by ``txn_id``, writing only records that are new or supersede stored ones.

        The latest record always wins, so batches may arrive in any order and a replay writes
        nothing. New ids are appended; a block is rewritten only if one of its rows is replaced.
        Only the batch's ids are materialized. Its rows are read again for deduplication and for
        the write, so ``pin`` a nondeterministic batch first.
        """
        ids = pin(batch.select("txn_id"))
        block = id_block(self.workspace, self.NAME, ids.distinct(), self.rows_per_block)
        table = self.workspace.updatable(
            self.NAME, SCHEMAS["panel_txns"], block, ["txn_id"]
        )
        id_range = compute_id_range(ids, table)
        existing = find_existing_rows(ids, table, exact=False, span=id_range)
        # This filter drops no rows, but enables file skipping if the batch comes from a larger table.
        bounded_batch = batch.where(id_range.in_range() | isnull("txn_id"))
        latest = quality.get_latest_records(bounded_batch, existing, ids)
        table.upsert(
            latest.rows, ["txn_id"], changed=latest.ids, replaced=latest.replaced
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self.workspace.updatable(self.NAME, SCHEMAS["panel_txns"]).read()
