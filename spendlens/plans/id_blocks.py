"""Range-partition a stored transaction table into blocks of ids.

Ids usually increase over time, so a batch touches only a few blocks and leaves the rest unchanged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, percentile_approx, shiftright

from spendlens.scaling.joins import MAX_BROADCAST_BYTES, Lookup, lookup_join
from spendlens.session import with_settings
from spendlens.sources import files
from spendlens.sources.snapshots import SnapshotTable
from spendlens.sources.workspace import Workspace

# A few hundred megabytes of transactions, all of which are rewritten to update a single row.
ROWS_PER_BLOCK = 1 << 24
_BYTES_PER_ID = 16
# Spark sizes tasks by shuffle bytes, but an id of a few bytes takes about 100 in a hash table.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


def id_block(
    workspace: Workspace,
    table_name: str,
    batch: DataFrame,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> Column:
    """Return an expression that maps ``txn_id`` to its block in the named table.

    The block width is fixed by the id density of the table's first batch, so that sparse or
    random ids do not fragment the table into thousands of small files.
    """
    path = workspace.path("updatable", f"{table_name}_blocks.json")
    if not files.exists(workspace.spark, path):
        quartiles_expr = percentile_approx("txn_id", [0.25, 0.75], 100)
        row_count, quartiles = batch.agg(F.count("*"), quartiles_expr).first()
        ids_per_row = (
            max(2 * (quartiles[1] - quartiles[0]) // row_count, 1) if row_count else 1
        )
        id_bits = min((ids_per_row * rows_per_block).bit_length() - 1, 63)
        files.publish_json(workspace.spark, path, {"id_bits": id_bits})
    return shiftright("txn_id", files.read_json(workspace.spark, path)["id_bits"])


class IdRange(NamedTuple):
    """A batch's blocks in a table, its row count, and its minimum and maximum ids."""

    parts: set[str]
    rows: int
    least: int
    greatest: int

    def in_range(self) -> Column:
        """Return an id range predicate that a Parquet scan can use to skip files and pages."""
        return col("txn_id").between(self.least, self.greatest)


def compute_id_range(batch: DataFrame, table: SnapshotTable) -> IdRange:
    """Compute a batch's ``IdRange`` in one pass over its ids. With no ids, both bounds are 0."""
    block_stats = table.parts_of(batch, F.min("txn_id"), F.max("txn_id"))
    row_count = sum(count for count, _, _ in block_stats.values())
    bounds = [
        bound
        for _, *min_max in block_stats.values()
        for bound in min_max
        if bound is not None
    ]
    return IdRange(
        set(block_stats), row_count, min(bounds, default=0), max(bounds, default=0)
    )


def find_existing_rows(
    batch: DataFrame,
    table: SnapshotTable,
    exact: bool = True,
    span: IdRange | None = None,
) -> DataFrame:
    """Return the stored rows whose ``txn_id`` occurs in a batch. Pass its ``span`` if known.

    A first scan reads only the id column of the batch's blocks, within the batch's id range. Full
    rows are then read only from blocks with a match, and only matching rows are returned. With one
    block and a batch small enough to broadcast, a single scan does both.

    Callers that go on to group by id can set ``exact=False``. Unmatched rows in the range are then
    also returned whenever filtering would cost more than keeping them: if the batch is too large
    to broadcast, or its row count exceeds the number of other possible ids in its range.
    """
    stored_partitions = table.current().parts
    if not stored_partitions:
        return table.read(())
    span = span or compute_id_range(batch, table)
    partitions = span.parts & stored_partitions.keys()
    in_range = span.in_range()
    if not partitions:
        return table.read(partitions)
    candidates = table.read(partitions).where(in_range)
    exceeds_broadcast_limit = span.rows * _BYTES_PER_ID > int(
        batch.sparkSession.conf.get(*MAX_BROADCAST_BYTES)
    )
    other_id_count = span.greatest - span.least + 1 - span.rows
    if not exact and (exceeds_broadcast_limit or other_id_count < span.rows):
        return candidates
    if exceeds_broadcast_limit:
        matched_ids = Lookup(_intersect_ids(candidates, batch))
    else:
        matched_rows = lookup_join(
            candidates, batch.select("txn_id"), ["txn_id"], "left_semi"
        )
        if len(partitions) == 1:
            return matched_rows
        matched_ids = Lookup(matched_rows.select("txn_id").distinct())
    block_rows = table.read(table.parts_of(matched_ids.frame)).where(in_range)
    return matched_ids.join(block_rows, ["txn_id"], "left_semi")


def _intersect_ids(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the ids in both inputs. Map-side deduplication avoids a pass to detect hot keys."""
    stored_flag, batch_flag = 1, 2
    flagged_ids = stored.select("txn_id", lit(stored_flag).alias("side")).union(
        batch.select("txn_id", lit(batch_flag))
    )
    flags_by_id = flagged_ids.groupBy("txn_id").agg(bit_or("side").alias("sides"))
    common_ids = flags_by_id.where(col("sides") == (stored_flag | batch_flag)).select(
        "txn_id"
    )
    return with_settings(common_ids, _SMALL_PARTITION_SETTINGS)
