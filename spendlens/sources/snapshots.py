"""Versioned Parquet tables with atomic updates that rewrite only the affected partitions.

Plain Parquet has no MERGE, and overwriting it is not atomic. An update therefore writes affected
partitions to a new folder, then commits a versioned manifest listing each partition's locations.
If a run fails before the commit, the previous manifest and table version remain current.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from spendlens.functions.columns import is_true
from spendlens.functions.constants import constant_frame
from spendlens.scaling.joins import Lookup, lookup_join
from spendlens.scaling.lineage import pin
from spendlens.scaling.partitions import with_small_splits
from spendlens.session import bind_to_session, clone_session, with_settings
from spendlens.sources import files

MAX_PARTS = 1 << 16
# Appends fragment a partition across folders; above this count it is worth compacting.
MAX_FOLDERS_PER_PART = 32
# Shuffle changes by partition if the output files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 50_000

# File open overhead dominates when writing small partitions, so spread them over many tasks.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# By default, Spark launches one task for each folder it has to list.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Snapshot:
    """A table version: the folders of each partition and the last committed micro-batch ID."""

    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    batch_id: int = -1


class SnapshotTable:
    """A table that supports a single writer and any number of concurrent readers.

    ``partition_expr`` is an integer expression that must be the same for all versions of a row.
    Choose it so that updates touch few partitions, such as the month for rows that arrive in time
    order. Each file is sorted by ``order_cols`` to enable data skipping in range scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_expr: Column | None = None,
        order_cols: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._layout = [] if partition_expr is None else ["_part"]
        self._order = order_cols
        partition_expr = (
            lit(0)
            if partition_expr is None
            else coalesce(pmod(partition_expr, lit(MAX_PARTS)), lit(0))
        )
        self._part = partition_expr.cast("string").alias("_part")
        self._seen = Snapshot()

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. Relies on version numbers being consecutive."""
        version, stride = self._seen.version, 1
        while stride:
            if files.exists(self.spark, self._manifest(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._seen.version:
            self._seen = Snapshot(
                **files.read_json(self.spark, self._manifest(version))
            )
        return self._seen

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.current().version > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions of the current snapshot, or the whole table by default."""
        partition_paths = self.current().parts
        selected = [
            partition
            for partition in partition_paths
            if partitions is None or partition in partitions
        ]
        paths = [
            f"{self.folder}/{path}"
            for partition in selected
            for path in partition_paths[partition]
        ]
        if not paths:
            return constant_frame(self.spark, [], self.schema).limit(0)
        num_cores = self.spark.sparkContext.defaultParallelism
        reader = clone_session(self.spark, {_LISTING_PARALLELISM_KEY: num_cores}).read
        return bind_to_session(self.spark, reader.schema(self.schema).parquet(*paths))

    def parts_of(self, df: DataFrame, *agg_exprs: Column) -> dict[str, tuple]:
        """Map each table partition in ``df`` (at most ``MAX_PARTS``) to its count and aggregates."""
        partition_stats = df.groupBy(self._part).agg(count("*"), *agg_exprs).collect()
        return {row[0]: row[1:] for row in partition_stats}

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        batch_id: int = -1,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Atomically drop the given partitions and add the rows of ``df``.

        ``df`` is rebalanced by partition to produce well-sized files. ``carried_over`` is assumed
        to be suitably partitioned already and is written without a shuffle.
        """
        old_snapshot = self.current()
        data_dir = f"data/{uuid.uuid4().hex}"
        partitioned_df = df.select("*", self._part).hint("rebalance", *self._layout)
        if carried_over is not None:
            partitioned_df = partitioned_df.unionByName(
                carried_over.select("*", self._part)
            )
        sorted_df = with_small_splits(
            partitioned_df.sortWithinPartitions("_part", *self._order)
        )
        if self._layout:
            sorted_df = with_settings(sorted_df, _SMALL_PARTITION_CONF)
        sorted_df.write.partitionBy("_part").parquet(f"{self.folder}/{data_dir}")
        partition_paths = {
            partition: paths
            for partition, paths in old_snapshot.parts.items()
            if partition not in partitions
        }
        for name in self._part_folders(data_dir):
            partition = name.removeprefix("_part=")
            partition_paths[partition] = [
                *partition_paths.get(partition, []),
                f"{data_dir}/{name}",
            ]
        new_snapshot = Snapshot(
            old_snapshot.version + 1,
            partition_paths,
            max(batch_id, old_snapshot.batch_id),
        )
        files.publish_json(
            self.spark, self._manifest(new_snapshot.version), asdict(new_snapshot)
        )

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace existing rows that match ``condition`` with ``df``, all within ``partitions``."""
        partitions = self.current().parts if partitions is None else partitions
        self.replace(
            partitions, self.read(partitions).where(~is_true(condition)).unionByName(df)
        )

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if it has already been committed."""
        if batch_id > self.current().batch_id:
            self.replace((), batch_df, batch_id)

    def compact(
        self,
        max_folders: int = 1,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite partitions that span more than ``max_folders`` folders, applying ``fold``."""
        partition_paths = self.current().parts
        fragmented = [
            partition
            for partition in partition_paths
            if len(partition_paths[partition]) > max_folders
        ]
        if fragmented:
            self.replace(fragmented, fold(self.read(fragmented)))

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        keep: Column | None = None,
        changed: DataFrame | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Insert or replace one row per key, including null keys; delete rows that fail ``keep``.

        Only existing keys are scanned for matches, and only partitions with a match are rewritten;
        the others are appended to. The upsert is idempotent, so it is safe to retry.
        ``updates_df`` is checkpointed, or read just once if its keys are passed as ``changed`` with
        the same partitioning. Pass the keys that already exist as ``replaced`` to skip the scan.
        """
        if changed is None:
            updates_df = changed = pin(updates_df)
        merge_key = struct(*keys).alias("_key")
        by_partition = changed.select(
            self._part, spark_partition_id().alias("_task")
        ).groupBy("_part")
        partition_stats = by_partition.agg(
            count("*"), count_distinct("_task")
        ).collect()
        partitions = {partition for partition, _, _ in partition_stats}
        if not partitions:
            return
        existing_df = self.read(partitions)
        partitions_to_rewrite = set()
        unchanged_df = None
        overlaps_existing = bool(partitions & self.current().parts.keys())
        if overlaps_existing and replaced is None:
            existing_keys_df = existing_df.select(merge_key, self._part)
            matched_keys = Lookup(
                lookup_join(
                    existing_keys_df, changed.select(merge_key), ["_key"], "left_semi"
                )
            )
            if not matched_keys.is_empty:
                partitions_to_rewrite = {
                    row[0]
                    for row in matched_keys.frame.select("_part").distinct().collect()
                }
                keyed_df = self.read(partitions_to_rewrite).select("*", merge_key)
                unchanged_df = matched_keys.join(keyed_df, ["_key"], "left_anti").drop(
                    "_key"
                )
        elif overlaps_existing and (
            partitions_to_rewrite := set(self.parts_of(replaced))
        ):
            keyed_df = self.read(partitions_to_rewrite).select("*", merge_key)
            unchanged_df = lookup_join(
                keyed_df, replaced.select(merge_key), ["_key"], "left_anti"
            ).drop("_key")
        upserts_df = (updates_df if keep is None else updates_df.where(keep)).select(
            *existing_df.columns
        )
        if (
            sum(
                num_rows - num_tasks * MIN_ROWS_PER_FILE
                for _, num_rows, num_tasks in partition_stats
            )
            >= 0
        ):
            merged_df = (
                upserts_df
                if unchanged_df is None
                else upserts_df.unionByName(unchanged_df)
            )
            self.replace(partitions_to_rewrite, self.read(()), carried_over=merged_df)
        else:
            self.replace(partitions_to_rewrite, upserts_df, carried_over=unchanged_df)
        self.compact(MAX_FOLDERS_PER_PART)

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current snapshot, for use by a retention policy."""
        active_paths = {
            path for paths in self.current().parts.values() for path in paths
        }
        all_paths = (
            f"data/{write_id}/{name}"
            for write_id in files.list_names(self.spark, f"{self.folder}/data")
            for name in self._part_folders(f"data/{write_id}")
        )
        return [
            f"{self.folder}/{path}" for path in all_paths if path not in active_paths
        ]

    def _part_folders(self, data_dir: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.folder}/{data_dir}")
        return [name for name in names if name.startswith("_part=")]

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}.json"
