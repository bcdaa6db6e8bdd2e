"""Helpers for streaming incoming files and running queries over them."""

import math
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendlens.functions.measures import total
from spendlens.session import with_settings
from spendlens.sources import files
from spendlens.sources.tables import SCHEMAS, catalog_name, list_table_files, table_path
from spendlens.sources.workspace import Workspace

# Session config key and default. Caps a micro-batch's total size, though one file may exceed it.
MAX_BATCH_BYTES = ("spark.spendlens.maxBatchBytes", str(256 << 30))

_MIN_ROWS_PER_CHUNK = 25_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class RunningJob(NamedTuple):
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_file_stream(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land at ``path``, using the table's declared schema."""
    max_bytes = int(spark.conf.get(*MAX_BATCH_BYTES))
    reader = spark.readStream.option(
        "maxBytesPerTrigger", min(bytes_per_batch or max_bytes, max_bytes)
    )
    return reader.schema(SCHEMAS[table]).parquet(path)


def replay_table(
    workspace: Workspace, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Stream a table's existing data and any files added later.

    Existing data arrives in roughly ``batches`` or more micro-batches; pass 1 to make them as large
    as ``spark.spendlens.maxBatchBytes`` allows. A file source cannot split a file across batches,
    so if the first run finds too few files, they are read from a chunked copy. It also never
    rereads a file, so a file modified since an earlier run raises an error.
    """
    spark = workspace.spark
    if catalog_table := catalog_name(data_dir, table):
        max_bytes = spark.conf.get(*MAX_BATCH_BYTES)
        return spark.readStream.option("maxBytesPerTrigger", max_bytes).table(
            catalog_table
        )
    files_df = list_table_files(spark, data_dir, table)
    replay_dir = workspace.path("replays", table)
    _require_files_unchanged(files_df, f"{replay_dir}/seen")
    if not files.exists(spark, f"{replay_dir}/copy.json"):
        manifest = _copy_in_chunks(files_df, table, replay_dir, batches)
        files.publish_json(spark, f"{replay_dir}/copy.json", manifest)
    manifest = files.read_json(spark, f"{replay_dir}/copy.json")

    bytes_per_batch = (
        math.ceil(files_df.agg(total("bytes")).first()[0] / batches)
        if batches > 1
        else None
    )
    stream_df = read_file_stream(
        spark, files.as_glob(table_path(data_dir, table)), table, bytes_per_batch
    )
    if not manifest["files"]:
        return stream_df
    reader = spark.readStream.option("maxFilesPerTrigger", manifest["pieces_per_batch"])
    chunks_df = reader.schema(SCHEMAS[table]).parquet(
        f"{replay_dir}/{manifest['name']}"
    )
    return chunks_df.union(
        stream_df.where(~col("_metadata.file_path").isin(manifest["files"]))
    )


def with_state_partitions(
    stream_df: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Override the session's state partition count for this stream, if a count is given.

    Every micro-batch commits every partition, and the count cannot change after the first run.
    """
    return (
        with_settings(stream_df, {_SHUFFLE_PARTITIONS_KEY: num_partitions})
        if num_partitions
        else stream_df
    )


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the workspace.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without one, the query processes
    the available files in micro-batches and then stops.
    """
    writer = writer.option(
        "checkpointLocation", workspace.path("stream_checkpoints", name)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()


def choose_state_partitions(source_df: DataFrame) -> int:
    """Return the shuffle partition count, capped at the larger of input partitions and cores."""
    spark = source_df.sparkSession
    max_partitions = max(
        source_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    return min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


def _require_files_unchanged(files_df: DataFrame, seen_path: str) -> None:
    """Raise if a previously seen file has changed, and record new files at ``seen_path``."""
    spark, unseen_df = files_df.sparkSession, files_df
    if files.exists(spark, seen_path):
        seen_df = spark.read.schema(files_df.schema).parquet(seen_path)
        unseen_df = files_df.subtract(seen_df)
        if changed := unseen_df.join(seen_df, "file", "left_semi").first():
            raise RuntimeError(
                f"{changed.file} has changed since the stream first saw it;"
                " deliver new rows as new files, or start again in a new workspace"
            )
    unseen_df.hint("rebalance").write.parquet(seen_path, mode="append")


def _copy_in_chunks(
    files_df: DataFrame, table: str, replay_dir: str, batches: int
) -> dict[str, Any]:
    """Copy a table in chunks if it has fewer files than batches. Return the copy's manifest."""
    spark = files_df.sparkSession
    source_files = files_df.head(batches)
    if not 0 < len(source_files) < batches:
        return {"files": []}
    paths = [unquote(row.file) for row in source_files]
    source_df = spark.read.schema(SCHEMAS[table]).parquet(*map(files.as_glob, paths))
    total_bytes = sum(row.bytes for row in source_files)
    row_count = source_df.count()
    batches = max(
        batches, math.ceil(total_bytes / int(spark.conf.get(*MAX_BATCH_BYTES)))
    )
    # Write one chunk per core per batch, unless the chunks would be too small.
    cores = spark.sparkContext.defaultParallelism
    chunks_per_batch = min(cores, row_count // (batches * _MIN_ROWS_PER_CHUNK)) or 1
    writer = source_df.write.option(
        "maxRecordsPerFile", math.ceil(row_count / (batches * chunks_per_batch))
    )
    name = f"pieces_{uuid.uuid4().hex}"
    writer.parquet(f"{replay_dir}/{name}")
    return {
        "files": [row.file for row in source_files],
        "name": name,
        "pieces_per_batch": chunks_per_batch,
    }
