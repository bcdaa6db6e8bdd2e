"""Incremental exact deduplication using stateful streaming and only DataFrame functions.

The first stream writes a ledger entry for each incoming row: its digest, its id and a locator (file
path and row index). The second aggregates the ledger into keyed RocksDB state that never expires,
holding each digest's row count and the id and locator of the row to keep. No text is stored in the
state. When a digest occurs more than once, the texts are fetched by locator and compared in full,
so a hash collision cannot merge different texts.

Texts are duplicates if they are identical after lowercasing A-Z, with null treated as empty. The
row with the largest id is kept, with null ids sorting lowest. Ties are broken by the largest
locator, so exactly one row per group is kept even when entire rows are duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, nullif, struct
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from spendlens.llm.columns import lower_ascii, empty_if_null, sha256
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin
from spendlens.session import ROCKSDB_STATE_SETTINGS, clone_session
from spendlens.sources import files
from spendlens.sources.workspace import Workspace

_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_LEDGER_SCHEMA = f"digest string, doc_id bigint, locator {_LOCATOR_TYPE}"
_STATE_SCHEMA = f"digest string, copies bigint, keeper struct<doc_id: bigint, locator: {_LOCATOR_TYPE}>"
_STATE_SETTINGS = ROCKSDB_STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates ``source``: a Parquet file, or an append-only directory of immutable files.

    The ledger and state are stored in the workspace under ``name``, so a later run with the same
    workspace and name reads only newly added files.
    """

    workspace: Workspace
    source: str
    name: str = "exact_dedup"
    bytes_per_batch: int = 64 << 30
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> None:
        """Ingest all unprocessed files into the state in micro-batches."""
        spark = clone_session(self.workspace.spark, _STATE_SETTINGS)

        def make_reader() -> DataStreamReader:
            return spark.readStream.option("maxBytesPerTrigger", self.bytes_per_batch)

        def log_changes(batch_df: DataFrame, batch_id: int) -> None:
            # A retried batch appends its rows twice, but the latest row per digest is unaffected.
            batch_df.write.parquet(self._path("state_log"), mode="append")

        digest = self.digest(_normalised_text()).alias("digest")
        entries = self._rows(make_reader()).select(digest, "doc_id", "locator")
        ledger_writer = entries.writeStream.format("parquet").option(
            "path", self._path("ledger")
        )
        self._drain(ledger_writer, "ledger_checkpoint")

        by_digest = (
            make_reader()
            .schema(_LEDGER_SCHEMA)
            .parquet(self._path("ledger"))
            .groupBy("digest")
        )
        state_writer = by_digest.agg(*_dedup_aggregates()).writeStream.outputMode(
            "update"
        )
        self._drain(state_writer.foreachBatch(log_changes), "state_checkpoint")

    def state(self) -> DataFrame:
        """Return the last committed state: ``digest``, ``copies`` and ``keeper`` (id, locator)."""
        spark = self.workspace.spark
        log_path = self._path("state_log")
        if not files.exists(spark, log_path):
            return spark.createDataFrame([], _STATE_SCHEMA)
        log_df = spark.read.schema(_STATE_SCHEMA).parquet(log_path)
        latest_df = log_df.groupBy("digest").agg(
            F.max(struct("copies", "keeper")).alias("latest")
        )
        return latest_df.select("digest", "latest.*")

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for each row.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        ledger = self.workspace.spark.read.schema(_LEDGER_SCHEMA).parquet(
            self._path("ledger")
        )
        duplicate_digests = self.state().where(col("copies") > 1)
        entries = pin(lookup_join(ledger, duplicate_digests, ["digest"], "left"))
        is_candidate = isnotnull("copies")
        singleton_cols = {"copies": lit(1), "keeper": struct("doc_id", "locator")}
        singletons = entries.where(~is_candidate).withColumns(singleton_cols)
        return singletons.unionByName(
            self._verified(entries.where(is_candidate))
        ).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with all their original columns."""
        source_df = self.workspace.spark.read.parquet(self.source)
        rows = source_df.select(struct("*").alias("row"), _locator(source_df))
        kept_locators = self.verdicts().where("kept").select("locator")
        return lookup_join(rows, kept_locators, ["locator"], "left_semi").select(
            "row.*"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compare each candidate's text with its ``keeper`` and regroup hash collisions by text."""
        texts = self._rows(self.workspace.spark.read).drop("doc_id")
        fetched_df = pin(
            lookup_join(texts, candidates, ["locator"]).withColumn(
                "text", _normalised_text()
            )
        )
        kept_rows = fetched_df.where(col("locator") == col("keeper.locator"))
        kept_texts = kept_rows.select("digest", col("text").alias("kept_text"))
        collision_key = struct(nullif("text", "kept_text").alias("text")).alias(
            "differing"
        )
        joined_df = lookup_join(fetched_df, kept_texts, ["digest"])
        compared_df = pin(
            joined_df.select("digest", "doc_id", "locator", collision_key)
        )
        groups = compared_df.groupBy("digest", "differing").agg(*_dedup_aggregates())
        return lookup_join(compared_df, groups, ["digest", "differing"]).drop(
            "differing"
        )

    def _rows(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        df = reader.schema("doc_id bigint, text string").parquet(
            files.as_glob(self.source)
        )
        return df.select("doc_id", "text", _locator(df))

    def _drain(self, writer: DataStreamWriter, checkpoint: str) -> None:
        checkpointed_writer = writer.option(
            "checkpointLocation", self._path(checkpoint)
        )
        checkpointed_writer.trigger(availableNow=True).start().awaitTermination()

    def _path(self, *parts: str) -> str:
        return self.workspace.path(self.name, *parts)


def _normalised_text() -> Column:
    return lower_ascii(empty_if_null())


def _locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    file = metadata["file_path"].alias("file")
    row = metadata["row_index"].alias("row")
    return struct(file, row).alias("locator")


def _dedup_aggregates() -> list[Column]:
    return [
        count("*").alias("copies"),
        F.max(struct("doc_id", "locator")).alias("keeper"),
    ]
