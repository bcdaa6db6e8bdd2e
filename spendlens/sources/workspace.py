"""A catalog namespace and the directory that stores its tables and other job output."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from spendlens.functions.sql_text import quote_text
from spendlens.scaling.lineage import get_checkpoint_dir
from spendlens.sources import files
from spendlens.sources.snapshots import SnapshotTable

# Written after a table's data and deleted when an overwrite begins.
_SUCCESS_MARKER = "_SUCCESS"
_ORIGIN_FILE = "_origin.json"

log = logging.getLogger(__name__)


def checked_name(name: str) -> str:
    """Lowercase a table or namespace name to match the catalog. Raise ``ValueError`` if invalid."""
    if not re.fullmatch("[A-Za-z0-9_]{1,128}", name):
        raise ValueError(
            f"{name!r} is unfit for a table name: use letters, digits and underscores"
        )
    return name.lower()


class MaterializedTable(NamedTuple):
    """A saved table and whether this call rebuilt it."""

    table: DataFrame
    rebuilt: bool


@dataclass(frozen=True)
class Workspace:
    """Storage for job output.

    Tables are external, with their files under ``folder``, so a later application can read them
    even if its catalog starts empty.
    """

    spark: SparkSession
    folder: str
    namespace: str = "spendlens"
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        checked_name(self.namespace)

    @classmethod
    def scratch(cls, spark: SparkSession, table_format: str = "parquet") -> "Workspace":
        """Create an empty workspace in the cluster's shared checkpoint directory."""
        name = f"spendlens_{uuid.uuid4().hex}"
        return cls(
            spark, f"{get_checkpoint_dir(spark).rstrip('/')}/{name}", name, table_format
        )

    def path(self, *parts: str) -> str:
        """Return a fully qualified path inside the workspace."""
        return "/".join([files.qualify_path(self.spark, str(self.folder)), *parts])

    def new_model_path(self, name: str) -> str:
        """Return a unique model path so that training never overwrites a model in use."""
        return self.path("models", checked_name(name), uuid.uuid4().hex)

    def full_name(self, name: str) -> str:
        """Return the namespace-qualified table name."""
        return f"`{self.namespace}`.`{checked_name(name)}`"

    def is_complete(self, name: str) -> bool:
        """Return whether a table exists and its last write completed."""
        return files.exists(self.spark, f"{self._location(name)}/{_SUCCESS_MARKER}")

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the saved table."""
        location = self._location(name)
        self._create_namespace()
        if partition_by:
            # Rebalance to avoid small files and split oversized partitions.
            df = df.hint("rebalance", *partition_by)
        df.write.saveAsTable(
            self.full_name(name),
            format=self.table_format,
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            path=location,
            overwriteSchema=True,
            partitionOverwriteMode="static",
        )
        if not self.is_complete(name):
            files.write_text(self.spark, f"{location}/{_SUCCESS_MARKER}", "")
        return self.spark.table(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        """Read a complete table, registering it in the session's catalog if it is missing.

        Always reads from this workspace's directory, even if another one registered the same name.
        """
        if not self.is_complete(name):
            raise LookupError(f"there is no complete table {name!r} in {self.folder}")
        catalog = self.spark.catalog
        full_name = self.full_name(name)
        if not catalog.tableExists(full_name):
            self._create_namespace()
            catalog.createTable(full_name, self._location(name), self.table_format)
            if any(column.isPartition for column in catalog.listColumns(full_name)):
                catalog.recoverPartitions(full_name)
        return self.spark.read.load(self._location(name), self.table_format)

    def materialize(
        self, name: str, build: Callable[[], DataFrame], refresh: bool = False
    ) -> MaterializedTable:
        """Build and save a table, or reuse a complete one unless ``refresh`` is set."""
        if self.is_complete(name) and not refresh:
            return MaterializedTable(self.read(name), rebuilt=False)
        return MaterializedTable(self.overwrite(name, build()), rebuilt=True)

    def record_origin(self, name: str, **provenance: Any) -> None:
        """Record a table's provenance. The next overwrite of the table deletes the record."""
        files.publish_json(
            self.spark, f"{self._location(name)}/{_ORIGIN_FILE}", provenance
        )

    def origin(self, name: str) -> dict[str, Any] | None:
        """Return a table's provenance, or None if it was not recorded."""
        path = f"{self._location(name)}/{_ORIGIN_FILE}"
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def updatable(
        self,
        name: str,
        schema: str,
        partition_expr: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> SnapshotTable:
        """Return a snapshot table that supports upserts and appends."""
        table_dir = self.path("updatable", checked_name(name))
        return SnapshotTable(self.spark, table_dir, schema, partition_expr, sort_by)

    def metadata(self, name: str) -> dict[str, str]:
        """Return a table's extended catalog metadata, such as ``Provider`` and ``Location``."""
        query = f"SHOW TABLE EXTENDED IN `{self.namespace}` LIKE '{checked_name(name)}'"
        row = self.spark.sql(query).first()
        if row is None:
            raise LookupError(f"the catalog has no table {self.full_name(name)}")
        return dict(re.findall(r"^(\w[\w ]*): (.*)$", row.information, re.MULTILINE))

    def describe(self, name: str) -> DataFrame:
        """Return one row per column of a catalog table, with its metadata and non-null count."""
        metadata = self.metadata(name)
        df = self.spark.table(self.full_name(name))
        column_stats = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count(df[position - 1]).alias("filled_rows"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        stats_df = df.agg(
            array(*column_stats).alias("columns"), count("*").alias("table_rows")
        )
        return stats_df.select(
            inline("columns"),
            "table_rows",
            lit(metadata["Provider"]).alias("storage_format"),
            lit(metadata["Location"]).alias("location"),
        )

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's summary metrics and write them to ``summaries/<name>.json``."""
        log.info("%s: %s", name, metrics)
        files.write_json(self.spark, self._summary_path(name), metrics)

    def summary(self, name: str) -> dict[str, Any]:
        """Return the metrics last reported under ``name``."""
        return files.read_json(self.spark, self._summary_path(name))

    def _summary_path(self, name: str) -> str:
        return self.path("summaries", f"{checked_name(name)}.json")

    def _location(self, name: str) -> str:
        return self.path("tables", checked_name(name))

    def _create_namespace(self) -> None:
        if not self.spark.catalog.databaseExists(self.namespace):
            location = quote_text(self.path("tables"))
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION {location}"
            )
