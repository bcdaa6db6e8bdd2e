"""Roll out new rules to the stored tag table and maintain a change log."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, struct, when

from spendlens.functions.rules import TagFilter
from spendlens.operators.tagging import tag_transactions
from spendlens.plans.id_blocks import ROWS_PER_BLOCK, id_block
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin
from spendlens.sources import files
from spendlens.sources.snapshots import SnapshotTable
from spendlens.sources.workspace import Workspace

_MERGE_KEYS = ["filter_id", "txn_id"]
_TAGS_SCHEMA = "filter_id string, txn_id bigint, ir_date date, amount decimal(18,2)"


def build_tags(
    prepared: DataFrame, filters: Sequence[TagFilter], version: str
) -> DataFrame:
    """Build one tag per matching (filter, transaction) pair. ``txn_id`` must be unique."""
    tagged = tag_transactions(prepared, filters, version)
    return tagged.select(
        explode("filter_ids").alias("filter_id"), "txn_id", "ir_date", "amount"
    )


class TagTable:
    """The current tags, partitioned by filter and id block, with a change log of every merge.

    Log entries record the table version they produce and are written ahead of it. An interrupted
    merge therefore leaves entries only for an uncommitted version, which a rerun overwrites.
    """

    def __init__(
        self, workspace: Workspace, rows_per_block: int = ROWS_PER_BLOCK
    ) -> None:
        self._workspace = workspace
        self._rows_per_block = rows_per_block
        self.tags = workspace.updatable("tags", _TAGS_SCHEMA)
        log_schema = f"{_TAGS_SCHEMA}, action string, version bigint"
        self._log = workspace.updatable("tag_changes", log_schema, col("version"))

    def create(self, tags: DataFrame) -> None:
        """Write the initial tags, unless the table already exists."""
        if not self.tags.exists():
            tags = pin(tags)
            self._divided(tags).replace((), tags)

    def roll_out(
        self,
        prepared: DataFrame,
        filters: Sequence[TagFilter],
        version: str,
        input_version: int | None = None,
    ) -> None:
        """Sync the table with the tags produced by the given ``version`` of the filters' rules.

        If ``input_version`` shows that the input is unchanged since the last rollout, only the
        filters whose rule has changed are evaluated and compared.
        """
        spark = self._workspace.spark
        rules = {f.filter_id: (f.wide & f.versions()[version]).sql() for f in filters}
        state_path = self._workspace.path("updatable", "tags_rolled_out.json")
        last_state = (
            files.read_json(spark, state_path)
            if files.exists(spark, state_path)
            else {}
        )
        if not self.tags.exists():
            self.create(build_tags(prepared, filters, version))
        elif input_version is None or last_state.get("of") != [
            input_version,
            self._version(),
        ]:
            self.merge(build_tags(prepared, filters, version))
        elif changed_ids := {
            filter_id for filter_id, _ in rules.items() ^ last_state["rules"].items()
        }:
            changed_filters = [f for f in filters if f.filter_id in changed_ids]
            self.merge(build_tags(prepared, changed_filters, version), changed_ids)
        files.write_json(
            spark, state_path, {"of": [input_version, self._version()], "rules": rules}
        )

    def merge(
        self, desired_tags: DataFrame, filter_ids: Collection[str] | None = None
    ) -> None:
        """Apply and log inserts and deletes to match ``desired_tags``, for all or the given filters."""
        stored_tags = self.tags.read()
        if filter_ids is not None:
            stored_tags = stored_tags.where(col("filter_id").isin(list(filter_ids)))
        payload = struct("ir_date", "amount")
        joined = stored_tags.select(*_MERGE_KEYS, payload.alias("stored")).join(
            desired_tags.select(*_MERGE_KEYS, payload.alias("wanted")),
            _MERGE_KEYS,
            "full",
        )
        action = when(isnull("stored"), "inserted").when(isnull("wanted"), "deleted")
        changes = pin(
            joined.withColumns({"row": coalesce("wanted", "stored"), "action": action})
            .where(col("action").isNotNull())
            .select(*_MERGE_KEYS, "row.*", "action")
        )
        if changes.isEmpty():
            return
        next_version = self._version() + 1
        log_entries = changes.withColumn("version", lit(next_version).cast("bigint"))
        partitions = self._log.parts_of(log_entries.limit(1))
        self._log.replace_where(col("version") == next_version, log_entries, partitions)
        self._divided(changes).upsert(
            changes, _MERGE_KEYS, keep=col("action") == "inserted"
        )

    def log(self) -> DataFrame:
        """Return the inserts and deletes of every completed merge."""
        return self._log.read().where(col("version") <= self._version())

    def last_merge(self) -> DataFrame:
        """Return current and just-deleted tags, labelled ``kept``, ``inserted`` or ``deleted``."""
        changes = self.log().where(col("version") == self._version()).drop("version")
        unchanged = lookup_join(
            self.tags.read(), changes.select(*_MERGE_KEYS), _MERGE_KEYS, "left_anti"
        )
        retained_tags = unchanged.withColumn("action", lit("kept"))
        return retained_tags.unionByName(changes).select(
            *_MERGE_KEYS, "action", "ir_date", "amount"
        )

    def _divided(self, tags: DataFrame) -> SnapshotTable:
        """Return the partitioned table for writing. The first batch of tags fixes the block width."""
        block = id_block(self._workspace, "tags", tags, self._rows_per_block)
        return self._workspace.updatable(
            "tags", _TAGS_SCHEMA, F.hash("filter_id", block), _MERGE_KEYS
        )

    def _version(self) -> int:
        return self.tags.current().version
