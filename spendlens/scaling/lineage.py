"""Checkpointing and caching helpers that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendlens.session import with_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_STEPS_BETWEEN_TABLES = 4
_COALESCE_CACHED_PARTITIONS_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured by ``spark.checkpoint.dir``.

    If none is set, a local session falls back to a temporary directory. On a cluster that
    directory would exist on only one node, so ``RuntimeError`` is raised instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all nodes share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spendlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint and return the checkpointed DataFrame."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and free its shuffle files without waiting for garbage collection."""
    checkpointed_df = pin(frame)
    frame._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def checkpoint_iteration(frame: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint loop state that is joined again on every iteration. ``iteration`` is 1-based.

    A checkpoint keeps its plan's size estimate, and joins multiply estimates, so after about
    fifteen iterations Spark would spend minutes computing the estimate alone. Periodically writing
    to Parquet resets it to the actual size.
    """
    if iteration % _STEPS_BETWEEN_TABLES:
        return pin(frame)
    spark = frame.sparkSession
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/spendlens_step_{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block, keeping lineage to recompute lost partitions."""
    with_settings(frame, {_COALESCE_CACHED_PARTITIONS_SETTING: "true"}).persist()
    try:
        yield frame
    finally:
        frame.unpersist()
