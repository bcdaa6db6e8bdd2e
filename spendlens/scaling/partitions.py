"""Helpers that partition data for downstream stages."""

from pyspark.sql import DataFrame

from spendlens.session import with_settings

# Parquet expands about tenfold when read, and a sort that exceeds memory spills it all to disk.
_SORTED_SPLIT_BYTES = 32 * 1024 * 1024


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a table scan or checkpointed DataFrame to at least one partition per core.

    An input that already has enough partitions, as large ones do, is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def with_small_splits(df: DataFrame) -> DataFrame:
    """Bind the DataFrame to a session whose file splits are small enough to sort in memory."""
    configured_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = min(configured_bytes, _SORTED_SPLIT_BYTES)
    return with_settings(df, {"spark.sql.files.maxPartitionBytes": split_bytes})


def rebalance(filtered_df: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large table into evenly sized partitions before a sort.

    A sort reads its input twice, first to sample the range boundaries. After this shuffle it reads
    the filtered rows twice instead of rescanning the whole table.
    """
    return filtered_df.hint("rebalance")
