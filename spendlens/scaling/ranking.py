"""Row numbers and ranks for groups that may be too large for one task.

A window function sends a whole group to one task. Here rows are instead range-partitioned by their
sort order, which splits a large group across tasks. Each partition is numbered independently and
offset by the row count of the preceding partitions, so only those counts pass through a window.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from spendlens.functions.columns import ColumnOrName
from spendlens.functions.constants import constant_array
from spendlens.functions.measures import zero_if_null, total
from spendlens.scaling.joins import Lookup, null_safe_join
from spendlens.scaling.lineage import pin

# The low 33 bits of monotonically_increasing_id() hold the 0-based row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
_SMALL_ROW_LIMIT = 1000


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based bigint row number within each group, in the given order.

    Only skewed groups, those larger than an average shuffle partition, are range-partitioned.
    """
    input_df = pin(df)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_cols))
        .cast("bigint")
    )
    group_key = struct(lit(0), *group_cols).alias("_group")
    counts_df = input_df.groupBy(group_key).count()
    max_group_size, total_rows = counts_df.agg(
        zero_if_null(F.max("count")), total("count")
    ).first()
    rows_per_partition = total_rows // int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = max(rows_per_partition, _SMALL_ROW_LIMIT)
    if max_group_size <= skew_threshold:
        return input_df.withColumn(output_col, row_number)
    skewed_groups = Lookup(counts_df.where(col("count") > skew_threshold).drop("count"))
    unskewed_df, skewed_df = (
        skewed_groups.join(input_df.select("*", group_key), ["_group"], how).drop(
            "_group"
        )
        for how in ("left_anti", "left_semi")
    )
    return unskewed_df.withColumn(output_col, row_number).union(
        _number_rows_by_range(skewed_df, group_cols, order_cols)
    )


def with_descending_rank(
    df: DataFrame, value_col: str, id_cols: Sequence[str], output_col: str = "rank"
) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value, with nulls last.

    ``id_cols`` distinguish tied rows, so that a large tie is also split across tasks.
    """
    partitioned_df = _range_partition_with_ids(df, [desc(value_col), *id_cols])
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = constant_array(([num_rows] for num_rows in offsets), "rows bigint")[
        col("_range")
    ]["rows"]
    ties_df = partitioned_df.groupBy("_range", value_col).agg(
        F.min("_serial").alias("_first")
    )
    rank = F.min(offset + col("_first") + 1).over(Window.partitionBy(value_col))
    ranks_df = ties_df.select("_range", value_col, rank.alias(output_col))
    return null_safe_join(partitioned_df, ranks_df, ["_range", value_col]).select(
        *df.columns, output_col
    )


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return each group's first ``n`` rows in the given order, with a 1-based int row number.

    For small ``n`` Spark keeps only each task's top rows before the shuffle, so a window is safe.
    Above ``windowGroupLimitThreshold``, skewed groups are numbered by range partitioning instead.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        numbered_df = df.withColumn(output_col, F.row_number().over(window))
    else:
        numbered_df = with_position(df, group_cols, order_cols, output_col)
    return numbered_df.where(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )


def _number_rows_by_range(
    skewed_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    partitioned_df = _range_partition_with_ids(skewed_df, [*group_cols, *order_cols])
    stats_df = partitioned_df.groupBy("_range", *group_cols).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offset = running_count - col("_rows") - col("_first") + 1
    # Safe to broadcast: neither the ranges nor the skewed groups outnumber the shuffle partitions.
    offsets_df = broadcast(
        stats_df.select("_range", *group_cols, offset.alias("_shift"))
    )
    return null_safe_join(partitioned_df, offsets_df, ["_range", *group_cols]).select(
        *skewed_df.columns, col("_serial") + col("_shift")
    )


def _range_partition_with_ids(
    df: DataFrame, order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID and a per-partition row index.

    Range boundaries are sampled, so the result is checkpointed before anything depends on them.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return pin(
        sorted_df.withColumns({"_range": spark_partition_id(), "_serial": row_index})
    )
