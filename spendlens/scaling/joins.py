"""Joins between a large, skewed table and a smaller one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType

from spendlens.functions.measures import zero_if_null
from spendlens.functions.sql_text import quote_name
from spendlens.scaling.lineage import pin

# Session config keys and their defaults.
MAX_BROADCAST_BYTES = ("spark.spendlens.maxBroadcastBytes", str(64 * 1024 * 1024))
ROWS_PER_SALT_BUCKET = ("spark.spendlens.rowsPerSlice", "500000")


class Lookup:
    """The smaller side of a join, checkpointed once and sized to choose a join strategy.

    A lookup within the broadcast threshold is broadcast, so the other side is not shuffled.
    Otherwise each skewed key is salted and its lookup rows are replicated to every salt bucket; an
    inner join also salts the lookup's skewed keys. Either way the result matches a regular join,
    and no task receives all rows of a skewed key.
    """

    def __init__(self, df: DataFrame) -> None:
        self.frame = pin(df)
        size_bytes = _estimate_size_in_bytes(self.frame)
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= int(
            df.sparkSession.conf.get(*MAX_BROADCAST_BYTES)
        )

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Equi-join ``df``, as the left side, to the lookup on ``keys``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a lookup join cannot keep unmatched lookup rows, got {how!r}"
            )
        if self.is_small:
            return df.join(broadcast(self.frame), list(keys), how)
        return _salted_join(df, self.frame, list(keys), how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` through a single-use ``Lookup``."""
    return Lookup(lookup_df).join(df, keys, how)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def left_join_fill_zeros(left_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join on the shared columns and fill null metrics with zero."""
    keys = [name for name in left_df.columns if name in metrics_df.columns]
    filled_cols = {
        name: zero_if_null(name) for name in metrics_df.columns if name not in keys
    }
    return left_df.join(metrics_df, keys, "left").withColumns(filled_cols)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    skewed_keys = Lookup(
        _find_skewed_keys(df, lookup_df, keys, may_slice_lookup=how == "inner")
    )
    skewed_keys_df = (
        broadcast(skewed_keys.frame) if skewed_keys.is_small else skewed_keys.frame
    )

    def salt_and_replicate(
        side_df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        joined_df = null_safe_join(
            side_df.withColumn("_salt", _salt(side_df, keys)),
            skewed_keys_df,
            keys,
            "left",
        )
        num_copies, num_buckets = (
            coalesce(name, lit(1)) for name in (other_salt_col, salt_col)
        )
        # Put the generator's input column first: Spark tracks it by position, and pruning the
        # fields of a preceding struct would shift that position.
        helper_cols = num_copies.alias("_copies"), pmod("_salt", num_buckets).alias(
            salt_col
        )
        salted_df = joined_df.select(*helper_cols, *map(quote_name, side_df.columns))
        other_buckets = explode(sequence(lit(0), col("_copies") - 1))
        return salted_df.withColumn(other_salt_col, other_buckets).drop("_copies")

    salt_cols = ["_row_slice", "_lookup_slice"]
    result_df = salt_and_replicate(df, *salt_cols).join(
        salt_and_replicate(lookup_df, *reversed(salt_cols)), [*keys, *salt_cols], how
    )
    return result_df.drop(*salt_cols)


def _salt(df: DataFrame, keys: list[str]) -> Column:
    """Return a salt that varies within a key and, unlike a random one, is stable on task retry.

    The partition ID separates even identical rows. The first numeric or string non-key column,
    usually an ID, separates rows within a partition; hashing all columns would prevent pruning.
    """
    candidate_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, StringType))
    ]
    return F.hash(
        spark_partition_id(), *[name for name in candidate_cols if name not in keys][:1]
    )


def _find_skewed_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], may_slice_lookup: bool
) -> DataFrame:
    """Return the join keys that need salting, with the number of salt buckets for each side."""
    rows_per_bucket = int(df.sparkSession.conf.get(*ROWS_PER_SALT_BUCKET))
    counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    fanout = lit(1)
    if may_slice_lookup:
        lookup_counts_df = lookup_df.groupBy(*keys).agg(count("*").alias("_partners"))
        counts_df = counts_df.join(lookup_counts_df, keys, "left")
        fanout = coalesce("_partners", fanout)
    # Buckets of roughly equal size on both sides minimise row replication.
    num_tasks = ceil(col("_rows") / rows_per_bucket * fanout)
    left_buckets = least(num_tasks, ceil(sqrt(num_tasks / fanout * col("_rows"))))
    return counts_df.where(num_tasks > 1).select(
        *keys,
        left_buckets.alias("_row_slice"),
        ceil(num_tasks / left_buckets).alias("_lookup_slice"),
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType)):
            row_bytes += zero_if_null(octet_length(col(field.name).cast("string")))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
