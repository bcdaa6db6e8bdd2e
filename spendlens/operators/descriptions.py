"""Summarize the transaction descriptions in a capture set for manual review."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    xxhash64,
)

from spendlens.functions.measures import dollars
from spendlens.functions.sql_text import quote_name, quote_text
from spendlens.operators.capture import CAPTURE_SETS, get_changed_rows, label_sets
from spendlens.operators.metrics import compute_dtu_metrics
from spendlens.scaling.lineage import pin
from spendlens.scaling.ranking import get_top_n_per_group

LISTED_SETS = ("suggested", "possible", "additions", "removals")


def description_metrics(
    diff: DataFrame,
    sets: Sequence[str] = LISTED_SETS,
    text_col: str = "description",
    user_col: str = "unique_mem_id",
) -> DataFrame:
    """Compute the six metrics by ``capture_set``, type, cobrand and description in a single pass."""
    labelled = label_sets(diff, {name: name for name in sets}, "capture_set")
    return compute_dtu_metrics(
        labelled, ["capture_set", "type", "cobrand_id", text_col], user_col=user_col
    )


def get_pivot_values(rows: DataFrame, by: str = "cobrand_id") -> list[Any]:
    """Return a column's distinct non-null values, ascending; raise if they exceed the pivot limit."""
    return [row[0] for row in _collect_pivot_values(rows.select(by).distinct(), by)]


def get_pivot_values_by_set(
    rows: DataFrame, by: str = "cobrand_id"
) -> dict[str, list[Any]]:
    """Return ``get_pivot_values`` for each ``capture_set`` using a single query."""
    value_sets = _collect_pivot_values(
        rows.groupBy(by).agg(collect_set("capture_set")), by
    )
    return {
        name: [value for value, sets in value_sets if name in sets]
        for name in CAPTURE_SETS
    }


def description_profile(
    rows: DataFrame,
    values: Sequence[Any] | None = None,
    text_col: str = "description",
    by: str = "cobrand_id",
    count_col: str | None = None,
) -> DataFrame:
    """Pivot to one row per description with a count per cobrand, plus ``no_cobrand`` and ``total``.

    Cobrands are read from the data unless ``values`` is given. For pre-aggregated input, set
    ``count_col`` to the transaction count column.
    """
    label = by.removesuffix("_id")
    values = get_pivot_values(rows, by) if values is None else values
    pivot_cols = [*(f"{label}_{value}" for value in values), f"no_{label}"]
    long_df = rows.select(
        text_col,
        coalesce(concat(lit(f"{label}_"), col(by)), lit(f"no_{label}")).alias(
            "_heading"
        ),
        (col(count_col) if count_col else lit(1)).alias("_rows"),
    )
    sum_exprs = (
        f"sum(IF(_heading = {quote_text(c)}, _rows, 0)) AS {quote_name(c)}"
        for c in pivot_cols
    )
    return long_df.groupBy(text_col).agg(
        *map(expr, sum_exprs), F.sum("_rows").alias("total")
    )


def profile_as_arrays(profile: DataFrame, cobrands: Sequence[int]) -> DataFrame:
    """Pack a profile's per-cobrand columns into arrays so the schema does not depend on the data."""
    counts = array(*(quote_name(f"cobrand_{cobrand}") for cobrand in cobrands))
    return profile.select(
        profile.columns[0],
        lit(list(cobrands)).cast("array<bigint>").alias("cobrand_ids"),
        counts.cast("array<bigint>").alias("counts"),
        "no_cobrand",
        "total",
    )


def changed_descriptions(diffs: DataFrame) -> DataFrame:
    """Aggregate each filter's added and removed transactions and dollars by cobrand and description."""
    return (
        get_changed_rows(diffs)
        .groupBy("filter_id", "change", "cobrand_id", "description")
        .agg(count("*").alias("transactions"), dollars().alias("dollars"))
    )


def sample_for_review(diffs: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` added and ``size`` removed transactions per filter.

    The ids with the lowest seeded hash are selected, so the sample is deterministic regardless of
    row order or task retries.
    """
    stratum_keys = ["filter_id", "change"]
    changed = pin(get_changed_rows(diffs).select(*stratum_keys, "txn_id").distinct())
    stratum_sizes = changed.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    hashed = changed.withColumn("draw", xxhash64(lit(seed), *stratum_keys, "txn_id"))
    sampled = get_top_n_per_group(hashed, stratum_keys, ["draw", "txn_id"], size)
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "txn_id", "stratum_size"
    )


def _collect_pivot_values(distinct_df: DataFrame, by: str) -> list[Row]:
    max_values = int(distinct_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    collected = (
        distinct_df.dropna(subset=by).orderBy(by).limit(max_values + 1).collect()
    )
    if len(collected) > max_values:
        raise ValueError(
            f"{by} has more than spark.sql.pivotMaxValues ({max_values}) distinct values"
        )
    return collected
