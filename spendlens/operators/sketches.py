"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from spendlens.functions.columns import evaluate_once
from spendlens.functions.dates import period_start
from spendlens.functions.measures import safe_divide
from spendlens.functions.text import clean_text
from spendlens.operators.capture import filter_tagged
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# Sketches of 2^14 entries count distinct members with a standard error of about 0.8%.
_LG_NOMINAL_ENTRIES = 14
# A KLL sketch of this size has a normalized rank error within 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 1 << 14


def monthly_user_sketches(txns: DataFrame) -> DataFrame:
    """Count transactions and build a HyperLogLog ``sketch`` of members per merchant and month."""
    return (
        filter_tagged(txns)
        .where(col("ir_date").isNotNull() & col("unique_mem_id").isNotNull())
        .groupBy("merchant", period_start("ir_date", "month").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg(xxhash64("unique_mem_id"), _LG_NOMINAL_ENTRIES).alias(
                "sketch"
            ),
        )
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct users by month, year and overall from monthly sketches."""
    start_by_grain = {
        "month": col("month_start"),
        "year": period_start("month_start", "year"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("merchant", "grain", "period_start")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def estimate_amount_quantiles(txns: DataFrame, cap: Decimal | int) -> DataFrame:
    """Estimate each merchant's debit amount quantiles, with an exact count of debits above ``cap``.

    The sketch stores integer cents rather than doubles, so each quantile is an observed amount.
    """
    amount = col("amount")
    sketch = kll_sketch_agg_bigint((amount * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE)
    merchant_stats = (
        filter_tagged(txns)
        .where((col("type") == "debit") & amount.isNotNull())
        .groupBy("merchant")
        .agg(
            count("*").alias("transactions"),
            count_if(amount > cap).alias("over_cap"),
            kll_sketch_get_quantile_bigint(sketch, lit([*QUANTILES.values()])).alias(
                "cents"
            ),
        )
    )
    quantile_cols = {
        name: (col("cents")[index] * lit(Decimal("0.01"))).cast("decimal(18,2)")
        for index, name in enumerate(QUANTILES)
    }
    return merchant_stats.withColumns(quantile_cols).drop("cents")


def estimate_frequent_descriptions(
    txns: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return cleaned descriptions above ``min_share`` of a cobrand's rows, with estimated counts.

    Descriptions below half that share are never reported. Only sketches are shuffled: one that
    tracks k items has a count error of at most 3.5/k of the rows, here a fifth of ``min_share``.
    """
    cutoff = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(17.5 / min_share)
    top_items = call_function(
        "approx_top_k", col("description"), lit(top_k), lit(max_tracked)
    )
    return (
        txns.where(col("cobrand_id").isNotNull())
        .select("cobrand_id", evaluate_once(clean_text()).alias("description"))
        .where(col("description") != "")
        .groupBy("cobrand_id")
        .agg(top_items.alias("top"), count("*").alias("cobrand_rows"))
        .select(
            "cobrand_id",
            inline("top").alias("description", "transactions"),
            "cobrand_rows",
        )
        .where(col("transactions") >= cutoff * col("cobrand_rows"))
    )


def estimate_member_overlap(
    txns: DataFrame, min_share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Estimate the Jaccard similarity of the member sets of each pair of large merchants.

    A large merchant has at least ``min_share`` of the rows, so there are at most 1/``min_share`` of
    them regardless of panel size, and only their theta sketches are paired.
    """
    merchant_sketches = pin(
        filter_tagged(txns)
        .where(col("unique_mem_id").isNotNull())
        .groupBy("merchant")
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg(xxhash64("unique_mem_id"), _LG_NOMINAL_ENTRIES).alias(
                "sketch"
            ),
        )
    )
    total_rows = merchant_sketches.agg(F.sum("rows")).first()[0] or 0
    large_merchants = merchant_sketches.where(
        col("rows") >= math.ceil(min_share * total_rows)
    ).drop("rows")
    merchant_names = lit(
        [row.merchant for row in large_merchants.select("merchant").collect()]
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _LG_NOMINAL_ENTRIES)
    )
    pairs = (
        large_merchants.toDF("merchant_a", "sketch_a")
        .withColumn("merchant_b", explode(merchant_names.cast("array<string>")))
        .where(col("merchant_a") < col("merchant_b"))
    )
    return (
        lookup_join(
            pairs, large_merchants.toDF("merchant_b", "sketch_b"), ["merchant_b"]
        )
        .withColumn(
            "overlap", least(safe_divide(intersection_size, union_size), lit(1.0))
        )
        .select("merchant_a", "merchant_b", "overlap")
    )
