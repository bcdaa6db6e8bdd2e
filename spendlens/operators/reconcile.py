"""Reconcile two tables that tag the same purchases at the corporate and the restaurant level.

The corporate table marks first-party online sales in its channel; the restaurant table marks them
with a merchant suffix, as in ``BRAND_1ST_PARTY_WEB``.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    lower,
    struct,
    unix_date,
    upper,
    when,
)

from spendlens.functions.measures import AMOUNT_TYPE, dollars, sum_amount_or_zero
from spendlens.functions.text import first_token

SIDES = ("corp", "restaurant")

# Maps each compared transaction field to its column name, in comparison order.
_COMPARED_COLUMNS = {
    "merchant": "merchant",
    "date": "ir_date",
    "amount": "amount",
    "channel": "secondary_merchant",
}


@dataclass(frozen=True)
class MarkerPatterns:
    """Regex patterns that identify the sales to reconcile in each table."""

    corp_channel: str = "FIRST_PARTY_RESTAURANT_ONLINE"
    restaurant_merchant: str = "1st_party"


def filter_by_channel(tagged: DataFrame, pattern: str) -> DataFrame:
    """Return rows with a non-null merchant and a channel matching the pattern (case-sensitive)."""
    return tagged.where(
        col("secondary_merchant").rlike(pattern) & col("merchant").isNotNull()
    )


def filter_by_merchant(tagged: DataFrame, pattern: str) -> DataFrame:
    """Return rows whose lowercased merchant matches the pattern."""
    return tagged.where(lower("merchant").rlike(pattern))


def compute_channel_daily_totals(corp: DataFrame, channel_pattern: str) -> DataFrame:
    """Aggregate corporate dollars and transactions in matching channels by merchant and day."""
    return (
        filter_by_channel(corp, channel_pattern)
        .groupBy("merchant", "ir_date")
        .agg(dollars().alias("corp_dollars"), count("*").alias("corp_transactions"))
    )


def compute_prefix_daily_totals(
    restaurant: DataFrame,
    merchant_pattern: str,
    separator: str = "_",
    regroup: bool = False,
) -> DataFrame:
    """Aggregate restaurant totals by matching merchant and day, labeled with the brand prefix.

    Different tags of the same brand stay in separate rows unless ``regroup`` is set.
    """
    brand = first_token("merchant", separator)
    return (
        filter_by_merchant(restaurant, merchant_pattern)
        .groupBy(brand.alias("merchant") if regroup else "merchant", "ir_date")
        .agg(
            dollars().alias("restaurant_dollars"),
            count("*").alias("restaurant_transactions"),
        )
        .withColumn("merchant", brand)
        .withColumnsRenamed(
            {"merchant": "restaurant_merchant", "ir_date": "ir_date_restaurant"}
        )
    )


def join_daily_totals(
    corp_totals: DataFrame, restaurant_totals: DataFrame
) -> DataFrame:
    """Full outer join daily totals on merchant and date; unmatched rows have nulls on one side."""
    same_merchant = col("restaurant_merchant") == col("merchant")
    same_day = col("ir_date_restaurant") == col("ir_date")
    return restaurant_totals.join(corp_totals, same_merchant & same_day, "full")


def daily_gaps(
    corp: DataFrame, restaurant: DataFrame, markers: MarkerPatterns = MarkerPatterns()
) -> DataFrame:
    """Compute both sides' daily brand totals for sales matching ``markers``, and the dollar gap.

    This aggregates a union of the tables instead of joining them, so it also works on streams.
    """
    restaurant_sales = filter_by_merchant(restaurant, markers.restaurant_merchant)
    combined = _union_sides(
        filter_by_channel(corp, markers.corp_channel),
        restaurant_sales.withColumn("merchant", first_token("merchant")),
        ["merchant", "ir_date", "amount"],
    )
    return (
        combined.where(col("ir_date").isNotNull())
        .groupBy("merchant", "ir_date")
        .agg(
            *(
                sum_amount_or_zero(where=_is_from_side(side)).alias(f"{side}_dollars")
                for side in SIDES
            ),
            *(
                count_if(_is_from_side(side)).alias(f"{side}_transactions")
                for side in SIDES
            ),
        )
        .withColumn("gap", _dollar_difference())
    )


def with_status(gaps: DataFrame) -> DataFrame:
    """Add ``status``: ``equal``, ``different``, ``corp_only`` or ``restaurant_only``."""
    corp_count, restaurant_count = (col(f"{side}_transactions") for side in SIDES)
    return gaps.withColumn(
        "status",
        when(restaurant_count == 0, "corp_only")
        .when(corp_count == 0, "restaurant_only")
        .when((col("gap") == 0) & (corp_count == restaurant_count), "equal")
        .otherwise("different"),
    )


def find_break_runs(gaps: DataFrame, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Find each brand's runs of consecutive days with a reconciliation break.

    A day is a break if its absolute gap exceeds ``tolerance`` times its absolute corporate dollars.
    """
    breaks = gaps.where(F.abs("gap") > F.abs("corp_dollars") * lit(tolerance))
    # Gaps and islands: date minus row number is constant in a run. The window has one row per day.
    row_number = F.row_number().over(Window.partitionBy("merchant").orderBy("ir_date"))
    return (
        breaks.withColumn("run", unix_date("ir_date") - row_number)
        .groupBy("merchant", "run")
        .agg(
            F.min("ir_date").alias("first_date"),
            F.max("ir_date").alias("last_date"),
            count("*").cast("int").alias("days"),
            dollars("gap").alias("gap"),
            F.max(F.abs("gap")).alias("largest_gap"),
        )
        .drop("run")
    )


def compute_channel_totals(
    tagged: DataFrame, merchant_pattern: str, drop_null: bool = False
) -> DataFrame:
    """Sum a brand's ``dollars`` by ``channel``, optionally excluding the null channel."""
    txns = filter_by_merchant(tagged, merchant_pattern).withColumnRenamed(
        "secondary_merchant", "channel"
    )
    if drop_null:
        txns = txns.where(col("channel").isNotNull())
    return txns.groupBy("channel").agg(dollars().alias("dollars"))


def join_channel_totals(
    corp_channels: DataFrame, restaurant_channels: DataFrame
) -> DataFrame:
    """Full outer join two channel breakdowns on channel. Null channels never match."""
    corp = corp_channels.toDF("corp_channel", "corp_dollars")
    restaurant = restaurant_channels.toDF("restaurant_channel", "restaurant_dollars")
    return corp.join(
        restaurant, col("corp_channel") == col("restaurant_channel"), "full"
    )


def compare_grand_totals(
    corp_channels: DataFrame, restaurant_channels: DataFrame
) -> DataFrame:
    """Return one row with the grand total of each channel breakdown and the gap between them."""
    agg_exprs = [
        dollars("dollars", where=_is_from_side(side)).alias(f"{side}_dollars")
        for side in SIDES
    ]
    channels = _union_sides(corp_channels, restaurant_channels, ["dollars"])
    return channels.agg(*agg_exprs).withColumn("gap", _dollar_difference())


def compare_brand_channels(corp: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Compute the dollar gap per brand and channel (including null), and each brand's total gap."""
    brand = upper(first_token("merchant")).alias("brand")
    return (
        _union_sides(corp, restaurant, ["merchant", "secondary_merchant", "amount"])
        .where(col("merchant").isNotNull())
        .groupBy(brand, col("secondary_merchant").alias("channel"))
        .agg(
            *(
                sum_amount_or_zero(where=_is_from_side(side)).alias(f"{side}_dollars")
                for side in SIDES
            )
        )
        .withColumn("gap", _dollar_difference())
        .withColumn(
            "brand_gap",
            F.sum("gap").over(Window.partitionBy("brand")).cast(AMOUNT_TYPE),
        )
    )


def find_mismatched_transactions(corp: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Return transactions that differ between the tables, each with the first problem found."""
    problem = (
        when(col("restaurant_rows") == 0, "corp_only")
        .when(col("corp_rows") == 0, "restaurant_only")
        .when(greatest("corp_rows", "restaurant_rows") > 1, "repeated")
    )
    for field in _COMPARED_COLUMNS:
        problem = problem.when(_field_differs(field), field)
    metric_cols = [
        f"{side}_{metric}" for metric in ("rows", "dollars") for side in SIDES
    ]
    classified = _aggregate_by_txn_id(corp, restaurant).select(
        "txn_id", problem.alias("problem"), *metric_cols
    )
    return classified.where(col("problem").isNotNull())


def count_tag_mismatches(corp: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Count brand and channel mismatches for each pair of corporate and restaurant values.

    Only transactions with exactly one row on each side are compared. Dollars come from ``corp``.
    """
    field_structs = [
        struct(
            lit(field).alias("field"),
            *(col(side)[field].alias(f"{side}_value") for side in SIDES),
            _field_differs(field).alias("differs"),
        )
        for field in ("merchant", "channel")
    ]
    return (
        _aggregate_by_txn_id(corp, restaurant)
        .where((col("corp_rows") == 1) & (col("restaurant_rows") == 1))
        .select("corp_dollars", inline(array(*field_structs)))
        .where("differs")
        .groupBy("field", "corp_value", "restaurant_value")
        .agg(
            count("*").alias("transactions"),
            sum_amount_or_zero("corp_dollars").alias("dollars"),
        )
    )


def _aggregate_by_txn_id(corp: DataFrame, restaurant: DataFrame) -> DataFrame:
    """Return each side's row count, dollars and one row's compared fields per ``txn_id``."""
    normalized_restaurant = restaurant.withColumn("merchant", first_token("merchant"))
    fields = struct(
        *(col(name).alias(field) for field, name in _COMPARED_COLUMNS.items())
    )
    return (
        _union_sides(
            corp, normalized_restaurant, ["txn_id", *_COMPARED_COLUMNS.values()]
        )
        .groupBy("txn_id")
        .agg(
            *(count_if(_is_from_side(side)).alias(f"{side}_rows") for side in SIDES),
            *(
                dollars(where=_is_from_side(side)).alias(f"{side}_dollars")
                for side in SIDES
            ),
            *(F.max(when(_is_from_side(side), fields)).alias(side) for side in SIDES),
        )
    )


def _field_differs(field: str) -> Column:
    return ~col("corp")[field].eqNullSafe(col("restaurant")[field])


def _union_sides(
    corp: DataFrame, restaurant: DataFrame, columns: list[str]
) -> DataFrame:
    corp = corp.select(*columns, lit(True).alias("is_corp"))
    return corp.union(restaurant.select(*columns, lit(False)))


def _is_from_side(side: str) -> Column:
    return col("is_corp") if side == "corp" else ~col("is_corp")


def _dollar_difference() -> Column:
    return (col("corp_dollars") - col("restaurant_dollars")).cast(AMOUNT_TYPE)
