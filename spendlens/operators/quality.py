"""Data quality checks for panel issues that would otherwise go unnoticed in audits and cohorts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from spendlens.functions.columns import is_true
from spendlens.functions.dates import truncate_to_date
from spendlens.functions.measures import dollars, safe_divide
from spendlens.functions.text import is_blank
from spendlens.operators.capture import TXN_TYPES
from spendlens.scaling.joins import Lookup, lookup_join
from spendlens.scaling.lineage import pin
from spendlens.scaling.partitions import with_small_splits
from spendlens.session import bind_to_session

NO_PROBLEMS = "ok"


def with_quality_checks(panel: DataFrame) -> DataFrame:
    """Add ``problems``: the comma-separated names of the checks that a row fails, or ``ok``."""
    failure_conditions = {
        "no_member": is_blank("unique_mem_id"),
        "no_cobrand": col("cobrand_id").isNull(),
        "no_date": col("ir_date").isNull(),
        "bad_type": ~is_true(col("type").isin(*TXN_TYPES)),
        "no_amount": col("amount").isNull(),
        "no_description": is_blank("description"),
    }
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return panel.withColumn(
        "problems", when(failed_checks == "", NO_PROBLEMS).otherwise(failed_checks)
    )


def summarize_problems(checked: DataFrame) -> DataFrame:
    """Count transactions and sum dollars by cobrand and combination of problems."""
    return checked.groupBy("cobrand_id", "problems").agg(
        count("*").alias("transactions"), dollars().alias("dollars")
    )


class LatestRecords(NamedTuple):
    """Latest ``rows``, their ``ids`` and the ``replaced`` ids; only ``rows`` rescans the input."""

    rows: DataFrame
    ids: DataFrame
    replaced: DataFrame


def get_latest_records(
    deliveries: DataFrame, stored: DataFrame | None = None, ids: DataFrame | None = None
) -> LatestRecords:
    """Deduplicate by ``txn_id``, keeping the last loaded row if it supersedes any ``stored`` one.

    Ties are broken by the greatest row, column by column, so results do not depend on input order.
    Most ids are unique, so ids are counted first and only rows with duplicate ids are shuffled,
    unless there are too many such ids to broadcast. Both DataFrames must be deterministic.
    ``ids`` is the id column of ``deliveries``, if the caller has already pinned it. A null id
    cannot be looked up in the stored rows, so it always counts as replaced.
    """
    ids = deliveries.select("txn_id") if ids is None else ids
    all_rows, all_ids = deliveries.withColumn("_stored", lit(False)), ids
    if stored is not None:
        all_rows = all_rows.unionByName(
            stored.withColumn("_stored", lit(True)), allowMissingColumns=True
        )
        all_ids = ids.union(stored.select("txn_id"))

    def deduplicate(candidates: DataFrame) -> LatestRecords:
        latest = candidates.groupBy("txn_id").agg(
            F.max(delivery_sort_key(all_rows)).alias("latest"),
            F.max("_stored").alias("_replaces"),
        )
        incoming = latest.select("txn_id", "latest.*", "_replaces").where(
            ~col("_stored")
        )
        pinned = pin(
            with_small_splits(incoming.select(*deliveries.columns, "_replaces"))
        )
        upserts = bind_to_session(deliveries.sparkSession, pinned)
        updates = upserts.where(col("_replaces") | isnull("txn_id"))
        return LatestRecords(
            upserts.drop("_replaces"),
            upserts.select("txn_id"),
            updates.select("txn_id"),
        )

    id_counts = all_ids.groupBy("txn_id").agg(count("*").alias("_copies"))
    duplicate_ids = Lookup(id_counts.where(col("_copies") > 1))
    if not duplicate_ids.is_small:
        return deduplicate(all_rows)
    is_unique = isnull("_copies") & isnotnull("txn_id")

    def filter_unique(df: DataFrame) -> DataFrame:
        return (
            duplicate_ids.join(df, ["txn_id"], "left")
            .where(is_unique)
            .select(*df.columns)
        )

    deduplicated = deduplicate(
        duplicate_ids.join(all_rows, ["txn_id"], "left").where(~is_unique)
    )
    return LatestRecords(
        filter_unique(deliveries).union(deduplicated.rows),
        filter_unique(ids).union(deduplicated.ids),
        deduplicated.replaced,
    )


def delivery_sort_key(deliveries: DataFrame) -> Column:
    """Return a struct that orders a transaction's deliveries by load time, then other columns."""
    tiebreaker_cols = [
        name for name in deliveries.columns if name not in ("txn_id", "loaded_at")
    ]
    return struct("loaded_at", *tiebreaker_cols)


def find_feed_gaps(
    panel: DataFrame, min_days: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Find each cobrand's runs of consecutive days with no data, up to the panel's last day.

    ``members_before`` counts members active just before the gap, who would all appear to drop off.
    """
    if min(min_days, lookback_days) < 1:
        raise ValueError("min_days and lookback_days must be at least 1")
    valid_txns = panel.where(col("cobrand_id").isNotNull() & col("ir_date").isNotNull())
    active_days = pin(valid_txns.select("cobrand_id", "ir_date").distinct())
    last_day = active_days.agg(F.max("ir_date")).scalar()
    next_active_day = lead("ir_date").over(
        Window.partitionBy("cobrand_id").orderBy("ir_date")
    )
    gaps = (
        active_days.withColumn("resumed", next_active_day)
        .withColumn("last_date", coalesce(date_sub("resumed", 1), last_day))
        .select(
            "cobrand_id",
            date_add("ir_date", 1).alias("first_date"),
            "last_date",
            datediff("last_date", "ir_date").alias("days"),
            col("resumed").isNull().alias("ongoing"),
        )
        .where(col("days") >= min_days)
    )
    lookback_dates = array(
        *(date_sub("first_date", n) for n in range(1, lookback_days + 1))
    )
    lookback = gaps.withColumn("ir_date", explode(lookback_dates))
    return (
        lookup_join(valid_txns, lookback, ["cobrand_id", "ir_date"])
        .groupBy(*gaps.columns)
        .agg(count_distinct("unique_mem_id").alias("members_before"))
    )


def compute_arrival_curve(panel: DataFrame, lag_thresholds: Sequence[int]) -> DataFrame:
    """Compute the share of each cobrand's dated rows loaded within each lag threshold, in days.

    Late-arriving data makes periods that ended within a cobrand's delivery lag look like drop-offs.
    """
    lag = datediff(truncate_to_date("loaded_at"), "ir_date")
    points = [
        struct(lit(days).alias("within_days"), count_if(lag <= days).alias("arrived"))
        for days in sorted(set(lag_thresholds))
    ]
    return (
        panel.where(col("ir_date").isNotNull())
        .groupBy("cobrand_id")
        .agg(array(*points).alias("points"), count("*").alias("transactions"))
        .select("cobrand_id", inline("points"), "transactions")
        .withColumn("arrived_share", safe_divide("arrived", "transactions"))
    )
