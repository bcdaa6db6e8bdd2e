"""Find accounts that distort merchant metrics: top spenders and members with shared purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, when

from spendlens.functions.measures import dollars, safe_divide
from spendlens.operators.capture import filter_tagged
from spendlens.operators.dropoff import MEMBER_KEYS
from spendlens.scaling.components import connected_components
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin
from spendlens.scaling.ranking import get_top_n_per_group

_PURCHASE_KEYS = ("ir_date", "amount", "description")


def get_top_members(txns: DataFrame, count: int = 10) -> DataFrame:
    """Return each merchant's top spenders by positive debits, with their share of that spend."""
    has_member_id = col("unique_mem_id").isNotNull()
    is_spend = (col("type") == "debit") & (col("amount") > 0)
    debits = filter_tagged(txns).where(is_spend & has_member_id)
    agg_exprs = [dollars().alias("dollars"), F.count("*").alias("transactions")]
    member_spend = pin(debits.groupBy("merchant", *MEMBER_KEYS).agg(*agg_exprs))
    merchant_totals = member_spend.groupBy("merchant").agg(
        dollars("dollars").alias("merchant_dollars")
    )
    top_members = get_top_n_per_group(
        member_spend, ["merchant"], [desc("dollars"), *MEMBER_KEYS], count
    )
    share = safe_divide("dollars", "merchant_dollars").alias("dollar_share")
    return top_members.join(merchant_totals, "merchant").select(
        "merchant", "position", *MEMBER_KEYS, "dollars", "transactions", share
    )


def find_member_links(
    txns: DataFrame, min_shared: int = 3, max_members: int = 5
) -> DataFrame:
    """Return member pairs ``(a, b)`` that share at least ``min_shared`` identical purchases.

    Purchases shared by more than ``max_members`` members are treated as common charges, such as
    subscriptions, and ignored. Detecting them takes only ``max_members + 1`` members per purchase,
    so no more are kept.
    """
    member_purchases = txns.select(*_PURCHASE_KEYS, "unique_mem_id").dropna().distinct()
    member_id_exprs = (
        F.max(when(col("position") == position, col("unique_mem_id")))
        for position in range(1, max_members + 1)
    )
    shared_purchases = (
        get_top_n_per_group(
            member_purchases, _PURCHASE_KEYS, ["unique_mem_id"], max_members + 1
        )
        .groupBy(*_PURCHASE_KEYS)
        .agg(array(*member_id_exprs).alias("holders"), F.max("position").alias("found"))
        .where(col("found").between(2, max_members))
    )
    return (
        shared_purchases.withColumn("a", explode("holders"))
        .withColumn("b", explode("holders"))
        .where(col("a") < col("b"))
        .groupBy("a", "b")
        .count()
        .where(col("count") >= min_shared)
        .select("a", "b")
    )


def assign_households(links: DataFrame) -> DataFrame:
    """Group linked members into households using connected components.

    Return each member's household (its smallest member id), household size and own link count.
    """
    links = pin(links)
    degrees = (
        links.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    members = pin(connected_components(links).join(degrees, "node"))
    households = members.groupBy("component").agg(
        F.min("node").alias("household"), F.count("*").alias("household_size")
    )
    return lookup_join(members, households, ["component"]).select(
        col("node").alias("unique_mem_id"),
        "household",
        "household_size",
        col("count").alias("links"),
    )
