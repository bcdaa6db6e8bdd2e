"""Query the transaction history of individual customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from spendlens.functions.dates import DateLike, Period, in_range, parse_date_column
from spendlens.functions.measures import dollars
from spendlens.functions.rules import Condition, Rule
from spendlens.operators.capture import capture_rule
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin
from spendlens.scaling.partitions import rebalance
from spendlens.scaling.ranking import (
    get_top_n_per_group,
    with_descending_rank,
    with_position,
)

Users = str | Sequence[str] | DataFrame

CUSTOMER_KEYS = ("customer", "institution_code")


def filter_by_users(
    txns: DataFrame, users: Users, user_col: str = "unique_mem_id"
) -> DataFrame:
    """Filter to one user, a list of users or a DataFrame of users, without duplicating rows.

    Ids are compared as exact strings. A list becomes a predicate that is pushed down to the scan.
    """
    if isinstance(users, DataFrame):
        user_ids = users.select(user_col).distinct()
        return lookup_join(txns, user_ids, [user_col], "left_semi").select(
            *txns.columns
        )
    return txns.where(
        col(user_col).isin([users] if isinstance(users, str) else list(users))
    )


def find_history(
    txns: DataFrame,
    users: Users,
    since: DateLike | None = None,
    before: DateLike | None = None,
    pattern: str | None = None,
    user_col: str = "unique_mem_id",
    date_col: str = "ir_date",
) -> DataFrame:
    """Return the users' rows across all merchants in the date range ``[since, before)``, unsorted.

    If ``pattern`` is given, only rows whose raw description matches it are kept.
    """
    filtered = txns.where(in_range(date_col, since, before))
    if pattern is not None:
        filtered = capture_rule(filtered, Rule([pattern]))
    return filter_by_users(filtered, users, user_col)


def get_user_history(
    txns: DataFrame,
    users: Users,
    since: DateLike | None = None,
    before: DateLike | None = None,
    pattern: str | None = None,
    ascending: bool = False,
    user_col: str = "unique_mem_id",
    date_col: str = "ir_date",
) -> DataFrame:
    """Return the result of ``find_history`` sorted by date, newest first unless ``ascending``."""
    history = rebalance(
        find_history(txns, users, since, before, pattern, user_col, date_col)
    )
    # Breaking ties by partition id lets the sort spread a skewed date across partitions.
    return history.orderBy(
        asc(date_col) if ascending else desc(date_col), spark_partition_id()
    )


def join_cohort_history(
    cohort: DataFrame, history: DataFrame, keys: Sequence[str], ascending: bool = False
) -> DataFrame:
    """Left join the cohort to its users' history, keeping unmatched rows once with nulls.

    The join key is the user column, which must come first in ``keys``. Rows are sorted by ``keys``
    and then by date, newest first unless ``ascending``.
    """
    history, join_keys = pin(history), keys[:1]
    matched = lookup_join(history, cohort, join_keys)
    unmatched = lookup_join(
        cohort, history.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    joined = rebalance(matched.unionByName(unmatched, allowMissingColumns=True))
    date_order = asc("ir_date") if ascending else desc("ir_date")
    columns = [*cohort.columns, *history.drop(*join_keys).columns]
    return joined.select(*columns).orderBy(*keys, date_order, spark_partition_id())


def with_date_position(
    df: DataFrame, group_col: str, ascending: bool = False
) -> DataFrame:
    """Add each row's ``position`` in its group by date, with nulls last and ties broken by ``txn_id``."""
    date_order = asc_nulls_last("ir_date") if ascending else desc_nulls_last("ir_date")
    return with_position(df, [group_col], [date_order, "txn_id"])


def with_day_rank(history: DataFrame, user_col: str = "unique_mem_id") -> DataFrame:
    """Add ``day_rank``, a dense rank of each user's dates, newest first; null if user or date is null.

    Only distinct dates are ranked, so skew in rows per user does not affect the window.
    """
    history = pin(history)
    user_window = Window.partitionBy(user_col).orderBy(desc("ir_date"))
    user_dates = history.select(user_col, "ir_date").dropna().distinct()
    ranks = user_dates.withColumn("day_rank", row_number().over(user_window))
    ranked = lookup_join(history, ranks, [user_col, "ir_date"], "left")
    return ranked.select(*history.columns, "day_rank")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's date bounds and add a rejection ``reason``, which is null if it is valid."""
    parsed = requests.withColumns(
        {
            "since": parse_date_column("since_text"),
            "before": parse_date_column("before_text"),
        }
    )
    errors = [when(coalesce("customer", lit("")) == "", "no_customer")] + [
        when(
            col(f"{bound}_text").isNotNull() & col(bound).isNull(), f"bad_{bound}_date"
        )
        for bound in ("since", "before")
    ]
    return parsed.withColumn("reason", nullif(concat_ws(",", *errors), lit("")))


def get_requested_transactions(
    accounts: DataFrame, validated_requests: DataFrame
) -> DataFrame:
    """Return each valid request's transactions, numbered newest first, using a single scan."""
    valid_requests = validated_requests.where(col("reason").isNull())
    txn_date = col("ir_date")
    since = col("since")
    before = col("before")
    matched = (
        lookup_join(
            accounts,
            valid_requests.select("request_id", "customer", since, before),
            ["customer"],
        )
        .where(
            (since.isNull() | (txn_date >= since))
            & (before.isNull() | (txn_date < before))
        )
        .select("request_id", *accounts.columns)
    )
    return with_date_position(matched, "request_id").select(
        "request_id", "position", *accounts.columns
    )


def extract_merchant(txns: DataFrame, rule: Condition, period: Period) -> DataFrame:
    """Return the period's rows that match the rule, evaluated against the raw description."""
    return capture_rule(txns.where(period.holds()), rule)


def get_top_customers(
    extract: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS, count: int | None = None
) -> DataFrame:
    """Rank customers by descending spend, giving ties the same ``spend_rank``.

    All customers are returned unless ``count`` is given; ties at the limit are broken by ascending key.
    """
    sort_cols = [desc("amount"), *keys]
    spend = extract.groupBy(*keys).agg(dollars().alias("amount"))
    if count is not None:
        spend = get_top_n_per_group(spend, [], sort_cols, count).drop("position")
    return with_descending_rank(spend, "amount", keys, "spend_rank").orderBy(*sort_cols)


def get_top_customers_per_institution(extract: DataFrame, count: int) -> DataFrame:
    """Return each institution's top non-null customers by spend, breaking ties by ascending id."""
    spend = (
        extract.dropna(subset=["customer", "amount"])
        .groupBy(*CUSTOMER_KEYS)
        .agg(dollars().alias("amount"))
    )
    return get_top_n_per_group(
        spend, ["institution_code"], [desc("amount"), "customer"], count
    )
