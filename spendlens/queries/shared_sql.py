"""SQL fragments shared by the DuckDB reference queries."""

IN_GOOD_PERIOD = "ir_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-14'"
IN_BAD_PERIOD = "ir_date BETWEEN DATE '2023-06-15' AND DATE '2023-09-30'"

MERCHANT = "nullif(upper(primary_merchant_name), '')"
STEM = "trim(regexp_replace(upper(description), '[^A-Z]+', ' ', 'g'), ' ')"
WEEK_END = "ir_date + CAST(7 - dayofweek(ir_date) AS INT)"

IS_POWER_USER = "txns_good > 0 AND txns_good + txns_bad >= 5"
IS_INACTIVE = "10 * txns_bad < txns_good AND 100 * weeks_bad <= 33 * weeks_good"
IS_DROPOFF = f"({IS_POWER_USER} AND {IS_INACTIVE})"

DTU_METRICS = """
    sum(amount) AS dollars, count(*) AS transactions, count(DISTINCT unique_mem_id) AS users,
    dollars::DOUBLE / transactions AS dpt, dollars::DOUBLE / nullif(users, 0) AS dpu,
    transactions / nullif(users, 0) AS tpu"""

UNPIVOTED_METRICS = """
    unnest(['Dollars', 'Transactions', 'Users', 'DPT', 'DPU', 'TPU']) AS metric_name,
    unnest([dollars::DOUBLE, transactions, users, dpt, dpu, tpu]) AS metric_value"""

MEAN_AMOUNTS = f"avg(amount) FILTER ({IN_GOOD_PERIOD}) AS dpt_good, avg(amount) FILTER ({IN_BAD_PERIOD}) AS dpt_bad"


def activity(
    good_predicate: str = IN_GOOD_PERIOD, bad_predicate: str = IN_BAD_PERIOD
) -> str:
    """Return SQL that counts transactions and active weeks in the good and bad periods."""
    return f"""
    count(*) FILTER ({good_predicate}) AS txns_good, count(*) FILTER ({bad_predicate}) AS txns_bad,
    count(DISTINCT date_trunc('week', ir_date)) FILTER ({good_predicate}) AS weeks_good,
    count(DISTINCT date_trunc('week', ir_date)) FILTER ({bad_predicate}) AS weeks_bad"""


def words(min_length: int) -> str:
    """Return SQL that extracts a description's distinct words of ``min_length`` or more letters."""
    return f"list_distinct(regexp_extract_all(upper(description), '[A-Z]{{{min_length},}}'))"


def patterns_match_sql(version: str) -> str:
    """Return SQL that checks a non-null description matches all includes and no excludes."""
    return f"""(
    len(list_filter({version}_includes, lambda p: NOT regexp_matches(description, p))) = 0
    AND len(list_filter({version}_excludes, lambda p: regexp_matches(description, p))) = 0)"""


def rule(version: str) -> str:
    """Return SQL that evaluates a filter's old or new rule using three-valued logic."""
    return f"""(
    CASE WHEN len({version}_includes) + len({version}_excludes) = 0 THEN true
         WHEN NOT regexp_matches(description, {version}_includes[1]) THEN false
         WHEN description IS NOT NULL THEN {patterns_match_sql(version)} END
    AND ({version}_max_amount IS NULL OR amount <= {version}_max_amount))"""


def clean_descriptions_sql(table: str) -> str:
    """Return a subquery that trims and uppercases the descriptions in ``table``."""
    return f"(SELECT * REPLACE (upper(trim(description, ' ')) AS description) FROM {table})"


def evaluate_filters_sql(table: str, predicate: str) -> str:
    """Return a subquery evaluating candidate filters' wide patterns and rules on the cleaned rows.

    DuckDB recompiles the regex for each row, so sorted descriptions are first concatenated into
    newline-delimited blocks for prefiltering. A filter skips blocks that match neither its wide
    pattern nor the first include pattern of its old or new rule.
    """
    return f"""(
    WITH texts AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY description) // 32 AS block FROM {clean_descriptions_sql(table)}),
    blocks AS (
        SELECT block, string_agg(DISTINCT coalesce(description, ''), chr(10)) AS lines
        FROM texts GROUP BY 1),
    concerned AS MATERIALIZED (
        SELECT block, tag_filters.* FROM blocks, tag_filters
        WHERE regexp_matches(lines, '(?m)' || concat_ws('|',
            wide_pattern, coalesce(old_includes[1], ''), coalesce(new_includes[1], '')))),
    results AS MATERIALIZED (
        SELECT *, regexp_matches(description, wide_pattern) AS wide,
               {rule("old")} AS old_rule, {rule("new")} AS new_rule
        FROM texts JOIN concerned USING (block) WHERE {predicate})
    FROM results)"""


FROM_2018 = "ir_date >= DATE '2018-01-01'"
IS_CANDIDATE = f"{FROM_2018} AND type IN ('debit', 'credit') AND wide"
ALL_CANDIDATES = evaluate_filters_sql("panel_txns", IS_CANDIDATE)
CANDIDATES = evaluate_filters_sql(
    "panel_txns", f"{IS_CANDIDATE} AND filter_id = 'BRULVANTO_ONLINE'"
)

VERSIONS = "(VALUES ('old'), ('new')) versions(version)"
MATCHES_RULE = "if(version = 'old', old_rule, new_rule)"
