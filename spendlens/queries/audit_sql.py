"""DuckDB reference queries for the single-filter audit jobs."""

from spendlens.queries.shared_sql import (
    CANDIDATES,
    FROM_2018,
    MATCHES_RULE,
    UNPIVOTED_METRICS,
    DTU_METRICS,
    VERSIONS,
    WEEK_END,
    clean_descriptions_sql,
)

_CAPTURE_SETS = "unnest(['suggested', 'possible', 'additions', 'removals']) capture_sets(capture_set)"


def _capture_set_rows_sql(candidates: str = CANDIDATES) -> str:
    return f"""(
    FROM {candidates}, {_CAPTURE_SETS}
    WHERE CASE capture_set WHEN 'suggested' THEN new_rule WHEN 'possible' THEN NOT new_rule
          WHEN 'additions' THEN NOT old_rule AND new_rule ELSE old_rule AND NOT new_rule END)"""


def _weekly_metrics_sql(candidates: str = CANDIDATES) -> str:
    return f"""(
    SELECT version, type, cobrand_id, {WEEK_END} AS week_enddate, {DTU_METRICS}
    FROM {candidates}, {VERSIONS} WHERE {MATCHES_RULE} GROUP BY 1, 2, 3, 4)"""


def _report_summary_sql(candidates: str) -> str:
    return f"""
WITH grouped AS (
    SELECT capture_set, type, cobrand_id, description, count(*) AS transactions
    FROM {_capture_set_rows_sql(candidates)} GROUP BY ALL),
compared AS (
    SELECT sum(transactions) AS transactions FROM {_weekly_metrics_sql(candidates)}
    GROUP BY type, cobrand_id, week_enddate, if(cobrand_id IS NULL, version, NULL)),
datasets(dataset, capture_set, is_pivot) AS (VALUES
    ('suggested_pivot_desc', 'suggested', true), ('pivot_potential_desc', 'possible', true),
    ('suggested_grouped_desc', 'suggested', false), ('grouped_potential_desc', 'possible', false),
    ('desc_additions', 'additions', false), ('desc_removals', 'removals', false))
SELECT dataset, if(is_pivot, count(DISTINCT description), count(description)) AS row_count,
       coalesce(sum(transactions), 0)::BIGINT AS transactions
FROM datasets LEFT JOIN grouped USING (capture_set) GROUP BY dataset, is_pivot
UNION ALL
SELECT 'dtu_comparison', 6 * count(*), coalesce(sum(transactions), 0)::BIGINT FROM compared"""


WIDE_CAPTURE_TABLE = f"""
SELECT txn_id, unique_mem_id, cobrand_id, institution_code, ir_date, type, amount, description,
       primary_merchant_name
FROM {CANDIDATES}"""

WIDE_CAPTURE_REUSE = f"""
WITH runs(run, rebuilt, saved_pattern, pattern, types) AS (VALUES
    (1, true, 'BRULVANTO', 'BRULVANTO', ['debit']),
    (2, false, 'BRULVANTO', 'BRUL ?V', ['debit', 'credit']),
    (3, true, 'BRUL ?V', 'BRUL ?V', ['debit', 'credit']),
    (4, false, 'BRUL ?V', 'BRULVANTO ?ON', ['credit'])),
saved AS (
    SELECT *, regexp_matches(description, pattern) AND list_contains(types, type) AS selected
    FROM runs LEFT JOIN {clean_descriptions_sql("panel_txns")}
    ON {FROM_2018} AND regexp_matches(description, saved_pattern))
SELECT run, rebuilt, count(txn_id) AS saved_rows, count(*) FILTER (selected) AS selected_rows,
       sum(amount) FILTER (selected) AS selected_dollars
FROM saved GROUP BY ALL"""

CAPTURE_SET_FLAGS = f"""
SELECT txn_id, amount, description, old_rule, new_rule,
       old_rule IS TRUE AS captured, new_rule IS TRUE AS suggested, new_rule IS FALSE AS possible,
       (old_rule IS FALSE AND new_rule IS TRUE) AS addition,
       (old_rule IS TRUE AND new_rule IS FALSE) AS removal
FROM {CANDIDATES}"""

AUDIT_DTU_COMPARISON = f"""
WITH metrics AS (
    SELECT version, type, cobrand_id, week_enddate, {UNPIVOTED_METRICS} FROM {_weekly_metrics_sql()})
SELECT type, cobrand_id, week_enddate, metric_name,
       if(o.version IS NOT NULL AND n.version IS NOT NULL, 'both', coalesce(o.version, n.version))
           AS side,
       coalesce(o.metric_value, 0) AS old_metric, coalesce(n.metric_value, 0) AS new_metric,
       coalesce(round((old_metric / nullif(new_metric, 0) - 1)::VARCHAR::DECIMAL(38, 20), 4), 0)
           ::DOUBLE AS pct_delta
FROM (FROM metrics WHERE version = 'old') o FULL JOIN (FROM metrics WHERE version = 'new') n
USING (type, cobrand_id, week_enddate, metric_name)"""

AUDIT_WEEKLY_WIDE = f"""
WITH weeks AS (
    SELECT version, week_enddate, sum(dollars) AS dollars,
           sum(transactions)::BIGINT AS transactions,
           sum(users)::BIGINT AS users, sum(dpt) AS dpt, sum(dpu) AS dpu, sum(tpu) AS tpu
    FROM {_weekly_metrics_sql()} GROUP BY 1, 2)
SELECT week_enddate,
       o.dollars AS old_dollars, o.transactions AS old_transactions, o.users AS old_users,
       o.dpt AS old_dpt, o.dpu AS old_dpu, o.tpu AS old_tpu,
       n.dollars AS new_dollars, n.transactions AS new_transactions, n.users AS new_users,
       n.dpt AS new_dpt, n.dpu AS new_dpu, n.tpu AS new_tpu
FROM (FROM weeks WHERE version = 'old') o LEFT JOIN (FROM weeks WHERE version = 'new') n
USING (week_enddate)"""

AUDIT_DESCRIPTION_METRICS = f"""
SELECT capture_set, type, cobrand_id, description, {DTU_METRICS}
FROM {_capture_set_rows_sql()} GROUP BY 1, 2, 3, 4"""

AUDIT_DESCRIPTION_PIVOT = f"""
WITH listed AS (FROM {_capture_set_rows_sql()} WHERE capture_set IN ('suggested', 'possible')),
headings AS (
    SELECT capture_set, list_sort(list_distinct(list(cobrand_id))) AS cobrand_ids
    FROM listed GROUP BY 1),
texts AS (SELECT capture_set, description, list(cobrand_id) AS seen FROM listed GROUP BY 1, 2)
SELECT capture_set, description, cobrand_ids,
       list_transform(cobrand_ids, lambda c: len(list_filter(seen, lambda s: s = c))) AS counts,
       len(list_filter(seen, lambda s: s IS NULL)) AS no_cobrand, len(seen) AS total
FROM texts JOIN headings USING (capture_set)"""

AUDIT_CAPTURE_TREND = f"""
SELECT version AS series, date_trunc('week', ir_date)::DATE AS week_start, count(*) AS transactions
FROM {CANDIDATES}, {VERSIONS} WHERE {MATCHES_RULE} AND ir_date >= DATE '2023-01-01' GROUP BY 1, 2"""

RULE_AUDIT_REPORT = _report_summary_sql(CANDIDATES)

_DRAFT_CANDIDATES = f"""(
SELECT *, regexp_matches(description, 'BRUL ?VANTO') AND amount <= 1500 AS old_rule,
       contains(description, 'BRULVANT') AND NOT contains(description, 'ARENA') AS new_rule
FROM {clean_descriptions_sql("panel_txns")}
WHERE {FROM_2018} AND type IN ('debit', 'credit') AND regexp_matches(description, 'BRUL ?V'))"""

SQL_RULE_AUDIT_REPORT = _report_summary_sql(_DRAFT_CANDIDATES)
