"""DuckDB reference queries for the panel jobs."""

from spendlens.queries.shared_sql import (
    FROM_2018,
    MERCHANT,
    UNPIVOTED_METRICS,
    DTU_METRICS,
    WEEK_END,
    clean_descriptions_sql,
)

PREPARE_PANEL = f"""
SELECT date_trunc('month', ir_date)::DATE AS month_start, count(*) AS transactions,
       sum(amount) AS dollars, count(DISTINCT description) AS descriptions,
       count(*) FILTER (coalesce(description, '') = '') AS blank_descriptions
FROM {clean_descriptions_sql("panel_txns")} WHERE {FROM_2018} GROUP BY 1"""

PANEL_QUALITY_GATE = """
SELECT cobrand_id,
       coalesce(nullif(concat_ws(',',
           if(coalesce(trim(unique_mem_id, ' '), '') = '', 'no_member', NULL),
           if(cobrand_id IS NULL, 'no_cobrand', NULL),
           if(ir_date IS NULL, 'no_date', NULL),
           if(type IN ('debit', 'credit'), NULL, 'bad_type'),
           if(amount IS NULL, 'no_amount', NULL),
           if(coalesce(trim(description, ' '), '') = '', 'no_description', NULL)
       ), ''), 'ok') AS problems,
       count(*) AS transactions, sum(amount) AS dollars
FROM panel_txns GROUP BY 1, 2"""

PANEL_LATEST_UPSERT = """
SELECT * FROM panel_txns
QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY loaded_at DESC, unique_mem_id DESC NULLS LAST, cobrand_id DESC NULLS LAST,
             institution_code DESC NULLS LAST, ir_date DESC NULLS LAST, type DESC NULLS LAST,
             amount DESC NULLS LAST, description DESC NULLS LAST,
             primary_merchant_name DESC NULLS LAST) = 1"""

_TYPED_AND_TAGGED = "type IN ('debit', 'credit') AND merchant IS NOT NULL"

WEEKLY_DTU_LATE_REFRESH = f"""
SELECT {MERCHANT} AS merchant, {WEEK_END} AS week_enddate, sum(amount) AS dollars,
       count(*) AS transactions, count(DISTINCT unique_mem_id) AS users,
       count(*) FILTER (loaded_at >= TIMESTAMP '2023-10-01') AS added_transactions,
       CASE added_transactions WHEN 0 THEN 'unchanged' WHEN transactions THEN 'new'
            ELSE 'restated' END AS status
FROM panel_txns WHERE ir_date IS NOT NULL AND {_TYPED_AND_TAGGED} GROUP BY 1, 2"""

MERCHANT_WEEKLY_DTU = f"""
SELECT merchant, week_enddate, {UNPIVOTED_METRICS} FROM (
    SELECT {MERCHANT} AS merchant, {WEEK_END} AS week_enddate, {DTU_METRICS}
    FROM panel_txns WHERE {FROM_2018} AND {_TYPED_AND_TAGGED} GROUP BY 1, 2)"""

PERIOD_SERIES = """
SELECT grain, scope, date_trunc(grain, ir_date)::DATE AS period_start, count(*) AS transactions
FROM panel_txns, unnest(['day', 'week', 'month', 'quarter', 'year']) g(grain),
     unnest(['all', 'debit', 'credit']) s(scope)
WHERE ir_date IS NOT NULL AND (scope = 'all' OR scope = type) GROUP BY 1, 2, 3"""

COBRAND_FEED_GAPS = """
WITH dated AS (FROM panel_txns WHERE cobrand_id IS NOT NULL AND ir_date IS NOT NULL),
calendar AS (
    SELECT cobrand_id,
           unnest(generate_series(min(ir_date), (SELECT max(ir_date) FROM dated), INTERVAL 1 DAY))
               ::DATE AS ir_date
    FROM dated GROUP BY 1),
silent AS (
    SELECT *, ir_date - row_number() OVER (PARTITION BY cobrand_id ORDER BY ir_date)::INT AS run
    FROM calendar ANTI JOIN dated USING (cobrand_id, ir_date)),
gaps AS (
    SELECT cobrand_id, min(ir_date) AS first_date, max(ir_date) AS last_date, count(*)::INT AS days
    FROM silent GROUP BY cobrand_id, run HAVING count(*) >= 3)
SELECT *, last_date = (SELECT max(ir_date) FROM dated) AS ongoing,
       (SELECT count(DISTINCT unique_mem_id) FROM dated
        WHERE cobrand_id = gaps.cobrand_id AND ir_date BETWEEN first_date - 7 AND first_date - 1)
           AS members_before
FROM gaps"""

COBRAND_ARRIVAL_CURVE = """
SELECT cobrand_id, within_days,
       count(*) FILTER (loaded_at::DATE <= ir_date + within_days) AS arrived,
       count(*) AS transactions, arrived / transactions AS arrived_share
FROM panel_txns, unnest([1, 3, 7, 14, 30, 60, 120]) waits(within_days)
WHERE ir_date IS NOT NULL GROUP BY 1, 2"""

_MEMBER_MONTHS = f"""
    SELECT unique_mem_id, date_trunc('month', ir_date)::DATE AS month_start, amount,
           if(type = 'debit', {MERCHANT}, NULL) AS merchant
    FROM panel_txns WHERE unique_mem_id IS NOT NULL AND ir_date IS NOT NULL"""

CONSTANT_PANEL_GROWTH = f"""
WITH used AS ({_MEMBER_MONTHS} AND {FROM_2018}),
a_year_on AS (SELECT * REPLACE ((month_start + INTERVAL 1 YEAR)::DATE AS month_start) FROM used),
steady AS (
    SELECT unique_mem_id, month_start, true AS is_steady FROM used
    INTERSECT SELECT unique_mem_id, month_start, true FROM a_year_on),
sums AS (
    SELECT merchant, month_start,
           coalesce(sum(amount) FILTER (NOT is_prior), 0) AS dollars,
           coalesce(sum(amount) FILTER (is_prior), 0) AS prior_dollars,
           coalesce(sum(amount) FILTER (is_steady AND NOT is_prior), 0) AS steady_dollars,
           coalesce(sum(amount) FILTER (is_steady AND is_prior), 0) AS steady_prior_dollars
    FROM (SELECT *, false AS is_prior FROM used UNION ALL SELECT *, true FROM a_year_on)
    LEFT JOIN steady USING (unique_mem_id, month_start)
    WHERE merchant IS NOT NULL AND month_start >= DATE '2019-01-01'
      AND month_start <= (SELECT max(month_start) FROM used)
    GROUP BY 1, 2)
SELECT merchant, month_start, dollars, prior_dollars,
       (SELECT count(*) FROM steady WHERE month_start = sums.month_start) AS steady_members,
       steady_dollars, steady_prior_dollars,
       if(prior_dollars > 0, dollars::DOUBLE / prior_dollars - 1, NULL) AS growth,
       if(steady_prior_dollars > 0, steady_dollars::DOUBLE / steady_prior_dollars - 1, NULL)
           AS steady_growth
FROM sums"""

MERCHANT_RETENTION_COHORTS = f"""
WITH used AS ({_MEMBER_MONTHS}),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY merchant, cohort_month) AS cohort_size FROM (
        SELECT merchant, unique_mem_id, min(month_start) AS cohort_month FROM used
        WHERE merchant IS NOT NULL GROUP BY 1, 2))
SELECT cohorts.merchant, cohort_month,
       date_diff('month', cohort_month, month_start) AS months_since,
       cohort_size, count(DISTINCT unique_mem_id) AS present_members,
       count(DISTINCT unique_mem_id) FILTER (used.merchant = cohorts.merchant) AS buying_members,
       buying_members / present_members AS retention
FROM cohorts JOIN used USING (unique_mem_id) WHERE month_start >= cohort_month
GROUP BY 1, 2, 3, 4"""
