"""DuckDB reference queries for the drop-off jobs."""

from spendlens.queries.shared_sql import (
    IN_BAD_PERIOD,
    IS_DROPOFF,
    IN_GOOD_PERIOD,
    MATCHES_RULE,
    MEAN_AMOUNTS,
    MERCHANT,
    IS_POWER_USER,
    VERSIONS,
    IS_INACTIVE,
    activity,
    evaluate_filters_sql,
    rule,
    words,
)

_IN_PERIODS = f"({IN_GOOD_PERIOD} OR {IN_BAD_PERIOD})"

_DROPOFF_MEMBERS = f"""(
SELECT unique_mem_id FROM (
    SELECT unique_mem_id, cobrand_id, {activity()} FROM panel_txns
    WHERE {MERCHANT} = 'BRULVANTO' GROUP BY 1, 2)
WHERE {IS_DROPOFF})"""


def _cohort_sql(merchant: str) -> str:
    return f"""
WITH tagged AS (FROM panel_txns WHERE {_IN_PERIODS} AND {MERCHANT} = '{merchant}'),
selected AS (
    SELECT *, 'tag' AS source FROM tagged
    UNION ALL
    SELECT panel_txns.*, 'rule' FROM panel_txns, tag_filters
    WHERE filter_id = '{merchant}' AND {_IN_PERIODS} AND {rule("old")} AND NOT EXISTS (FROM tagged))
SELECT unique_mem_id, cobrand_id, source, {activity()}, {MEAN_AMOUNTS}
FROM selected GROUP BY 1, 2, 3 HAVING {IS_DROPOFF}"""


DROPOFF_COHORT_TAGGED = _cohort_sql("BRULVANTO")

DROPOFF_COHORT_FALLBACK = _cohort_sql("KOINVARQ")

# DuckDB cannot evaluate SQL stored in a column, so draft 507 from the sample data is inlined here.
_DRAFT_507 = r"""
    EXISTS (FROM sql_conditions WHERE condition_id = 507)
    AND regexp_matches(description, 'KOIN\W*VARQ')
    AND NOT regexp_matches(description, 'VARQUE|(^|\W)ZIPQUID')"""

SQL_DROPOFF_DRILLDOWN = f"""
WITH scoped AS (FROM panel_txns WHERE {_IN_PERIODS} AND institution_code IN ('1', '2', '13')),
tagged AS (FROM scoped WHERE {MERCHANT} = 'KOINVARQ'),
selected AS (FROM tagged UNION ALL FROM scoped WHERE {_DRAFT_507} AND NOT EXISTS (FROM tagged)),
cohort AS (
    SELECT unique_mem_id, cobrand_id, institution_code, {activity()} FROM selected
    GROUP BY 1, 2, 3 HAVING {IS_DROPOFF}),
hits AS (
    SELECT unique_mem_id, txn_id, ir_date, amount, description FROM panel_txns
    WHERE ir_date >= DATE '2023-01-01' AND ir_date < DATE '2023-11-01'
      AND regexp_matches(description, 'KOIN|KNVRQ'))
FROM cohort LEFT JOIN hits USING (unique_mem_id)"""

DROPOFF_ACCOUNT_GROUP = f"""
SELECT customer, institution_code, {activity()}, {MEAN_AMOUNTS} FROM account_txns
WHERE filter_group = 'PETS' AND institution_code = '2' AND amount > 0
GROUP BY 1, 2 HAVING {IS_DROPOFF}"""

_STUDY_GOOD = "ir_date BETWEEN good_start AND good_end"
_STUDY_BAD = f"ir_date BETWEEN bad_start AND bad_end AND NOT ({_STUDY_GOOD})"

DROPOFF_STUDY_BATCH = f"""
WITH scoped AS (
    FROM dropoff_studies, panel_txns
    WHERE good_start IS NOT NULL AND good_end IS NOT NULL
      AND bad_start IS NOT NULL AND bad_end IS NOT NULL
      AND ir_date BETWEEN least(good_start, bad_start) AND greatest(good_end, bad_end)
      AND (institution_codes IS NULL OR list_contains(institution_codes, institution_code))),
tagged AS (FROM scoped WHERE upper(primary_merchant_name) = upper(merchant)),
selected AS (
    SELECT *, 'tag' AS source FROM tagged
    UNION ALL
    SELECT scoped.*, 'rule' FROM scoped JOIN tag_filters USING (filter_id)
    WHERE study_id NOT IN (SELECT study_id FROM tagged) AND {rule("old")})
SELECT study_id, unique_mem_id, cobrand_id, source, {activity(_STUDY_GOOD, _STUDY_BAD)}
FROM selected GROUP BY 1, 2, 3, 4, min_txns
HAVING txns_good > 0 AND txns_good + txns_bad >= min_txns AND {IS_INACTIVE}"""

MEMBER_PERIOD_STATS = f"""
SELECT {MERCHANT} AS merchant, unique_mem_id, cobrand_id, {activity()}, {MEAN_AMOUNTS}
FROM panel_txns WHERE {_IN_PERIODS} AND merchant IS NOT NULL GROUP BY 1, 2, 3"""

ALL_COHORTS = f"SELECT * EXCLUDE (dpt_good, dpt_bad) FROM ({MEMBER_PERIOD_STATS}) WHERE {IS_DROPOFF}"

_RATE_AGGREGATES = f"""count(*) AS power_users, count(*) FILTER ({IS_INACTIVE}) AS dropped,
    dropped / power_users AS dropoff_rate"""

DROPOFF_RATE_BY_COBRAND = f"""
WITH rates AS (
    SELECT merchant, cobrand_id, {_RATE_AGGREGATES} FROM ({MEMBER_PERIOD_STATS}) WHERE {IS_POWER_USER}
    GROUP BY 1, 2)
SELECT *, (SELECT sum(dropped)::BIGINT FROM rates WHERE merchant = r.merchant) AS merchant_dropped,
       (SELECT sum(dropped) / sum(power_users) FROM rates
        WHERE merchant = r.merchant AND cobrand_id IS DISTINCT FROM r.cobrand_id) AS others_rate
FROM rates r"""

DROPOFF_THRESHOLD_GRID = f"""
SELECT min_txns, max_txn_percent, max_week_percent, count(merchant) AS cohort_rows,
       count(DISTINCT unique_mem_id) AS members, count(DISTINCT merchant) AS merchants
FROM (FROM unnest([3, 5, 12, 20]) a(min_txns), unnest([5, 10, 25]) b(max_txn_percent),
           unnest([10, 33, 50]) c(max_week_percent))
LEFT JOIN ({MEMBER_PERIOD_STATS})
ON txns_good > 0 AND txns_good + txns_bad >= min_txns
AND 100 * txns_bad < max_txn_percent * txns_good
AND 100 * weeks_bad <= max_week_percent * weeks_good
GROUP BY 1, 2, 3"""

DROPOFF_ROLLING_MONTHS = f"""
WITH cuts AS (SELECT make_date(2023, month, 1) AS cut_date FROM range(1, 12) months(month)),
customers AS (
    SELECT {MERCHANT} AS merchant, cut_date, {activity("ir_date < cut_date", "ir_date >= cut_date")}
    FROM panel_txns, cuts
    WHERE merchant IS NOT NULL
      AND ir_date >= cut_date - INTERVAL 6 MONTH AND ir_date < cut_date + INTERVAL 3 MONTH
    GROUP BY 1, 2, unique_mem_id, cobrand_id)
SELECT merchant, cut_date, {_RATE_AGGREGATES} FROM customers WHERE {IS_POWER_USER} GROUP BY 1, 2"""

DROPOFF_PANEL_ATTRITION = f"""
SELECT c.*, all_good, all_bad, if(10 * all_bad < all_good, 'left_panel', 'left_merchant') AS cause
FROM ({ALL_COHORTS}) c JOIN (
    SELECT unique_mem_id, cobrand_id, count(*) FILTER ({IN_GOOD_PERIOD}) AS all_good,
           count(*) FILTER ({IN_BAD_PERIOD}) AS all_bad
    FROM panel_txns GROUP BY 1, 2
) a ON c.unique_mem_id IS NOT DISTINCT FROM a.unique_mem_id
   AND c.cobrand_id IS NOT DISTINCT FROM a.cobrand_id"""

DROPOFF_RULE_RECOVERY = f"""
WITH customers AS (
    SELECT filter_id, unique_mem_id, cobrand_id, version, {activity()}
    FROM {evaluate_filters_sql("panel_txns", _IN_PERIODS)}, {VERSIONS} WHERE {MATCHES_RULE} GROUP BY 1, 2, 3, 4),
compared AS (
    SELECT filter_id, cobrand_id, bool_or(version = 'old' AND {IS_DROPOFF}) AS under_old,
           bool_or(version = 'new' AND {IS_DROPOFF}) AS under_new,
           sum(if(version = 'new', txns_bad, -txns_bad)) AS gained
    FROM customers GROUP BY 1, 2, unique_mem_id)
SELECT filter_id, cobrand_id, count(*) FILTER (under_old) AS dropped_old,
       count(*) FILTER (under_new) AS dropped_new,
       count(*) FILTER (under_old AND NOT under_new AND gained > 0) AS recovered
FROM compared WHERE under_old OR under_new GROUP BY 1, 2"""

DROPOFF_COHORT_HISTORY = f"""
SELECT * EXCLUDE (loaded_at),
       dense_rank() OVER (PARTITION BY unique_mem_id ORDER BY ir_date DESC)::INT AS day_rank
FROM panel_txns WHERE ir_date >= DATE '2023-01-01' AND unique_mem_id IN {_DROPOFF_MEMBERS}"""

DROPOFF_SPEND_SHIFT = f"""
SELECT {MERCHANT} AS merchant, coalesce(sum(amount) FILTER ({IN_GOOD_PERIOD}), 0) AS dollars_good,
       coalesce(sum(amount) FILTER ({IN_BAD_PERIOD}), 0) AS dollars_bad,
       count(DISTINCT unique_mem_id) FILTER ({IN_GOOD_PERIOD}) AS members_good,
       count(DISTINCT unique_mem_id) FILTER ({IN_BAD_PERIOD}) AS members_bad,
       dollars_good::DOUBLE / 165 AS daily_good, dollars_bad::DOUBLE / 108 AS daily_bad
FROM panel_txns WHERE type = 'debit' AND {_IN_PERIODS} AND unique_mem_id IN {_DROPOFF_MEMBERS}
GROUP BY 1"""

DROPOFF_REPLACEMENT_WORDS = f"""
WITH used AS (
    SELECT *, unnest({words(5)}) AS word FROM panel_txns WHERE unique_mem_id IN {_DROPOFF_MEMBERS}),
counted AS (
    SELECT cobrand_id, word, count(DISTINCT unique_mem_id) AS members, count(*) AS transactions
    FROM (FROM used WHERE {IN_BAD_PERIOD} AND {MERCHANT} IS NULL)
    ANTI JOIN (FROM used WHERE {IN_GOOD_PERIOD}) USING (unique_mem_id, word) GROUP BY 1, 2)
SELECT cobrand_id, word,
       row_number() OVER (PARTITION BY cobrand_id ORDER BY members DESC, transactions DESC, word)
           ::INT AS position,
       members, transactions
FROM counted QUALIFY position <= 20"""

DESCRIPTOR_CHANGES = f"""
WITH counted AS (
    SELECT cobrand_id, word, count(DISTINCT unique_mem_id) FILTER ({IN_GOOD_PERIOD}) AS members_good,
           count(DISTINCT unique_mem_id) FILTER ({IN_BAD_PERIOD}) AS members_bad,
           min(ir_date) AS first_seen, max(ir_date) AS last_seen
    FROM (SELECT *, unnest({words(5)}) AS word FROM panel_txns)
    WHERE {_IN_PERIODS} AND unique_mem_id IS NOT NULL GROUP BY 1, 2)
SELECT cobrand_id, word, if(members_good > members_bad, 'vanished', 'appeared') AS change,
       members_good, members_bad, first_seen, last_seen
FROM counted
WHERE members_good + members_bad >= 5
  AND 10 * least(members_good, members_bad) < greatest(members_good, members_bad)"""
