"""DuckDB reference queries for the drill-down jobs."""

from spendlens.queries.shared_sql import MERCHANT


def _valid_date_bound_sql(column: str) -> str:
    return f"""({column} IS NULL OR (regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_cast({column} AS DATE) >= DATE '0001-01-01'))"""


MEMBER_HISTORY = """
SELECT * FROM panel_txns
WHERE unique_mem_id = '9000000000000000000004471' AND ir_date >= DATE '2023-01-01'"""

CUSTOMER_HISTORY = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY ir_date DESC NULLS LAST, txn_id)
           AS position,
       account_txns.*
FROM history_requests JOIN account_txns USING (customer)
WHERE customer <> '' AND {_valid_date_bound_sql("since_text")} AND {_valid_date_bound_sql("before_text")}
  AND (since_text IS NULL OR ir_date >= try_cast(since_text AS DATE))
  AND (before_text IS NULL OR ir_date < try_cast(before_text AS DATE))"""

CUSTOMER_HISTORY_SEARCH = """
SELECT txn_id, customer,
       row_number() OVER (PARTITION BY customer ORDER BY ir_date, txn_id) AS position,
       ir_date, amount, description
FROM account_txns
WHERE customer IN (SELECT customer FROM history_requests)
  AND ir_date > DATE '2021-03-01' AND ir_date < DATE '2023-11-01'
  AND regexp_matches(description, 'W ?U ?F ?F|WFFNDR|G ?R ?O ?O ?M')"""

MERCHANT_EXTRACT = """
SELECT * FROM account_txns
WHERE ir_date BETWEEN DATE '2023-01-01' AND DATE '2023-10-01'
  AND regexp_matches(description, 'WUFF ?ENDRA') AND NOT contains(description, 'ARENA')"""

MERCHANT_TOP_CUSTOMERS = f"""
SELECT customer, institution_code, sum(amount) AS amount,
       rank() OVER (ORDER BY sum(amount) DESC NULLS LAST) AS spend_rank
FROM ({MERCHANT_EXTRACT}) GROUP BY 1, 2"""

TOP_CUSTOMER_DRILLDOWN = f"""
WITH picked AS (
    SELECT customer FROM ({MERCHANT_TOP_CUSTOMERS})
    WHERE customer IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY institution_code ORDER BY amount DESC, customer) <= 3)
SELECT txn_id, customer,
       row_number() OVER (PARTITION BY customer ORDER BY ir_date DESC, txn_id) AS position,
       institution_code, ir_date, amount, description, filter_group
FROM account_txns WHERE ir_date >= DATE '2023-11-01' AND customer IN (FROM picked)"""

TOP_MEMBERS_ALL_MERCHANTS = f"""
WITH spend AS (
    SELECT {MERCHANT} AS merchant, unique_mem_id, cobrand_id, sum(amount) AS dollars,
           count(*) AS transactions
    FROM panel_txns
    WHERE type = 'debit' AND amount > 0 AND unique_mem_id IS NOT NULL AND merchant IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT merchant,
       row_number() OVER (
           PARTITION BY merchant ORDER BY dollars DESC, unique_mem_id, cobrand_id NULLS FIRST
       )::INT AS position,
       unique_mem_id, cobrand_id, dollars, transactions,
       dollars::DOUBLE / (sum(dollars) OVER (PARTITION BY merchant))::DOUBLE AS dollar_share
FROM spend QUALIFY position <= 10"""

LINKED_MEMBERS = """
WITH RECURSIVE holdings AS (
    SELECT ir_date, amount, description, unique_mem_id FROM panel_txns
    WHERE unique_mem_id IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY count(*) OVER (PARTITION BY ir_date, amount, description) <= 5),
links AS (
    SELECT x.unique_mem_id AS a, y.unique_mem_id AS b
    FROM holdings x JOIN holdings y USING (ir_date, amount, description)
    WHERE a <> b GROUP BY 1, 2 HAVING count(*) >= 3),
reach AS (
    SELECT a, a AS b FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS unique_mem_id, min(b) AS household, count(*) AS household_size,
       (SELECT count(*) FROM links WHERE links.a = reach.a) AS links
FROM reach GROUP BY a"""
