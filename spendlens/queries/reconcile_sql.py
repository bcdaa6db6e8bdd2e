"""DuckDB reference queries for the reconciliation jobs."""

_CORP_MARKED = """(FROM corp_tagged
WHERE merchant IS NOT NULL AND contains(secondary_merchant, 'FIRST_PARTY_RESTAURANT_ONLINE'))"""
_RESTAURANT_MARKED = (
    "(FROM restaurant_tagged WHERE contains(lower(merchant), '1st_party'))"
)

RECONCILE_DAILY_TABLE = f"""
SELECT * FROM (
    SELECT split_part(merchant, '_', 1) AS restaurant_merchant, ir_date AS ir_date_restaurant,
           sum(amount) AS restaurant_dollars, count(*) AS restaurant_transactions
    FROM {_RESTAURANT_MARKED} GROUP BY merchant, ir_date
) FULL JOIN (
    SELECT merchant, ir_date, sum(amount) AS corp_dollars, count(*) AS corp_transactions
    FROM {_CORP_MARKED} GROUP BY ALL
) ON restaurant_merchant = merchant AND ir_date_restaurant = ir_date"""

DAILY_GAPS = f"""
SELECT merchant, ir_date, coalesce(c.dollars, 0) AS corp_dollars,
       coalesce(r.dollars, 0) AS restaurant_dollars, coalesce(c.n, 0) AS corp_transactions,
       coalesce(r.n, 0) AS restaurant_transactions, corp_dollars - restaurant_dollars AS gap
FROM (
    SELECT merchant, ir_date, sum(amount) AS dollars, count(*) AS n
    FROM {_CORP_MARKED} GROUP BY 1, 2
) c FULL JOIN (
    SELECT split_part(merchant, '_', 1) AS merchant, ir_date, sum(amount) AS dollars, count(*) AS n
    FROM {_RESTAURANT_MARKED} GROUP BY 1, 2
) r USING (merchant, ir_date)
WHERE ir_date IS NOT NULL"""

RECONCILE_DAILY_REGROUPED = f"""
SELECT *, CASE WHEN restaurant_transactions = 0 THEN 'corp_only'
               WHEN corp_transactions = 0 THEN 'restaurant_only'
               WHEN gap = 0 AND corp_transactions = restaurant_transactions THEN 'equal'
               ELSE 'different' END AS status
FROM ({DAILY_GAPS})"""

RECONCILE_BREAK_RUNS = f"""
WITH breaks AS (
    SELECT *, lag(ir_date) OVER (PARTITION BY merchant ORDER BY ir_date)
                  IS DISTINCT FROM ir_date - 1 AS opens
    FROM ({DAILY_GAPS}) WHERE 100 * abs(gap) > abs(corp_dollars)),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY merchant ORDER BY ir_date) AS run FROM breaks)
SELECT merchant, min(ir_date) AS first_date, max(ir_date) AS last_date, count(*)::INT AS days,
       sum(gap) AS gap, max(abs(gap)) AS largest_gap
FROM runs GROUP BY merchant, run"""

RECONCILE_CHANNELS = """
SELECT * FROM (
    SELECT secondary_merchant AS corp_channel, sum(amount) AS corp_dollars
    FROM corp_tagged WHERE contains(lower(merchant), 'dravolzi') GROUP BY 1
) FULL JOIN (
    SELECT secondary_merchant AS restaurant_channel, sum(amount) AS restaurant_dollars
    FROM restaurant_tagged
    WHERE contains(lower(merchant), 'dravolzi') AND secondary_merchant IS NOT NULL GROUP BY 1
) ON corp_channel = restaurant_channel"""

RECONCILE_TOTALS_GAP = f"""
SELECT sum(corp_dollars) AS corp_dollars, sum(restaurant_dollars) AS restaurant_dollars,
       sum(corp_dollars) - sum(restaurant_dollars) AS gap
FROM ({RECONCILE_CHANNELS})"""

RECONCILE_BRAND_CHANNELS = """
WITH channels AS (
    SELECT upper(split_part(merchant, '_', 1)) AS brand, secondary_merchant AS channel,
           coalesce(sum(amount) FILTER (is_corp), 0) AS corp_dollars,
           coalesce(sum(amount) FILTER (NOT is_corp), 0) AS restaurant_dollars,
           corp_dollars - restaurant_dollars AS gap
    FROM (SELECT *, true AS is_corp FROM corp_tagged
          UNION ALL SELECT *, false FROM restaurant_tagged)
    WHERE merchant IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(gap) OVER (PARTITION BY brand) AS brand_gap FROM channels"""

_PURCHASE_AGGREGATES = """txn_id, count(*) AS n, sum(amount) AS dollars, min(merchant) AS merchant,
    min(ir_date) AS ir_date, min(secondary_merchant) AS channel"""

RECONCILE_TRANSACTIONS = f"""
SELECT txn_id,
       CASE WHEN r.n IS NULL THEN 'corp_only' WHEN c.n IS NULL THEN 'restaurant_only'
            WHEN c.n > 1 OR r.n > 1 THEN 'repeated'
            WHEN c.merchant IS DISTINCT FROM string_split(r.merchant, '_')[1] THEN 'merchant'
            WHEN c.ir_date IS DISTINCT FROM r.ir_date THEN 'date'
            WHEN c.dollars IS DISTINCT FROM r.dollars THEN 'amount'
            WHEN c.channel IS DISTINCT FROM r.channel THEN 'channel' END AS problem,
       coalesce(c.n, 0) AS corp_rows, coalesce(r.n, 0) AS restaurant_rows,
       c.dollars AS corp_dollars, r.dollars AS restaurant_dollars
FROM (SELECT {_PURCHASE_AGGREGATES} FROM corp_tagged GROUP BY 1) c
FULL JOIN (SELECT {_PURCHASE_AGGREGATES} FROM restaurant_tagged GROUP BY 1) r USING (txn_id)
WHERE problem IS NOT NULL"""

RECONCILE_TAG_CONFUSIONS = f"""
WITH compared AS (
    SELECT unnest(['merchant', 'channel']) AS field, unnest([c.merchant, c.channel]) AS corp_value,
           unnest([string_split(r.merchant, '_')[1], r.channel]) AS restaurant_value, c.dollars
    FROM (SELECT {_PURCHASE_AGGREGATES} FROM corp_tagged GROUP BY 1 HAVING n = 1) c
    JOIN (SELECT {_PURCHASE_AGGREGATES} FROM restaurant_tagged GROUP BY 1 HAVING n = 1) r USING (txn_id))
SELECT field, corp_value, restaurant_value, count(*) AS transactions,
       coalesce(sum(dollars), 0) AS dollars
FROM compared WHERE corp_value IS DISTINCT FROM restaurant_value GROUP BY 1, 2, 3"""
