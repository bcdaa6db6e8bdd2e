"""DuckDB SQL for the expected output of the spelling jobs."""

from spendlens.queries.shared_sql import MERCHANT, words

# DuckDB computes edit distance in bytes, so first replace characters outside A-Z with one byte.
NEAR_MISS_SPELLINGS = f"""
WITH names AS (
    SELECT DISTINCT upper(trim(primary_merchant_name, ' ')) AS merchant FROM panel_txns
    WHERE length(merchant) >= 6),
totals AS (
    SELECT word, count(*) AS transactions, coalesce(sum(amount), 0) AS dollars
    FROM (SELECT amount, unnest({words(6)}) AS word FROM panel_txns WHERE {MERCHANT} IS NULL)
    GROUP BY 1)
SELECT merchant, word,
       levenshtein(regexp_replace(merchant, '[^A-Z]', '?', 'g'), word)::INT AS distance,
       transactions, dollars
FROM names, totals WHERE distance IN (1, 2)"""

SPELLING_FAMILIES = f"""
WITH RECURSIVE totals AS (
    SELECT word, count(*) AS transactions FROM (SELECT unnest({words(6)}) AS word FROM panel_txns)
    GROUP BY 1),
links AS MATERIALIZED (
    SELECT x.word AS a, y.word AS b FROM totals x, totals y WHERE levenshtein(x.word, y.word) = 1),
reach AS (
    SELECT a, a AS b FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT own.word, own.transactions, first(b ORDER BY other.transactions DESC, b) AS family,
       count(*) AS family_size
FROM reach JOIN totals own ON own.word = a JOIN totals other ON other.word = b GROUP BY 1, 2"""
