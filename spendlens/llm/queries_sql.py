"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1:n + 5], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
), degrees AS (
    SELECT doc_id, count(b) AS n_links
    FROM documents LEFT JOIN links ON a = doc_id AND a != b GROUP BY doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, n_links
FROM sizes JOIN reached USING (doc_id) JOIN degrees USING (doc_id) GROUP BY ALL
"""

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
item_windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(greatest(len(words) - 9, 1)), lambda n: array_to_string(words[n + 1:n + 10], ' ')
    )) AS run
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
), doc_windows AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest(list_transform(
        range(len(words) - width + 1), lambda n: array_to_string(words[n + 1:n + width], ' ')
    )) AS run
    FROM worded, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM doc_windows JOIN item_windows USING (width, run)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), runs AS (
    SELECT *, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS run
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), ranked AS (
    SELECT *, regexp_matches(coalesce(run, ''), '[^\x20\x09-\x0D]')
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_later
    FROM runs
), covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS goes
    FROM ranked
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
