"""DuckDB reference queries for the jobs that run across all filters."""

from spendlens.queries.shared_sql import (
    ALL_CANDIDATES,
    FROM_2018,
    IS_CANDIDATE,
    MATCHES_RULE,
    MERCHANT,
    STEM,
    VERSIONS,
    WEEK_END,
    clean_descriptions_sql,
    evaluate_filters_sql,
    patterns_match_sql,
    rule,
)

_NUMBERED_PANEL = "(SELECT *, row_number() OVER () AS row_id FROM panel_txns)"
_NUMBERED_CANDIDATES = evaluate_filters_sql(_NUMBERED_PANEL, IS_CANDIDATE)

TAG_PANEL_ALL_FILTERS = f"""
SELECT txn_id, ir_date, amount, description, list(filter_id ORDER BY filter_id) AS filter_ids
FROM {evaluate_filters_sql(_NUMBERED_PANEL, "wide")} WHERE new_rule GROUP BY row_id, 1, 2, 3, 4"""

AUDIT_ALL_FILTERS = f"""
SELECT filter_id, count(txn_id) AS candidates, count(*) FILTER (old_rule) AS captured,
       count(*) FILTER (new_rule) AS suggested, count(*) FILTER (NOT new_rule) AS possible,
       count(*) FILTER (new_rule > old_rule) AS additions,
       count(*) FILTER (new_rule < old_rule) AS removals,
       count(txn_id) FILTER (old_rule IS NULL OR new_rule IS NULL) AS undecided,
       coalesce(sum(amount) FILTER (new_rule > old_rule), 0) AS added_dollars,
       coalesce(sum(amount) FILTER (new_rule < old_rule), 0) AS removed_dollars
FROM tag_filters LEFT JOIN {ALL_CANDIDATES} USING (filter_id) GROUP BY 1"""

AUDIT_WEEKLY_IMPACT = f"""
SELECT filter_id, {WEEK_END} AS week_enddate,
       coalesce(sum(amount) FILTER (old_rule), 0) AS old_dollars,
       coalesce(sum(amount) FILTER (new_rule), 0) AS new_dollars,
       count(*) FILTER (old_rule) AS old_transactions,
       count(*) FILTER (new_rule) AS new_transactions,
       count(DISTINCT unique_mem_id) FILTER (old_rule) AS old_users,
       count(DISTINCT unique_mem_id) FILTER (new_rule) AS new_users,
       (old_dollars - new_dollars)::DOUBLE / nullif(new_dollars, 0)::DOUBLE AS dollars_delta
FROM {ALL_CANDIDATES} WHERE old_rule OR new_rule GROUP BY 1, 2"""

AUDIT_MEMBER_IMPACT = f"""
WITH members AS (
    SELECT filter_id, cobrand_id, list_distinct(list(if(old_rule, unique_mem_id, NULL))) AS was,
           list_distinct(list(if(new_rule, unique_mem_id, NULL))) AS now
    FROM {ALL_CANDIDATES} GROUP BY 1, 2)
SELECT filter_id, cobrand_id, len(list_intersect(was, now)) AS members_kept,
       len(now) - members_kept AS members_gained, len(was) - members_kept AS members_lost
FROM members WHERE len(was) + len(now) > 0"""

CHANGED_ROWS = f"""(
SELECT *, if(new_rule, 'addition', 'removal') AS change
FROM {ALL_CANDIDATES} WHERE old_rule <> new_rule)"""

AUDIT_CSV_EXPORT = f"""
SELECT filter_id, change, cobrand_id, description, count(*) AS transactions, sum(amount) AS dollars
FROM {CHANGED_ROWS} GROUP BY ALL"""

WIDE_COVERAGE_CHECK = f"""
WITH taken AS (FROM {evaluate_filters_sql("panel_txns", FROM_2018)}, {VERSIONS} WHERE {MATCHES_RULE})
SELECT filter_id, version, count(txn_id) AS taken,
       count(txn_id) FILTER (wide IS NOT TRUE) AS missed,
       coalesce(sum(amount) FILTER (wide IS NOT TRUE), 0) AS missed_dollars,
       min(description) FILTER (NOT wide) AS first_missed, missed = 0 AS covered
FROM (FROM tag_filters, {VERSIONS}) LEFT JOIN taken USING (filter_id, version) GROUP BY 1, 2"""

RULE_OVERLAP = f"""
WITH claims AS MATERIALIZED (FROM {_NUMBERED_CANDIDATES} WHERE new_rule)
SELECT a.filter_id AS filter_a, b.filter_id AS filter_b, count(*) AS transactions,
       coalesce(sum(a.amount), 0) AS dollars, (a.merchant = b.merchant) IS TRUE AS same_merchant
FROM claims a JOIN claims b ON a.row_id = b.row_id AND a.filter_id < b.filter_id GROUP BY 1, 2, 5"""

RULE_CLAUSE_IMPACT = f"""
WITH rules AS (
    SELECT filter_id, wide_pattern, 'old' AS version, old_includes AS includes,
           old_excludes AS excludes, old_max_amount AS cap FROM tag_filters
    UNION ALL
    SELECT filter_id, wide_pattern, 'new', new_includes, new_excludes, new_max_amount
    FROM tag_filters),
clauses AS (
    SELECT *, 'include' AS kind, generate_subscripts(includes, 1) AS position,
           unnest(includes) AS pattern FROM rules
    UNION ALL SELECT *, 'exclude', generate_subscripts(excludes, 1), unnest(excludes) FROM rules
    UNION ALL SELECT *, 'cap', 1, NULL FROM rules WHERE cap IS NOT NULL),
outcomes AS (
    SELECT filter_id, version, kind, position, row_id, amount,
           CASE kind WHEN 'cap' THEN amount <= cap
                ELSE regexp_matches(description, pattern) = (kind = 'include') END
               AS passed
    FROM clauses LEFT JOIN {_NUMBERED_CANDIDATES} USING (filter_id)),
counted AS (
    SELECT *, count(*) FILTER (passed IS NOT TRUE) OVER (PARTITION BY filter_id, version, row_id)
                  AS unpassed
    FROM outcomes)
SELECT filter_id, version, kind, position::INT AS position,
       count(*) FILTER (NOT passed) AS rejected,
       count(*) FILTER (NOT passed AND unpassed = 1) AS sole_rejected,
       coalesce(sum(amount) FILTER (NOT passed AND unpassed = 1), 0) AS sole_dollars
FROM counted GROUP BY 1, 2, 3, 4"""

RULE_TAG_AGREEMENT = f"""
WITH taken AS (
    SELECT filter_id, version, txn_id, upper(primary_merchant_name) AS tag
    FROM {evaluate_filters_sql("panel_txns", FROM_2018)}, {VERSIONS} WHERE {MATCHES_RULE}),
rules AS (
    SELECT filter_id, version, upper(merchant) AS aim,
           (SELECT count(*) FROM panel_txns
            WHERE {FROM_2018} AND upper(primary_merchant_name) = upper(merchant)) AS tagged
    FROM tag_filters, {VERSIONS} WHERE merchant IS NOT NULL)
SELECT filter_id, version, count(*) FILTER (tag = aim) AS agreed,
       count(txn_id) - agreed AS rule_only,
       tagged - agreed AS tag_only, agreed / nullif(agreed + rule_only, 0) AS rule_precision,
       agreed / nullif(tagged, 0) AS rule_recall
FROM rules LEFT JOIN taken USING (filter_id, version) GROUP BY 1, 2, tagged"""

RULE_REVIEW_SCORECARD = f"""
WITH tested AS (
    SELECT filter_id, version, belongs, description IS NOT NULL
           AND if(version = 'old', {patterns_match_sql("old")}, {patterns_match_sql("new")}) AS accepted
    FROM (FROM tag_filters, {VERSIONS})
    LEFT JOIN {clean_descriptions_sql("description_reviews")} USING (filter_id))
SELECT filter_id, version, count(*) FILTER (accepted AND belongs) AS hits,
       count(*) FILTER (accepted AND NOT belongs) AS false_hits,
       count(*) FILTER (NOT accepted AND belongs) AS misses,
       count(*) FILTER (NOT accepted AND NOT belongs) AS right_rejections,
       hits / nullif(hits + false_hits, 0) AS rule_precision,
       hits / nullif(hits + misses, 0) AS rule_recall
FROM tested GROUP BY 1, 2"""

UNTAGGED_TOP_DESCRIPTORS = f"""
WITH stems AS (
    SELECT {STEM} AS stem, coalesce(sum(amount), 0) AS dollars, count(*) AS transactions,
           count(DISTINCT unique_mem_id) AS users
    FROM {clean_descriptions_sql("panel_txns")}
    WHERE type = 'debit' AND {MERCHANT} IS NULL AND stem <> ''
      AND NOT EXISTS (FROM tag_filters WHERE {rule("old")})
    GROUP BY 1)
SELECT stem, row_number() OVER (ORDER BY dollars DESC, stem)::INT AS position, dollars,
       transactions, users
FROM stems QUALIFY position <= 100"""

RETAG_MERGE = f"""
SELECT filter_id, txn_id,
       CASE WHEN old_rule AND new_rule THEN 'kept' WHEN new_rule THEN 'inserted' ELSE 'deleted' END
           AS action,
       ir_date, amount
FROM {evaluate_filters_sql("account_txns", "wide")} WHERE old_rule OR new_rule"""
