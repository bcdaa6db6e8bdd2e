"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from spendlens.queries.dropoff_sql import ALL_COHORTS
from spendlens.queries.filters_sql import CHANGED_ROWS
from spendlens.queries.reconcile_sql import DAILY_GAPS
from spendlens.queries.shared_sql import CANDIDATES, MATCHES_RULE, VERSIONS, WEEK_END

STREAM_RULE_CHANGES = f"""
SELECT filter_id, change, txn_id, ir_date, amount, description FROM {CHANGED_ROWS}"""

STREAM_WEEKLY_DTU = f"""
SELECT version, type, {WEEK_END} AS week_enddate, sum(amount) AS dollars, count(*) AS transactions,
       count(DISTINCT unique_mem_id) AS users
FROM {CANDIDATES}, {VERSIONS} WHERE {MATCHES_RULE} GROUP BY 1, 2, 3"""

STREAM_DROPOFF_COHORT = ALL_COHORTS

STREAM_RECONCILE_DAILY = DAILY_GAPS

STREAM_DEDUPE_PANEL = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM panel_txns"
