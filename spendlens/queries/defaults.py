"""Default parameter values for the jobs."""

from spendlens.functions.dates import Period, Periods
from spendlens.functions.rules import Rule

PANEL_TABLE = "panel_txns"

AUDIT_START = "2018-01-01"
AUDITED_FILTER = "BRULVANTO_ONLINE"

RECONCILED_BRAND = "dravolzi"

STUDIED_MERCHANT = "BRULVANTO"
UNTAGGED_MERCHANT = "KOINVARQ"
PERIODS = Periods(
    good=Period("2023-01-01", "2023-06-14"), bad=Period("2023-06-15", "2023-09-30")
)

EXTRACT_RULE = Rule(includes=["WUFF ?ENDRA"], excludes=["ARENA"])
EXTRACT_PERIOD = Period("2023-01-01", "2023-10-01")
