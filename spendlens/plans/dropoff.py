"""Drop-off jobs for a single merchant or a batch of studies."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spendlens.functions.activity import Thresholds
from spendlens.functions.constants import constant_frame
from spendlens.functions.dates import Periods
from spendlens.functions.rules import Condition, TagFilter
from spendlens.operators import dropoff
from spendlens.operators.studies import StudyList, study_cohorts
from spendlens.sources.workspace import Workspace, checked_name

_STUDY_COHORTS_SCHEMA = (
    "study_id bigint, unique_mem_id string, cobrand_id bigint, source string,"
    " txns_good bigint, txns_bad bigint, weeks_good bigint, weeks_bad bigint"
)


class Cohort(NamedTuple):
    """The customers who dropped off, their row count, and the match source (tag or rule)."""

    rows: DataFrame
    size: int
    source: str


def run_dropoff(
    txns: DataFrame,
    workspace: Workspace,
    merchant: str | None,
    fallback: Condition | None,
    periods: Periods,
    thresholds: Thresholds = Thresholds(),
    user_col: str = "unique_mem_id",
    extra_keys: Sequence[str] = ("cobrand_id",),
    where: Condition | None = None,
    date_col: str = "ir_date",
) -> Cohort:
    """Find a merchant's drop-off cohort by tag, or by the fallback rule if no row has the tag.

    Per-customer stats are saved as ``period_stats_<merchant>``, so other thresholds can be tried
    without another scan. Fallback rule matches are saved as ``rule_matches_<merchant>``.
    """
    suffix = "" if merchant is None else f"_{checked_name(merchant)}"
    keys = [user_col, *extra_keys]
    merchant_txns, source = dropoff.select_merchant(
        txns, merchant, fallback, periods.span, where, date_col
    )
    if source == "rule":
        merchant_txns = workspace.overwrite(f"rule_matches{suffix}", merchant_txns)
    stats = dropoff.compute_user_period_stats(merchant_txns, periods, keys, date_col)
    saved_stats = workspace.overwrite(f"period_stats{suffix}", stats)
    cohort = dropoff.filter_dropoff_users(saved_stats, thresholds).select(
        *keys, lit(source).alias("source"), *saved_stats.columns[len(keys) :]
    )
    size = dropoff.count_dropoffs(cohort).first().cohort_rows
    workspace.report(
        f"cohort{suffix}", merchant=merchant, source=source, cohort_rows=size
    )
    return Cohort(cohort, size, source)


def run_studies(
    panel: DataFrame,
    workspace: Workspace,
    studies: StudyList,
    filters: Sequence[TagFilter],
) -> DataFrame:
    """Overwrite the given studies' cohorts, leave other studies unchanged and return the table.

    Each study falls back to its filter's old rule. Skipped studies are reported, and any rows
    stored for them by an earlier run are deleted.
    """
    spark = workspace.spark
    skipped = [
        {"study_id": study_id, "missing": missing}
        for study_id, missing in studies.skipped.items()
    ]
    workspace.report("skipped_studies", studies=skipped)
    cohorts = study_cohorts(
        panel, studies.runnable, {f.filter_id: f.old for f in filters}
    )

    table = workspace.updatable("study_cohorts", _STUDY_COHORTS_SCHEMA, col("study_id"))
    study_ids = [*(study.study_id for study in studies.runnable), *studies.skipped]
    partitions = table.parts_of(
        constant_frame(spark, ([study_id] for study_id in study_ids), "study_id bigint")
    )
    table.replace_where(col("study_id").isin(study_ids), cohorts, partitions)
    return table.read()
