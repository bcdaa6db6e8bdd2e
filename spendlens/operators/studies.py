"""Run a batch of drop-off studies, each with its own settings, in at most two panel scans."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    upper,
    when,
)

from spendlens.functions import matching
from spendlens.functions.activity import Activity, Thresholds
from spendlens.functions.columns import ColumnOrName, column
from spendlens.functions.constants import constant_frame
from spendlens.functions.dates import Period, Periods
from spendlens.functions.rules import Rule
from spendlens.operators.dropoff import MEMBER_KEYS, filter_dropoff_users
from spendlens.scaling.lineage import pin
from spendlens.sources.settings import collect_settings_rows
from spendlens.sources.tables import SCHEMAS

_REQUIRED_SETTINGS = ("good_start", "good_end", "bad_start", "bad_end", "min_txns")


@dataclass(frozen=True)
class Study:
    """Settings for one study. ``institution_codes=None`` selects all banks; ``[]`` selects none."""

    study_id: int
    merchant: str | None
    filter_id: str | None
    periods: Periods
    min_txns: int
    institution_codes: Sequence[str] | None = None


class StudyList(NamedTuple):
    """The runnable studies, and the missing settings of each skipped study by id."""

    runnable: list[Study]
    skipped: dict[int, list[str]]


def load_studies(dropoff_studies: DataFrame) -> StudyList:
    """Load a ``dropoff_studies`` table, skipping studies that lack required settings."""
    studies = StudyList([], {})
    for row in collect_settings_rows(dropoff_studies):
        missing = [name for name in _REQUIRED_SETTINGS if row[name] is None]
        if missing:
            studies.skipped[row.study_id] = missing
            continue
        periods = Periods(
            Period(row.good_start, row.good_end), Period(row.bad_start, row.bad_end)
        )
        studies.runnable.append(
            Study(
                study_id=row.study_id,
                merchant=row.merchant,
                filter_id=row.filter_id,
                periods=periods,
                min_txns=row.min_txns,
                institution_codes=row.institution_codes,
            )
        )
    return studies


def study_cohorts(
    txns: DataFrame, studies: Sequence[Study], fallbacks: Mapping[str, Rule]
) -> DataFrame:
    """Build each study's cohort by merchant tag, falling back to its rule if no row has the tag.

    The first scan reads no descriptions and covers the studies that have tagged rows. The second
    evaluates only the fallback rules of the remaining studies.
    """
    tagged = txns.withColumn("key", upper("primary_merchant_name"))
    activity = pin(_compute_study_activity(tagged, studies, "tag", upper("merchant")))
    tagged_study_ids = {
        row.study_id for row in activity.select("study_id").distinct().collect()
    }
    fallback_studies = [
        s
        for s in studies
        if s.study_id not in tagged_study_ids and s.filter_id in fallbacks
    ]
    if fallback_studies:
        rules = {
            study.filter_id: fallbacks[study.filter_id] for study in fallback_studies
        }
        matched = txns.withColumn("key", explode(matching.matching_rule_names(rules)))
        activity = activity.union(
            _compute_study_activity(matched, fallback_studies, "rule", col("filter_id"))
        )
    return filter_dropoff_users(activity, Thresholds(min_txns=col("min_txns"))).drop(
        "min_txns"
    )


def _compute_study_activity(
    txns: DataFrame, studies: Sequence[Study], source: str, join_key: Column
) -> DataFrame:
    """Aggregate customer activity within each study's dates and banks, joining ``key`` to ``join_key``.

    A customer who is active only between the two periods gets a row of zeros.
    """
    if spans := [study.periods.span for study in studies]:
        txns = txns.where(
            Period(min(s.start for s in spans), max(s.end for s in spans)).holds()
        )
    in_good = _date_between("good_start", "good_end")
    in_bad = _date_between("bad_start", "bad_end")
    is_good = when(in_good, True).when(in_bad, False)
    max_period_length = max((study.periods.longest for study in studies), default=0)
    institution_codes = col("institution_codes")
    return (
        txns.select("key", *MEMBER_KEYS, "ir_date", "institution_code")
        .join(broadcast(_settings(txns.sparkSession, studies)), col("key") == join_key)
        .where(
            _date_between(
                least("good_start", "bad_start"), greatest("good_end", "bad_end")
            )
        )
        .where(
            institution_codes.isNull()
            | array_contains(institution_codes, col("institution_code"))
        )
        .groupBy("study_id", *MEMBER_KEYS, "min_txns")
        .agg(
            lit(source).alias("source"),
            *Activity.aggregate(is_good, max_period_length).named(),
        )
    )


def _date_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return col("ir_date").between(column(start), column(end))


def _settings(spark: SparkSession, studies: Sequence[Study]) -> DataFrame:
    rows = []
    for study in studies:
        good, bad = study.periods.good, study.periods.bad
        identifiers = [study.study_id, study.merchant, study.filter_id]
        dates = [good.start, good.end, bad.start, bad.end]
        rows.append([*identifiers, *dates, study.min_txns, study.institution_codes])
    return constant_frame(spark, rows, SCHEMAS["dropoff_studies"])
