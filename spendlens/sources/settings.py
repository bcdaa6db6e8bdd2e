"""Analyst-maintained settings, which are collected to the driver and compiled into query plans."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from spendlens.functions.rules import MATCH_NOTHING, Rule, TagFilter

# Session config key and its default.
MAX_SETTINGS_ROWS = ("spark.spendlens.maxSettingsRows", "10000")

log = logging.getLogger(__name__)


def collect_settings_rows(settings_df: DataFrame) -> list[Row]:
    """Collect a settings table, raising instead of truncating if it exceeds the row limit."""
    max_rows = int(settings_df.sparkSession.conf.get(*MAX_SETTINGS_ROWS))
    rows = settings_df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"a settings table may hold {max_rows} rows; see {MAX_SETTINGS_ROWS[0]}"
        )
    return rows


def load_filters(tag_filters_df: DataFrame) -> list[TagFilter]:
    """Load the filters from a ``tag_filters`` table, sorted by ID."""
    filters = [
        TagFilter(
            filter_id=row.filter_id,
            merchant=row.merchant,
            wide=Rule([row.wide_pattern]),
            old=Rule(row.old_includes, row.old_excludes, row.old_max_amount),
            new=Rule(row.new_includes, row.new_excludes, row.new_max_amount),
        )
        for row in collect_settings_rows(tag_filters_df)
    ]
    return sorted(filters, key=lambda tag_filter: tag_filter.filter_id)


def load_filter(tag_filters_df: DataFrame, filter_id: str) -> TagFilter:
    """Load a filter by ID, falling back to one that matches no rows if it is not found."""
    matches = load_filters(tag_filters_df.where(col("filter_id") == filter_id))
    if not matches:
        log.warning("there is no filter %r, so it selects no rows", filter_id)
        return TagFilter(filter_id, MATCH_NOTHING, MATCH_NOTHING, MATCH_NOTHING)
    return matches[0]
