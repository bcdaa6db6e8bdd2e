"""Audit a single rule change against the panel and publish a report."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, when

from spendlens.functions.constants import constant_frame
from spendlens.functions.dates import DateLike, in_range, parse_date
from spendlens.functions.measures import total
from spendlens.functions.rules import Condition, RuleChange, as_text
from spendlens.operators import capture, descriptions
from spendlens.operators.capture import TXN_TYPES
from spendlens.operators.metrics import weekly_comparison
from spendlens.scaling.concurrency import run_concurrently
from spendlens.scaling.joins import left_join_fill_zeros
from spendlens.scaling.lineage import cached, pin
from spendlens.sources.reports import write_report
from spendlens.sources.workspace import Workspace

# Maps each report dataset to the capture set it describes.
PIVOT_DATASETS = {
    "suggested_pivot_desc": "suggested",
    "pivot_potential_desc": "possible",
}
GROUPED_DATASETS = {
    "suggested_grouped_desc": "suggested",
    "grouped_potential_desc": "possible",
    "desc_additions": "additions",
    "desc_removals": "removals",
}
COMPARISON_DATASET = "dtu_comparison"

log = logging.getLogger(__name__)


class SavedCapture(NamedTuple):
    """Audit candidates, their saved table, whether this run rebuilt it, and its build parameters."""

    candidates: DataFrame
    saved: DataFrame
    rebuilt: bool
    origin: dict[str, Any]


def get_or_create_capture(
    panel: DataFrame,
    workspace: Workspace,
    filter_id: str,
    wide: Condition,
    start: DateLike | None = None,
    types: Sequence[str] = TXN_TYPES,
    refresh: bool = False,
    text_col: str = "description",
) -> SavedCapture:
    """Materialize a filter's candidates of all types as ``wide_capture_<filter>`` and read them back.

    Scanning the panel is the expensive step of an audit, so a complete saved table is reused unless
    ``refresh`` is set. The pattern, start date and type filters are reapplied on read: narrowing
    them takes effect immediately, while a wider pattern or an earlier start requires a refresh.
    """
    table_name = f"wide_capture_{filter_id}"
    requested_origin = {
        "wide_rule": as_text(wide, text_col),
        "start": start and str(parse_date(start)),
    }
    origin = workspace.origin(table_name)
    prepared = capture.prepare_transactions(panel, start, text_col)
    build = partial(capture.capture_rule, prepared, wide, text_col)
    saved, rebuilt = workspace.materialize(table_name, build, refresh or origin is None)
    if rebuilt:
        origin = requested_origin
        workspace.record_origin(table_name, **origin)
    elif origin != requested_origin:
        log.warning(
            "%s is reused although it was built from %s; refresh to widen it",
            table_name,
            origin,
        )
    recent = saved.where(in_range("ir_date", start))
    return SavedCapture(
        capture.select_candidates(recent, wide, types, text_col), saved, rebuilt, origin
    )


def build_audit_datasets(
    diff: DataFrame, text_col: str = "description"
) -> dict[str, DataFrame]:
    """Build the seven report datasets. The six description datasets share one aggregation."""
    metrics = pin(descriptions.description_metrics(diff, text_col=text_col))
    cobrands_by_set = descriptions.get_pivot_values_by_set(metrics)

    def filter_by_set(name: str) -> DataFrame:
        return metrics.where(col("capture_set") == name).drop("capture_set")

    build_profile = partial(
        descriptions.description_profile, text_col=text_col, count_col="transactions"
    )
    pivots = (
        build_profile(filter_by_set(name), cobrands_by_set[name])
        for name in PIVOT_DATASETS.values()
    )
    datasets = {
        COMPARISON_DATASET: weekly_comparison(diff),
        **dict(zip(PIVOT_DATASETS, pivots)),
    }
    for dataset, name in GROUPED_DATASETS.items():
        datasets[dataset] = filter_by_set(name).orderBy(desc("dollars"), text_col)
    return datasets


def run_audit(
    panel: DataFrame,
    workspace: Workspace,
    change: RuleChange,
    output: str,
    start: DateLike | None = None,
    types: Sequence[str] = TXN_TYPES,
    refresh: bool = False,
    file_format: str = "parquet",
    text_col: str = "description",
    capture_name: str | None = None,
) -> dict[str, Any]:
    """Audit a rule change, write its report to the ``output`` folder and return the manifest.

    The wide capture is saved under ``capture_name``, which defaults to the filter id.
    """
    name = capture_name or change.filter_id
    saved_capture = get_or_create_capture(
        panel, workspace, name, change.wide, start, types, refresh, text_col
    )
    diff = capture.with_rule_results(
        saved_capture.candidates, change.old, change.new, text_col
    )
    report_cols = ["unique_mem_id", "cobrand_id", "ir_date", "type", "amount", text_col]
    metadata = {
        "filter_id": change.filter_id,
        "wide_rule": as_text(change.wide, text_col),
        "old_rule": as_text(change.old, text_col),
        "new_rule": as_text(change.new, text_col),
        "start": start,
        "types": list(types),
        "capture_rebuilt": saved_capture.rebuilt,
        "capture_built_from": saved_capture.origin,
    }
    with cached(diff.select(*report_cols, "old_rule", "new_rule")) as cached_diff:
        datasets = build_audit_datasets(cached_diff, text_col)
        return write_report(workspace.spark, output, datasets, metadata, file_format)


def summarize_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's ``row_count`` and the number of candidate rows it covers."""
    coverage_dfs = (
        df.select(lit(name).alias("dataset"), _row_count_column(name).alias("covered"))
        for name, df in datasets.items()
    )
    totals = (
        reduce(DataFrame.union, coverage_dfs)
        .groupBy("dataset")
        .agg(count("*").alias("row_count"), total("covered").alias("transactions"))
    )
    dataset_names = constant_frame(
        totals.sparkSession, ([name] for name in datasets), "dataset string"
    )
    return left_join_fill_zeros(dataset_names, totals)


def publish_profiles(
    diff: DataFrame, workspace: Workspace, filter_id: str
) -> DataFrame:
    """Save the suggested and possible description profiles as tables pivoted by cobrand.

    Returns the union of both tables, with the cobrands and their counts as arrays.
    """
    capture_sets = {name: name for name in PIVOT_DATASETS.values()}
    labelled = capture.label_sets(diff, capture_sets, "capture_set")
    counts = pin(labelled.groupBy("capture_set", "description", "cobrand_id").count())
    cobrands_by_set = descriptions.get_pivot_values_by_set(counts)

    def publish_profile(name: str) -> DataFrame:
        set_counts = counts.where(col("capture_set") == name)
        cobrands = cobrands_by_set[name]
        profile = descriptions.description_profile(
            set_counts, cobrands, count_col="count"
        )
        saved = workspace.overwrite(f"{name}_profile_{filter_id}", profile)
        array_profile = descriptions.profile_as_arrays(saved, cobrands)
        return array_profile.select(lit(name).alias("capture_set"), "*")

    published = run_concurrently(
        workspace.spark, (partial(publish_profile, name) for name in capture_sets)
    )
    return reduce(DataFrame.union, published)


def _row_count_column(dataset: str) -> Column:
    if dataset == COMPARISON_DATASET:
        combined_count = (col("old_metric") + col("new_metric")).cast("bigint")
        return when(col("metric_name") == "Transactions", combined_count)
    return col("total" if dataset in PIVOT_DATASETS else "transactions")
