"""Tests for the jobs that load and refresh persisted tables."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, sha2, xxhash64, year

from spendlens import Rule, TagFilter
from spendlens.plans import retag
from spendlens.plans.panel import LatestPanel, run_quality_gate, store_prepared
from spendlens.plans.weekly import WeeklyMetrics
from spendlens.scaling.joins import MAX_BROADCAST_BYTES
from spendlens.sources import files
from spendlens.sources.snapshots import SnapshotTable
from tests.support import (
    make_arrow_table,
    day,
    make_panel_df,
    collect_sorted_rows,
    collect_stage_metrics,
    collect_sorted_values,
)


def stop(*arguments, **options):
    raise InterruptedError


def test_prepared_panel_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, workspace
):
    panel_df = make_panel_df(
        spark, [{"ir_date": "2023-01-31"}, {"ir_date": "2023-02-01"}, {}]
    )
    assert store_prepared(panel_df, workspace, None).count() == 3
    stored_df = store_prepared(panel_df, workspace, "2023-02-01")
    assert stored_df.columns == [*panel_df.columns, "month_start"]
    partitions = sorted(path.split("/")[-2] for path in stored_df.inputFiles())
    assert (stored_df.count(), partitions) == (
        2,
        ["month_start=2023-02-01", "month_start=2023-03-01"],
    )


def test_quality_gate_preserves_valid_rows_and_records_quarantine_reasons(
    spark, workspace
):
    valid_row = {"description": " lower case "}
    run_quality_gate(
        make_panel_df(spark, [valid_row, {"unique_mem_id": " ", "type": None}]),
        workspace,
    )
    assert collect_sorted_rows(workspace.read("accepted_txns")) == collect_sorted_rows(
        make_panel_df(spark, [valid_row])
    )
    assert collect_sorted_values(workspace.read("quarantined_txns"), "problems") == [
        "no_member,bad_type"
    ]


def test_quality_gate_rejects_invalid_schema_before_writing(spark, workspace):
    invalid_df = make_panel_df(spark, [{}]).drop("type").withColumn("amount", lit(1.0))
    with pytest.raises(ValueError, match="type is missing; amount is double"):
        run_quality_gate(invalid_df, workspace)
    assert not workspace.is_complete("accepted_txns")


def test_older_record_does_not_overwrite_newer_record(spark, workspace, monkeypatch):
    first_df = make_panel_df(spark, [{"amount": 9}, {}, {"txn_id": 4}, {"txn_id": 100}])
    second_df = make_panel_df(
        spark, [{"amount": None, "loaded_at": "2023-04-01"}, {"txn_id": 3}]
    )
    latest = LatestPanel(workspace, rows_per_block=16)
    latest.merge(first_df)
    [unaffected_file] = [
        path for path in latest.read().inputFiles() if "_part=6" in path
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", stop)
        latest.merge(second_df)
    latest = LatestPanel(workspace)
    assert collect_sorted_rows(latest.read()) == collect_sorted_rows(first_df)

    latest.merge(second_df)
    assert unaffected_file in latest.read().inputFiles()
    latest.merge(first_df)
    amounts = collect_sorted_rows(latest.read(), "txn_id", "amount")
    assert amounts == [(1, None), (2, 10), (3, 10), (4, 10), (100, 10)]


def count_rows_written(workspace, table_name, action):
    """Run an action and return the number of rows it writes to a snapshot table's data files."""
    folder = Path(workspace.folder, "updatable", table_name)
    files_before = set(folder.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(folder.rglob("*.parquet")) - files_before
    )


def test_merge_writes_only_new_rows_and_updated_blocks(spark, workspace):
    def merge(rows):
        latest = LatestPanel(workspace, rows_per_block=16)
        return count_rows_written(
            workspace, latest.NAME, lambda: latest.merge(make_panel_df(spark, rows))
        )

    initial_rows = [{"txn_id": txn_id} for txn_id in range(63)]
    assert merge(initial_rows) == 63
    assert merge(initial_rows) == 0
    assert merge([{"txn_id": 63}, {"txn_id": 5, "loaded_at": "2020-01-01"}]) == 1
    assert merge([{"txn_id": 20, "loaded_at": "2024-01-01"}]) == 16


def test_large_merge_shuffles_full_rows_only_for_duplicate_ids(
    spark, workspace, configure
):
    configure(MAX_BROADCAST_BYTES[0], 1000)
    template_df = make_panel_df(spark, [{}])
    num_rows = 150_000
    defaults = {
        f.name: lit(v).cast(f.dataType)
        for f, v in zip(template_df.schema, template_df.first())
    }

    def make_batch(first_id, amount):
        description_col = sha2(col("id").cast("string"), 512)
        amount_col = lit(amount).cast("decimal(18,2)")
        overrides = {
            "txn_id": col("id"),
            "description": description_col,
            "amount": amount_col,
        }
        return (
            spark.range(first_id, first_id + num_rows, 1, 1)
            .withColumns(defaults | overrides)
            .drop("id")
        )

    latest = LatestPanel(workspace)
    for batch_df in (make_batch(0, 1), make_batch(num_rows - 3, 2)):
        stages = collect_stage_metrics(spark, partial(latest.merge, batch_df))
        assert sum(stage.shuffleWriteBytes() for stage in stages) < 30 * num_rows
    assert collect_sorted_rows(latest.read().groupBy("amount").count()) == [
        (1, num_rows - 3),
        (2, num_rows),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_merge_resolves_duplicates_and_ties_with_or_without_broadcast(
    spark, workspace, configure, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES[0], broadcast_bytes)
    first_rows = [(None, 1), (None, 2), (1, 5), (2, None), (3, 5), (3, 5), (4, 5)]
    second_rows = [(1, 4), (2, 1), (2, 3), (4, 5), (5, 1)]
    batches = [
        make_panel_df(spark, [{"txn_id": k, "amount": v} for k, v in rows])
        for rows in (first_rows, second_rows)
    ]
    latest = LatestPanel(workspace)
    for batch_df in batches:
        latest.merge(batch_df)
    assert (
        count_rows_written(workspace, latest.NAME, lambda: latest.merge(batches[1]))
        == 0
    )
    amounts = collect_sorted_rows(latest.read(), "txn_id", "amount")
    assert amounts == [(None, 2), (1, 5), (2, 3), (3, 5), (4, 5), (5, 1)]


def test_merge_scans_new_batch_three_times_and_replayed_batch_twice(spark, workspace):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    def count_scans(rows):
        batch_df = make_panel_df(spark, rows)
        rows_read_before = rows_read.value
        LatestPanel(workspace).merge(
            spark.createDataFrame(batch_df.rdd.map(count_row), batch_df.schema)
        )
        return (rows_read.value - rows_read_before) / len(rows)

    second_rows = [
        {"txn_id": 2, "amount": 11},
        {"txn_id": 3},
        {"txn_id": 3},
        {"txn_id": 4},
    ]
    assert [count_scans(rows) for rows in ([{}, {}], second_rows, second_rows)] == [
        3,
        3,
        2,
    ]
    amounts = collect_sorted_rows(LatestPanel(workspace).read(), "txn_id", "amount")
    assert amounts == [(1, 10), (2, 11), (3, 10), (4, 10)]


def test_sparse_batch_does_not_shuffle_existing_ids_in_its_range(spark, workspace):
    num_rows, latest = 50_000, LatestPanel(workspace)
    latest.merge(
        spark.range(num_rows)
        .toDF("txn_id")
        .crossJoin(make_panel_df(spark, [{}]).drop("txn_id"))
    )
    batch_df = make_panel_df(spark, [{"txn_id": 0}, {"txn_id": num_rows}])
    stages = collect_stage_metrics(spark, partial(latest.merge, batch_df))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert latest.read().count() == num_rows + 1


def test_files_outside_batch_id_range_are_scanned_only_once(spark, workspace, tmp_path):
    folder = tmp_path / "deliveries"
    folder.mkdir()
    recent_rows = [
        {"txn_id": txn_id, "loaded_at": "2024-01-01"} for txn_id in (2000, 2000, 2001)
    ]
    pq.write_table(make_arrow_table("panel_txns", [{}] * 1000), folder / "old.parquet")
    pq.write_table(
        make_arrow_table("panel_txns", recent_rows), folder / "recent.parquet"
    )
    batch_df = spark.read.parquet(str(folder)).where(year("loaded_at") == 2024)
    latest = LatestPanel(workspace)
    stages = collect_stage_metrics(spark, partial(latest.merge, batch_df))
    assert sum(stage.inputRecords() for stage in stages) < 2000
    assert collect_sorted_values(latest.read(), "txn_id") == [2000, 2001]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_merge_handles_empty_batches_and_null_or_extreme_ids(
    spark, workspace, configure, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES[0], broadcast_bytes)
    latest = LatestPanel(workspace)
    min_id = -(1 << 63)
    max_id = (1 << 63) - 1

    def merge(*rows):
        latest.merge(
            make_panel_df(
                spark, [{"txn_id": txn_id, "amount": amount} for txn_id, amount in rows]
            )
        )
        return collect_sorted_rows(latest.read(), "txn_id", "amount")

    assert merge() == []
    initial_rows = [(None, 7), (min_id, 1), (max_id, None)]
    assert merge(*initial_rows) == merge() == initial_rows
    assert merge((None, 3)) == [(None, 3), (min_id, 1), (max_id, None)]
    assert merge((min_id, None), *[(max_id, 2)] * 2) == [
        (None, 3),
        (min_id, 1),
        (max_id, 2),
    ]


def test_rollout_runs_only_changed_filters_and_rewrites_only_affected_blocks(
    spark, workspace
):
    panel_df = make_panel_df(
        spark,
        [{"txn_id": txn_id, "description": f"ACME {txn_id}"} for txn_id in range(64)],
    )
    unchanged_filter = TagFilter("STEADY", Rule("ACME"), old=Rule(), new=Rule())
    filters = [
        unchanged_filter,
        TagFilter("EDITED", Rule("ACME"), old=Rule(), new=Rule(excludes=" 3$")),
    ]
    table = retag.TagTable(workspace, rows_per_block=16)

    def roll_out(source_df, rule_version, input_version):
        action = partial(
            table.roll_out, source_df, filters, rule_version, input_version
        )
        return count_rows_written(workspace, "tags", action)

    assert roll_out(panel_df, "old", 1) == 128
    assert roll_out(panel_df, "new", 1) == 15
    assert (
        roll_out(panel_df.where(raise_error(lit("it was read")).isNull()), "new", 1)
        == 0
    )
    assert (
        roll_out(panel_df.union(make_panel_df(spark, [{"txn_id": 64}])), "new", 2) == 2
    )


def test_random_ids_do_not_create_many_small_files(spark, workspace):
    latest = LatestPanel(workspace)
    latest.merge(
        make_panel_df(spark, [{}] * 500).withColumn("txn_id", xxhash64("txn_id"))
    )
    assert latest.read().count() == 500
    assert len(latest.read().inputFiles()) < 10


def test_interrupted_or_repeated_retagging_is_logged_exactly_once(
    spark, workspace, monkeypatch
):
    panel_df = make_panel_df(
        spark, ({"description": text} for text in ("ACME A", "ACME B", "ACME C"))
    )
    filters = [TagFilter("ACME", Rule("ACME"), old=Rule(" [AB]"), new=Rule(" [BC]"))]
    table = retag.TagTable(workspace)
    table.create(retag.build_tags(panel_df, filters, "old"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "upsert", stop)
        table.merge(retag.build_tags(panel_df, filters, "new"))
    assert (
        collect_sorted_values(table.tags.read(), "txn_id"),
        table.log().count(),
    ) == ([1, 2], 0)

    for _ in range(2):
        table.merge(retag.build_tags(panel_df, filters, "new"))
        assert collect_sorted_values(table.tags.read(), "txn_id") == [2, 3]
        assert collect_sorted_rows(table.log(), "txn_id", "action") == [
            (1, "deleted"),
            (3, "inserted"),
        ]
        assert table.tags.current().version == 2


def test_refresh_restates_only_affected_weeks_and_is_idempotent(spark, workspace):
    txn_and_load_dates = [
        ("2021-05-05", "2021-05-06"),
        ("2023-02-26", "2023-03-01"),
        ("2023-03-04", "2023-04-01"),
        ("2023-03-05", "2023-04-01"),
    ]
    tagged_row = {"primary_merchant_name": "Acme"}
    panel_df = make_panel_df(
        spark,
        (
            tagged_row | {"ir_date": txn_date, "loaded_at": loaded_at}
            for txn_date, loaded_at in txn_and_load_dates
        ),
    )
    weekly = WeeklyMetrics(workspace)
    weekly.refresh(panel_df, loaded_before="2023-04-01")
    assert collect_sorted_values(weekly.read(), "transactions") == [1, 1]
    partition_2021 = weekly.table.current().parts["2021"]
    for _ in range(2):
        weekly.refresh(panel_df, loaded_since="2023-04-01")
        assert collect_sorted_rows(
            weekly.restatements("2023-04-01").drop("merchant")
        ) == [
            (day("2021-05-09"), 10, 1, 1, 0, "unchanged"),
            (day("2023-03-05"), 20, 2, 1, 1, "restated"),
            (day("2023-03-12"), 10, 1, 1, 1, "new"),
        ]
    assert weekly.table.current().parts["2021"] == partition_2021
