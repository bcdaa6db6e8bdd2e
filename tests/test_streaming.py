"""Tests that streaming jobs resume after a restart without losing or duplicating rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendlens import Rule, TagFilter
from spendlens.operators.reconcile import MarkerPatterns
from spendlens.plans.id_blocks import find_existing_rows
from spendlens.queries import streams
from spendlens.queries.defaults import PERIODS
from spendlens.scaling.joins import MAX_BROADCAST_BYTES
from spendlens.sources.tables import SCHEMAS
from spendlens.streaming import jobs
from spendlens.streaming.arrivals import MAX_BATCH_BYTES, read_file_stream, replay_table
from tests.support import (
    make_arrow_table,
    day,
    make_panel_df,
    collect_sorted_rows,
    collect_stage_metrics,
    collect_sorted_values,
    write_tables,
)

ACME = TagFilter("ACME", wide=Rule("ACME"), old=Rule("OLD"), new=Rule("ACME"))


class LandingFolder:
    """A landing folder for one table's incoming Parquet files."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        self.spark = spark
        self.folder = folder / table
        self.table = table
        self.folder.mkdir()

    def deliver(self, rows) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )

    def stream(self):
        return read_file_stream(
            self.spark, str(self.folder), self.table, bytes_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path, "panel_txns")


def delete_first_commit(workspace) -> None:
    """Simulate a crash between writing the first batch and committing it to the checkpoint."""
    [commits_dir] = Path(workspace.folder).glob("stream_checkpoints/*/commits")
    (commits_dir / "0").unlink()
    (commits_dir / ".0.crc").unlink()


def test_change_log_records_each_row_exactly_once(inbox, workspace):
    def run_stream():
        log_df = jobs.log_rule_changes(inbox.stream(), workspace, [ACME]).finish()
        return collect_sorted_rows(log_df, "txn_id", "change")

    inbox.deliver([{"txn_id": 1}, {"description": "old acme"}])
    assert run_stream() == [(1, "addition")]
    delete_first_commit(workspace)
    inbox.deliver([{"txn_id": 1}, {"txn_id": 3, "ir_date": "2019-01-01"}])
    assert run_stream() == [(1, "addition"), (1, "addition"), (3, "addition")]


def test_weekly_users_are_distinct_across_batches(inbox, workspace):
    def run_stream():
        return collect_sorted_rows(
            jobs.track_weekly_metrics(inbox.stream(), workspace, ACME).finish()
        )

    inbox.deliver([{}, {"unique_mem_id": None}])
    assert run_stream() == [("new", "debit", day("2023-03-05"), 20, 2, 1)]
    delete_first_commit(workspace)
    inbox.deliver([{"description": "OTHER"}])
    inbox.deliver([{}, {"unique_mem_id": "m2", "amount": None}])
    assert run_stream() == [("new", "debit", day("2023-03-05"), 30, 4, 2)]


def test_late_rows_remove_member_from_cohort(inbox, workspace):
    def run_stream():
        cohort_df = jobs.track_dropoff_cohorts(
            inbox.stream(), workspace, PERIODS
        ).finish()
        return collect_sorted_rows(cohort_df, "unique_mem_id", "txns_good")

    def make_txns(member_id, count, **fields):
        return [
            {"primary_merchant_name": "Acme", "unique_mem_id": member_id, **fields}
        ] * count

    inbox.deliver(make_txns(None, 5) + make_txns("joins", 4) + make_txns("stays", 5))
    assert run_stream() == [(None, 5), ("stays", 5)]
    delete_first_commit(workspace)
    inbox.deliver(make_txns(None, 1, ir_date="2023-07-01") + make_txns("joins", 1))
    assert run_stream() == [("joins", 5), ("stays", 5)]


def test_state_partition_count_is_independent_of_session_config(
    spark, inbox, workspace
):
    inbox.deliver([{}])
    job = jobs.track_dropoff_cohorts(
        inbox.stream(), workspace, PERIODS, state_partitions=2
    )
    job.finish()
    assert job.query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_daily_gaps_tolerate_a_lagging_stream(spark, tmp_path, workspace):
    corp, restaurant = (
        LandingFolder(spark, tmp_path, f"{side}_tagged")
        for side in ("corp", "restaurant")
    )

    def run_stream():
        markers = MarkerPatterns("OWN", "_direct")
        job = jobs.track_daily_gaps(
            corp.stream(), restaurant.stream(), workspace, markers
        )
        return collect_sorted_rows(
            job.finish(), "corp_transactions", "restaurant_transactions", "gap"
        )

    restaurant.deliver([{"merchant": "ACME_DIRECT"}])
    assert run_stream() == [(0, 1, -10)]
    delete_first_commit(workspace)
    corp.deliver([{"merchant": "ACME", "secondary_merchant": "OWN", "amount": 12}])
    assert run_stream() == [(1, 1, 2)]


def test_duplicates_are_detected_after_restart(inbox, workspace):
    def run_stream():
        return collect_sorted_rows(
            jobs.deduplicate_stream(inbox.stream(), workspace).finish(),
            "txn_id",
            "amount",
        )

    undated_txn = {"txn_id": 1, "ir_date": None}
    inbox.deliver([undated_txn, undated_txn])
    assert run_stream() == [(1, 10)]
    delete_first_commit(workspace)
    inbox.deliver(
        [undated_txn | {"loaded_at": "2030-01-01"}, undated_txn | {"amount": 11}]
    )
    assert run_stream() == [(1, 10), (1, 11)]


def test_polling_job_processes_new_files_while_running(inbox, workspace):
    job = jobs.deduplicate_stream(inbox.stream(), workspace, every="100 milliseconds")
    try:
        inbox.deliver([{}])
        job.query.processAllAvailable()
        assert job.query.isActive and job.read().count() == 1
    finally:
        job.query.stop()


def test_single_file_is_replayed_in_multiple_batches(awkward_dir, workspace):
    stream_df = replay_table(workspace, awkward_dir, "panel_txns")
    job = jobs.log_rule_changes(stream_df, workspace, [ACME])
    job.finish()
    assert [progress.batchId for progress in job.query.recentProgress] == [0, 1, 2]


def count_committed_batches(workspace) -> int:
    return len(list(Path(workspace.folder).glob("stream_checkpoints/*/commits/[0-9]*")))


def list_data_files(workspace, table: str) -> set[Path]:
    return set(Path(workspace.folder, "updatable", table).rglob("*.parquet"))


def test_single_file_folder_is_batched_and_accepts_new_files(
    spark, tmp_path, workspace
):
    folder = tmp_path / "panel_txns.parquet"
    folder.mkdir()
    pq.write_table(
        make_arrow_table("panel_txns", [{}] * 6), folder / "first [1].parquet"
    )
    assert (
        streams.stream_dedupe_panel(spark, str(tmp_path), workspace=workspace).count()
        == 6
    )
    assert count_committed_batches(workspace) == 3
    pq.write_table(make_arrow_table("panel_txns", [{}] * 8), folder / "second.parquet")
    assert (
        streams.stream_dedupe_panel(spark, str(tmp_path), workspace=workspace).count()
        == 8
    )


def test_replay_counts_file_once_and_rejects_modified_source(
    spark, tmp_path, workspace
):
    def run_stream():
        cohort_df = streams.stream_dropoff_cohort(
            spark, str(tmp_path), workspace=workspace
        )
        return collect_sorted_rows(cohort_df, "txns_good")

    write_tables(tmp_path, panel_txns=[{"primary_merchant_name": "Acme"}] * 6)
    assert run_stream() == run_stream() == [(6,)]
    write_tables(tmp_path, panel_txns=[{"primary_merchant_name": "Acme"}] * 12)
    with pytest.raises(RuntimeError, match="has changed"):
        run_stream()


def test_folder_stream_respects_max_batch_bytes(spark, configure, tmp_path, workspace):
    folder = tmp_path / "panel_txns.parquet"
    folder.mkdir()
    for file_index in range(6):
        pq.write_table(
            make_arrow_table("panel_txns", [{}]), folder / f"{file_index}.parquet"
        )
    pq.write_table(
        make_arrow_table("tag_filters", []), tmp_path / "tag_filters.parquet"
    )
    configure(MAX_BATCH_BYTES[0], (folder / "0.parquet").stat().st_size)
    streams.stream_rule_changes(spark, str(tmp_path), workspace=workspace)
    assert count_committed_batches(workspace) == 6


def test_deduplication_reads_only_id_blocks_in_batch(inbox, workspace):
    inbox.deliver([{}] * 64)
    jobs.deduplicate_stream(inbox.stream(), workspace, rows_per_block=16).finish()
    for path in list_data_files(workspace, "distinct_deliveries"):
        if path.parent.name != "_part=0":
            path.write_text("corrupted on purpose, so that reading it would fail")
    files_before = list_data_files(workspace, "distinct_deliveries")
    inbox.deliver([{}, {"amount": 11}])
    jobs.deduplicate_stream(inbox.stream(), workspace).query.awaitTermination()
    [new_file] = list_data_files(workspace, "distinct_deliveries") - files_before
    assert pq.read_table(new_file)["txn_id"].to_pylist() == [2]


@pytest.mark.parametrize("broadcast_bytes, scans", [(1000, 1), (100, 2)])
def test_existing_rows_are_scanned_once_for_small_batch_and_twice_for_large(
    spark, workspace, configure, broadcast_bytes, scans
):
    configure(MAX_BROADCAST_BYTES[0], broadcast_bytes)
    table = workspace.updatable("deliveries", SCHEMAS["panel_txns"])
    table.append_batch(make_panel_df(spark, [{}] * 1000), 0)
    batch_df = make_panel_df(
        spark, [{"txn_id": txn_id} for txn_id in (1, 1, *range(1000, 1010))]
    )

    def run_lookup():
        assert collect_sorted_values(find_existing_rows(batch_df, table), "txn_id") == [
            1,
            1000,
        ]

    assert (
        sum(stage.inputRecords() for stage in collect_stage_metrics(spark, run_lookup))
        == scans * 1000
    )


@pytest.mark.parametrize(
    "broadcast_bytes, rows_per_block", [(1000, 64), (1000, 2), (0, 64)]
)
def test_deduplication_distinguishes_nulls_from_empty_strings(
    inbox, workspace, configure, broadcast_bytes, rows_per_block
):
    configure(MAX_BROADCAST_BYTES[0], broadcast_bytes)

    def run_stream(*rows):
        inbox.deliver(
            [{"txn_id": txn_id, "description": text} for txn_id, text in rows]
        )
        job = jobs.deduplicate_stream(
            inbox.stream(), workspace, rows_per_block=rows_per_block
        )
        return collect_sorted_rows(job.finish(), "txn_id", "description")

    initial_rows = [(None, "A"), (1, None), (2, ""), (3, "A"), (3, "B"), (4, "A")]
    assert run_stream(*initial_rows, *initial_rows) == run_stream() == initial_rows
    # Existing rows are looked up by ID, so null-ID rows are only deduplicated within a batch.
    assert run_stream((None, "A"), (1, None), (2, None), (4, "A"), (4, "a")) == [
        *[(None, "A"), (None, "A"), (1, None), (2, None), (2, "")],
        *[(3, "A"), (3, "B"), (4, "A"), (4, "a")],
    ]


def test_batch_appends_only_changed_members(inbox, workspace, monkeypatch):
    def run_stream():
        files_before = list_data_files(workspace, "dropoff_cohorts")
        cohort_size = (
            jobs.track_dropoff_cohorts(inbox.stream(), workspace, PERIODS)
            .finish()
            .count()
        )
        new_files = list_data_files(workspace, "dropoff_cohorts") - files_before
        return cohort_size, sum(pq.read_metadata(path).num_rows for path in new_files)

    def make_txn(member_id, **fields):
        return {
            "primary_merchant_name": "Acme",
            "unique_mem_id": str(member_id),
            **fields,
        }

    inbox.deliver([make_txn(member_id) for member_id in range(20)] * 5)
    assert run_stream() == (20, 20)
    inbox.deliver([make_txn(0, ir_date="2023-07-01")])
    assert run_stream() == (19, 1)
    monkeypatch.setattr(jobs, "MAX_FOLDERS_PER_PART", 2)
    inbox.deliver([make_txn(1, ir_date="2023-07-01")])
    assert run_stream() == (18, 1 + 18)


def test_batch_reads_only_affected_weeks_and_compaction_aggregates_them(
    inbox, workspace, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_FOLDERS_PER_PART", 1)
    inbox.deliver([{"ir_date": "2023-02-22"}])
    jobs.track_weekly_metrics(inbox.stream(), workspace, ACME).finish()
    [other_week_file] = list_data_files(workspace, "weekly_metrics_acme_members")
    other_week_file.write_text("corrupted on purpose, so that reading it would fail")
    inbox.deliver([{}])
    inbox.deliver([{}])
    metrics_df = jobs.track_weekly_metrics(inbox.stream(), workspace, ACME).finish()
    assert collect_sorted_rows(metrics_df, "transactions", "users") == [(1, 1), (2, 1)]
    members_table = workspace.updatable(
        "weekly_metrics_acme_members", "transactions bigint"
    )
    assert collect_sorted_rows(
        members_table.read([max(members_table.current().parts)])
    ) == [(2,)]
