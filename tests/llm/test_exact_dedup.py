"""Stateful streaming finds exact duplicates across batches and runs, and verifies their bytes."""

import json
from pathlib import Path

from pyspark.sql.functions import length

from spendlens.llm.exact_dedup import ExactDeduplicator
from tests.llm.corpus import assert_columns_preserved, generate_text, write_documents
from tests.support import collect_sorted_rows


def verdicts(deduplicator):
    deduplicator.catch_up()
    return collect_sorted_rows(
        deduplicator.verdicts(), "doc_id", "keep_id", "group_size", "kept"
    )


def test_state_persists_across_batches_and_runs(workspace, tmp_path):
    def make_deduplicator():
        return ExactDeduplicator(workspace, str(tmp_path / "in"), bytes_per_batch=1)

    write_documents(tmp_path / "in/a.parquet", [(5, "Same"), (2, "other")])
    write_documents(tmp_path / "in/b.parquet", [(1, "sAME")])
    assert verdicts(make_deduplicator()) == [
        (1, 5, 2, False),
        (2, 2, 1, True),
        (5, 5, 2, True),
    ]

    write_documents(tmp_path / "in/c.parquet", [(9, "same")])
    expected = [(1, 9, 3, False), (2, 2, 1, True), (5, 9, 3, False), (9, 9, 3, True)]
    assert verdicts(make_deduplicator()) == expected
    state = collect_sorted_rows(
        make_deduplicator().state(), "copies", "keeper.doc_id", "keeper.locator.file"
    )
    assert [(*row[:2], Path(row[2]).name) for row in state] == [
        (1, 2, "a.parquet"),
        (3, 9, "c.parquet"),
    ]

    offset_log = Path(
        workspace.folder, "exact_dedup/state_checkpoint/offsets/2"
    ).read_text()
    batch_conf = json.loads(offset_log.splitlines()[1])["conf"]
    assert "RocksDB" in batch_conf["spark.sql.streaming.stateStore.providerClass"]


def test_digest_collisions_are_resolved_by_byte_comparison(workspace, tmp_path):
    write_documents(
        tmp_path / "a.parquet", enumerate(["aa", "bb", "BB", "cc", "aa", "long"])
    )
    deduplicator = ExactDeduplicator(
        workspace,
        str(tmp_path / "a.parquet"),
        digest=lambda text: length(text).cast("string"),
    )
    assert verdicts(deduplicator) == [
        (0, 4, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]


def test_handles_edge_case_rows(workspace, tmp_path, without_broadcasts):
    long_text = generate_text(60_000, 1)
    rows = [(None, "É"), (1, None), (2, ""), (3, "É"), (4, "é")]
    rows += [(5, long_text), (6, long_text + ".")]
    write_documents(tmp_path / "a.parquet", [*rows, *[(7, "again")] * 30])
    deduplicator = ExactDeduplicator(workspace, str(tmp_path / "a.parquet"))
    assert verdicts(deduplicator) == [
        (None, 3, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        *[(doc_id, doc_id, 1, True) for doc_id in (4, 5, 6)],
        *[(7, 7, 30, False)] * 29,
        (7, 7, 30, True),
    ]
    deduplicated_df = deduplicator.kept_documents()
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *rows[2:],
        (7, "again"),
    ]
    assert_columns_preserved(deduplicated_df)


def test_handles_empty_table(workspace, tmp_path):
    write_documents(tmp_path / "a.parquet", [])
    assert verdicts(ExactDeduplicator(workspace, str(tmp_path / "a.parquet"))) == []
