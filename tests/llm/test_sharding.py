"""Shards stay within the size limit, and only oversized buckets are split."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, octet_length, xxhash64

from spendlens.llm import queries, sharding
from tests.llm.corpus import assert_columns_preserved, documents, stored
from tests.support import collect_sorted_rows


def assign_reference_shards(rows, max_bytes, prefix=""):
    """Map each document ID to its shard, given ``(doc_id, hash bits, size in bytes)`` rows."""
    if sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, *_ in rows}
    buckets = {
        bit: [row for row in rows if row[1].startswith(prefix + bit)] for bit in "01"
    }
    left_shards, right_shards = (
        assign_reference_shards(bucket, max_bytes, prefix + bit)
        for bit, bucket in buckets.items()
    )
    return left_shards | right_shards


@pytest.mark.parametrize("max_bytes", [60, 2000, 10**6])
def test_splits_buckets_by_hash_prefix_until_within_limit(spark, max_bytes):
    docs_df = documents(spark, [(n, "é" * (n % 30)) for n in range(600)])
    hashed_df = docs_df.select(
        "doc_id", xxhash64("doc_id", "text"), octet_length("text")
    )
    rows = [
        (doc_id, f"{doc_hash % 2**64:064b}", size)
        for doc_id, doc_hash, size in hashed_df.collect()
    ]
    sharded_df = sharding.assign_shards(docs_df, max_bytes)
    assert dict(
        collect_sorted_rows(sharded_df, "doc_id", "shard")
    ) == assign_reference_shards(rows, max_bytes)


def test_writes_all_edge_case_rows_and_only_oversized_document_exceeds_limit(
    spark, tmp_path
):
    rows = [
        (None, None),
        (None, "x"),
        (1, ""),
        (2, "h" * 500_000),
        *[(3, "c" * 30)] * 10,
    ]
    docs_df = documents(spark, rows).withColumn("shard", lit(7))
    written_df = sharding.write_shards(docs_df, str(tmp_path / "shards"), max_bytes=100)
    assert collect_sorted_rows(written_df, "doc_id", "text") == rows
    assert_columns_preserved(written_df)
    manifest = collect_sorted_rows(sharding.build_shard_manifest(written_df))
    assert [stats for _, *stats in manifest if stats[1] > 100] == [[1, 500_000]]
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(manifest)


def test_handles_empty_table(spark, tmp_path):
    assert (
        sharding.write_shards(documents(spark, []), str(tmp_path / "shards")).collect()
        == []
    )


def test_job_assigns_each_document_to_one_shard(spark, sample_dir):
    assignments = queries.corpus_shards(spark, sample_dir, max_bytes=300_000).collect()
    doc_sizes = {
        doc["doc_id"]: len(doc["text"].encode())
        for doc in stored(sample_dir, "documents")
    }
    assert sorted((row.doc_id, row.n_bytes) for row in assignments) == sorted(
        doc_sizes.items()
    )
    shard_sizes = sum(
        (Counter({row.shard: row.n_bytes}) for row in assignments), Counter()
    )
    assert all(
        row.shard_bytes == shard_sizes[row.shard] <= 300_000 for row in assignments
    )
