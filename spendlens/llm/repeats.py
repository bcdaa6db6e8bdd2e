"""Find duplicate keys and rows in large datasets where most keys are unique.

Entries, each with a bigint ``key``, are extracted from chunks of texts and hash-partitioned into
buckets by key. They are shuffled as arrays, so unique entries are never materialized as rows. When
a task sees a duplicate key, it sends only the first entry to that key's bucket and spreads the rest
across all buckets. This avoids skew even for a hot key that occurs in a third of all texts.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from spendlens.llm.words import mix, row_chunks, run_starts
from spendlens.scaling.joins import Lookup, lookup_join
from spendlens.scaling.lineage import checkpoint_and_release

_ENTRIES_PER_SHUFFLE_BATCH = 1 << 20
_ENTRIES_PER_BUCKET = 1 << 19

EntryExtractor = Callable[[pa.RecordBatch], pa.RecordBatch]


def find_duplicate_entries(
    texts: DataFrame,
    extract_entries: EntryExtractor,
    schema: str,
    expected_entries: float,
) -> DataFrame:
    """Return all entries whose key occurs more than once."""

    def find_duplicates(packed: pa.Table) -> pa.Table:
        return _find_duplicates_in_bucket(packed).drop_columns("known")

    bucketed = _group_by_bucket(
        texts, extract_entries, schema, _bucket_count(texts, expected_entries)
    )
    return checkpoint_and_release(bucketed.applyInArrow(find_duplicates, schema))


def find_later_occurrences(
    texts: DataFrame,
    extract_entries: EntryExtractor,
    schema: str,
    expected_entries: float,
) -> DataFrame:
    """Pair each later ``entry`` of a ``key`` with that key's minimum entry, ``earliest``.

    Both are structs of the columns after the key. Each chunk's entries must be extracted in
    ascending order of those structs.
    """
    n_buckets = _bucket_count(texts, expected_entries)

    def link_to_earliest(packed: pa.Table) -> pa.Table:
        duplicates = _find_duplicates_in_bucket(packed)
        duplicates = duplicates.sort_by(
            [(name, "ascending") for name in duplicates.column_names]
        )
        keys = duplicates["key"].to_numpy()
        is_known_duplicate = duplicates["known"].to_numpy()
        entries = pa.StructArray.from_arrays(
            [values.combine_chunks() for values in duplicates.columns[1:-1]],
            duplicates.column_names[1:-1],
        )
        key_starts = run_starts(keys)
        earliest_indices = np.repeat(key_starts, np.diff(key_starts, append=len(keys)))
        is_redistributed = (
            _assign_buckets(keys, n_buckets) != packed["bucket"][0].as_py()
        )
        earliest = entries.take(pa.array(earliest_indices, mask=is_redistributed))
        linked = pa.table(
            {
                "key": keys,
                "entry": entries,
                "earliest": earliest,
                "known": is_known_duplicate,
            }
        )
        return linked.filter(
            is_known_duplicate | (earliest_indices != np.arange(len(keys)))
        )

    entry_type = StructType(StructType.fromDDL(schema).fields[1:]).simpleString()
    link_schema = (
        f"key bigint, entry {entry_type}, earliest {entry_type}, known boolean"
    )
    bucketed = _group_by_bucket(texts, extract_entries, schema, n_buckets)
    links = checkpoint_and_release(bucketed.applyInArrow(link_to_earliest, link_schema))
    resolved = links.where(isnotnull("earliest"))
    unresolved = links.where(isnull("earliest"))
    earliest_by_key = resolved.where("known").select("key", "earliest").distinct()
    joined = lookup_join(unresolved.drop("earliest"), earliest_by_key, ["key"], "left")
    return resolved.unionByName(joined).where("entry != earliest").drop("known")


def deduplicate_by_key(df: DataFrame, key: str, priority: Column) -> DataFrame:
    """Keep the highest-priority row per non-null key, aggregating only rows with duplicate keys."""
    duplicate_keys = Lookup(df.groupBy(key).count().where(col("count") > 1).select(key))
    if duplicate_keys.is_empty:
        return df
    duplicates = duplicate_keys.join(df, [key], "left_semi")
    deduped = duplicates.groupBy(key).agg(
        max_by(struct(*df.columns), priority).alias("chosen")
    )
    return duplicate_keys.join(df, [key], "left_anti").unionByName(
        deduped.select("chosen.*")
    )


def _bucket_count(texts: DataFrame, expected_entries: float) -> int:
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(expected_entries / _ENTRIES_PER_BUCKET), parallelism)


def _group_by_bucket(
    texts: DataFrame, extract_entries: EntryExtractor, schema: str, n_buckets: int
) -> GroupedData:
    def extract_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in _coalesce_batches(map(extract_entries, row_chunks(batches))):
            yield _partition_entries(entries, n_buckets)

    entry_schema = StructType.fromDDL(f"{schema}, known boolean")
    packed_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in entry_schema]
    )
    # Sort the input so that bucket assignment is deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    return sorted_texts.mapInArrow(
        extract_and_partition, packed_schema.add("bucket", "long")
    ).groupBy("bucket")


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % n_buckets).astype(np.min_scalar_type(n_buckets))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _ENTRIES_PER_SHUFFLE_BATCH:
            pending = [pa.concat_batches(pending)]
            yield pending.pop()
    if pending:
        yield pa.concat_batches(pending)


def _partition_entries(entries: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    keys = pd.Index(entries["key"].to_numpy())
    is_duplicate = keys.duplicated()
    entries = entries.append_column("known", pa.array(keys.isin(keys[is_duplicate])))
    entry_buckets = _assign_buckets(
        np.where(is_duplicate, np.arange(len(keys)), keys), n_buckets
    )
    order = np.argsort(entry_buckets, kind="stable")
    bucket_starts = run_starts(entry_buckets[order])
    offsets = np.append(bucket_starts, len(order))
    packed = [
        pa.ListArray.from_arrays(offsets, values)
        for values in entries.take(order).columns
    ]
    bucket_ids = entry_buckets[order[bucket_starts]].astype(np.int64)
    return pa.record_batch([*packed, bucket_ids], [*entries.schema.names, "bucket"])


def _find_duplicates_in_bucket(packed: pa.Table) -> pa.Table:
    entry_cols = [name for name in packed.column_names if name != "bucket"]
    entries = pa.table({name: pc.list_flatten(packed[name]) for name in entry_cols})
    is_duplicate = pd.Index(entries["key"].to_numpy()).duplicated(keep=False)
    return entries.filter(is_duplicate | entries["known"].to_numpy())
