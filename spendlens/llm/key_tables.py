"""Count keys across a corpus and sum lookup table values over each text's keys.

Shared by both language models. Their tables grow with the corpus, so they stay distributed.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from spendlens.functions.columns import is_true
from spendlens.functions.measures import zero_if_null
from spendlens.llm.columns import document_key, encode_utf8
from spendlens.llm.words import row_chunks, run_starts, text_chunks
from spendlens.scaling.lineage import pin, checkpoint_and_release

MAX_BROADCAST_KEYS = 1 << 20

_TALLY_KEYS = 1 << 20


class Keys(NamedTuple):
    """A flat array of 64-bit keys for a batch of texts, and the number of keys per text."""

    keys: np.ndarray
    counts: np.ndarray


KeyExtractor = Callable[[Sequence[bytes]], Keys]


def count_keys(
    docs: DataFrame, training_filter: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count each ``key`` in all texts (``seen``) and in the training texts (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names, pending = ["key", "seen", "trained"], []
        for chunk in row_chunks(batches):
            keys, counts = extract_keys(chunk["text"].to_pylist())
            training_mask = np.repeat(chunk["trains"].to_pylist(), counts)
            for is_train in (False, True):
                unique_keys, freqs = np.unique(
                    keys[training_mask == is_train], return_counts=True
                )
                pending.append(np.array([unique_keys, freqs, freqs * is_train]))
            if sum(part.shape[1] for part in pending) > 1.5 * _TALLY_KEYS:
                pending = [_sum_by_key(pending)]
                if pending[0].shape[1] > _TALLY_KEYS:
                    yield pa.record_batch(list(pending.pop()), column_names)
        if pending:
            yield pa.record_batch(list(_sum_by_key(pending)), column_names)

    texts = docs.select(
        encode_utf8().alias("text"), is_true(training_filter).alias("trains")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "key bigint, seen bigint, trained bigint"
    )
    totals = [F.sum(name).alias(name) for name in ("seen", "trained")]
    return checkpoint_and_release(
        partial_counts.repartition("key").groupBy("key").agg(*totals)
    )


def sum_over_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    max_broadcast_keys: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``n_keys`` and the sum of each ``table`` value column.

    ``table`` has a ``key``, its frequency ``seen`` and value columns of type double. The most
    frequent keys are broadcast and only the remaining keys are joined, which avoids join skew.
    """
    value_cols = [name for name in table.columns if name not in ("key", "seen")]
    frequent = (
        table.where(_is_frequent(table, max_broadcast_keys)).drop("seen").toArrow()
    )
    # Append a column of zeros so that a missing key (index -1) contributes nothing to the sums.
    values = np.array([np.append(frequent[name].to_numpy(), 0) for name in value_cols])
    index = pd.Index(frequent["key"].to_numpy())
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast((index, values))
    fields = {"n_keys": "bigint", "rare": "array<bigint>"} | dict.fromkeys(
        value_cols, "double"
    )

    @arrow_udf(", ".join(map(" ".join, fields.items())))
    def sum_broadcast_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, values = broadcast_lookup.value
        for keys, counts in map(extract_keys, text_chunks(batches)):
            positions, offsets = index.get_indexer(keys), np.append(
                0, np.cumsum(counts)
            )
            missing = np.flatnonzero(positions < 0)
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), keys[missing]
            )
            sums = [
                np.add.reduceat(column[positions], offsets[:-1]) for column in values
            ]
            yield pa.StructArray.from_arrays([counts, rare_keys, *sums], list(fields))

    partial_sums = docs.select(
        document_key(), sum_broadcast_values(encode_utf8()).alias("sums")
    ).select("document", "sums.*")
    rows = pin(partial_sums.withColumn("serial", monotonically_increasing_id()))
    rare_values = rows.select("serial", explode("rare").alias("key")).join(table, "key")
    rare_sums = rare_values.groupBy("serial").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = [
        (col(name) + zero_if_null(f"rare_{name}")).alias(name) for name in value_cols
    ]
    return rows.join(rare_sums, "serial", "left").select("document", "n_keys", *totals)


def _is_frequent(table: DataFrame, max_keys: int) -> Column:
    """Return a predicate on ``seen`` matching at most ``max_keys`` of the most frequent keys."""
    frequency_bin = floor(4 * log2("seen"))
    n_keys = 0
    for level, count in sorted(
        table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        n_keys += count
        if n_keys > max_keys:
            return frequency_bin > level
    return lit(True)


def _sum_by_key(partial_counts: list[np.ndarray]) -> np.ndarray:
    merged = np.concatenate(partial_counts, axis=1)
    merged = merged.take(np.argsort(merged[0]), axis=1)
    key_starts = run_starts(merged[0])
    return np.vstack(
        [merged[0, key_starts], np.add.reduceat(merged[1:], key_starts, axis=1)]
    )
