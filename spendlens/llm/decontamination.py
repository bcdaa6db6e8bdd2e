"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark
item is split into sliding windows of ``window`` words; a shorter item forms a single window. The
windows are broadcast as a hash set, so the corpus is scanned without a shuffle. Each hash match is
then verified against the window's words.

Null or empty documents and items have no words. An item with a null id still causes contamination
but is omitted from ``item_ids``. Duplicate items count once; duplicate documents each get a row.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from spendlens.functions.columns import evaluate_once
from spendlens.llm.columns import (
    cut_byte_spans,
    doc_id,
    lower_ascii,
    empty_if_null,
    pack_rows,
    encode_utf8,
)
from spendlens.llm.words import NOT_ALPHANUMERIC, Words, text_chunks
from spendlens.scaling.lineage import pin

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 128 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTES_PER_INDEX_ENTRY = 250
# A run of matched words, as a byte range [start, end) and a word range [first_word, end_word).
_RUN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "first_word", "end_word"], pa.int32())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


class WindowIndex(NamedTuple):
    """An index of benchmark windows: hashes by word count, and item ids by window text."""

    hashes: dict[int, pd.Index]
    items: dict[bytes, list[str]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Report the benchmark overlap of each document.

    Returns ``doc_id``, ``n_words``, the matched word count ``n_hit``, sorted ``item_ids`` and the
    matched ``runs``. If the benchmark index would exceed ``max_index_bytes``, it is split into
    shards of about that size and the corpus is scanned once per shard.
    """
    scanned_df = _scan(
        docs.select(doc_id(), "text"), benchmark, window, max_index_bytes
    )
    n_hit = _count_covered_words(col("runs")).alias("n_hit")
    return scanned_df.select("row.doc_id", "n_words", n_hit, "item_ids", "runs")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the documents that contain no benchmark window."""
    scanned_df = _scan(docs, benchmark, window, max_index_bytes)
    return scanned_df.where(size("runs") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return all documents with every occurrence of a benchmark window removed from ``text``."""
    scanned_df = _scan(docs, benchmark, window, max_index_bytes)
    text = cut_byte_spans(col("row.text"), col("runs"))
    return scanned_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct pairs of ``window`` (space-joined words) and ``item_id``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    words = regexp_extract_all(lower_ascii(empty_if_null()), lit(_WORD_PATTERN), 0)
    items = benchmark.select(
        col("item_id").cast("string"), evaluate_once(words).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    non_empty_items = items.where(size("words") > 0)
    return non_empty_items.select(
        explode(windows).alias("window"), "item_id"
    ).distinct()


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, max_index_bytes: int
) -> DataFrame:
    windows = pin(item_windows(benchmark, window))
    index_bytes = windows.agg(
        F.sum(octet_length("window") + _BYTES_PER_INDEX_ENTRY)
    ).first()[0]
    n_shards = math.ceil((index_bytes or 1) / max_index_bytes)
    scanned_df = pack_rows(docs).select(
        "row", array().alias("runs"), array().alias("item_ids")
    )
    for shard_id in range(n_shards):
        shard = windows.where(
            pmod(xxhash64("window", "item_id"), lit(n_shards)) == shard_id
        )
        index = docs.sparkSession.sparkContext.broadcast(tuple(_build_index(shard)))
        shard_results = scanned_df.withColumn(
            "found", _search(index, encode_utf8("row.text"))
        )
        merged_cols = [
            sort_array(array_union(name, f"found.{name}")).alias(name)
            for name in ("runs", "item_ids")
        ]
        scanned_df = shard_results.select("row", "found.n_words", *merged_cols)
        if shard_id < n_shards - 1:
            scanned_df = pin(scanned_df)
            index.destroy()
    return scanned_df


def _build_index(windows: DataFrame) -> WindowIndex:
    grouped = windows.groupBy(encode_utf8("window").alias("window"))
    table = grouped.agg(collect_list("item_id").alias("item_ids")).toArrow()
    hashes: dict[int, list[np.ndarray]] = {}
    for words in map(Words, text_chunks(table["window"].chunks)):
        for length in set(words.counts.tolist()):
            starts = words.bounds[:-1][words.counts == length]
            hashes.setdefault(length, []).append(words.ngrams(length)[starts])
    return WindowIndex(
        {
            length: pd.Index(np.concatenate(parts)).unique()
            for length, parts in hashes.items()
        },
        dict(zip(table["window"].to_pylist(), table["item_ids"].to_pylist())),
    )


def _search(index: Broadcast, text: Column) -> Column:
    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            yield _search_chunk(
                WindowIndex(*index.value), Words(texts, NOT_ALPHANUMERIC)
            )

    return search(text)


def _search_chunk(index: WindowIndex, words: Words) -> pa.StructArray:
    is_hit = np.zeros(len(words.rows), dtype=bool)
    item_ids: list[set[str]] = [set() for _ in words.counts]
    for length, hashes in index.hashes.items():
        is_candidate = hashes.get_indexer(words.ngrams(length)) >= 0
        for first in np.flatnonzero(
            is_candidate & (words.remaining >= length)
        ).tolist():
            matched_ids = index.items.get(words.spelled(first, length))
            if matched_ids is not None:
                is_hit[first : first + length] = True
                item_ids[words.rows[first]].update(matched_ids)

    has_next = is_hit & np.roll(is_hit, -1) & (words.remaining > 1)
    starts = np.flatnonzero(is_hit & ~np.roll(has_next, 1))
    ends = np.flatnonzero(is_hit & ~has_next)
    runs: list[list[tuple]] = [[] for _ in words.counts]
    for first, last, row in zip(starts, ends, words.rows[starts]):
        byte_span = words.start_in_text(first), words.end_in_text(last)
        runs[row].append(
            (*byte_span, first - words.bounds[row], last + 1 - words.bounds[row])
        )
    return pa.array(
        list(zip(words.counts, runs, map(list, item_ids))), _SCAN_RESULT_TYPE
    )


def _count_covered_words(runs: Column) -> Column:
    """Count the words covered by sorted runs. Runs from different shards may overlap."""

    def merge_run(acc: Column, run: Column) -> Column:
        end = greatest(acc["end"], run["end_word"])
        n_new_words = end - greatest(acc["end"], run["first_word"])
        return struct((acc["words"] + n_new_words).alias("words"), end.alias("end"))

    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate(runs, initial, merge_run)["words"].cast("bigint")
