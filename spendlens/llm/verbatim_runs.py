"""Exact search for verbatim duplicates absent from the earliest documents with their min-hashes.

A run is a word n-gram of the minimum passage length. It is resolved once an exact match has been
found in an earlier document. All documents containing a run share its min-hash under every hash
function, so only a few runs need to be checked:

1. An unresolved run can be a duplicate only if all of its min-hashes occur in earlier documents.
2. A run can match one of those candidates only if all of its min-hashes are among theirs.
3. These runs are hashed in full, and each is linked to its earliest occurrence. That occurrence is
   never resolved and, unlike the earliest occurrence of a min-hash, always has the same words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm.columns import document_key, encode_utf8
from spendlens.llm.compact_windows import PassageSearch
from spendlens.llm.repeats import find_later_occurrences
from spendlens.llm.words import Words, chunk_slices
from spendlens.scaling.joins import Lookup, lookup_join
from spendlens.scaling.lineage import pin, checkpoint_and_release

_UNRESOLVED_WINDOW_SCHEMA = "key bigint, doc_id bigint, start int, end int"
_RUN_SCHEMA = "key bigint, doc_id bigint, word int, start int, end int"
_WINDOWS_PER_CHUNK = 1 << 17
_PASSAGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "source_id"], pa.int64()),
        **dict.fromkeys(
            ["start", "end", "source_start", "source_end", "n_words"], pa.int32()
        ),
    }
)


def find_remaining_passages(
    texts: DataFrame,
    windows: DataFrame,
    resolved_spans: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Find passages covering every unresolved run that also occurs in an earlier text.

    ``windows`` is the result of ``find_later_occurrences`` on the texts' compact windows.
    ``resolved_spans`` has a ``doc_id`` and a byte range (``start``, ``end``) in which all runs are
    resolved.
    """
    resolved = Lookup(_collect_spans(resolved_spans, "settled"))
    later_windows = windows.where("entry.doc_id > earliest.doc_id").select(
        "key", "entry.*"
    )
    keys = checkpoint_and_release(
        _find_unresolved_windows(later_windows, resolved, search)
        .select("key")
        .distinct()
    )
    matched = lookup_join(windows, keys, ["key"], "left_semi")
    occurrences = matched.select("key", "entry.*").union(
        matched.select("key", "earliest.*").distinct()
    )
    spans = checkpoint_and_release(
        _find_unresolved_windows(occurrences, resolved, search).drop("key").distinct()
    )

    candidate_texts = lookup_join(
        texts,
        resolved.join(_collect_spans(spans, "open"), ["doc_id"], "left"),
        ["doc_id"],
    )
    encoded = candidate_texts.select(
        "doc_id", encode_utf8().alias("text"), "open", "settled"
    )
    # Estimate used only for bucket sizing; assumes five bytes per word, including the space.
    estimated_runs = (spans.agg(F.sum(col("end") - col("start"))).first()[0] or 0) / 5
    runs = find_later_occurrences(
        encoded,
        lambda chunk: _find_unresolved_runs(chunk, search.min_words),
        _RUN_SCHEMA,
        estimated_runs,
    )
    passages = _runs_to_passages(runs, search.min_words).withColumn(
        "similarity", lit(1.0)
    )
    return _with_document_keys(passages, texts)


def _collect_spans(spans: DataFrame, output_col: str) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias(output_col)
    )


def _find_unresolved_windows(
    windows: DataFrame, resolved: Lookup, search: PassageSearch
) -> DataFrame:
    """Return the keys and enclosing spans of unresolved runs that have a window for every hash."""

    def sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["windows"].value_lengths().to_numpy()
            for rows in chunk_slices(sizes, _WINDOWS_PER_CHUNK):
                yield _sweep_windows(batch[rows], search.hashes)

    doc_windows = collect_list(struct("key", "first", "last", "end")).alias("windows")
    by_document = windows.repartition("doc_id").groupBy("doc_id").agg(doc_windows)
    candidates = by_document.where(size("windows") >= search.hashes)
    return resolved.join(candidates, ["doc_id"], "left").mapInArrow(
        sweep_batches, _UNRESOLVED_WINDOW_SCHEMA
    )


def _sweep_windows(chunk: pa.RecordBatch, n_hashes: int) -> pa.RecordBatch:
    first, last, end = (
        _pack_offsets(chunk["windows"], name) for name in ("first", "last", "end")
    )
    starts = np.sort(first)
    n_closed = np.searchsorted(np.sort(last), starts)
    # Windows that overlap at a start offset keep overlapping until the first of them ends.
    ends = np.sort(end)[n_closed]
    depths = np.searchsorted(starts, starts, "right") - n_closed
    is_unresolved = (depths >= n_hashes) & ~_within_spans(
        starts, ends, chunk["settled"]
    )
    starts = starts[is_unresolved]
    ends = ends[is_unresolved]

    is_span_start = starts >= np.append(0, ends)[:-1]
    next_start = np.searchsorted(starts, first)
    has_start = next_start < np.searchsorted(starts, last, "right")
    span_index = (np.cumsum(is_span_start) - 1)[next_start[has_start]]
    return pa.record_batch(
        {
            "key": chunk["windows"].flatten().field("key").filter(has_start),
            "doc_id": chunk["doc_id"].take(first[has_start] >> 32),
            "start": starts[is_span_start][span_index].astype(np.int32),
            "end": ends[np.roll(is_span_start, -1)][span_index].astype(np.int32),
        }
    )


def _find_unresolved_runs(chunk: pa.RecordBatch, run_length: int) -> pa.RecordBatch:
    words = Words(chunk["text"].to_pylist())
    first_word = np.flatnonzero(words.remaining >= run_length)
    rows = words.rows[first_word]
    start = words.start_in_text(first_word)
    end = words.end_in_text(first_word + run_length - 1)
    runs = pa.record_batch(
        {
            "key": words.ngrams(run_length)[first_word].view(np.int64),
            "doc_id": chunk["doc_id"].take(rows),
            "word": (first_word - words.bounds[rows]).astype(np.int32),
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }
    )
    offsets = rows << 32 | start, rows << 32 | end
    return runs.filter(
        _within_spans(*offsets, chunk["open"])
        & ~_within_spans(*offsets, chunk["settled"])
    )


def _pack_offsets(lists: pa.ListArray, field_name: str) -> np.ndarray:
    """Flatten a byte offset field, packing each element's row index into the high 32 bits."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows << 32 | lists.flatten().field(field_name).to_numpy()


def _within_spans(
    starts: np.ndarray, ends: np.ndarray, spans: pa.ListArray
) -> np.ndarray:
    """Check whether each range of packed offsets is contained in a single span of its row."""
    span_starts = _pack_offsets(spans, "start")
    order = np.argsort(span_starts)
    max_ends = np.maximum.accumulate(np.append(-1, _pack_offsets(spans, "end")[order]))
    return ends <= max_ends[np.searchsorted(span_starts[order], starts, "right")]


def _runs_to_passages(runs: DataFrame, run_length: int) -> DataFrame:
    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for links in batch["links"]
                for row in _merge_consecutive_runs(links.as_py(), run_length)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_PASSAGE_SCHEMA))
            )

    links = sort_array(collect_list(struct("entry", "earliest"))).alias("links")
    later_runs = runs.withColumn("doc_id", col("entry.doc_id")).where(
        "doc_id > earliest.doc_id"
    )
    by_document = later_runs.repartition("doc_id").groupBy("doc_id").agg(links)
    return checkpoint_and_release(
        by_document.mapInArrow(merge_runs, from_arrow_schema(_PASSAGE_SCHEMA))
    )


def _merge_consecutive_runs(links: list[dict], run_length: int) -> Iterator[tuple]:
    """Merge a text's consecutive runs as long as their sources form one contiguous range."""
    passages = []
    for link in links:
        run, source = link["entry"], link["earliest"]
        if passages:
            first, last, source_first, source_last = passages[-1]
            is_consecutive = (
                run["word"] == last["word"] + 1
                and source["doc_id"] == source_first["doc_id"]
            )
            if (
                is_consecutive
                and source_first["word"] <= source["word"] <= source_last["word"] + 1
            ):
                passages[-1] = (
                    first,
                    run,
                    source_first,
                    source if source["word"] > source_last["word"] else source_last,
                )
                continue
        passages.append((run, run, source, source))
    for first, last, source_first, source_last in passages:
        offsets = first["start"], last["end"], source_first["start"], source_last["end"]
        yield first["doc_id"], source_first["doc_id"], *offsets, last["word"] - first[
            "word"
        ] + run_length


def _with_document_keys(passages: DataFrame, texts: DataFrame) -> DataFrame:
    doc_ids = passages.select(
        explode(array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    keys = pin(
        lookup_join(texts, doc_ids, ["doc_id"], "left_semi").select(
            "doc_id", document_key()
        )
    )
    keyed = lookup_join(passages, keys, ["doc_id"])
    return pin(
        lookup_join(keyed, keys.toDF("source_id", "source_document"), ["source_id"])
    )
