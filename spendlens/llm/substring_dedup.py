"""Find and remove passages that are exact or near duplicates of an earlier document's text.

1. Compute each text's compact windows under several hash functions (see ``compact_windows``).
2. Link each window whose min-hash also occurs in an earlier document to the earliest such window.
   A passage shared by millions of documents then costs one link per document, not one per pair.
3. Use an interval join to find candidate spans in which enough hashes collide at once.
4. Fetch the text of only those spans, and verify it against each linked document.
5. Run an exact search for unresolved text across all documents that share its min-hashes (see
   ``verbatim_runs``).

Every exact duplicate is therefore found, barring hash collisions. A near duplicate can be missed if
too few of its hashes collide, or if all its min-hashes first occur in documents that do not contain
it. In that case only its unedited spans of at least the minimum passage length are found.

Words are split on whitespace with A-Z lowercased, and "earlier" means a smaller id. Null, empty and
short texts have no passages. Rows with a null id are ignored. If rows share an id, only the maximum
text is searched, and all rows with that id and text get the same result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm.batches import with_small_arrow_batches
from spendlens.llm.columns import (
    cut_byte_spans,
    doc_id,
    document_key,
    pack_rows,
    encode_utf8,
)
from spendlens.llm.compact_windows import PassageSearch
from spendlens.llm.repeats import find_later_occurrences, deduplicate_by_key
from spendlens.llm.verbatim_runs import find_remaining_passages
from spendlens.llm.words import Words, chunk_slices, row_chunks
from spendlens.scaling.joins import Lookup, lookup_join
from spendlens.scaling.lineage import checkpoint_and_release
from spendlens.session import bind_to_session

_WINDOW_SCHEMA = "key bigint, doc_id bigint, first int, last int, end int"
_CANDIDATE_SPAN_SCHEMA = "doc_id bigint, source_id bigint, first int, source_first int, end int, source_end int"
_LINKS_PER_CHUNK = 1 << 17
_PASSAGE_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        **dict.fromkeys(
            ["start", "end", "source_start", "source_end", "n_words"], pa.int32()
        ),
        "similarity": pa.float64(),
        "verbatim": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def find_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per duplicate passage of a ``document`` and matching earlier ``source_id``.

    ``start``, ``end``, ``source_start`` and ``source_end`` are UTF-8 byte offsets. ``n_words`` is
    the passage length, and ``similarity`` is the Jaccard index of the two passages' shingles.
    """
    non_null_docs = with_small_arrow_batches(docs).select(doc_id(), "text").dropna()
    texts = deduplicate_by_key(non_null_docs, "doc_id", col("text"))
    windows = _find_duplicate_windows(texts, search)
    passages = _verify_candidates(
        texts, Lookup(_find_candidate_spans(windows, search)), search
    )
    resolved_spans = passages.select("doc_id", inline("verbatim"))
    remaining = find_remaining_passages(texts, windows, resolved_spans, search)
    return bind_to_session(
        docs.sparkSession, passages.drop("verbatim").unionByName(remaining)
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all documents with the given passages removed from their ``text``."""
    annotated = _with_passages(docs, passages)
    row = col("row").withField("text", cut_byte_spans(col("row.text"), col("passages")))
    return annotated.select(row.alias("row")).select("row.*")


def passage_report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Report how removal affects each row. ``shares_passage`` flags both sources and duplicates."""
    sources = (
        passages.select("source_document", lit(True))
        .distinct()
        .toDF("document", "copied")
    )
    annotated = _with_passages(docs.select("doc_id", "text"), passages)
    deduped_text = cut_byte_spans(col("row.text"), col("passages"))
    deduped = lookup_join(annotated, sources, ["document"], "left").withColumn(
        "text", deduped_text
    )
    removed_bytes = length(encode_utf8("row.text")) - length(encode_utf8("text"))
    return deduped.select(
        "document.doc_id",
        (isnotnull("copied") | (size("passages") > 0)).alias("shares_passage"),
        removed_bytes.cast("bigint").alias("n_removed_bytes"),
        sort_array(array_distinct("passages.source_id")).alias("source_ids"),
        "text",
    )


def _with_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    spans = sort_array(collect_list(struct("start", "end", "source_id")))
    by_document = passages.groupBy("document").agg(spans.alias("passages"))
    annotated = lookup_join(pack_rows(docs), by_document, ["document"], "left")
    return annotated.withColumn("passages", coalesce("passages", array()))


def _find_duplicate_windows(texts: DataFrame, search: PassageSearch) -> DataFrame:
    # Estimate used only for bucket sizing; assumes five bytes per word, including the space.
    estimated_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / 5
    estimated_windows = 2 * estimated_words / search.min_tokens * search.hashes
    encoded = texts.select("doc_id", encode_utf8().alias("text"))
    return find_later_occurrences(
        encoded, search.windows, _WINDOW_SCHEMA, estimated_windows
    )


def _find_candidate_spans(windows: DataFrame, search: PassageSearch) -> DataFrame:
    aliases = {"doc_id": "source_id", "first": "source_first", "end": "source_end"}
    source_cols = [
        col("earliest")[name].alias(alias) for name, alias in aliases.items()
    ]
    later_windows = windows.select("entry.*", *source_cols).where("doc_id > source_id")
    links = collect_list(struct("first", "last", "end", *aliases.values())).alias(
        "links"
    )

    def join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(
                batch["links"].value_lengths().to_numpy(), _LINKS_PER_CHUNK
            ):
                doc_ids, doc_links = batch[rows].columns
                links_pdf = pa.RecordBatch.from_struct_array(
                    doc_links.flatten()
                ).to_pandas()
                spans_pdf = search.join_intervals(
                    links_pdf.assign(row=doc_links.value_parent_indices())
                )
                result = pa.RecordBatch.from_pandas(spans_pdf, preserve_index=False)
                yield result.set_column(0, "doc_id", doc_ids.take(result["row"]))

    by_document = later_windows.repartition("doc_id").groupBy("doc_id").agg(links)
    candidates = by_document.mapInArrow(join_intervals, _CANDIDATE_SPAN_SCHEMA)
    return checkpoint_and_release(
        candidates.withColumn("stretch", monotonically_increasing_id())
    )


def _verify_candidates(
    texts: DataFrame, candidates: Lookup, search: PassageSearch
) -> DataFrame:
    def fetch_span_text(prefix: str, id_column: str) -> DataFrame:
        first = col(f"{prefix}first")
        end = col(f"{prefix}end")
        keyed = texts.select(
            col("doc_id").alias(id_column), document_key(), encode_utf8().alias("text")
        )
        return candidates.join(keyed, [id_column]).select(
            "stretch",
            first,
            col("document").alias(f"{prefix}document"),
            substring("text", first + 1, end - first).alias(f"{prefix}text"),
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches):
            rows = pa.array(
                list(_iter_passages(chunk, search)), pa.struct(_PASSAGE_SCHEMA)
            )
            result = pa.RecordBatch.from_struct_array(rows)
            for name in ("document", "source_document"):
                result = result.append_column(name, chunk[name].take(result["row"]))
            yield result

    pairs = fetch_span_text("", "doc_id").join(
        fetch_span_text("source_", "source_id"), "stretch"
    )
    schema = from_arrow_schema(_PASSAGE_SCHEMA)
    for name in ("document", "source_document"):
        schema.add(name, pairs.schema[name].dataType)
    id_cols = {
        "doc_id": col("document.doc_id"),
        "source_id": col("source_document.doc_id"),
    }
    return checkpoint_and_release(
        pairs.mapInArrow(verify_batches, schema).drop("row")
    ).withColumns(id_cols)


def _iter_passages(chunk: pa.RecordBatch, search: PassageSearch) -> Iterator[tuple]:
    target, source = (
        Words(chunk[name].to_pylist()) for name in ("text", "source_text")
    )
    shingles = zip(
        target.shingles(search.shingle_words), source.shingles(search.shingle_words)
    )
    runs = target.shingles(search.min_words)
    source_runs = source.shingles(search.min_words)

    def to_byte_span(
        words: Words, row: int, start: int, end: int, offset: pa.Scalar
    ) -> list[int]:
        first = words.bounds[row] + start
        last = words.bounds[row] + end + search.shingle_words - 2
        return [
            offset.as_py() + pos
            for pos in (words.start_in_text(first), words.end_in_text(last))
        ]

    def iter_verbatim_spans(row: int, start: int, end: int) -> Iterator[tuple]:
        in_source = np.isin(
            runs[row][start : end - search.min_tokens + 1], source_runs[row]
        )
        edges = start + np.flatnonzero(np.diff(in_source, prepend=False, append=False))
        for span in edges.reshape(-1, 2) + [0, search.min_tokens - 1]:
            yield tuple(to_byte_span(target, row, *span, chunk["first"][row]))

    for row, tokens in enumerate(shingles):
        for match in search.matches(*tokens):
            yield (
                row,
                *to_byte_span(target, row, match.start, match.end, chunk["first"][row]),
                *to_byte_span(source, row, *match[2:4], chunk["source_first"][row]),
                match.end - match.start + search.shingle_words - 1,
                match.similarity,
                list(iter_verbatim_spans(row, match.start, match.end)),
            )
