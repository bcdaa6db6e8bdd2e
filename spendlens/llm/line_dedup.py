"""Deduplicate runs of lines across a corpus using only DataFrame functions.

Lines are split on line feeds and compared exactly. A window is any run of ``window`` consecutive
lines that are not all blank. Its first occurrence, ordered by document id and then position, is
kept. Every line covered by a later occurrence is removed, even within the same document.

Null texts and texts with fewer lines than a window are unchanged. Rows with a null id sort last.
Rows with the same id and text are treated as one document and get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from spendlens.functions.columns import evaluate_once
from spendlens.llm.columns import document_key, pack_rows
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin

WINDOW_LINES = 3


def line_windows(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return each window's ``document``, zero-based start ``line`` and two 64-bit hash halves."""
    if window < 1:
        raise ValueError("a window has at least one line")
    keyed = docs.select(document_key(), "text")
    with_lines = keyed.select(
        "document", evaluate_once(_split_lines(col("text"))).alias("lines")
    )
    start_line = explode(sequence(lit(0), size("lines") - window)).alias("line")
    window_text = array_join(F.slice("lines", col("line") + 1, window), "\n")
    windows = (
        with_lines.where(size("lines") >= window)
        .select("document", "lines", start_line)
        .select("document", "line", evaluate_once(window_text).alias("lines"))
        .where(col("lines").rlike(r"\S"))
    )
    hash_cols = [xxhash64(lit(half), "lines").alias(half) for half in ("high", "low")]
    return windows.select("document", "line", *hash_cols)


def find_repeated_line_ranges(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return the merged ``[start, end)`` line ``ranges`` to remove per affected ``document``."""
    windows = pin(line_windows(docs, window))
    position = struct("document", "line")
    window_counts = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), count("*").alias("occurrences")
    )
    repeated = lookup_join(
        windows, window_counts.where("occurrences > 1"), ["high", "low"]
    )
    duplicates = repeated.where(position != col("first"))
    starts = duplicates.groupBy("document").agg(
        sort_array(collect_set("line")).alias("starts")
    )

    def find_boundary_starts(offset: int) -> Column:
        def is_boundary(start: Column, i: Column) -> Column:
            return coalesce(
                F.abs(get("starts", i + offset) - start) > window, lit(True)
            )

        return F.filter("starts", is_boundary)

    def build_range(first_start: Column, last_start: Column) -> Column:
        return struct(first_start.alias("start"), (last_start + window).alias("end"))

    ranges = zip_with(find_boundary_starts(-1), find_boundary_starts(1), build_range)
    return starts.select("document", ranges.alias("ranges"))


def line_dedup_report(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_removed_lines`` and deduplicated ``text``."""
    cleaned = _with_kept_lines(docs.select("doc_id", "text"), window)
    n_lines, n_kept = (coalesce(array_size(name), lit(0)) for name in ("lines", "kept"))
    return cleaned.select(
        "document.doc_id",
        n_lines.cast("bigint").alias("n_lines"),
        (n_lines - n_kept).cast("bigint").alias("n_removed_lines"),
        array_join("kept", "\n").alias("text"),
    )


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove repeated runs of lines from ``text``, dropping documents with no lines left."""
    cleaned = _with_kept_lines(docs, window).where(~array_size("kept").eqNullSafe(0))
    row = col("row").withField("text", array_join("kept", "\n"))
    return cleaned.select(row.alias("row")).select("row.*")


def _with_kept_lines(docs: DataFrame, window: int) -> DataFrame:
    with_ranges = lookup_join(
        pack_rows(docs), find_repeated_line_ranges(docs, window), ["document"], "left"
    )
    with_lines = with_ranges.select(
        "*", evaluate_once(_split_lines(col("row.text"))).alias("lines")
    )
    kept_slices = zip_with(
        array_prepend("ranges.end", 0),
        array_append("ranges.start", size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    return with_lines.select(
        "*", evaluate_once(coalesce(flatten(kept_slices), "lines")).alias("kept")
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")
