"""Column expressions shared by multiple operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    struct,
    substr,
    substring,
    translate,
    when,
    xxhash64,
)

from spendlens.functions.columns import ColumnOrName, column


def empty_if_null(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column(text), lit(""))


def encode_utf8(text: ColumnOrName = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return empty_if_null(text).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster, but equivalent only for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def list_sha256(values: Column) -> Column:
    """Return the SHA-256 of an array's values, cast to strings and joined by commas."""
    return sha256(array_join(values.cast("array<string>"), ","))


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build a ``document`` join and sort key that handles null or duplicate ids.

    It sorts by id, nulls last. Rows with the same id and the same text have the same key.
    """
    is_null_id = isnull("doc_id").alias("unnamed")
    fingerprint = xxhash64("text").alias("hash")
    return struct(is_null_id, doc_id(), fingerprint).alias("document")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct next to its ``document`` key to avoid name collisions."""
    return docs.select(struct("*").alias("row"), document_key())


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (
        crc32(encode_utf8(col("doc_id").cast("string"))) % num_folds == fold
    ) & isnotnull("doc_id")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each ``[start, end)`` span in the text, merging overlapping spans.

    Spans must be sorted by start. Offsets are in characters for strings and bytes for binary.
    """

    def merge(acc: Column, span: Column) -> Column:
        before = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        appended = when(
            span["start"] >= acc["end"], concat(acc["text"], before, replacement(span))
        )
        end = greatest(acc["end"], span["end"])
        return struct(coalesce(appended, acc["text"]).alias("text"), end.alias("end"))

    def finish(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial = struct(substring(text, 1, 0).alias("text"), lit(0).alias("end"))
    return when(size(spans) > 0, aggregate(spans, initial, merge, finish)).otherwise(
        text
    )


def cut_byte_spans(text: Column, spans: Column) -> Column:
    """Remove the given sorted UTF-8 byte spans from the text."""
    return replace_spans(text.cast("binary"), spans, lambda _: lit(b"")).cast("string")
