"""Normalization of transaction descriptions and merchant tags for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
    upper,
    when,
)


def clean_text(text_col: str = "description") -> Column:
    """Trim and uppercase the text. Digits and punctuation are kept because rules depend on them."""
    return upper(trim(text_col))


def is_blank(text_col: str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return col(text_col).isNull() | (trim(text_col) == "")


def distinct_words(
    min_length: int, letter: str = "[A-Z]", text_col: str = "description"
) -> Column:
    """Extract the distinct words of at least ``min_length`` letters from the uppercased text."""
    words = regexp_extract_all(upper(text_col), lit(f"{letter}{{{min_length},}}"), 0)
    return array_distinct(words)


def stem(text_col: str = "description") -> Column:
    """Uppercase the text, collapse digits and other non-letters to single spaces, and trim."""
    return trim(regexp_replace(upper(text_col), "[^A-Z]+", " "))


def first_token(text_col: str, separator: str = "_") -> Column:
    """Return the text before the first separator, or the whole text if there is none."""
    return substring_index(text_col, separator, 1)


def is_tagged(tag_col: str = "primary_merchant_name") -> Column:
    """Check whether the provider's tag is neither null nor empty. Never returns null."""
    return col(tag_col).isNotNull() & (col(tag_col) != "")


def merchant_tag(tag_col: str = "primary_merchant_name") -> Column:
    """Return the uppercased, untrimmed tag as ``merchant``, or null for an untagged row."""
    return when(is_tagged(tag_col), upper(tag_col)).alias("merchant")
