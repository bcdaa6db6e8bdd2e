"""Classify whether a description belongs to a filter, using analysts' verdicts as labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    length,
    levenshtein,
    lit,
    regexp_extract,
    replace,
    sort_array,
    transform,
    upper,
    when,
)

from spendlens.functions.text import distinct_words, first_token
from spendlens.learning.classifier import train_classifier, with_probability

FEATURES = 1 << 15


def train_verdicts(reviews: DataFrame, path: str, num_features: int = FEATURES) -> int:
    """Fit and save a model on labelled reviews and return the iteration count."""
    examples = _with_tokens(reviews).withColumnRenamed("belongs", "label")
    return train_classifier(examples, path, penalty=1.0, features=num_features)


def score_verdicts(reviews: DataFrame, path: str) -> DataFrame:
    """Add the saved model's match probability as ``score`` and its class as ``predicted``."""
    scored = with_probability(_with_tokens(reviews), path, "score")
    return scored.withColumn("predicted", col("score") >= 0.5)


def _with_tokens(reviews: DataFrame) -> DataFrame:
    """Add ``tokens``: each word alone and prefixed by filter type (e.g. ``_ONLINE``) or filter id.

    The filter's own brand is masked, so patterns of similar names and misspellings learned on a
    heavily reviewed filter generalise to filters with few verdicts.
    """
    brand = col("_brand")

    def mask_brand(word: Column) -> Column:
        is_fuzzy_match = levenshtein(word, brand, 2) > 0
        return (
            when(word.contains(brand), replace(word, brand, lit("<brand>")))
            .when(is_fuzzy_match, "<nearly brand>")
            .when((length(word) > 3) & brand.contains(word), "<part of brand>")
            .otherwise(word)
        )

    def prefix_words(prefix: Column) -> Column:
        return transform("_words", lambda word: concat(prefix, lit(":"), word))

    filter_type = regexp_extract("filter_id", "_.*", 0)
    tokens = sort_array(
        concat("_words", prefix_words(filter_type), prefix_words(col("filter_id")))
    )
    return (
        reviews.withColumn("_brand", upper(first_token("filter_id")))
        .withColumn(
            "_words", array_append(transform(distinct_words(3), mask_brand), "<any>")
        )
        .select(*reviews.columns, tokens.alias("tokens"))
    )
