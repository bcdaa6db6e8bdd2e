"""Learn to predict the provider's merchant tags from descriptions.

The model is a decision list: a table of text features (``cue``), each with its most frequent
merchant and a confidence. A description is assigned the merchant of its highest-confidence feature.
Training is two aggregations and scoring is one join, so neither the vocabulary nor the set of
merchants has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from spendlens.functions.columns import evaluate_once
from spendlens.functions.text import clean_text
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin
from spendlens.scaling.partitions import ensure_min_partitions

# Applied to space-padded words to extract unigrams, bigrams, and five-letter prefixes and
# suffixes. Using both affixes lets one still match after a typo or truncation.
_FEATURE_PATTERNS = (r"(?=( \S+ ))", r"(?=( \S+ \S+ ))", r"( \S{5})", r"(\S{5} )")

# Pseudocount for other merchants, which prevents overconfidence in rare features.
_SMOOTHING = 2


def labelled_descriptions(txns: DataFrame) -> DataFrame:
    """Return ``txn_id``, the non-empty cleaned ``description`` and any cleaned tag as ``label``."""
    label = nullif(clean_text("primary_merchant_name"), lit(""))
    cleaned = txns.select(
        "txn_id", evaluate_once(clean_text()).alias("description"), label.alias("label")
    )
    return cleaned.where(col("description") != "")


def train_tagger(examples: DataFrame) -> DataFrame:
    """Train the ``(cue, merchant, confidence)`` model from ``(description, label, count)`` rows."""
    feature_label_counts = (
        examples.where(col("label").isNotNull())
        .groupBy(_normalise_description().alias("words"), "label")
        .agg(F.sum("count").alias("count"))
        .withColumn("cue", explode(_extract_features()))
        .groupBy("cue", "label")
        .agg(F.sum("count").alias("rows"))
    )
    feature_stats = feature_label_counts.groupBy("cue").agg(
        F.max(struct("rows", "label")).alias("best"), F.sum("rows").alias("rows")
    )
    confidence = col("best.rows") / (col("rows") + _SMOOTHING)
    return feature_stats.select(
        "cue", col("best.label").alias("merchant"), confidence.alias("confidence")
    )


def predict_merchants(descriptions: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_merchant`` and ``confidence`` to distinct rows with a description.

    Both are null only if the model is empty. Descriptions that differ only in their numbers are
    deduplicated for scoring.
    """
    normalised = pin(descriptions.withColumn("words", _normalise_description()))
    distinct_texts = ensure_min_partitions(pin(normalised.select("words").distinct()))
    best = F.max(struct("confidence", col("merchant").alias("predicted_merchant")))
    predictions = (
        lookup_join(
            distinct_texts.withColumn("cue", explode(_extract_features())),
            model,
            ["cue"],
        )
        .groupBy("words", "merchant")
        .agg(F.max("confidence").alias("confidence"))
        .groupBy("words")
        .agg(best.alias("best"))
    )
    return lookup_join(normalised, predictions, ["words"], "left").select(
        *descriptions.columns, "best.predicted_merchant", "best.confidence"
    )


def _normalise_description() -> Column:
    return regexp_replace(concat(lit(" "), "description", lit(" ")), r"\P{L}+", " ")


def _extract_features() -> Column:
    """Extract text features, plus an empty one as a fallback to the most frequent merchant."""
    matches = (
        regexp_extract_all("words", lit(pattern), 1) for pattern in _FEATURE_PATTERNS
    )
    return array_distinct(concat(array(lit("")), *matches))
