"""Discover merchants in untagged debits that no existing tag or filter covers.

Tagged rows are used to identify boilerplate words: prefixes, channels and towns that occur with
many merchants. With those removed, an untagged description starts with its merchant's name.
Descriptions are clustered by that first word, after mapping rare spellings to a similar, much more
frequent one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    count_distinct,
    count_if,
    crc32,
    exists,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    split,
    struct,
    substring,
    when,
)

from spendlens.functions import matching
from spendlens.functions.columns import is_true, evaluate_once
from spendlens.functions.measures import sum_amount_or_zero, safe_divide, total
from spendlens.functions.rules import TagFilter
from spendlens.functions.text import clean_text, distinct_words, is_tagged
from spendlens.operators.capture import filter_by_types
from spendlens.operators.spellings import close_spellings, one_edit_links
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin

# A word is a merchant name if one merchant accounts for more than this share of its tagged rows.
_MIN_MERCHANT_NAME_SHARE = 0.6
_MIN_MERCHANT_NAME_ROWS = 3
# Mistagged rows alone leave an untagged merchant's words far below this share of tagged rows.
_MIN_TAGGED_SHARE = 0.1
_MIN_MERCHANTS = 3
# A spelling is a typo if a word one edit away is at least this many times as frequent.
_TYPO_FACTOR = 4
# Keywords that identify bank-generated entries.
_BANK_WORDS = (
    "ACCOUNT ATM BALANCE CASH CHECK DEPOSIT FEE INTEREST LOAN OVERDRAFT PAYROLL SAVINGS TRANSFER"
    " WIRE WITHDRAWAL"
).split()


def discover_merchants(
    prepared: DataFrame, filters: Sequence[TagFilter], min_transactions: int = 3
) -> DataFrame:
    """Cluster uncovered descriptions and return each with its assigned ``merchant``.

    A cluster is named after its first word plus the word that usually follows, if any. Recurring
    bank entries, such as transfers and fees, also form clusters and are flagged ``is_bank_entry``.
    """
    vocabulary = pin(_build_tagged_vocabulary(prepared))
    candidates = pin(
        _with_name_words(_get_uncovered_descriptions(prepared, filters), vocabulary)
    )
    clustered = lookup_join(
        candidates, _cluster_name_words(candidates, vocabulary), ["word"]
    )
    bigram_counts = clustered.groupBy("cluster", "sequel").agg(
        F.sum("transactions").alias("rows")
    )
    merchants = bigram_counts.groupBy("cluster").agg(
        F.max(struct("rows", "sequel")).alias("usual"),
        F.sum("rows").alias("merchant_transactions"),
    )
    suffix = when(
        2 * col("usual.rows") > col("merchant_transactions"), col("usual.sequel")
    )
    merchants = merchants.where(
        col("merchant_transactions") >= min_transactions
    ).select(
        "cluster",
        concat_ws(" ", "cluster", suffix).alias("merchant"),
        "merchant_transactions",
    )
    is_bank_entry = arrays_overlap(split("merchant", " "), lit(_BANK_WORDS))
    return (
        lookup_join(clustered, merchants, ["cluster"])
        .select(
            "merchant",
            "description",
            "transactions",
            "dollars",
            "merchant_transactions",
        )
        .withColumn("is_bank_entry", is_bank_entry)
    )


def evaluate_discovery(prepared: DataFrame, min_transactions: int = 3) -> DataFrame:
    """Evaluate discovery on a 10% holdout of tagged merchants by masking their tags.

    Returns one row. ``recall`` is the share of held-out debits in their merchant's largest cluster.
    ``purity`` is the share of clustered held-out debits from their cluster's dominant merchant.
    """
    tag = clean_text("primary_merchant_name")
    is_held_out = is_tagged() & (crc32(tag) % 10 == 0)
    masked_tag = when(~is_held_out, col("primary_merchant_name"))
    masked = prepared.withColumn("primary_merchant_name", masked_tag)
    discovered = discover_merchants(masked, [], min_transactions).select(
        "description", "merchant"
    )
    held_out = filter_by_types(prepared, ["debit"]).where(is_held_out)
    description_counts = held_out.groupBy("description", tag.alias("tag")).count()
    assignments = description_counts.join(discovered, "description", "left")
    contingency = pin(
        assignments.groupBy("tag", "merchant").agg(F.sum("count").alias("rows"))
    )

    def sum_max_counts(group_col: str) -> int:
        max_counts = (
            contingency.dropna().groupBy(group_col).agg(F.max("rows").alias("rows"))
        )
        return max_counts.agg(total("rows")).first()[0]

    clustered_count = total("rows", where=isnotnull("merchant"))
    return contingency.agg(
        count_distinct("tag").alias("hidden_merchants"),
        safe_divide(lit(sum_max_counts("tag")), total("rows")).alias("recall"),
        safe_divide(lit(sum_max_counts("merchant")), clustered_count).alias("purity"),
    )


def _words() -> Column:
    return distinct_words(3, letter=r"\p{L}")


def _get_uncovered_descriptions(
    prepared: DataFrame, filters: Sequence[TagFilter]
) -> DataFrame:
    def matches_either_rule(result: Column) -> Column:
        return is_true(result["old_rule"] | result["new_rule"])

    return (
        filter_by_types(prepared, ["debit"])
        .where(~is_tagged())
        .withColumn(
            "covered",
            evaluate_once(
                exists(matching.evaluate_all_filters(filters), matches_either_rule)
            ),
        )
        .where(~col("covered"))
        .groupBy("description")
        .agg(count("*").alias("transactions"), sum_amount_or_zero().alias("dollars"))
    )


def _build_tagged_vocabulary(prepared: DataFrame) -> DataFrame:
    """Return the words associated with tagged merchants, each flagged as a name or boilerplate.

    Tags are noisy, so appearing in a tagged row is not enough. A word is included if enough of its
    rows are tagged, or if it occurs with several merchants whose descriptions confirm the tag.
    """
    tag = when(is_tagged(), clean_text("primary_merchant_name")).alias("tag")
    tokenized = prepared.select("description", tag, _words().alias("words"))
    word_tag_counts = (
        tokenized.withColumn(
            "is_borne_out", contains("description", substring("tag", 1, 4))
        )
        .withColumn("word", explode("words"))
        .groupBy("word", "tag")
        .agg(count("*").alias("rows"), bool_or("is_borne_out").alias("is_borne_out"))
    )
    tagged_rows = when(isnotnull("tag"), col("rows"))
    top_count = F.max(tagged_rows)
    tagged_count = F.sum(tagged_rows)
    is_often_tagged = (tagged_count > 1) & (
        tagged_count >= _MIN_TAGGED_SHARE * F.sum("rows")
    )
    has_dominant_tag = (top_count > _MIN_MERCHANT_NAME_SHARE * tagged_count) & (
        top_count >= _MIN_MERCHANT_NAME_ROWS
    )
    is_name = bool_or(col("word") == col("tag")) | (is_often_tagged & has_dominant_tag)
    in_vocabulary = (
        is_name | is_often_tagged | (count_if("is_borne_out") >= _MIN_MERCHANTS)
    )
    flags = is_true(is_name).alias("is_known_name"), in_vocabulary.alias("belongs")
    return word_tag_counts.groupBy("word").agg(*flags).where("belongs").drop("belongs")


def _with_name_words(descriptions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each description's first non-boilerplate ``word`` and the next word as ``sequel``."""
    tokenized = descriptions.withColumn("words", _words())
    exploded = tokenized.select("*", posexplode("words").alias("place", "word"))
    exploded = exploded.withColumn("sequel", get("words", col("place") + 1)).drop(
        "words"
    )
    boilerplate = vocabulary.where(~col("is_known_name")).select("word")
    return (
        lookup_join(exploded, boilerplate, ["word"], "left_anti")
        .groupBy(*descriptions.columns)
        .agg(F.min(struct("place", "word", "sequel")).alias("first"))
        .select(*descriptions.columns, "first.word", "first.sequel")
    )


def _cluster_name_words(candidates: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Assign each name word a ``cluster``, excluding exact or fuzzy matches to tagged merchants."""
    words = pin(
        candidates.groupBy("word").agg(F.sum("transactions").alias("transactions"))
    )
    known_names = vocabulary.where("is_known_name").select(
        col("word").alias("merchant")
    )
    corrections = (
        one_edit_links(words)
        .where(col("common.transactions") >= _TYPO_FACTOR * col("variant.transactions"))
        .groupBy(col("variant.word").alias("word"))
        .agg(F.max("common")["word"].alias("meant"))
    )
    return (
        words.join(
            close_spellings(known_names, words, max_distance=1), "word", "left_anti"
        )
        .join(corrections, "word", "left")
        .select("word", coalesce("meant", "word").alias("cluster"))
    )
