"""A word unigram model with add-one smoothing: the baseline for the context-tree model.

Texts are tokenized on whitespace with A-Z lowercased, and an end-of-text token is appended. A null
or empty text has only that token. Words are identified by 64-bit hashes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, log10

from spendlens.functions.measures import total
from spendlens.llm.key_tables import MAX_BROADCAST_KEYS, Keys, count_keys, sum_over_keys
from spendlens.llm.words import Words

_END_OF_TEXT = 0


def unigram_scores(
    docs: DataFrame, train_filter: Column, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Train on the rows that match ``train_filter``, then score every row.

    Each output row has the ``document`` key, ``n_tokens``, the in-vocabulary token count
    (``n_known``), the corpus's ``train_tokens``, and the text's log10 probability (``base_score``).
    """
    counts = count_keys(docs, train_filter, _tokenize)
    is_known = col("trained") > 0
    train_tokens, vocab_size = counts.agg(total("trained"), count_if(is_known)).first()
    token_scores = counts.select(
        "key",
        "seen",
        is_known.cast("double").alias("known"),
        log10((col("trained") + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    return sum_over_keys(docs, _tokenize, token_scores, max_broadcast_keys).select(
        "document",
        col("n_keys").alias("n_tokens"),
        col("known").cast("bigint").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
    )


def _tokenize(texts: Sequence[bytes]) -> Keys:
    words = Words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return Keys(tokens, words.counts + 1)
