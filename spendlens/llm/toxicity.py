"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Scores depend only on the text. A null or empty text has no features and is scored by the intercept
alone, and a model trained on no labelled rows always scores 0. Training ignores rows without an id
or a label and counts duplicate rows once. An id with conflicting labels is treated as toxic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    lower,
    sequence,
    xxhash64,
)

from spendlens.functions.columns import ColumnOrName, column
from spendlens.llm.columns import doc_id, pack_rows, encode_utf8
from spendlens.llm.ftrl import FtrlParams, FtrlLearner, sigmoid
from spendlens.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    mix,
    row_chunks,
    run_starts,
    text_chunks,
)
from spendlens.scaling.joins import lookup_join
from spendlens.scaling.lineage import pin

MAX_TRAINING_DOCS = 20_000
THRESHOLD = 0.5
# The ids are split into five folds, and the first is held out for model evaluation.
HELD_OUT_FOLD = (5, 0)

# Half of the slots are reserved for words and stems, to avoid collisions with the many word pairs.
_HALF_BITS = 21
_INTERCEPT = 2 << _HALF_BITS
_WIDTH = _INTERCEPT + 1
_STEM_BYTES = 6
# Distance between the two words of a pair: 1 for bigrams, 2 for skip-grams.
_PAIR_DISTANCES = (1, 2)
# A feature saturates at this frequency, so a single occurrence has little effect in a long text.
_WORDS_PER_OCCURRENCE = 100
_PAIR_VALUE, _INTERCEPT_VALUE = 0.3, 3.0


class Features(NamedTuple):
    """A sparse matrix of texts by feature slots in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Its non-zero ``weights`` (``slot``, ``weight``) can be saved as a table."""

    weights: DataFrame

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the text is toxic."""
        # Safe to collect: there is at most one row per slot, regardless of corpus size.
        table = self.weights.toArrow()
        if not table.num_rows:
            return lit(0.0)
        sparse_weights = table["slot"].to_numpy(), table["weight"].to_numpy()
        broadcast_weights = self.weights.sparkSession.sparkContext.broadcast(
            sparse_weights
        )

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(_WIDTH, dtype=np.float32)
            np.put(weights, *broadcast_weights.value)
            for texts in text_chunks(batches):
                rows, slots, values = extract_hashed_features(texts)
                yield pa.array(sigmoid(np.bincount(rows, weights[slots] * values)))

        return toxicity(_lowercase_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    epochs: int = 5,
    params: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``toxic``) and the full text of those documents.

    FTRL is sequential, so a single task streams the examples. The training set is capped at a
    deterministic, uniform sample of ``max_training_docs`` labelled documents, shuffled each epoch.
    """
    is_toxic = F.max(col("toxic").cast("boolean")).alias("label")
    doc_labels = labels.groupBy(doc_id()).agg(is_toxic).dropna()
    matched_labels = doc_labels.join(docs.select(doc_id()).distinct(), "doc_id")
    sample = matched_labels.orderBy(xxhash64("doc_id")).limit(max_training_docs)
    examples = (
        lookup_join(docs.select(doc_id(), "text"), sample, ["doc_id"])
        .groupBy("doc_id", "label")
        .agg(F.max(_lowercase_utf8("text")).alias("text"))
        .repartition(1)
        .withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .sortWithinPartitions("epoch", xxhash64("epoch", "text"), "label")
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FtrlLearner(_WIDTH, params)
        for chunk in row_chunks(batches):
            rows, slots, values = extract_hashed_features(chunk["text"].to_pylist())
            bounds = pairwise([*run_starts(rows), len(rows)])
            for (start, end), label in zip(bounds, chunk["label"].to_pylist()):
                learner.learn(slots[start:end], values[start:end], label)
        yield pa.record_batch(list(learner.sparse_weights()), ["slot", "weight"])

    return ToxicityModel(pin(examples.mapInArrow(train, "slot bigint, weight double")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the documents that score below the threshold."""
    return pack_rows(docs).where(model.score("row.text") < threshold).select("row.*")


def extract_hashed_features(texts: Sequence[bytes]) -> Features:
    """Extract each text's hashed word, stem, bigram and skip-gram features, plus the intercept."""
    words = Words(texts, NOT_ALPHANUMERIC)
    is_long = words.ends - words.starts > _STEM_BYTES
    packed_indices = [
        np.arange(len(texts)) << 32 | _INTERCEPT,
        words.rows << 32 | _hash_to_slot(words.hashes),
        (words.rows << 32 | _hash_to_slot(words.stems(_STEM_BYTES)))[is_long],
    ]
    for distance in _PAIR_DISTANCES:
        starts = np.flatnonzero(words.remaining > distance)
        pair_hashes = mix(
            words.hashes[starts] * (2 * distance + 1) + words.hashes[starts + distance]
        )
        packed_indices.append(
            words.rows[starts] << 32 | 1 << _HALF_BITS | _hash_to_slot(pair_hashes)
        )

    occurrences = np.sort(np.concatenate(packed_indices))
    starts = run_starts(occurrences)
    rows = occurrences[starts] >> 32
    slots = occurrences[starts] & 0xFFFFFFFF
    scale = _WORDS_PER_OCCURRENCE / np.maximum(words.counts, 1)
    values = np.minimum(np.diff(starts, append=len(occurrences)) * scale[rows], 1)
    values[slots >= 1 << _HALF_BITS] *= _PAIR_VALUE
    values[slots == _INTERCEPT] = _INTERCEPT_VALUE
    return Features(rows, slots, values)


def _hash_to_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HALF_BITS)).view(np.int64)


def _lowercase_utf8(text: ColumnOrName) -> Column:
    return encode_utf8(lower(column(text)))
