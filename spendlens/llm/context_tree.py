"""Score texts with a byte-level context-tree weighting (CTW) language model.

Based on Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties"
(1995). Each byte is modelled as eight binary decisions. Each decision has a tree of contexts of up
to ``depth`` preceding bytes, with a Krichevsky-Trofimov (KT) estimate at every node. A node's
weighted probability is the mean of its KT estimate and the product of its children's weighted
probabilities, so a prediction mixes all depths according to how well they fit the training data.

These probabilities depend only on counts, so training is an aggregation. The subtrees under each
two-byte context are independent and are weighted on the executors; at the default depth, each has
at most 256^3 leaves. Only the 65,280 possible nodes above them are collected to the driver.

Texts are encoded as UTF-8 with A-Z lowercased, followed by an end marker; a null or empty text
consists of the marker alone. Duplicate rows are each counted and scored. With no training data,
every byte costs eight bits.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from spendlens.llm.key_tables import MAX_BROADCAST_KEYS, Keys, count_keys, sum_over_keys
from spendlens.scaling.lineage import checkpoint_and_release

DEPTH = 4

# Never occurs in valid UTF-8. Used as the end marker and to pad the context before a text starts.
_MARK = b"\xff"
_SHARED_LEVELS = 2
_GRAMS_PER_BUCKET = 50_000


class Branches(NamedTuple):
    """Inputs to tree nodes from their children: ``counts`` of zeros and ones, and log probabilities.

    A node id encodes its context (most recent byte first), then a sentinel 1 bit followed by the
    current byte's bit prefix. Leaves have no children, so their ``log_probabilities`` is ``None``.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_probabilities: np.ndarray | None


class Mixture(NamedTuple):
    """Mixture coefficients: a bit's probability is ``offsets[bit] + scales * child_probability``."""

    offsets: np.ndarray
    scales: np.ndarray


def context_tree_scores(
    docs: DataFrame,
    train_filter: Column,
    depth: int = DEPTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and score every row.

    Returns each row's ``document`` key, the text's log10 probability as ``score``, and its code
    length as ``bits_per_byte``. The end marker counts as one byte.
    """
    if not _SHARED_LEVELS <= depth <= 6:
        raise ValueError("the depth must be from 2 to 6 bytes")
    extract_ngrams = partial(byte_grams, depth=depth)
    model = _compute_predictions(count_keys(docs, train_filter, extract_ngrams), depth)
    bits_per_byte = -col("score") / math.log10(2) / col("n_keys")
    scored_df = sum_over_keys(docs, extract_ngrams, model, max_broadcast_keys)
    return scored_df.select("document", "score", bits_per_byte.alias("bits_per_byte"))


def byte_grams(texts: Sequence[bytes], depth: int) -> Keys:
    """Encode each byte and end marker, together with its context, as a little-endian integer."""
    data = b"".join(_MARK * depth + text + _MARK for text in texts).lower() + bytes(7)
    int64_windows = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    counts = np.array([len(text) + 1 for text in texts])
    run_lengths = np.column_stack([counts, np.full(len(texts), depth)]).ravel()
    is_ngram = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    return Keys((int64_windows & (256 << 8 * depth) - 1)[is_ngram], counts)


def weight_levels(branches: Branches, n_levels: int) -> tuple[Branches, Mixture]:
    """Weight ``n_levels`` bottom-up. Return the parent branches and each input branch's mixture."""
    ancestor_idx = np.arange(len(branches.nodes))
    offsets = np.zeros((2, len(ancestor_idx)))
    scales = np.ones(len(ancestor_idx))
    for _ in range(n_levels):
        nodes, node_idx = np.unique(branches.nodes, return_inverse=True)
        counts = np.array(
            [np.bincount(node_idx, bit_counts) for bit_counts in branches.counts]
        )
        log_probs = _log_kt_estimate(counts)
        kt_weight = np.ones(len(nodes))
        if branches.log_probabilities is not None:
            log_total = np.logaddexp(
                log_probs, np.bincount(node_idx, branches.log_probabilities)
            )
            log_probs, kt_weight = log_total - math.log(2), np.exp(
                log_probs - log_total
            )
        ancestor_idx = node_idx[ancestor_idx]
        kt_term = kt_weight * (counts + 0.5) / (counts.sum(axis=0) + 1)
        child_weight = 1 - kt_weight[ancestor_idx]
        offsets = kt_term[:, ancestor_idx] + child_weight * offsets
        scales = child_weight * scales
        branches = Branches(nodes >> 16 << 8 | nodes & 255, counts, log_probs)
    return branches, Mixture(offsets, scales)


def _compute_predictions(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's ``score``: the log10 probability of its last byte given its context."""
    last_two_bytes = shiftright("key", 8 * (depth - _SHARED_LEVELS)).bitwiseAND(0xFFFF)
    n_buckets = counts.count() // _GRAMS_PER_BUCKET + 1
    bucket = pmod(xxhash64(last_two_bytes), lit(n_buckets))
    subtrees = (
        counts.withColumn("bucket", bucket)
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
    )
    top = _compute_top_mixture(subtrees, depth)

    def predict(ngrams: pa.Table) -> pa.Table:
        score = np.zeros(len(ngrams))
        row_idx = np.arange(len(ngrams))
        for bit_index in range(8):
            leaves, bits = _build_leaves(ngrams, depth, bit_index)
            _, mixture = weight_levels(leaves, depth + 1 - _SHARED_LEVELS)
            top_nodes = leaves.nodes >> 8 * depth << 8 | leaves.nodes & 255
            subtree_probs = mixture.offsets[bits, row_idx]
            score += np.log10(
                top.offsets[bits, top_nodes] + top.scales[top_nodes] * subtree_probs
            )
        return ngrams.select(["key", "seen"]).append_column("score", pa.array(score))

    return checkpoint_and_release(
        subtrees.applyInArrow(predict, "key bigint, seen bigint, score double")
    )


def _compute_top_mixture(subtrees: GroupedData, depth: int) -> Mixture:
    """Compute the mixture contributed by depths 1 and 0, indexed by depth-1 node id."""

    def compute_roots(ngrams: pa.Table) -> pa.Table:
        leaves_per_bit = (
            _build_leaves(ngrams, depth, bit_index)[0] for bit_index in range(8)
        )
        roots = [
            weight_levels(leaves, depth + 1 - _SHARED_LEVELS)[0]
            for leaves in leaves_per_bit
        ]
        nodes, (zeros, ones), log_probs = (
            np.concatenate(part, axis=-1) for part in zip(*roots)
        )
        return pa.table({"node": nodes, "zeros": zeros, "ones": ones, "log": log_probs})

    roots_df = subtrees.applyInArrow(
        compute_roots, "node bigint, zeros double, ones double, log double"
    )
    node_totals = roots_df.groupBy("node").sum("zeros", "ones", "log").toArrow()
    nodes, zeros, ones, log_probs = (
        column.to_numpy() for column in node_totals.columns
    )
    _, mixture = weight_levels(
        Branches(nodes, np.array([zeros, ones]), log_probs), _SHARED_LEVELS
    )
    by_node = Mixture(np.zeros((2, 1 << 16)), np.ones(1 << 16))
    by_node.offsets[:, nodes], by_node.scales[nodes] = mixture
    return by_node


def _build_leaves(
    ngrams: pa.Table, depth: int, bit_index: int
) -> tuple[Branches, np.ndarray]:
    """Return the leaves that predict one bit of each n-gram's last byte, and the observed bits."""
    byte, context = np.divmod(ngrams["key"].to_numpy(), 1 << 8 * depth)
    bit_prefix, bits = np.divmod((256 | byte) >> 7 - bit_index, 2)
    counts = np.array([1 - bits, bits]) * ngrams["trained"].to_numpy()
    return Branches(context << 8 | bit_prefix, counts, None), bits


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a sequence with the given counts of zeros and ones."""
    log_numerator = _log_gamma(counts + 0.5).sum(axis=0)
    return log_numerator - _log_gamma(counts.sum(axis=0) + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, index = np.unique(values, return_inverse=True)
    return np.array(list(map(math.lgamma, distinct)))[index].reshape(values.shape)
