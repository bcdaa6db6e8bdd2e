"""Compact window generation, interval join and exact verification. Runs inside executor tasks.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (2023). A text's tokens (here, word shingles) are hashed and a Cartesian
tree is built over the hashes. A node ``(left, centre, right)`` represents all subsequences within
``[left, right)`` that contain ``centre``, which all share that token as their min-hash. A text of
n tokens has only about 2n/t nodes of width t or more.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from spendlens.llm.words import Words, mix

_LOW_BITS = (1 << 32) - 1
# Break ties between equal hashes by hashed position, so the tree stays shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


class Match(NamedTuple):
    """A token span ``[start, end)`` of a text and the similar span of its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


@dataclass(frozen=True)
class PassageSearch:
    """Near-duplicate passage search, with its match thresholds and min-hash settings.

    With 4 ``votes`` out of 8 ``hashes``, a subsequence with similarity 0.8 becomes a candidate with
    99% probability, and an exact duplicate always does.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = 5
    hashes: int = 8
    votes: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "a shingle must fit in a passage, and the votes in the hashes"
            )

    @property
    def min_tokens(self) -> int:
        """The minimum passage length in shingles."""
        return self.min_words - self.shingle_words + 1

    def windows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the compact windows of a batch of documents, with each min-hash as ``key``.

        A window's minimum-length passages start at byte offsets ``first`` through ``last``, and
        ``end`` is the exclusive end offset of the last passage.
        """
        words = Words(batch["text"].to_pylist())
        tokens = words.ngrams(self.shingle_words)
        ends = words.bounds[1:] - self.shingle_words + 1
        windows_per_seed = []
        for seed in range(1, self.hashes + 1):
            hashes = mix(tokens + seed)
            left, centre, right = cartesian_nodes(
                hashes, words.bounds[:-1], ends, self.min_tokens
            )
            first = np.maximum(left, centre - self.min_tokens + 1)
            last = np.minimum(centre, right - self.min_tokens)
            windows_per_seed.append([hashes[centre].view(np.int64), first, last])
        windows = np.concatenate(windows_per_seed, axis=1)
        key, first, last = windows[:, np.argsort(windows[1], kind="stable")]
        return pa.record_batch(
            {
                "key": key,
                "doc_id": batch["doc_id"].take(words.rows[first]),
                "first": words.start_in_text(first).astype(np.int32),
                "last": words.start_in_text(last).astype(np.int32),
                "end": words.end_in_text(last + self.min_words - 1).astype(np.int32),
            }
        )

    def join_intervals(self, windows: pd.DataFrame) -> pd.DataFrame:
        """Keep windows where at least ``votes`` overlap and merge them into spans per source.

        Each window has its document index in ``row`` and the location of an earlier window with the
        same key. Windows from one hash function are disjoint, so overlapping windows always come
        from different hash functions.
        """
        first, last = (
            windows["row"].to_numpy() << 32 | windows[col] for col in ("first", "last")
        )
        starts, ends = np.sort(first), np.sort(last)
        overlap_counts = np.searchsorted(starts, starts, "right") - np.searchsorted(
            ends, starts
        )
        hits = starts[overlap_counts >= self.votes]
        has_hit = np.searchsorted(hits, first) < np.searchsorted(hits, last, "right")

        candidates = windows[has_hit].sort_values(
            ["row", "source_id", "first", "end", "source_first"]
        )
        doc_pairs = candidates[["row", "source_id"]]
        previous = candidates.shift(fill_value=-1)
        overlaps_previous = (
            (doc_pairs == previous[doc_pairs.columns]).all(axis=1)
            & (candidates["first"] < previous["end"])
            & (candidates["source_first"] < previous["source_end"])
            & (candidates["source_end"] > previous["source_first"])
        )
        min_aggs = dict.fromkeys(["row", "source_id", "first", "source_first"], "min")
        max_aggs = dict.fromkeys(["end", "source_end"], "max")
        return candidates.groupby((~overlaps_previous).cumsum()).agg(
            min_aggs | max_aggs
        )

    def matches(self, tokens: np.ndarray, source_tokens: np.ndarray) -> Iterator[Match]:
        """Yield passages that meet the length and Jaccard thresholds against a source passage."""
        codes, vocab = pd.factorize(np.concatenate([tokens, source_tokens]))
        target = codes[: len(tokens)]
        source = codes[len(tokens) :]

        def to_mask(token_codes: np.ndarray) -> np.ndarray:
            return np.bincount(token_codes, minlength=len(vocab)) > 0

        def verify_span(start: int, end: int) -> Match | None:
            if end - start < self.min_tokens:
                return None
            mask = to_mask(target[start:end])
            source_start, source_end = _find_densest_range(
                np.flatnonzero(mask[source]), end - start
            )
            source_mask = to_mask(source[source_start:source_end])
            similarity = np.count_nonzero(mask & source_mask) / np.count_nonzero(
                mask | source_mask
            )
            if (
                min(similarity, (source_end - source_start) / self.min_tokens)
                < self.similarity
            ):
                return None
            return Match(start, end, source_start, source_end, similarity)

        run_bounds = np.flatnonzero(
            np.diff(to_mask(source)[target], prepend=False, append=False)
        )
        for chain in self._chains(run_bounds.reshape(-1, 2).tolist()):
            if chain_match := verify_span(chain[0][0], chain[-1][1]):
                yield chain_match
            elif len(chain) > 1:
                yield from filter(None, (verify_span(*run) for run in chain))

    def _chains(self, runs: list[list[int]]) -> Iterator[list[list[int]]]:
        """Chain runs of shared tokens, splitting when a gap drops similarity below the threshold."""
        chain, n_shared = [], 0
        for start, end in runs:
            n_shared += end - start
            if chain and n_shared < self.similarity * (
                2 * (end - chain[0][0]) - n_shared
            ):
                yield chain
                chain, n_shared = [], end - start
            chain.append([start, end])
        if chain:
            yield chain


def cartesian_nodes(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, min_width: int
) -> np.ndarray:
    """Return left, centre and right rows for the Cartesian tree nodes at least ``min_width`` wide.

    There is one tree per range ``hashes[left:right]``. All trees are built together, level by
    level, by splitting each range at its minimum hash.
    """
    positions = np.arange(len(hashes)) - np.repeat(
        lefts, np.diff(lefts, append=len(hashes))
    )
    tie_breakers = positions.view(np.uint64) * _HASH_MULTIPLIER & _LOW_BITS
    ranks = np.append(hashes >> 32 << 32 | tie_breakers, np.uint64(0))
    offsets = lefts
    nodes = [np.empty((3, 0), dtype=np.int64)]
    while (is_wide := rights - lefts >= min_width).any():
        offsets = offsets[is_wide]
        lefts = lefts[is_wide]
        rights = rights[is_wide]
        min_ranks = np.minimum.reduceat(ranks, _interleave(lefts, rights))[::2]
        centres = offsets + (min_ranks * _HASH_MULTIPLIER_INVERSE & _LOW_BITS).view(
            np.int64
        )
        nodes.append(np.array([lefts, centres, rights]))
        offsets = np.repeat(offsets, 2)
        lefts = _interleave(lefts, centres + 1)
        rights = _interleave(centres, rights)
    return np.concatenate(nodes, axis=1)


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.array([even, odd]).ravel("F")


def _find_densest_range(positions: np.ndarray, width: int) -> tuple[int, int]:
    """Return the first range of at most ``width`` covering the most of the sorted ``positions``."""
    end_indices = np.searchsorted(positions, positions + width)
    best = np.argmax(end_indices - np.arange(len(positions)))
    return positions[best], positions[end_indices[best] - 1] + 1
