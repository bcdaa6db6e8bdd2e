"""Byte-pair merges as a finite-state transducer from bytes to token ids.

A token sequence is the byte-pair encoding of its bytes if and only if the same holds for every
adjacent pair (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). A
nondeterministic transducer can therefore guess token boundaries and prune any hypothesis whose last
two tokens are not a valid pair. This module determinises that transducer lazily: a state is the set
of active hypotheses, and an arc emits their common token prefix.
"""

from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

Tokens = tuple[int, ...]
# Pending tokens that have not been emitted yet, and the bytes of the current partial token.
Hypothesis = tuple[Tokens, bytes]

_NO_RANK = 1 << 62
_INITIAL_STATE: tuple[Hypothesis, ...] = (((), b""),)


class MergeTransducer:
    """BPE encoder that follows one arc per byte and builds arcs lazily.

    A hypothesis is pruned once its partial token is not a prefix of any token, so a state has at
    most as many hypotheses as the longest token has bytes, and the lookahead depends on the
    vocabulary, not the text. The cache is cleared when it reaches ``max_arcs``, which bounds memory
    without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 300_000) -> None:
        if any(bytes([code]) not in ranks for code in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:n]: token[:n] for token in ranks for n in range(1, len(token))
        }
        # State ids are multiples of 256, so state + byte is a unique arc key.
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece. A piece in the vocabulary maps directly to its id, bypassing merges."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        state, ids, get_cached_arc = 0, [], self._arcs.get
        for byte in piece:
            state, emitted = get_cached_arc(state + byte) or self._build_arc(
                state, byte
            )
            ids += emitted
        pending, _ = self._states[state >> 8][-1]
        return [*ids, *pending]

    def _build_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        hypotheses = self._states[state >> 8]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._number(hypotheses)
        active, completed, next_byte = [], None, bytes([byte])
        for tokens, partial_token in hypotheses:
            extended = partial_token + next_byte
            if extended in self._beginnings:
                active.append((tokens, self._beginnings[extended]))
            if completed is None and extended in self._ranks:
                if self._fits((*tokens[-1:], self._ranks[extended])):
                    completed = (*tokens, self._ranks[extended])
        active.append((completed, b""))
        if emitted := commonprefix([tokens for tokens, _ in active]):
            active = [
                (tokens[len(emitted) :], partial_token)
                for tokens, partial_token in active
            ]
        arc = self._arcs[state + byte] = (self._number(tuple(active)), emitted)
        return arc

    def _fits(self, tokens: Tokens) -> bool:
        """Check whether merging the bytes of one or two tokens in rank order reproduces them."""
        if tokens not in self._fitting:
            token_bytes = [self._spellings[token] for token in tokens]
            parts = [bytes([byte]) for byte in b"".join(token_bytes)]
            while ranks := [
                self._ranks.get(a + b, _NO_RANK) for a, b in pairwise(parts)
            ]:
                index = ranks.index(min(ranks))
                if ranks[index] == _NO_RANK:
                    break
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._fitting[tokens] = parts == token_bytes
        return self._fitting[tokens]

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._states) << 8)
        if len(self._numbers) > len(self._states):
            self._states.append(hypotheses)
        return state_id

    def _forget(self) -> None:
        self._arcs.clear()
        self._states, self._numbers = [_INITIAL_STATE], {_INITIAL_STATE: 0}
        self._fitting: dict[Tokens, bool] = {}
