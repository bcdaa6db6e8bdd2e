"""Words and word n-grams of many texts at once, as 64-bit hashes. For use inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The bytes that end a word: ASCII white space, or all of ASCII but letters and digits.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Small enough that a chunk's working arrays stay in the processor's cache.
_CHUNK_BYTES = 1 << 19
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(sizes: np.ndarray, chunk_size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows whose sizes add up to about ``chunk_size``."""
    cuts = run_starts(np.cumsum(sizes, dtype=np.int64) // chunk_size).tolist()
    return (slice(*pair) for pair in pairwise([*cuts, len(sizes)]))


def text_chunks(batches: Iterable[pa.Array]) -> Iterator[list[bytes]]:
    """The texts of some batches, in order, a chunk at a time."""
    return (
        texts[rows].to_pylist()
        for texts in batches
        for rows in chunk_slices(_byte_lengths(texts))
    )


def row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of some batches, in order, a chunk of their ``text`` column at a time."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(_byte_lengths(batch["text"]))
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), dtype=bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


class Words:
    """The words of some UTF-8 texts, with A-Z in lower case, numbered through all the texts.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``rows[i]``, which has
    ``remaining[i]`` words from there on. Text ``t`` begins at ``data[offsets[t]]`` and has the
    words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).lower()
        lengths = np.array([len(text) for text in texts], dtype=np.int64)
        self.offsets = np.cumsum(lengths + 1) - lengths
        in_word = self.data.translate(
            bytes(code not in separators for code in range(256))
        )
        edges = np.flatnonzero(np.diff(np.frombuffer(in_word, dtype=bool))) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.bounds = np.append(
            np.searchsorted(self.starts, self.offsets), len(self.starts)
        )
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.starts)
        )
        self.hashes = self._hash_up_to(self.ends)

    def ngrams(self, length: int) -> np.ndarray:
        """For each word, the hash of ``length`` words from it on, or of all that its text has."""
        hashes = self.hashes.copy()
        for step in range(1, length):
            hashes *= _GOLDEN_RATIO_64
            hashes[:-step] += self.hashes[step:] * (self.remaining[:-step] > step)
        return mix(hashes)

    def shingles(self, length: int) -> list[np.ndarray]:
        """Each text's runs of ``length`` words. A shorter text has one, unless it has no words."""
        hashes = self.ngrams(length)
        starts = self.bounds[:-1]
        ends = starts + np.maximum(self.counts - length + 1, np.minimum(self.counts, 1))
        return [hashes[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def stems(self, length: int) -> np.ndarray:
        """For each word, the hash of its first ``length`` bytes, which its inflections share."""
        return self._hash_up_to(np.minimum(self.ends, self.starts + length))

    def spelled(self, first: int, length: int) -> bytes:
        """Consecutive words, joined by single spaces."""
        chosen = slice(first, first + length)
        spans = zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())
        return b" ".join([self.data[start:end] for start, end in spans])

    def start_in_text(self, words: np.ndarray | int) -> np.ndarray:
        """The byte at which each given word starts in its own text."""
        return self.starts[words] - self.offsets[self.rows[words]]

    def end_in_text(self, words: np.ndarray | int) -> np.ndarray:
        """The byte before which each given word ends in its own text."""
        return self.ends[words] - self.offsets[self.rows[words]]

    def _hash_up_to(self, ends: np.ndarray) -> np.ndarray:
        """Add up the hashes of each word's eight-byte pieces, each keyed by its place."""
        pieces = (ends - self.starts + 7) >> 3
        firsts = np.cumsum(pieces) - pieces
        places = np.repeat(self.starts - 8 * firsts, pieces) + 8 * np.arange(
            pieces.sum()
        )
        bytes_left = (np.repeat(ends, pieces) - places).view(np.uint64)
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        own_bytes = eights[places] << (64 - 8 * np.minimum(bytes_left, 8))
        return np.add.reduceat(mix(own_bytes + bytes_left * _GOLDEN_RATIO_64), firsts)


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()
