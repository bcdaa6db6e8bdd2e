"""Byte-level BPE encoding and decoding.

Null or empty text encodes to no ids, and a null or empty id list decodes to an empty string. Rows
are processed independently, without truncation or deduplication. There are no special tokens.
Invalid UTF-8 bytes are replaced with U+FFFD.
"""

import base64
import os
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size

from spendlens.functions.columns import ColumnOrName, column
from spendlens.llm.bpe_split import pretokenize
from spendlens.llm.bpe_transducer import MergeTransducer
from spendlens.llm.columns import doc_id, list_sha256, sha256, encode_utf8
from spendlens.llm.utf8_stream import Utf8Stream
from spendlens.llm.words import text_chunks

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_PIECE_CACHE_SIZE = 250_000
_MAX_CACHED_PIECE_LENGTH = 32
_IDS_PER_CHUNK = 1024


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, defaulting to the one in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    lines = [line.split() for line in file.read_bytes().splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Column functions for one vocabulary, which is broadcast once."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        self._shared = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text as token ids."""
        broadcast = self._shared

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_get_codec(broadcast).encode, text_chunks(batches))

        return encode(encode_utf8(text))

    def decode(self, ids: ColumnOrName = "ids") -> Column:
        """Decode token ids to text. Null or unknown ids decode to U+FFFD."""
        broadcast = self._shared

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_get_codec(broadcast).decode, batches)

        return decode(column(ids))

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""
        broadcast = self._shared

        @arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(_get_codec(broadcast).encode, text_chunks(batches)):
                decoded = _get_codec(broadcast).decode(ids)
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return round_trip(encode_utf8(text))


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus columns for validating another run.

    These are ``n_tokens`` and SHA-256 checksums of the comma-joined ids and of the decoded text.
    """
    return docs.select(doc_id(), tokenizer.round_trip().alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        list_sha256(col("trip.ids")).alias("ids_sha256"),
        sha256(col("trip.decoded")).alias("decoded_sha256"),
        "trip.ids",
    )


class Codec:
    """Per-worker BPE encoder and decoder."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._pieces = _PieceCache(MergeTransducer(ranks))
        self._spellings = _TokenBytesLookup(
            {rank: token for token, rank in ranks.items()}
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokenized = (pretokenize(text.decode(errors="replace")) for text in texts)
        packed = [
            b"".join(map(self._pieces.__getitem__, pieces)) for pieces in pretokenized
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        return pa.array(
            ["".join(self.decode_stream(_iter_id_chunks(ids))) for ids in id_lists],
            pa.string(),
        )

    def decode_stream(self, id_chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode incrementally, yielding the characters completed by each chunk of ids."""
        stream = Utf8Stream()
        for ids in id_chunks:
            yield stream.feed(b"".join(map(self._spellings.__getitem__, ids)))
        yield stream.close()


class _PieceCache(dict):
    """Cache of token ids for recent pieces, packed as 32-bit integers."""

    def __init__(self, transducer: MergeTransducer) -> None:
        super().__init__()
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._transducer.encode(piece.encode())).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class _TokenBytesLookup(dict):
    def __missing__(self, unknown_id: int | None) -> bytes:
        return "\N{REPLACEMENT CHARACTER}".encode()


def _iter_id_chunks(ids: pa.ListScalar) -> Iterator[list[int]]:
    for start in range(0, len(ids) if ids.is_valid else 0, _IDS_PER_CHUNK):
        yield ids.values[start : start + _IDS_PER_CHUNK].to_numpy(
            zero_copy_only=False
        ).tolist()


def _get_codec(broadcast: Broadcast) -> Codec:
    """Return the codec, cached on the worker's broadcast value so later tasks reuse its arcs."""
    if "codec" not in broadcast.value:
        broadcast.value["codec"] = Codec(broadcast.value["ranks"])
    return broadcast.value["codec"]
