"""Tests that byte-level BPE matches tiktoken's token IDs and round-trips text."""

import hashlib
import random
import sys

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import queries
from spendlens.llm.bpe import Codec, Tokenizer, encode_documents, read_ranks
from spendlens.llm.bpe_split import SPLIT_PATTERN, pretokenize
from spendlens.llm.bpe_transducer import MergeTransducer
from spendlens.llm.utf8_stream import Utf8Stream
from tests.llm.corpus import documents, generate_text, stored
from tests.support import collect_sorted_rows

BYTE_RANKS = {bytes([code]): code for code in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


@settings(deadline=None, max_examples=300)
@given(
    text=st.text("ab eth'sll\n\t\r\x1c\x85\xa0　019²é日本語한🙂́!<|>\0\u088f\U00011de0")
)
def test_token_ids_match_tiktoken(codec, expected_ids, text):
    ids = codec.encode([text.encode()])
    assert ids.to_pylist() == [expected_ids(text)]
    assert codec.decode(ids).to_pylist() == [text]


@pytest.mark.parametrize("before", ["a", "1", "!"])
def test_pretokenize_matches_tiktoken_for_all_code_points(before):
    # With these ranks, a merge shows that a character shares a pre-token with the preceding one.
    merges = {before.encode() + byte: 256 + code for byte, code in BYTE_RANKS.items()}
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    text = "".join(
        f"\n{before}{chr(code)}" for code in code_points if chr(code) != before
    )
    ids = make_tiktoken_encoding(BYTE_RANKS | merges).encode_ordinary(text)
    shares_pretoken = [
        len(pretoken) > 1 for pretoken in pretokenize(text) if pretoken[0] == before
    ]
    assert bytes(shares_pretoken) == bytes(
        n > 255 for n in ids if n > 255 or n == ord(before)
    )


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_random_ranks_and_arc_eviction(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, start=256)}
    transducer = MergeTransducer(ranks, max_arcs=50)
    reference_encode = make_tiktoken_encoding(ranks).encode_ordinary
    for _ in range(100):
        pretoken = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert transducer.encode(pretoken.encode()) == reference_encode(pretoken)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        MergeTransducer({b"a": 0})


@given(
    st.lists(
        st.binary(max_size=3)
        | st.sampled_from([b"\xf0\x9f", b"\x99", b"\x82", b"\xc3"])
    )
)
def test_utf8_stream_handles_arbitrary_chunk_boundaries(chunks):
    stream = Utf8Stream()
    decoded = "".join(map(stream.feed, chunks)) + stream.close()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_character_on_its_final_byte():
    id_chunks = [[byte] for byte in "a🙂".encode()]
    assert list(Codec(BYTE_RANKS).decode_stream(id_chunks)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
    ]


def test_encodes_and_decodes_edge_case_rows(spark, ranks, expected_ids):
    long_text = generate_text(30_000, 1) + "a" * 20_000
    rows = [
        (None, "x y"),
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (4, long_text),
        (4, long_text),
    ]
    tokenizer = Tokenizer(spark, ranks)
    encoded_df = documents(spark, rows).select(
        "doc_id", tokenizer.encode().alias("ids")
    )
    expected = [(doc_id, expected_ids(text or ""), text or "") for doc_id, text in rows]
    assert (
        collect_sorted_rows(encoded_df.withColumn("text", tokenizer.decode()))
        == expected
    )
    encoded_docs_df = encode_documents(documents(spark, rows), tokenizer)
    assert collect_sorted_rows(encoded_docs_df, "doc_id", "ids") == [
        row[:2] for row in expected
    ]
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_decode_handles_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([97, None, 999, 98],)], "ids array<int>"
    )
    decoded_df = ids_df.select(Tokenizer(spark, BYTE_RANKS).decode())
    assert collect_sorted_rows(decoded_df) == [("",), ("",), ("a��b",)]


def test_round_trip_job_digests_match_tiktoken(spark, sample_dir, expected_ids):
    def make_expected_row(doc):
        ids = expected_ids(doc["text"])
        hash_inputs = (",".join(map(str, ids)), doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in hash_inputs),
        )

    expected = sorted(map(make_expected_row, stored(sample_dir, "documents")))
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == expected
