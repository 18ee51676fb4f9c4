"""Tests for byte-level BPE, using tiktoken as a reference and encode/decode round trips."""

import itertools
import random
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm.bpe import Tokenizer, decode, encode
from tests.expected import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    prose,
    tiktoken_encoder,
    with_conflicting_columns,
)

BYTES = {bytes([byte]): byte for byte in range(256)}


def join_token_ids(tokenizer, *halves):
    return tokenizer.join(pa.array(halves, pa.list_(pa.int32()))).to_pylist()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def expected(tokenizer):
    return tiktoken_encoder(tokenizer)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.text("ab's'll \n\t\x1c\x85\xa0 ​1²٣é中😀́!")
    | st.text(st.characters(max_codepoint=0x7FF))
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected, text):
    assert tokenizer.encode(text).tolist() == expected(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


@pytest.mark.parametrize("seed", range(20))
def test_join_is_exact_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 7)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    tokenizer = Tokenizer(
        BYTES | {token: 256 + rank for rank, token in enumerate(rng.sample(tokens, 80))}
    )
    reference_encode = tiktoken_encoder(tokenizer)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 120))) for _ in range(50)]
    assert tokenizer.encode_all(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )
    merge = tokenizer.vocabulary.merge
    splits = [(text.encode(), rng.randint(0, len(text))) for text in texts]
    halves = [
        merge(half)
        for data, offset in splits
        for half in (data[:offset], data[offset:])
    ]
    assert join_token_ids(tokenizer, *halves) == [merge(data) for data, _ in splits]


def test_join_window_expands_to_cover_cascading_merges():
    assert join_token_ids(Tokenizer(BYTES | {b"aa": 256}), [97], [256] * 100) == [
        [256] * 100 + [97]
    ]


def test_stable_join_reencodes_only_boundary_tokens():
    tokenizer = Tokenizer(BYTES | {b"ab": 256})
    with mock.patch.object(
        tokenizer.vocabulary, "merge_all", wraps=tokenizer.vocabulary.merge_all
    ) as merge_spy:
        join_token_ids(tokenizer, [256] * 1000, [256] * 1000)
    assert [call.args[0].to_pylist() for call in merge_spy.call_args_list] == [
        [b"abab"]
    ]


def test_texts_in_a_batch_are_encoded_independently(tokenizer, expected):
    rng = random.Random(3)
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ]
    alphabet = [
        *whitespace,
        *" " * 20,
        "the",
        "'s",
        "'",
        "ll",
        "7",
        "é",
        "中",
        "€",
        "¿",
        "ア",
        "ẞ",
        "!",
        "\0",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    assert tokenizer.encode_all(pa.array(["skipped ", *texts])[1:]).to_pylist() == list(
        map(expected, texts)
    )


def test_custom_split_pattern_allows_tokens_to_span_spaces():
    tokenizer = Tokenizer(BYTES | {b"a ": 256, b"a b": 257}, r".+|\n")
    text = "a b a c\na b"
    assert (
        tokenizer.encode(text).tolist()
        == tiktoken_encoder(tokenizer, r".+|\n")(text)
        == [257, 32, 256, 99, 10, 257]
    )


def test_edge_case_and_long_texts_round_trip_in_spark(spark, tokenizer, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 20_001,
        " " * 5_000 + "x",
        prose(random.Random(1), 15_000),
    ]
    expected_rows = [
        (doc_id, text, expected(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        decode(encode(make_numbered_documents_df(spark, texts), tokenizer), tokenizer),
        expected_rows,
    )
    assert_rows(
        encode(make_numbered_documents_df(spark, texts), tokenizer, with_decoded=True),
        expected_rows,
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    token_ids_df = spark.sql(
        "VALUES (array(104, 105)), (array()), (NULL), (array(-1)), (array(256)), (array(104, NULL))"
    )
    decoded_df = decode(token_ids_df, Tokenizer(BYTES), ids="col1").select("decoded")
    assert_rows(decoded_df, [[b"hi"], [b""], [b""], [None], [None], [None]])


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "hi")] * 2), "token_ids", "decoded"
    )
    encoded_df = encode(docs_df, Tokenizer(BYTES), with_decoded=True)
    assert_rows(encoded_df, [(None, "hi", *["clash"] * 4, [104, 105], b"hi")] * 2)
    assert encode(make_numbered_documents_df(spark, []), Tokenizer(BYTES)).isEmpty()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
