"""Test byte-level BPE against tiktoken, and against the tokenizers library on unchunked texts."""

from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm import byte_bpe
from feedmill.llm.byte_bpe import ByteCodec, decode, default_tokenizer_file, encode
from feedmill.llm.corpus import load
from feedmill.llm.queries import token_round_trip
from tests.llm.samples import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, records

# Pre-tokenization pattern. BPE merges are applied to each resulting piece independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return ByteCodec.from_file()


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("  \n\t'sa1.é\x1c\x85  😀"), min_size=1))
def test_chunking_preserves_token_ids(codec, by_ranks, texts):
    ids = codec.encode(pa.array(texts))

    assert ids.to_pylist() == list(map(by_ranks, texts))
    assert codec.decode(ids).to_pylist() == texts


def test_full_cache_stops_growing_and_preserves_token_ids(by_ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_BYTES", 2000)
    codec = ByteCodec.from_file()
    generator = TextGenerator()

    for text in (generator.text(40) for _ in range(20)):
        assert codec.encode(pa.array([text])).to_pylist() == [by_ranks(text)]

    assert 0 < len(codec._known) < 100


def test_edge_case_ids_and_offsets_match_unchunked_encoding(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    reference = [
        (doc_id, tokenizer.encode(text or ""), text or "")
        for doc_id, text in make_edge_case_rows()
    ]

    encoded_df = encode(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        round_trip=True,
    )

    expected = [
        (n, enc.ids, [a for a, _ in enc.offsets], [b for _, b in enc.offsets], text)
        for n, enc, text in reference
    ]
    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        decode(encoded_df), [(doc_id, text) for doc_id, _, text in reference]
    )


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, by_ranks):
    multibyte_ids = by_ranks("猫")
    id_lists = [
        multibyte_ids,
        multibyte_ids[:-1],
        [*by_ranks("a"), None, -1, 10**6],
        [50256],
        [],
        None,
    ]

    decoded_df = decode(
        make_dataframe(spark, "doc_id long, ids array<int>", enumerate(id_lists))
    )

    assert len(multibyte_ids) > 1
    assert_same_rows(
        decoded_df, enumerate(["猫", "�", "a���", "<|endoftext|>", "", ""])
    )


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(documents(spark, []))).isEmpty()


def test_rejects_tokenizer_that_cannot_round_trip():
    with pytest.raises(ValueError, match="byte-level"):
        ByteCodec.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_digests_match_tiktoken(spark, typical_data, by_ranks):
    def build_expected_row(doc_id, text):
        ids = by_ranks(text)
        return (
            doc_id,
            len(ids),
            *(sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), text)),
            len(text),
        )

    docs = records(load(spark, typical_data, "documents").select("doc_id", "text"))

    assert_same_rows(
        token_round_trip(spark, typical_data),
        [build_expected_row(**doc) for doc in docs],
    )
