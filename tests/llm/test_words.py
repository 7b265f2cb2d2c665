"""Tests for the array helpers used by the operators: tokenization, hashing, batch slicing and the Bloom filter."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from feedmill.llm import bloom
from feedmill.llm.arrays import range_coverage_mask, stable_sort
from feedmill.llm.batches import map_slices
from feedmill.llm.words import PUNCTUATION_TABLE, TokenizedTexts, hash_ngrams
from tests.llm.samples import split_words
from tests.support import make_dataframe, records

TEXTS = st.lists(st.none() | st.text("aAb1 \t\n\x00,é猫 ", max_size=60), min_size=1)


def to_word_lists(tokenized: TokenizedTexts) -> list[list[str]]:
    indices = np.arange(len(tokenized.starts))
    words = [word.decode() for word in tokenized.phrases(indices, indices + 1)]
    return [words[start:stop] for start, stop in pairwise(tokenized.bounds)]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_on_sliced_column(texts):
    column = pa.array(["left out", *texts], pa.string())[1:]

    assert (
        to_word_lists(TokenizedTexts.of(column))
        == to_word_lists(TokenizedTexts.of(column).single_spaced())
        == list(map(split_words, texts))
    )
    assert to_word_lists(TokenizedTexts.of(column, PUNCTUATION_TABLE)) == [
        split_words(text, r"[a-z0-9\x80-￿]+") for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\x00", min_size=1, max_size=20), min_size=2))
def test_word_and_ngram_hashes_match_only_for_equal_values(words):
    word_hashes = TokenizedTexts.of(pa.array([" ".join(words)])).hashes()

    for values, hashes in [
        (words, word_hashes),
        (list(pairwise(words)), hash_ngrams(word_hashes, 2)[:-1]),
    ]:
        assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


def test_ngram_hash_is_independent_of_position_in_long_text():
    pattern = np.arange(1, 8, dtype=np.uint32)

    hashes = hash_ngrams(np.tile(pattern, 10_000), 4)

    assert (hashes[:-7].reshape(-1, 7) == hash_ngrams(np.tile(pattern, 2), 4)[:7]).all()


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)).map(sorted)))
def test_range_coverage_mask_marks_positions_in_any_range(spans):
    mask = range_coverage_mask(18, *np.array(spans, np.int32).reshape(-1, 2).T)

    assert mask.tolist() == [
        any(start <= position < end for start, end in spans) for position in range(18)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.integers(-3, 3)
        | st.integers(-(2**63), 2**63 - 1)
        | st.sampled_from([-(2**63), 2**63 - 1])
    )
)
def test_stable_sort_distinguishes_values_differing_only_in_low_bits(numbers):
    values, order = stable_sort(np.array(numbers, np.int64))

    assert list(zip(values.tolist(), order.tolist())) == sorted(
        zip(numbers, range(len(numbers)))
    )


def test_map_slices_limits_slice_size_and_preserves_all_rows(spark):
    df = make_dataframe(
        spark,
        "place int, text string",
        enumerate(["x" * 900] * 50 + [None, "y" * 9000]),
    )

    sliced_df = map_slices(
        df,
        lambda batch: [[len(batch)] * len(batch)],
        "rows int",
        ["place"],
        slice_bytes=2000,
    )

    assert sorted(row["place"] for row in records(sliced_df)) == list(range(52))
    assert max(row["rows"] for row in records(sliced_df)) <= 4


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    hashes_df = spark.range(40_000).select("id", xxhash64("id").alias("hash"))
    members, non_members = np.split(hashes_df.toArrow()["hash"].to_numpy(), 2)

    sized_filter = bloom.BloomFilter.of(hashes_df.filter("id < 20000"), "hash", 20_000)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 64)
    saturated_filter = bloom.BloomFilter.of(
        hashes_df.filter("id < 20000"), "hash", 20_000
    )

    assert (
        sized_filter.may_hold(members).all()
        and sized_filter.may_hold(non_members).mean() < 0.001
    )
    assert (
        saturated_filter.may_hold(members).all() and len(saturated_filter.blocks) == 64
    )
