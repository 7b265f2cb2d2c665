"""Vectorized word tokenization and hashing on UTF-8 bytes, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from feedmill.llm.arrays import sizes_to_offsets, from_binary, ranges

SPACE = 0x20
LANE_BYTES = 8
LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LANE_BYTES + 1)], np.uint64
)
NGRAM_HASH_BASE = 0x9E3779B97F4A7C15
# Small enough for a batch to stay in the CPU cache through all hashing steps.
NGRAM_BATCH_SIZE = 1 << 14


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Word separators: either ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def compute_polynomial_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of each full window of ``size`` uint64 values, by repeatedly doubling the width."""
    hashes, width = values, 1
    for bit in f"{size:b}"[1:]:
        hashes = hashes[:-width] * pow(NGRAM_HASH_BASE, width, 1 << 64) + hashes[width:]
        width = 2 * width
        if bit == "1":
            hashes = hashes[:-1] * NGRAM_HASH_BASE + values[width:]
            width = width + 1
    return hashes


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a signed 64-bit hash of the ``size``-word n-gram starting at each word, ignoring text boundaries."""
    hashes = np.empty(len(word_hashes), np.uint64)
    width = min(int(size), len(word_hashes))
    salt = int(size) * pow(NGRAM_HASH_BASE, width, 1 << 64) % (1 << 64)
    for start in range(0, len(hashes), NGRAM_BATCH_SIZE):
        batch = np.zeros(
            min(NGRAM_BATCH_SIZE, len(hashes) - start) + width - 1, np.uint64
        )
        batch[: len(hashes) - start] = word_hashes[start : start + len(batch)]
        hashes[start : start + NGRAM_BATCH_SIZE] = mix64(
            compute_polynomial_hashes(batch, width) + salt
        )
    return hashes.view(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch. Word i is ``data[starts[i]:ends[i]]``, and text t spans words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
    ) -> TokenizedTexts:
        """Tokenize texts. ``data`` holds the normalized bytes, with a space after each text. A null has no words."""
        raw, text_offsets = from_binary(texts)
        data = (
            np.insert(raw, text_offsets[1:], SPACE)
            .tobytes()
            .translate(translation_table)
        )
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def single_spaced(self) -> TokenizedTexts:
        """Return a copy with exactly one space after each word, so that a phrase is one slice of ``data``."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[self.ends] = True
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        return TokenizedTexts(
            data[keep_mask].tobytes(), offsets[:-1], offsets[1:] - 1, self.bounds
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index and length of each sliding window of ``size`` words, and the per-text offsets.

        A non-empty text with fewer than ``size`` words yields a single window.
        """
        window_counts = np.where(
            self.counts > 0, np.maximum(self.counts - size, 0) + 1, 0
        )
        lengths = np.repeat(np.minimum(self.counts, size), window_counts)
        return (
            ranges(self.bounds[:-1], window_counts),
            lengths,
            sizes_to_offsets(window_counts),
        )

    def phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Lazily yield the bytes of each word range ``start:stop``."""
        data = self.data
        starts = memoryview(self.starts[start_indices])
        ends = memoryview(self.ends[stop_indices - 1])
        return (data[start:end] for start, end in zip(starts, ends))

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word. Words of up to 16 bytes are read as two 64-bit lanes."""
        sizes = self.ends - self.starts
        lanes = np.ndarray(
            len(self.data), "<u8", self.data + bytes(LANE_BYTES), strides=(1,)
        )
        heads = lanes[self.starts] & LANE_MASKS[np.minimum(sizes, LANE_BYTES)]
        hashes = mix64(heads) + sizes.view(np.uint64) * NGRAM_HASH_BASE

        long_idx = np.flatnonzero(sizes > LANE_BYTES)
        tails = (
            lanes[self.starts[long_idx] + LANE_BYTES]
            & LANE_MASKS[np.minimum(sizes[long_idx] - LANE_BYTES, LANE_BYTES)]
        )
        hashes[long_idx] = mix64(hashes[long_idx] ^ tails)

        fallback_idx = long_idx[sizes[long_idx] > 2 * LANE_BYTES]
        hashes[fallback_idx] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.phrases(fallback_idx, fallback_idx + 1)),
            np.uint64,
        )
        return hashes
