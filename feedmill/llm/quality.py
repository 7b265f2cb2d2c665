"""Document quality classifier using a factorisation machine over hashed words, text statistics and metadata.

The model is fitted on a bounded sample of labelled documents and has a fixed size, so scoring takes a single scan
with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, struct, xxhash64

from feedmill.llm.arrays import (
    from_binary,
    from_lists,
    full_window_mask,
    get_parent_indices,
    reduce_lists,
    to_lists,
)
from feedmill.llm.batches import map_slices
from feedmill.llm.corpus import document_key, exclude_documents
from feedmill.llm.factorisation import FactorisationMachine, SparseRows
from feedmill.llm.words import TokenizedTexts, hash_ngrams

MAX_EXAMPLES = 10_000
RANK = 8
THRESHOLD = 0.5

WORD_FEATURES = 4096
METADATA_FEATURES = 256
# Each statistic lies in [0, 1] and is thermometer-encoded across several bins, which saturate in order.
BINS_PER_STATISTIC = 8
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    string.punctuation.encode().translate(None, b".,;:'\"()-"),
    b"\n",
    bytes(range(0xC0, 0x100)),
)
N_WORD_STATISTICS = 5
STATISTICS_OFFSET = WORD_FEATURES + METADATA_FEATURES
N_FEATURES = (
    STATISTICS_OFFSET + (len(BYTE_CLASSES) + N_WORD_STATISTICS) * BINS_PER_STATISTIC
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the columns it uses as categorical features alongside the text."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a classifier on ``labels``, which assigns a ``quality`` of 0 or 1 to a subset of ``doc_id`` values.

    At most ``max_examples`` ids are sampled by hash, and each is reduced to one row of at most ``N_FEATURES`` values
    before being collected to the driver. Null labels and labels with no matching document are dropped, and
    conflicting labels resolve to the minimum. With no labels, every score is 0.5.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", *_build_input_columns(metadata)).join(
        broadcast(sampled_labels), "doc_id"
    )

    def featurise(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = features(batch["text"], batch["categories"])
        return [
            to_lists(rows.features, rows.bounds),
            to_lists(rows.values, rows.bounds),
        ]

    sample = (
        map_slices(
            labelled_docs,
            featurise,
            "features array<short>, values array<float>",
            ["doc_id", "label"],
        )
        .groupBy("doc_id", "label")
        .agg(F.min(struct("features", "values")).alias("row"))
        .select("doc_id", "label", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    (indices, bounds), (values, _) = (
        from_lists(sample[name].combine_chunks()) for name in ("features", "values")
    )
    rows = SparseRows(indices.to_numpy(), values.to_numpy(), bounds)
    return QualityModel(
        FactorisationMachine.fit(rows, sample["label"].to_numpy(), N_FEATURES, RANK),
        metadata,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is high quality.

    Null text is treated as empty, and null metadata as a separate category. Rows with identical text and metadata
    get the same score regardless of id. Other columns are ignored.
    """
    return _compute_scores(docs, model).select("doc.doc_id", "score")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, preserving all columns."""
    return exclude_documents(
        docs, _compute_scores(docs, model).filter(col("score") < threshold)
    )


def features(texts: pa.Array, categories: pa.ListArray) -> SparseRows:
    """Extract sparse features for each text. Word features are square roots of term frequencies (unit L2 norm)."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    text_indices = get_parent_indices(words.bounds)
    flat_indices, term_counts = np.unique(
        text_indices * N_FEATURES + (hashes % WORD_FEATURES).view(np.int64),
        return_counts=True,
    )
    term_freqs = term_counts / words.counts[flat_indices // N_FEATURES]
    max_term_freq = reduce_lists(
        np.maximum,
        term_freqs,
        np.searchsorted(flat_indices, np.arange(len(texts) + 1) * N_FEATURES),
    )

    def compute_repeat_ratio(n: int) -> np.ndarray:
        """Return the fraction of each text's words that start an n-gram seen earlier in the same text."""
        keys = (text_indices << 40) | (hash_ngrams(hashes, n) & ((1 << 40) - 1))
        keys = np.sort(keys[full_window_mask(words.bounds, n)])
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts)
        ) / np.maximum(words.counts, 1)

    mean_word_bytes = reduce_lists(
        np.add, words.ends - words.starts, words.bounds
    ) / np.maximum(words.counts, 1)
    word_statistics = [
        np.log2(words.counts + 1) / 16,
        mean_word_bytes / 16,
        max_term_freq,
        compute_repeat_ratio(1),
        compute_repeat_ratio(3),
    ]
    statistics = np.stack(
        [*word_statistics, *np.sqrt(_compute_byte_class_ratios(texts))], axis=1
    )
    bins = np.clip(
        statistics[:, :, None] * BINS_PER_STATISTIC - np.arange(BINS_PER_STATISTIC),
        0,
        1,
    )
    bin_rows, bin_cols = np.nonzero(bins.reshape(len(texts), -1))

    codes, code_bounds = from_lists(categories)
    metadata_indices = (
        get_parent_indices(code_bounds) * N_FEATURES
        + WORD_FEATURES
        + codes.to_numpy() % METADATA_FEATURES
    )
    flat_indices = np.concatenate(
        [
            flat_indices,
            metadata_indices,
            bin_rows * N_FEATURES + STATISTICS_OFFSET + bin_cols,
        ]
    )
    values = np.concatenate(
        [np.sqrt(term_freqs), np.ones(len(codes)), bins[bins > 0]], dtype=np.float32
    )
    order = np.argsort(flat_indices, kind="stable")
    bounds = np.searchsorted(
        flat_indices[order], np.arange(len(texts) + 1) * N_FEATURES
    )
    return SparseRows(flat_indices[order] % N_FEATURES, values[order], bounds)


def _compute_byte_class_ratios(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes that belong to each byte class."""
    data, bounds = from_binary(texts)
    lookup_table = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, 1):
        lookup_table[list(class_bytes)] = class_id
    class_ids = np.frombuffer(
        data.tobytes().translate(lookup_table.tobytes()), np.uint8
    )
    positions = np.flatnonzero(class_ids)
    flat_indices = (class_ids[positions].astype(np.int64) - 1) * len(
        texts
    ) + get_parent_indices(np.searchsorted(positions, bounds))
    counts = np.bincount(
        flat_indices, minlength=len(BYTE_CLASSES) * len(texts)
    ).reshape(len(BYTE_CLASSES), -1)
    return counts / np.maximum(np.diff(bounds), 1)


def _build_input_columns(metadata: Sequence[Column | str]) -> list[Column]:
    codes = [F.hash(lit(i), column) for i, column in enumerate(metadata)]
    return [col("text"), array(*codes).cast("array<int>").alias("categories")]


def _compute_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    classifier = model.machine

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [classifier.probabilities(features(batch["text"], batch["categories"]))]

    model_inputs = docs.select(
        document_key(docs).alias("doc"), *_build_input_columns(model.metadata)
    )
    return map_slices(model_inputs, score_batch, "score double", ["doc"])
