"""Benchmark contamination detection using a prefix-filtered join on shingle sets (Xiao et al., 2008).

Each benchmark item is split into windows, each a set of shingles with their offsets. A document span that may miss
up to m of them must contain at least one of any m + 1, so only that *prefix* of the rarest shingles is joined: a
single shingle for exact matching. Length and position filters prune most candidates, and a word-by-word comparison
verifies the rest.

The corpus is scanned twice: once to count the benchmark's shingles and once to find the prefixes. Only a Bloom filter
of bounded size is sent to the executors and only candidates are shuffled, so the benchmark can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from feedmill.llm.arrays import sizes_to_offsets, full_window_mask, ranges, to_lists
from feedmill.llm.batches import map_slices
from feedmill.llm.bloom import BloomFilter
from feedmill.llm.corpus import select_keyed_texts, exclude_documents
from feedmill.llm.expressions import let
from feedmill.llm.words import PUNCTUATION_TABLE, TokenizedTexts, hash_ngrams
from feedmill.operators.joins import skew_join
from feedmill.runtime import materialize, materialize_with_metric

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
EPSILON = 1e-9


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, overlapping ``hit_words`` and matching benchmark ``item_ids``.

    Words are split on non-alphanumeric ASCII characters, and A-Z is lowercased. A window is ``window_words``
    consecutive words of an item's ``text``, or the whole item if it is shorter. ``hit_words`` holds the sorted,
    zero-based positions of the words covered by any window match. A match is a span of the window's length with at
    least the fraction ``min_containment`` of its shingles at the same offsets, so the default is exact matching.

    Null and empty texts have no words and never match. An item with a null ``item_id`` contributes to ``hit_words``
    but is not listed, and duplicate items are listed once. Each row of ``docs`` yields one output row, even if its id
    is null or duplicated. Other columns are ignored.
    """
    overlap = _compute_overlap(docs, benchmark, window_words, min_containment)
    return overlap.select("doc.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the documents in which :func:`compute_benchmark_overlap` finds any overlap, keeping all columns."""
    return exclude_documents(
        docs,
        _compute_overlap(docs, benchmark, window_words, min_containment).filter(
            F.size("hit_words") > 0
        ),
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    windows, (shingle_count, sizes) = materialize_with_metric(
        _build_window_shingles(benchmark, window_words),
        struct(count("*"), collect_set(_shingle_size())),
    )
    frequencies = _count_shingle_frequencies(
        docs, sizes, BloomFilter.of(windows, "shingle", shingle_count)
    )
    prefixes, prefix_count = materialize_with_metric(
        _build_prefix_index(windows, frequencies, min_containment), count("*")
    )

    bloom_filter = BloomFilter.of(prefixes, "shingle", prefix_count)
    probes_df = materialize(
        _with_probes(docs, sizes, bloom_filter, window_words).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    hits = _verify_candidates(
        probes_df.select("row", "n_words", inline("probes")).join(prefixes, "shingle")
    )
    hit_columns = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return (
        probes_df.drop("probes")
        .join(hits, "row", "left")
        .select("doc", "n_words", *hit_columns)
    )


def _shingle_size() -> Column:
    return least("length", lit(SHINGLE_WORDS))


def _build_window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``shingle`` of each ``window``, with its ``offset`` and the window's ``length``."""

    def extract_windows(batch: pa.RecordBatch) -> list[pa.Array]:
        words = TokenizedTexts.of(batch["text"], PUNCTUATION_TABLE).single_spaced()
        starts, lengths, list_offsets = words.windows(window_words)
        sizes = np.minimum(lengths, SHINGLE_WORDS)
        hashes = words.hashes()
        shingle_counts = lengths - sizes + 1
        hashes_by_size = np.stack(
            [hash_ngrams(hashes, size) for size in range(1, SHINGLE_WORDS + 1)]
        )
        shingles = hashes_by_size[
            np.repeat(sizes - 1, shingle_counts), ranges(starts, shingle_counts)
        ]
        fields = {
            "window": pa.array(words.phrases(starts, starts + lengths), pa.binary()),
            "length": lengths,
            "shingles": to_lists(shingles, sizes_to_offsets(shingle_counts)),
        }
        return [to_lists(pa.record_batch(fields).to_struct_array(), list_offsets)]

    schema = "windows array<struct<window:binary, length:int, shingles:array<long>>>"
    return (
        map_slices(
            benchmark.select("item_id", "text"), extract_windows, schema, ["item_id"]
        )
        .select("item_id", inline("windows"))
        .select(
            "item_id",
            "window",
            "length",
            posexplode("shingles").alias("offset", "shingle"),
        )
    )


def _filter_shingles(
    words: TokenizedTexts, sizes: Sequence[int], bloom_filter: BloomFilter
) -> np.ndarray:
    """Return the shingles that pass the filter as a 3 x n array of positions, sizes and hashes, sorted by position."""
    hashes = words.hashes()
    parts = [np.empty((3, 0), np.int64)]
    for size in sizes:
        shingles = hash_ngrams(hashes, size)
        positions = np.flatnonzero(
            bloom_filter.may_hold(shingles) & full_window_mask(words.bounds, size)
        )
        parts.append(
            np.stack([positions, np.full(len(positions), size), shingles[positions]])
        )
    candidates = np.concatenate(parts, axis=1)
    return candidates[:, np.argsort(candidates[0])]


def _count_shingle_frequencies(
    docs: DataFrame, sizes: Sequence[int], bloom_filter: BloomFilter
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""

    def count_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, _, shingles = _filter_shingles(
            TokenizedTexts.of(batch["text"], PUNCTUATION_TABLE), sizes, bloom_filter
        )
        return np.unique(shingles, return_counts=True)

    partial_counts = map_slices(
        docs.select("text"), count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_prefix_index(
    windows: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Return each window's prefix shingles that occur in the corpus, with the shingle count ``needed`` to match."""
    sort_key = struct(zeroifnull("frequency").alias("frequency"), "shingle", "offset")
    prefix = F.slice("shingles", 1, F.size("shingles") - col("needed") + 1)
    return (
        skew_join(windows, frequencies, ["shingle"], "left")
        .groupBy("item_id", "window", "length")
        .agg(sort_array(collect_set(sort_key)).alias("shingles"))
        .withColumn(
            "needed", ceil(F.size("shingles") * min_containment - EPSILON).cast("int")
        )
        .select("item_id", "window", "length", "needed", inline(prefix))
        .filter(col("frequency") > 0)
    )


def _with_probes(
    docs: DataFrame, sizes: Sequence[int], bloom_filter: BloomFilter, window_words: int
) -> DataFrame:
    """Return each document's ``probes``: candidate prefix shingles with ``context`` starting ``lead`` words earlier."""

    def extract_probes(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts.of(batch["text"], PUNCTUATION_TABLE)
        positions, shingle_sizes, shingles = _filter_shingles(
            words, sizes, bloom_filter
        )
        doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
        context_radius = np.where(
            shingle_sizes == SHINGLE_WORDS, window_words - SHINGLE_WORDS, 0
        )
        starts = np.maximum(positions - context_radius, words.bounds[doc_indices])
        ends = np.minimum(
            positions + shingle_sizes + context_radius, words.bounds[doc_indices + 1]
        )
        fields = {
            "shingle": shingles,
            "place": positions - words.bounds[doc_indices],
            "lead": positions - starts,
            "context": pa.array(
                [b" ".join(phrase.split()) for phrase in words.phrases(starts, ends)],
                pa.binary(),
            ),
        }
        list_offsets = np.searchsorted(positions, words.bounds)
        return [
            words.counts,
            to_lists(pa.record_batch(fields).to_struct_array(), list_offsets),
        ]

    schema = "n_words long, probes array<struct<shingle:long, place:int, lead:int, context:binary>>"
    return map_slices(select_keyed_texts(docs), extract_probes, schema, ["doc"])


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Verify candidate matches and aggregate the matched word positions and item ids per document row."""
    start = col("place") - col("offset")
    length = col("length")
    in_bounds = (
        (length <= col("n_words")) & (start >= 0) & (start + length <= col("n_words"))
    )
    context, window = (
        split(col(name).cast("string"), " ") for name in ("context", "window")
    )
    match_mask = zip_with(
        F.slice(context, col("lead") - col("offset") + 1, length),
        window,
        lambda a, b: a == b,
    )

    def count_shared_shingles(mask: Column) -> Column:
        shingle_starts = sequence(lit(1), length - _shingle_size() + 1)
        return F.size(
            F.filter(
                shingle_starts,
                lambda pos: array_min(F.slice(mask, pos, _shingle_size())),
            )
        )

    spans = collect_set(sequence(start, start + length - 1))
    return (
        candidates.filter(
            when(in_bounds, let(match_mask, count_shared_shingles) >= col("needed"))
        )
        .groupBy("row")
        .agg(
            sort_array(array_distinct(flatten(spans))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
