"""Language-model scoring with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

Each node is a context (the preceding tokens), and its parent is the same context without the oldest token. The root
is the smoothed unigram distribution. Every other node assigns discounted probabilities to the tokens that frequently
follow it, and backs off to its parent for the remaining probability mass. Contexts whose distribution does not
diverge from their parent's are pruned, and each token is scored in its longest matching context.

The tree grows with the corpus, so it is stored as a DataFrame. Each token sequence has a *weight*: the log ratio of
its last token's probability to the backed-off estimate, plus the log backoff factor of the sequence when it is itself
a context. The weights along a path add up to the log probability in the longest context, so a text's score is a sum
over its sequences. Sequences are identified by 64-bit hashes, their *keys*.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from feedmill.llm.arrays import reduce_lists, to_lists
from feedmill.llm.batches import MEBIBYTE, map_slices
from feedmill.llm.bloom import BloomFilter
from feedmill.llm.common_keys import MAX_KEYS, CommonKeys, build_top_keys_filter
from feedmill.llm.words import NGRAM_HASH_BASE, TokenizedTexts, mix64
from feedmill.operators.columns import union_by_name
from feedmill.runtime import lent_settings, materialize, get_shared_dir
from feedmill.sources import files

EOS_TOKEN = 1
PRIOR_COUNT = 0.5
MAX_NUMBERED_KEYS = 1 << 21
COUNTING_SLICE_BYTES = 4 * MEBIBYTE
SCORING_SLICE_BYTES = MEBIBYTE // 8
# Every step is materialized, so Spark can delete its shuffle files without waiting for the next garbage collection.
FIT_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for fitting a tree. Thresholds are counts, so their meaning is independent of corpus size.

    A context of up to ``max_depth`` tokens is a candidate if it occurs at least ``min_context_count`` times. A token
    that follows it at least ``min_count`` times gets an explicit probability, based on its count minus ``discount``.
    The context is retained if its Kullback-Leibler divergence from its parent, times its count, exceeds ``min_gain``
    nats per such token, or if one of its descendants is retained.
    """

    max_depth: int = 3
    min_context_count: int = 32
    min_count: int = 4
    discount: float = 0.75
    min_gain: float = 3.0

    def __post_init__(self) -> None:
        if not 0 < self.discount < self.min_count:
            raise ValueError(
                "discount must lie between 0 and min_count, so that no token is impossible."
            )


@dataclass(frozen=True)
class SuffixTree:
    """``sequences`` holds the ``key``, ``length``, ``count`` and ``weight`` of every token and retained sequence.

    ``n_contexts`` is the number of retained contexts of each length, starting at length 1.
    """

    sequences: DataFrame
    n_contexts: list[int]
    n_tokens: int
    n_distinct: int


def fit_tree(docs: DataFrame, params: TreeParams = TreeParams()) -> SuffixTree:
    """Fit a tree on the ``text`` column, with one scan for the root and one per depth.

    Texts are split on ASCII whitespace, with A-Z lowercased and an EOS token appended; a null or blank text yields
    only EOS. Duplicate rows are counted each time. Empty input produces a tree with an empty vocabulary.
    """
    spark = docs.sparkSession
    with lent_settings(spark, FIT_SPARK_CONF), files.scratch_folder(
        spark, get_shared_dir(spark)
    ) as scratch_dir:
        return _grow_tree(docs.select("text"), params, scratch_dir)


def score_documents(
    docs: DataFrame, tree: SuffixTree, max_common: int = MAX_KEYS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the full ``text`` for each row.

    ``score`` uses the whole tree and ``base_score`` only the root, where a token seen c times among N tokens with
    vocabulary size V has probability (c + 0.5) / (N + 0.5 (V + 1)). A null or blank text is scored as a single EOS.
    Every input row produces one output row, even if its id is null or duplicated. Other columns are ignored.

    ``max_common`` affects only the query plan: it caps how many of the most frequent sequences are broadcast. The
    rest are joined, which keeps hot keys out of the join.
    """
    is_common = build_top_keys_filter(tree.sequences, max_common)
    is_unigram = col("length") == 1
    contributions = {
        "n_known": is_unigram.cast("long"),
        "base_score": when(is_unigram, log10(1 + col("count") / PRIOR_COUNT)).otherwise(
            0.0
        ),
        "score": col("weight"),
    }
    sequences = tree.sequences.withColumns(contributions)
    rare = sequences.filter(~is_common)
    scored = _score_common_sequences(
        docs, sequences.filter(is_common), rare, len(tree.n_contexts) + 1
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

    joined = scored.select("row", explode("rare").alias("key")).join(rare, "key")
    rare_sums = joined.groupBy("row").agg(
        struct(*[F.sum(name).alias(name) for name in contributions]).alias("rest")
    )
    all_oov_score = col("n_tokens") * math.log10(
        PRIOR_COUNT / _smoothed_token_total(tree.n_tokens, tree.n_distinct)
    )
    totals = {name: col(name) + zeroifnull(f"rest.{name}") for name in contributions}
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        totals["n_known"].alias("n_known"),
        *[
            (all_oov_score + totals[name]).alias(name)
            for name in ("base_score", "score")
        ],
    )


def _score_common_sequences(
    docs: DataFrame, common: DataFrame, rare: DataFrame, max_length: int
) -> DataFrame:
    """Compute each text's partial scores from the ``common`` sequences, and collect candidate ``rare`` keys.

    A sequence is in the tree only if its suffix is, so the lookup at each token stops at the first miss. Nearly every
    unigram is in the tree and most longer sequences are not, so only the longer ones benefit from a Bloom filter.
    """
    is_unigram = col("length") == 1
    sequence_lookup = CommonKeys(common, "score")
    token_lookup = CommonKeys(common.filter(is_unigram), "base_score")
    n_rare_unigrams, n_rare_ngrams = rare.agg(
        count_if(is_unigram), count_if(~is_unigram)
    ).first()
    rare_filter = BloomFilter.of(rare.filter(~is_unigram), "key", n_rare_ngrams)

    def score_batch(batch: pa.RecordBatch) -> list:
        keys, offsets = _compute_sequence_keys(batch["text"], max_length)
        token_indices = token_lookup.places(keys[0])
        weights = np.zeros(keys.T.shape)
        is_rare = np.zeros(keys.T.shape, bool)
        positions = np.arange(len(token_indices))
        for depth in range(max_length):
            indices = sequence_lookup.places(keys[depth][positions])
            weights[positions, depth] = sequence_lookup.values[indices]
            found = indices >= 0
            misses = np.flatnonzero(indices < 0)
            found[misses] = (
                rare_filter.may_hold(keys[depth][positions[misses]])
                if depth
                else n_rare_unigrams > 0
            )
            is_rare[positions[misses], depth] = found[misses]
            positions = positions[found]
        end_positions, depths = np.divmod(np.flatnonzero(is_rare), max_length)
        return [
            np.diff(offsets),
            reduce_lists(np.add, token_indices >= 0, offsets),
            reduce_lists(np.add, token_lookup.values[token_indices], offsets),
            reduce_lists(np.add, weights.ravel(), offsets * max_length),
            to_lists(
                keys[depths, end_positions], np.searchsorted(end_positions, offsets)
            ),
        ]

    schema = (
        "n_tokens long, n_known long, base_score double, score double, rare array<long>"
    )
    return map_slices(
        docs.select("doc_id", "text"),
        score_batch,
        schema,
        ["doc_id"],
        SCORING_SLICE_BYTES,
    )


def _smoothed_token_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + PRIOR_COUNT * (n_distinct + 1)


def _combine_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Derive each sequence's key from those of its context (last token dropped) and suffix (first token dropped)."""
    return mix64(
        contexts.view(np.uint64) * NGRAM_HASH_BASE + suffixes.view(np.uint64)
    ).view(np.int64)


def _compute_sequence_keys(
    texts: pa.Array, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the sequences ending at each token, one row per length, and the offsets of the texts.

    An extra EOS is prepended as the first text's context. No sequence in the tree has an interior EOS.
    """
    tokenized = TokenizedTexts.of(texts)
    keys = [np.insert(tokenized.hashes().view(np.int64), tokenized.bounds, EOS_TOKEN)]
    while len(keys) < max_length:
        keys.append(_combine_keys(np.append(0, keys[-1][:-1]), keys[-1]))
    return np.stack(keys), tokenized.bounds + np.arange(1, len(tokenized.bounds) + 1)


def _grow_tree(texts: DataFrame, params: TreeParams, scratch_dir: str) -> SuffixTree:
    """Build and prune the tree. Unpruned levels are far larger than the result, and are staged in ``scratch_dir``."""
    vocabulary, (n_tokens, n_distinct) = files.write_with_metrics(
        _build_vocabulary(texts),
        f"{scratch_dir}/vocabulary",
        zeroifnull(F.sum("count")),
        count("*"),
    )
    unigram_prob = (col("count") + PRIOR_COUNT) / _smoothed_token_total(
        n_tokens, n_distinct
    )
    levels = [
        vocabulary.withColumns(
            {"probability": unigram_prob, "suffix": lit(None).cast("long")}
        )
    ]
    while (
        len(levels) <= params.max_depth
        and not _select_candidate_contexts(levels[-1], params).isEmpty()
    ):
        levels.append(
            files.write(
                _build_next_level(texts, levels[-1], len(levels), params),
                f"{scratch_dir}/level-{len(levels)}",
            )
        )

    weights = [
        vocabulary.withColumns(
            {"length": lit(1), "weight": log10(1 + col("count") / PRIOR_COUNT)}
        )
    ]
    retained, n_contexts = None, []
    for depth in reversed(range(1, len(levels))):
        retained = _prune_contexts(levels[depth], retained, params)
        retained, (n_retained,) = files.write_with_metrics(
            retained, f"{scratch_dir}/kept-{depth}", count("*")
        )
        if n_retained:
            n_contexts.insert(0, n_retained)
            weights.append(_compute_weights(levels[depth], retained, depth))
    agg_exprs = (
        F.min("length").alias("length"),
        F.max("count").alias("count"),
        F.sum("weight").alias("weight"),
    )
    sequences = union_by_name(weights).groupBy("key").agg(*agg_exprs)
    return SuffixTree(materialize(sequences), n_contexts, n_tokens, n_distinct)


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    def count_unigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        (tokens,), _ = _compute_sequence_keys(batch["text"], 1)
        return np.unique(tokens[1:], return_counts=True)

    partial_counts = map_slices(
        texts, count_unigrams, "key long, count long", slice_bytes=COUNTING_SLICE_BYTES
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _select_candidate_contexts(level: DataFrame, params: TreeParams) -> DataFrame:
    """Return a level's sequences that reach ``min_context_count``, as ``context``, ``parent`` and ``context_count``."""
    candidates = level.filter(col("count") >= params.min_context_count)
    return candidates.select("key", "suffix", "count").toDF(
        "context", "parent", "context_count"
    )


def _build_next_level(
    texts: DataFrame, level: DataFrame, depth: int, params: TreeParams
) -> DataFrame:
    """Return each context's frequent continuations, with their ``probability`` and the parent's (``inherited``).

    A sequence is frequent only if its suffix is, so Bloom filters on the level drop most sequences before the shuffle.
    """
    is_frequent = col("count") >= params.min_count
    contexts = _select_candidate_contexts(level, params)
    suffixes = (
        level.filter(is_frequent)
        .select("key", "probability")
        .toDF("suffix", "inherited")
    )
    context_filter, suffix_filter = (
        BloomFilter.of(df, df.columns[0], df.count()) for df in (contexts, suffixes)
    )
    key_index = CommonKeys(
        level.filter(is_frequent & build_top_keys_filter(level, MAX_NUMBERED_KEYS))
    )

    def count_continuations(batch: pa.RecordBatch) -> list[np.ndarray]:
        keys, _ = _compute_sequence_keys(batch["text"], depth)
        context, suffix = keys[-1, :-1], keys[-1, 1:]
        positions = np.flatnonzero(
            context_filter.may_hold(context)
            & ((keys[0, :-1] != EOS_TOKEN) | (depth == 1))
        )
        positions = positions[suffix_filter.may_hold(suffix[positions])]
        return key_index.count_pairs(context[positions], suffix[positions])

    def unpack_keys(batch: pa.RecordBatch) -> list[np.ndarray]:
        context, suffix = key_index.unpacked(
            batch["left"].to_numpy(), batch["right"].to_numpy()
        )
        return [context, suffix, _combine_keys(context, suffix)]

    partial_counts = map_slices(
        texts,
        count_continuations,
        "left long, right long, count long",
        slice_bytes=COUNTING_SLICE_BYTES,
    )
    pair_counts = (
        partial_counts.groupBy("left", "right")
        .agg(F.sum("count").alias("count"))
        .filter(is_frequent)
    )
    continuations = map_slices(
        pair_counts, unpack_keys, "context long, suffix long, key long", ["count"]
    )
    continuations = continuations.join(suffixes, "suffix").join(contexts, "context")
    return continuations.withColumn(
        "probability", (col("count") - params.discount) / col("context_count")
    )


def _prune_contexts(
    level: DataFrame, retained_children: DataFrame | None, params: TreeParams
) -> DataFrame:
    """Return the retained contexts. ``backoff`` scales the parent's probability for tokens without an explicit one."""
    prob = col("probability")
    parent_prob = col("inherited")
    remaining_mass = 1 - F.sum(prob)
    backoff = remaining_mass / (1 - F.sum(parent_prob))
    divergence = F.sum(prob * log(prob / parent_prob)) + remaining_mass * log(backoff)
    diverges = col("context_count") * divergence > params.min_gain * count("*")
    contexts = level.groupBy("context", "parent", "context_count").agg(
        backoff.alias("backoff"), diverges.alias("diverges")
    )
    if retained_children is None:
        return contexts.filter("diverges")
    parents = retained_children.groupBy(col("parent").alias("context")).agg(
        count("*").alias("children")
    )
    return contexts.join(parents, "context", "left").filter(
        col("diverges") | (col("children") > 0)
    )


def _compute_weights(level: DataFrame, retained: DataFrame, depth: int) -> DataFrame:
    """Compute the weights of the retained contexts at one depth and of their continuations."""
    gain = col("probability") / (col("backoff") * col("inherited"))
    contexts = retained.select("context", "context_count", lit(depth), log10("backoff"))
    continuations = level.join(retained.select("context", "backoff"), "context")
    weights = contexts.union(
        continuations.select("key", "count", lit(depth + 1), log10(gain))
    )
    return weights.toDF("key", "count", "length", "weight")
