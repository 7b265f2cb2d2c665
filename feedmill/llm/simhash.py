"""Near-duplicate detection using SimHash (Charikar, 2002) and sharded BK-trees.

1. Fingerprint each text. Identical fingerprints collapse into one node, so exact duplicates add no further cost.
2. Split the 64 bits into ``max_distance + 2`` blocks. Matching fingerprints agree on at least two full blocks, so
   only those in the same *bucket* (a pair of blocks and their bit values) need to be compared.
3. Split oversized buckets into *shards* by XOR-folding each fingerprint to a few parity bits. Matching fingerprints
   also differ in at most ``max_distance`` parity bits, so each shard is compared with only a few neighbours.
4. Build a BK-tree for each shard. The trees are broadcast to the search tasks if their measured size is small
   enough, and shuffled otherwise.
5. Reduce the edges found by each task to star graphs, then merge those using connected components.
"""

from __future__ import annotations

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log2,
    size,
    when,
)

from feedmill.llm.arrays import from_lists, get_parent_indices, reduce_lists, to_lists
from feedmill.llm.batches import map_slices
from feedmill.llm.bk_tree import BITS, BKForest, build_parent_indices
from feedmill.llm.corpus import (
    document_key,
    prepare_join_side,
    select_keyed_texts,
    exclude_documents,
)
from feedmill.llm.expressions import record
from feedmill.llm.words import TokenizedTexts
from feedmill.operators.graphs import connected_components
from feedmill.operators.joins import skew_join
from feedmill.runtime import materialize, materialize_with_metric

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 1024
HASH_SEED = 42
QUERIES_PER_SEARCH = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    Text is split on ASCII whitespace, and A-Z is lowercased. A fingerprint bit is set if it is set in the XXH64 hash
    of more than half of the text's shingles. Fingerprints match if their Hamming distance is at most
    ``max_distance``, and groups are the connected components of those matches. ``shard_size`` affects only the
    execution plan.

    Text shorter than a shingle is treated as a single shingle. Null or blank text has fingerprint 0, which is matched
    like any other. Each input row produces one output row, even if its id is duplicated. ``component_id`` is null
    only if every id in the group is null. Other columns are ignored.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, shard_size)
    return groups.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicate_groups` group, preserving all columns.

    Rows with the same id and text are deduplicated. Null and blank texts form one group, from which one row is kept.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, SHARD_SIZE)
    is_canonical = col("doc.doc_id").eqNullSafe(col("component_id")).alias("leads")
    duplicates, n_duplicated_canonical = materialize_with_metric(
        groups.groupBy("doc", is_canonical)
        .count()
        .filter(~col("leads") | (col("count") > 1)),
        count_if("leads"),
    )
    unique_docs = exclude_documents(docs, duplicates)
    if not n_duplicated_canonical:
        return unique_docs
    canonical_keys = prepare_join_side(duplicates.filter("leads").select("doc"))
    canonical_duplicates = docs.join(
        canonical_keys, document_key(docs) == canonical_keys["doc"], "left_semi"
    )
    return unique_docs.union(canonical_duplicates.dropDuplicates(["doc_id", "text"]))


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = TokenizedTexts.of(texts).single_spaced()
    starts, lengths, bounds = words.windows(shingle_words)
    shingles = words.phrases(starts, starts + lengths)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    result = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        votes = reduce_lists(np.add, (hashes.view(np.int64) >> bit) & 1, bounds)
        result |= (2 * votes > np.diff(bounds)).astype(np.int64) << bit
    return result


def cluster_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint`` that matches at least one other."""
    if not 0 <= max_distance <= BITS - 2:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 2}.")
    trees = materialize(
        _build_bk_trees(_build_shards(nodes, max_distance, shard_size), max_distance)
    )
    queries = trees.select(
        "bucket", explode("neighbours").alias("shard"), col("members").alias("queries")
    )
    search_trees = prepare_join_side(trees.drop("neighbours"), 12 * size("members"))

    def find_edges(batch: pa.RecordBatch) -> np.ndarray:
        (members, bounds), (query_hashes, query_bounds) = from_lists(
            batch["members"]
        ), from_lists(batch["queries"])
        forest = BKForest(
            members.to_numpy().view(np.uint64),
            batch["parents"].flatten().to_numpy(),
            bounds,
        )
        query_hashes = query_hashes.to_numpy().view(np.uint64)
        tree_indices = get_parent_indices(query_bounds)
        star_edges = []
        for start in range(0, len(query_hashes), QUERIES_PER_SEARCH):
            chunk = slice(start, start + QUERIES_PER_SEARCH)
            star_edges.append(
                _to_star_edges(
                    np.hstack(
                        list(
                            forest.search(
                                query_hashes[chunk], tree_indices[chunk], max_distance
                            )
                        )
                    )
                )
            )
        return _to_star_edges(np.hstack(star_edges)).view(np.int64)

    shard_pairs = queries.join(search_trees, ["bucket", "shard"]).select(
        "queries", "members", "parents"
    )
    edges = materialize(
        map_slices(shard_pairs, find_edges, "source long, target long").distinct()
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    doc_fingerprints = materialize(
        map_slices(
            select_keyed_texts(docs),
            lambda batch: [fingerprints(batch["text"], shingle_words)],
            "fingerprint long",
            ["doc"],
        )
    )
    components = cluster_fingerprints(
        doc_fingerprints.select("fingerprint").distinct(), max_distance, shard_size
    )
    members = materialize(
        skew_join(doc_fingerprints, components, ["fingerprint"], "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    canonical_ids = members.groupBy("component").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    return skew_join(members, canonical_ids, ["component"])


def _build_shards(nodes: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Collect ``members`` by ``bucket`` and ``shard`` (an id of ``shard_bits`` bits), skipping singleton buckets."""
    blocks = [
        sum(1 << bit for bit in range(start, BITS, max_distance + 2))
        for start in range(max_distance + 2)
    ]
    masks = (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = [
        record(mask=lit(i), bits=col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    entries = nodes.select("fingerprint", explode(array(*buckets)).alias("bucket"))

    shard_bits = (
        greatest(ceil(log2(col("count") / shard_size)), lit(0))
        .cast("int")
        .alias("shard_bits")
    )
    candidate_buckets = (
        entries.groupBy("bucket")
        .count()
        .filter(col("count") > 1)
        .select("bucket", shard_bits)
    )
    parities = expr(
        "aggregate(sequence(0, 63, shard_bits), 0L, (folded, at) -> folded ^ shiftrightunsigned(fingerprint, at))"
        " & (shiftleft(1L, shard_bits) - 1)"
    )
    return (
        skew_join(entries, candidate_buckets, ["bucket"])
        .groupBy(
            "bucket",
            "shard_bits",
            when(col("shard_bits") > 0, parities).otherwise(0).alias("shard"),
        )
        .agg(collect_list("fingerprint").alias("members"))
    )


def _build_bk_trees(shards: DataFrame, max_distance: int) -> DataFrame:
    """Add each shard's BK-tree parent indices (``parents``) and the shards its members must search (``neighbours``)."""

    def get_neighbours(shard: int, shard_bits: int) -> list[int]:
        bit_flips = (
            bits
            for distance in range(max_distance + 1)
            for bits in combinations(range(shard_bits), distance)
        )
        return [
            neighbour
            for bits in bit_flips
            if (neighbour := shard ^ sum(1 << bit for bit in bits)) <= shard
        ]

    def build_trees(batch: pa.RecordBatch) -> list:
        members, bounds = from_lists(batch["members"])
        members = members.to_numpy().view(np.uint64).tolist()
        parents = [
            parent
            for start, stop in pairwise(bounds.tolist())
            for parent in build_parent_indices(members[start:stop])
        ]
        neighbours = list(
            map(
                get_neighbours,
                batch["shard"].to_pylist(),
                batch["shard_bits"].to_pylist(),
            )
        )
        return [to_lists(pa.array(parents, pa.int32()), bounds), neighbours]

    return map_slices(
        shards,
        build_trees,
        "parents array<int>, neighbours array<long>",
        ["bucket", "shard", "members"],
    )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to star graphs, with one edge per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
