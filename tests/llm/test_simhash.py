"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from feedmill.llm import corpus
from feedmill.llm.bk_tree import BKForest, build_parent_indices
from feedmill.llm.corpus import load
from feedmill.llm.queries import simhash_groups
from feedmill.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, to_sorted_tuples


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size, 0) + bool(words))
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def reference_components(
    fingerprints: Collection[int], max_distance: int
) -> dict[int, set[int]]:
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def reference_groups(
    rows: list[tuple], shingle_size: int = 3, max_distance: int = 2
) -> list[tuple]:
    fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_size)) for doc_id, text in rows
    ]
    components = reference_components(
        [value for _, value in fingerprints], max_distance
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    n
                    for n, value in fingerprints
                    if value in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a long chain of neighbours at Hamming distance 2, and random fingerprints."""
    rng = Random(0)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 18)
    cluster = [
        centre ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.3)
        for _ in range(700)
    ]
    chain = [(1 << 2 * step) - 1 for step in range(33)]
    return list({*cluster, *chain, *(rng.getrandbits(64) for _ in range(100))})


@pytest.mark.parametrize("radius", [1, 2, 5])
def test_search_returns_exactly_the_neighbours_in_target_tree(radius):
    values = make_clustered_fingerprints()
    first, second = values[:300], values[300:]
    parents = np.array(build_parent_indices(first) + build_parent_indices(second))
    forest = BKForest(
        np.array(values, np.uint64), parents, np.array([0, 300, len(values)])
    )

    actual = np.hstack(
        list(forest.search(forest.fingerprints, np.ones(len(values), int), radius))
    )

    expected = [
        [query, value]
        for query in values
        for value in second
        if 0 < (query ^ value).bit_count() <= radius
    ]
    assert sorted(actual.T.tolist()) == sorted(expected)


@pytest.mark.parametrize(
    ("distance", "shard_size", "broadcast"),
    [(2, 1024, True), (2, 4, False), (3, 16, True)],
)
def test_sharding_preserves_components_with_broadcast_or_shuffled_trees(
    spark, monkeypatch, distance, shard_size, broadcast
):
    if not broadcast:
        monkeypatch.setattr(corpus, "BROADCAST_LIMIT_BYTES", -1)
    values = make_clustered_fingerprints()

    clusters_df = cluster_fingerprints(
        make_dataframe(spark, "fingerprint long", zip(map(signed, values))),
        distance,
        shard_size,
    )

    components = reference_components(values, distance)
    assert_same_rows(
        clusters_df,
        [
            (signed(value), min(map(signed, group)))
            for value, group in components.items()
            if len(group) > 1
        ],
    )


@pytest.mark.parametrize(("size", "distance"), [(3, 2), (1, 0)])
def test_groups_match_reference_for_near_duplicates_and_edge_cases(
    spark, size, distance
):
    generator = TextGenerator()
    original = generator.words(600)
    rows = [
        (n, " ".join(generator.edited(original, n % 4))) for n in range(120)
    ] + make_edge_case_rows()

    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), size, distance
    )

    assert_same_rows(
        groups_df,
        [
            (doc_id, signed(value), group_id)
            for doc_id, value, group_id in reference_groups(rows, size, distance)
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (TextGenerator(seed).text(80) for seed in range(3))
    expected = [(1, first), (4, second), (6, None), (None, third)]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *expected,
                (2, f" {first.capitalize()}\n"),
                (None, first),
                (4, second),
                (7, " "),
            ],
        )
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_reference(spark, typical_data):
    expected = reference_groups(
        to_sorted_tuples(
            load(spark, typical_data, "documents").select("doc_id", "text")
        )
    )

    assert_same_rows(
        simhash_groups(spark, typical_data),
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )
