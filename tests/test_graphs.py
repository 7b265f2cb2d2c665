"""Tests comparing the graph algorithms and queries with pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from feedmill.analytics import hashtags, mentions
from feedmill.operators import graphs
from feedmill.sources.files import load
from tests.support import assert_same_rows, make_dataframe, records, run_reference_sql

EDGES_SCHEMA = "source string, target string, weight bigint"

Weights = dict[tuple[str, str], int]


def reference_pagerank(weights: Weights, iterations: int) -> dict[str, float]:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def reference_shortest_paths(
    weights: Weights, origin: str
) -> dict[str, tuple[int, str | None]]:
    visited, hops = {origin: (0, None)}, 0
    while frontier_edges := [
        edge for edge in weights if edge[0] in visited and edge[1] not in visited
    ]:
        hops += 1
        for source, target in sorted(frontier_edges):
            visited.setdefault(target, (hops, source))
    return visited


def reference_label_propagation(weights: Weights, iterations: int) -> dict[str, str]:
    neighbours = defaultdict(dict)
    for (a, b), weight in weights.items():
        neighbours[a][b] = neighbours[b][a] = weight
    labels = {node: node for node in neighbours}
    for _ in range(iterations):
        votes = {
            node: Counter({labels[node]: max(edges.values())})
            for node, edges in neighbours.items()
        }
        for node, edges in neighbours.items():
            for neighbour, weight in edges.items():
                votes[node][labels[neighbour]] += weight
        labels = {
            node: max(sorted(label_votes), key=label_votes.get)
            for node, label_votes in votes.items()
        }
    return labels


@pytest.fixture(params=["typical_data", "messy_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def mentioned(data_dir) -> Weights:
    return {
        (edge["source"], edge["target"]): edge["post_count"]
        for edge in records(run_reference_sql("mention_edges", data_dir))
    }


def test_mention_pagerank(spark, data_dir, mentioned):
    in_degrees = Counter(target for _, target in mentioned)

    expected = [
        (name, score, in_degrees[name])
        for name, score in reference_pagerank(mentioned, 20).items()
    ]
    assert_same_rows(mentions.mention_pagerank(spark, data_dir), expected)


def test_mutual_mention_groups(spark, data_dir, mentioned):
    mutual_edges = {edge: 1 for edge in mentioned if edge[::-1] in mentioned}
    degrees = Counter(source for source, _ in mutual_edges)
    components = {
        name: reference_shortest_paths(mutual_edges, name) for name in degrees
    }

    expected = [
        (name, min(component), len(component), degrees[name])
        for name, component in components.items()
    ]
    assert_same_rows(mentions.mutual_mention_groups(spark, data_dir), expected)


def test_mention_reach_hops(spark, data_dir, mentioned):
    names = [row["user_name"] for row in records(load(spark, data_dir, "raw_tweets"))]
    post_counts = Counter(name.lower() for name in names if name)

    expected = [
        (name, *path_info)
        for name, path_info in reference_shortest_paths(
            mentioned, max(sorted(post_counts), key=post_counts.get)
        ).items()
    ]
    assert_same_rows(mentions.mention_reach_hops(spark, data_dir), expected)


def test_hashtag_communities(spark, data_dir):
    pairs = records(run_reference_sql("hashtag_pairs", data_dir))
    labels = reference_label_propagation(
        {(pair["tag_a"], pair["tag_b"]): pair["pair_posts"] for pair in pairs}, 10
    )
    community_sizes = Counter(labels.values())

    expected = [(tag, label, community_sizes[label]) for tag, label in labels.items()]
    assert_same_rows(hashtags.hashtag_communities(spark, data_dir), expected)


def test_pagerank_is_unchanged_when_high_degree_node_is_split(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_PIECE", 3)
    weights = {("hub", f"n{index}"): index + 1 for index in range(20)} | {
        ("n1", "hub"): 1,
        ("lone", "n1"): 2,
    }

    actual_df = graphs.pagerank(
        make_dataframe(
            spark, EDGES_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
        ),
        3,
        0.85,
    )

    assert_same_rows(actual_df, reference_pagerank(weights, 3).items())


def test_connected_components_handles_long_chains(spark):
    names = [f"n{index:03}" for index in Random(3).sample(range(400), 400)]
    chains = [names[:397], names[397:]]
    edges_df = make_dataframe(
        spark,
        "source string, target string",
        [edge for chain in chains for edge in pairwise(chain)],
    )

    assert_same_rows(
        graphs.connected_components(edges_df),
        [(name, min(chain)) for chain in chains for name in chain],
    )


def test_shortest_hops_has_no_depth_limit_and_terminates_on_cycles(spark):
    cycle_edges = dict.fromkeys(pairwise("abcdefghijklma"), 1)

    actual_df = graphs.shortest_hops(
        make_dataframe(spark, EDGES_SCHEMA, cycle_edges),
        make_dataframe(spark, "node string", [("a",)]),
    )

    assert_same_rows(
        actual_df,
        [
            (name, *path_info)
            for name, path_info in reference_shortest_paths(cycle_edges, "a").items()
        ],
    )
