"""Graph algorithms on a DataFrame of distinct ``source``, ``target`` edges.

Each step is a join whose skewed keys Spark can split, followed by an aggregation with a map-side combine, so
nodes can have any degree. Intermediate results are checkpointed to the shared directory, which keeps query
plans short and limits recomputation after an executor is lost.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedmill.operators.columns import union_by_name
from feedmill.operators.joins import skew_join
from feedmill.runtime import cached, materialize, materialize_with_metric

CHECKPOINT_INTERVAL = 5
EDGES_PER_PIECE = 100_000
SALTED_JOIN_KEYS = ["source", "piece"]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    return edges.select(
        inline(directions),
        *[name for name in edges.columns if name not in ("source", "target")],
    )


def _build_nodes(edges: DataFrame, *aggs: Column) -> DataFrame:
    """Return every node as ``source``, with the number of salt buckets (``pieces``) for its outgoing edges."""
    endpoints = union_by_name([edges, edges.select(col("target").alias("source"))])
    return endpoints.groupBy("source").agg(
        (floor(F.count("target") / EDGES_PER_PIECE) + 1).alias("pieces"), *aggs
    )


def _partition_by_salt(edges: DataFrame) -> DataFrame:
    """Salt, partition and sort edges so that joins with :func:`_explode_salts` do not reshuffle them.

    Each edge must carry its source node's salt bucket count in ``pieces``.
    """
    salted_edges = edges.withColumn("piece", pmod(xxhash64("target"), "pieces")).drop(
        "pieces"
    )
    return salted_edges.repartition(*SALTED_JOIN_KEYS).sortWithinPartitions(
        *SALTED_JOIN_KEYS
    )


def _explode_salts(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a ``weight``. Scores sum to 1.

    Each node distributes its score over its outgoing edges in proportion to their weight. Mass lost to damping
    or dangling nodes is redistributed uniformly over all nodes.

    The result is thus a linear combination of power-series terms (the ``wave_*`` columns): the mass remaining
    from a uniform distribution after 0, 1, 2, ... steps. The terms need no global sum between steps, so several
    steps run in one job and the coefficients are derived from their sums afterwards. Edges are shuffled once,
    with salting for high-degree nodes. After that, only the terms are shuffled.
    """
    nodes, node_count = materialize_with_metric(
        _build_nodes(edges, F.sum("weight").alias("total")), F.count("*")
    )
    share = (damping * col("weight") / col("total")).alias("share")
    transitions = edges.join(nodes, "source").select(
        "source", "target", "pieces", share
    )
    # A self-loop with a null share carries a node's columns to the next step, even if it has no incoming edges.
    self_loops = nodes.select("source", "pieces", col("source").alias("target"))

    tables = [
        nodes.select("source", "pieces", lit(1 / max(node_count, 1)).alias("wave_0"))
    ]
    term_sums = [1.0]
    with cached(
        _partition_by_salt(union_by_name([transitions, self_loops]))
    ) as salted_edges:
        while len(term_sums) <= iterations:
            terms = tables[-1].select("source", "pieces", tables[-1].columns[-1])
            term_cols = [
                f"wave_{step}" for step in range(len(term_sums), iterations + 1)
            ][:CHECKPOINT_INTERVAL]
            for index, name in enumerate(term_cols):
                carried_cols = [
                    F.max(when(isnull("share"), col(column))).alias(column)
                    for column in ["pieces", *term_cols[:index]]
                ]
                next_term = zeroifnull(
                    F.sum(col(terms.columns[-1]) * col("share"))
                ).alias(name)
                contributions = salted_edges.join(
                    _explode_salts(terms).hint("merge"), SALTED_JOIN_KEYS
                )
                terms = contributions.groupBy(col("target").alias("source")).agg(
                    *carried_cols, next_term
                )
            terms, new_sums = materialize_with_metric(
                terms, struct(*[zeroifnull(F.sum(name)) for name in term_cols])
            )
            tables.append(terms)
            term_sums.extend(new_sums)

    coeffs = [1.0]
    for _ in range(iterations):
        coeffs = [
            1 - sum(coeff * total for coeff, total in zip(coeffs, term_sums[1:])),
            *coeffs,
        ]
    weighted_terms = {
        f"wave_{step}": coeff * col(f"wave_{step}") for step, coeff in enumerate(coeffs)
    }
    partial_scores = union_by_name(
        table.select(
            "source", sum(map(weighted_terms.get, table.columns[2:])).alias("score")
        )
        for table in tables
    )
    return partial_scores.groupBy(col("source").alias("node")).agg(
        F.sum("score").alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node it is connected to. Edge direction is ignored.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which attach nodes to progressively
    smaller neighbours until every component is a star. The number of steps is logarithmic rather than linear in
    path length.
    """
    oriented_edges = edges.select(
        greatest("source", "target").alias("source"),
        least("source", "target").alias("target"),
    )
    while True:
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
        if _is_star_forest(oriented_edges):
            edges_by_node = symmetrize_edges(oriented_edges).groupBy(
                col("source").alias("node")
            )
            return edges_by_node.agg(
                F.min(least("source", "target")).alias("component")
            )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("source").agg(
        F.min(least("source", "target")).alias("smallest")
    )
    return skew_join(edges, min_neighbours, ["source"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = _with_min_neighbour(symmetrize_edges(edges)).filter(
        col("target") > col("source")
    )
    return neighbours.select(
        col("target").alias("source"), col("smallest").alias("target")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_source = when(col("target") == col("smallest"), col("source")).otherwise(
        col("target")
    )
    neighbours = _with_min_neighbour(edges)
    return neighbours.select(
        new_source.alias("source"), col("smallest").alias("target")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy("source")
        .agg(F.count("*").alias("links"), F.min("target").alias("low"))
    )
    return degrees.filter((col("low") < col("source")) & (col("links") > 1)).isEmpty()


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` with its minimum ``hops``, using breadth-first search.

    ``via`` is the node's smallest predecessor on a shortest path. Edges are shuffled once; after that, only the
    frontier is shuffled to join with them. Tables of visited nodes are compacted by size, which keeps their
    number small and rewrites each node only a logarithmic number of times.
    """
    nodes = materialize(_build_nodes(edges))
    target_nodes = nodes.select(
        col("source").alias("target"), col("pieces").alias("target_pieces")
    )
    start_nodes = origins.select(
        col("node").alias("source"),
        lit(0).alias("hops"),
        lit(None).cast("string").alias("via"),
    )
    frontier, frontier_size = materialize_with_metric(
        start_nodes.join(nodes, "source", "left"), F.count("*")
    )
    visited_tables: list[tuple[DataFrame, int]] = []

    with cached(
        _partition_by_salt(edges.join(nodes, "source").join(target_nodes, "target"))
    ) as salted_edges:
        for hops in count(1):
            visited_tables = _compact_by_size(
                [*visited_tables, (frontier, frontier_size)]
            )
            visited = union_by_name(table for table, _ in visited_tables)
            neighbours = (
                salted_edges.join(_explode_salts(frontier), SALTED_JOIN_KEYS)
                .groupBy(col("target").alias("source"))
                .agg(
                    lit(hops).alias("hops"),
                    F.min("source").alias("via"),
                    F.max("target_pieces").alias("pieces"),
                )
            )
            frontier, frontier_size = materialize_with_metric(
                neighbours.join(visited, "source", "left_anti"), F.count("*")
            )
            if not frontier_size:
                return visited.select(col("source").alias("node"), "hops", "via")


def _compact_by_size(
    tables: list[tuple[DataFrame, int]],
) -> list[tuple[DataFrame, int]]:
    """Compact ``(table, row count)`` pairs, merging a table with all newer ones once their total reaches its size."""
    for start in range(len(tables) - CHECKPOINT_INTERVAL + 1):
        if (total_rows := sum(size for _, size in tables[start:])) >= 2 * tables[start][
            1
        ]:
            return [
                *tables[:start],
                (
                    materialize(union_by_name(table for table, _ in tables[start:])),
                    total_rows,
                ),
            ]
    return tables


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each ``node`` a ``label`` by synchronous label propagation over undirected weighted edges.

    Each node starts with its own ID as its label. Neighbours vote with their edge ``weight``, and the node itself
    votes with its maximum edge weight, which prevents pairs from oscillating. Ties go to the smallest label.
    """
    undirected = symmetrize_edges(edges)
    self_loops = (
        undirected.groupBy("source")
        .agg(F.max("weight").alias("weight"))
        .withColumn("target", col("source"))
    )
    all_edges = materialize(union_by_name([undirected, self_loops]))
    labels = all_edges.filter(col("source") == col("target")).select(
        "source", col("source").alias("label")
    )
    for step in range(1, iterations + 1):
        votes = (
            skew_join(all_edges, labels, ["source"])
            .groupBy("target", "label")
            .agg(F.sum("weight").alias("votes"))
        )
        top_label = F.min(struct(-col("votes"), "label"))["label"]
        labels = votes.groupBy(col("target").alias("source")).agg(
            top_label.alias("label")
        )
        if step % CHECKPOINT_INTERVAL == 0 or step == iterations:
            labels = materialize(labels)
    return labels.withColumnRenamed("source", "node")
