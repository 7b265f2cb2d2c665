"""Mergeable sketches for approximate distinct counts. IDs are hashed first because sketches ignore empty strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

# 2**14 buckets or entries, for a standard error of about 0.8 percent. Estimates are nearly exact at low cardinality.
PRECISION_BITS = 14


def hll_sketch(ids: Column | str) -> Column:
    """Aggregate IDs into a HyperLogLog sketch of at most 16 KB, which supports unions."""
    return hll_sketch_agg(xxhash64(ids), PRECISION_BITS)


def theta_sketch(ids: Column | str) -> Column:
    """Aggregate IDs into a theta sketch of at most 256 KB, which supports unions and intersections."""
    return theta_sketch_agg(xxhash64(ids), PRECISION_BITS)


def estimate_union_size(left: Column, right: Column) -> Column:
    return theta_sketch_estimate(theta_union(left, right, PRECISION_BITS))


def estimate_intersection_size(left: Column, right: Column) -> Column:
    return theta_sketch_estimate(theta_intersection(left, right))
