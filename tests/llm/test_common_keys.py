"""Test the size-limited lookup table of frequent keys against a Python dict."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from feedmill.llm.common_keys import CommonKeys, build_top_keys_filter
from tests.support import make_dataframe

RANDOM = Random(0)
KEYS = [RANDOM.getrandbits(64) - 2**63 for _ in range(2000)]
COUNTS = {key: 1000 // rank for rank, key in enumerate(KEYS[:1000], 1)}


@pytest.mark.parametrize(
    ("max_keys", "held"), [(0, 0), (3, 3), (999, 500), (1000, 1000)]
)
def test_keeps_most_frequent_keys_without_exceeding_limit_on_ties(
    spark, max_keys, held
):
    counts_df = make_dataframe(spark, "key long, count long", list(COUNTS.items()))
    lookup_keys = [*KEYS, -(2**63), 0, 2**63 - 1]

    common_keys = CommonKeys(
        counts_df.filter(build_top_keys_filter(counts_df, max_keys)), "count"
    )

    expected = {key: COUNTS[key] for key in KEYS[:held]}
    assert common_keys.values[common_keys.places(np.array(lookup_keys))].tolist() == [
        expected.get(key, 0) for key in lookup_keys
    ]


@pytest.mark.parametrize("held", [0, 20, 40])
def test_counts_packed_and_unpacked_pairs(spark, held):
    common_keys = CommonKeys(
        make_dataframe(spark, "key long", [(key,) for key in KEYS[:held]])
    )
    left, right = (RANDOM.choices(KEYS[:40], k=3000) for _ in range(2))

    *pairs, counts = common_keys.count_pairs(np.array(left), np.array(right))

    assert dict(zip(zip(*common_keys.unpacked(*pairs)), counts)) == Counter(
        zip(left, right)
    )
    assert [
        len(array) for array in common_keys.count_pairs(*np.empty((2, 0), np.int64))
    ] == [0, 0, 0]
