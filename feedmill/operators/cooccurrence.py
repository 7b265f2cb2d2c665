"""Co-occurrence counts for item pairs that share at least two baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedmill.operators.joins import skew_join
from feedmill.runtime import materialize

ITEMS_PER_BLOCK = 256


def count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Count the shared baskets of each item pair that co-occurs at least twice.

    ``basket_items`` has one row per ``basket`` and ``item``, and is read several times. The result has
    ``item_a`` < ``item_b``, their ``shared`` basket count, and per-item totals in ``baskets_a`` and ``baskets_b``.

    Enumerating all pairs is quadratic in basket size, so one huge basket would generate many pairs that occur
    nowhere else. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids this and remains exact: each item
    is excluded from its largest basket. Items that share two baskets still co-occur in the smaller one, and the
    one basket that may be missing from their count is looked up afterwards.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = skew_join(basket_items, basket_sizes, ["basket"])
    item_stats = with_sizes.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("largest")
    )
    multi_item_baskets = skew_join(
        with_sizes.filter(col("size") > 1), item_stats, ["item"]
    )
    prefixes = materialize(
        multi_item_baskets.filter(col("basket") != col("largest.basket"))
    )

    # Self-join large baskets in blocks to spread pair generation across tasks.
    num_blocks = ceil(col("size") / ITEMS_PER_BLOCK)
    item_struct = struct("item", "baskets", "largest")
    left = prefixes.select(
        "basket",
        pmod(xxhash64("item"), num_blocks).alias("block"),
        item_struct.alias("a"),
    )
    right = prefixes.select(
        "basket",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        item_struct.alias("b"),
    )
    candidates = (
        left.join(right, ["basket", "block"])
        .filter(col("a.item") < col("b.item"))
        .groupBy("a", "b")
        .count()
    )

    # Of the two excluded baskets, only the smaller one can contain both items.
    a_basket_is_smaller = col("a.largest") <= col("b.largest")
    lookups = candidates.withColumns(
        {
            "basket": least("a.largest", "b.largest")["basket"],
            "item": when(a_basket_is_smaller, col("b.item")).otherwise(col("a.item")),
        }
    )
    pairs = skew_join(
        lookups, basket_items.withColumn("found", lit(1)), ["basket", "item"], "left"
    ).select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        (col("count") + zeroifnull("found")).alias("shared"),
        col("a.baskets").alias("baskets_a"),
        col("b.baskets").alias("baskets_b"),
    )
    return pairs.filter(col("shared") >= 2)
