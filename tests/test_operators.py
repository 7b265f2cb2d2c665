"""Test the generic operators against brute-force results on skewed data where one key has a third of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    spark_partition_id,
    timestamp_micros,
)

from feedmill.operators import cooccurrence, keys, windows
from feedmill.operators.columns import union_by_name
from feedmill.operators.joins import skew_join
from feedmill.operators.quantiles import add_cumulative_counts, percentile
from feedmill.operators.ranking import (
    first_per_key,
    build_descending_order,
    last_per_key,
    top_k,
    top_k_per_group,
)
from feedmill.operators.summaries import Mean, RowCount, Summary, Total
from tests.samples import INT_MAX, at
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_dataframe,
    count_scanned_rows,
    work_done,
)

ROWS_SCHEMA = "key string, place bigint, value int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    key_choices = ["hot"] * 12 + [None] * 6 + ["", *"abcdefghijklmnop"]
    positions = rng.sample(range(-3000, 3000), 3000)
    return [
        (rng.choice(key_choices), position, rng.choice([None, -5, 0, 7, 90, INT_MAX]))
        for position in positions
    ]


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return list(groups.values())


def get_non_null_values(rows: list[tuple]) -> list[int]:
    return [value for *_, value in rows if value is not None]


@pytest.mark.parametrize("grouped_by", [["key"], []])
def test_chunked_window_matches_brute_force(spark, rows, grouped_by):
    value_col = col("value")
    actual_df = windows.apply_chunked_window(
        make_dataframe(spark, ROWS_SCHEMA, rows),
        grouped_by,
        ["place"],
        index=windows.rows_before(),
        size=windows.group_size(),
        running=windows.sum_preceding(value_col),
        highest=windows.max_preceding(value_col),
        total=windows.group_sum(value_col),
        before=windows.previous_row("place"),
        after=windows.next_row("place"),
    ).withColumns({"before": col("before.place"), "after": col("after.place")})

    expected = []
    for group in (
        group_rows_by_key(rows)
        if grouped_by
        else [sorted(rows, key=lambda row: row[1])]
    ):
        positions = [None, *(row[1] for row in group), None]
        total = sum(get_non_null_values(group))
        for index, row in enumerate(group):
            preceding_values = get_non_null_values(group[:index])
            aggregates = (
                sum(preceding_values),
                max(preceding_values, default=None),
                total,
            )
            expected.append(
                (
                    *row,
                    index,
                    len(group),
                    *aggregates,
                    positions[index],
                    positions[index + 2],
                )
            )
    assert_same_rows(actual_df, expected)


def test_chunked_window_spreads_hot_key_across_tasks(tuned):
    session = tuned({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hot_key_df = session.range(40_000).withColumn("key", lit("hot"))

    indexed_df = windows.apply_chunked_window(
        hot_key_df, ["key"], ["id"], index=windows.rows_before()
    )
    task_counts_df = indexed_df.groupBy(spark_partition_id()).agg(
        count_if(col("index") >= 0).alias("rows")
    )

    assert max(row.rows for row in task_counts_df.collect()) < 15_000


def test_chunked_window_orders_timestamps_with_microsecond_precision(spark):
    df = spark.range(3000).withColumns(
        {"moment": timestamp_micros("id"), "tie_break": F.hash("id")}
    )

    indexed_df = windows.apply_chunked_window(
        df, [], ["moment", "tie_break"], index=windows.rows_before()
    )

    assert_same_rows(indexed_df.select("id", "index"), [(i, i) for i in range(3000)])


def test_trailing_sum_spans_block_boundaries(spark, rows):
    actual_df = windows.add_trailing_sum(
        make_dataframe(spark, ROWS_SCHEMA, rows),
        ["key"],
        "place",
        40,
        "recent",
        col("value"),
    )

    expected = [
        (
            *row,
            sum(
                get_non_null_values(
                    [other for other in group if 0 < row[1] - other[1] <= 40]
                )
            ),
        )
        for group in group_rows_by_key(rows)
        for row in group
    ]
    assert_same_rows(actual_df, expected)


def test_percentiles_are_exact_and_skip_nulls(spark, rows):
    rows = [(key, position, value and position % 700) for key, position, value in rows]
    histogram_df = (
        make_dataframe(spark, ROWS_SCHEMA, rows).groupBy("key", "value").count()
    )
    percents = (1, 50, 99, 100)

    grouped = add_cumulative_counts(histogram_df, ["key"], "value", "count").groupBy(
        "key"
    )

    expected = []
    for group in group_rows_by_key(rows):
        values = sorted(get_non_null_values(group))
        expected.append(
            (
                group[0][0],
                *[values[(len(values) * percent - 1) // 100] for percent in percents],
            )
        )
    assert_same_rows(
        grouped.agg(*[percentile("value", percent) for percent in percents]), expected
    )


def test_top_k_breaks_ties_by_name_and_puts_nulls_last(spark):
    ranked = [
        ("z", 9),
        ("a", 5),
        ("b", 5),
        (None, 5),
        ("c", -INT_MAX - 1),
        ("a", None),
        (None, None),
    ]

    actual_df = top_k(
        make_dataframe(spark, "name string, score int", ranked),
        6,
        build_descending_order("score", "name"),
    )

    assert_same_rows(
        actual_df,
        [(position, *row) for position, row in enumerate(ranked[:6], start=1)],
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, rows):
    actual_df = top_k_per_group(
        make_dataframe(spark, ROWS_SCHEMA, rows), ["key"], 2, ["place"]
    )

    assert_same_rows(
        actual_df,
        [
            (*row, index + 1)
            for group in group_rows_by_key(rows)
            for index, row in enumerate(group[:2])
        ],
    )
    assert "row_number(), 2, Partial" in get_executed_plan(actual_df)


def test_first_and_last_per_key_preserve_nulls(spark, rows):
    df = make_dataframe(spark, ROWS_SCHEMA, rows)

    assert_same_rows(
        first_per_key(df, ["key"], ["place"]),
        [group[0] for group in group_rows_by_key(rows)],
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["place"]),
        [group[-1] for group in group_rows_by_key(rows)],
    )


def test_combined_partial_aggregates_match_full_aggregation(spark, rows):
    summary = Summary(
        ("key",), {"rows": RowCount(), "total": Total("value"), "mean": Mean("value")}
    )
    batches = [rows[:1], [], rows[1:2000], [("blank", 0, None), *rows[2000:]]]

    actual_df = summary.finish(
        summary.combine(
            union_by_name(
                summary.partials(make_dataframe(spark, ROWS_SCHEMA, batch))
                for batch in batches
            )
        )
    )

    groups = [
        (group[0][0], len(group), get_non_null_values(group))
        for group in group_rows_by_key(rows)
    ]
    expected = [
        (key, size, sum(values), sum(values) / len(values))
        for key, size, values in groups
    ]
    assert_same_rows(actual_df, [*expected, ("blank", 1, None, None)])


def test_skew_join_lets_aqe_split_skewed_partition(tuned):
    session = tuned(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        }
    )
    posts_df = session.range(0, 60_000, 1, 8).withColumn(
        "key", greatest(col("id") - 57_000, lit(0))
    )

    joined_df = skew_join(posts_df, posts_df.groupBy("key").count(), ["key"]).agg(
        F.count("id"), F.max("count"), F.max("id")
    )

    assert "skew=true" in get_executed_plan(joined_df)
    assert tuple(joined_df.first()) == (60_000, 57_001, 59_999)


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [(keys.BROADCAST_LIMIT_BYTES, True), (10, False)]
)
def test_key_lookups_broadcast_only_small_batches(
    tuned, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", limit)
    session = tuned({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    messages = [
        ("b", at(2), 0, 1),
        ("b", at(1), 1, 9),
        ("b", at(1), 2, 0),
        ("c", at(0), 0, 0),
        ("😀", at(5), 0, 5),
    ]
    batch_df = make_dataframe(
        session,
        "id string, arrived_at timestamp, partition_no bigint, msg_offset bigint",
        messages,
    )
    stored_df = make_dataframe(
        session, "id string, likes int", [("a", 1), ("B", 2), ("c", 3)]
    )
    key_stats = keys.KeyStats.of(batch_df, "id")

    new_df = keys.deduplicate_new_messages(batch_df, stored_df, "id", key_stats)

    assert_same_rows(new_df, [messages[1], messages[4]])
    assert_same_rows(
        keys.join_stored(batch_df, stored_df, "id", key_stats), [(*messages[3], 3)]
    )
    assert_same_rows(
        keys.anti_join_stored(stored_df, batch_df, "id", key_stats),
        [("a", 1), ("B", 2)],
    )
    assert ("BroadcastExchange" in get_executed_plan(new_df)) == is_broadcast


@pytest.mark.parametrize(
    ("limit", "max_groups"), [(keys.BROADCAST_LIMIT_BYTES, keys.MAX_GROUPS), (10, 100)]
)
def test_key_lookup_with_outlier_ids_avoids_full_table_scan(
    tuned, monkeypatch, tmp_path, limit, max_groups
):
    monkeypatch.setattr(keys, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(keys, "MAX_GROUPS", max_groups)
    session = tuned({"spark.sql.adaptive.enabled": "false"})
    session.range(10**8, 10**8 + 50_000, numPartitions=50).selectExpr(
        "string(id) AS id"
    ).write.parquet(f"{tmp_path}/t")
    new_ids = [*map(str, range(10**8 + 50_000, 10**8 + 51_000)), "", "it's \\ odd"]
    messages = [
        (key, at(0), 0, offset) for offset, key in enumerate([*new_ids, str(10**8 + 7)])
    ]
    batch_df = make_dataframe(
        session,
        "id string, arrived_at timestamp, partition_no bigint, msg_offset bigint",
        messages,
    )

    new_df = keys.deduplicate_new_messages(
        batch_df,
        session.read.parquet(f"{tmp_path}/t"),
        "id",
        keys.KeyStats.of(batch_df, "id"),
    )

    assert 0 < count_scanned_rows(new_df) <= 1000
    assert_same_rows(new_df.select("id"), zip(new_ids))


def test_key_ranges_cover_large_batch_with_bounded_shuffle(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_GROUPS", 200)
    hashed_ids_df = spark.range(0, 5000, 1, 2).selectExpr(
        "string(abs(xxhash64(id))) AS id"
    )
    batch_df = hashed_ids_df.union(
        make_dataframe(spark, "id string", zip([None, "", "😀", "😀"]))
    )
    key_stats = keys.KeyStats.of(batch_df, "id")

    with work_done(spark) as metrics:
        is_covered = key_stats.covers("id")

    assert 0 < metrics["rows_shuffled"] < 1000
    assert batch_df.filter(is_covered).count() == 5003


def test_key_filter_uses_few_ranges_for_table_with_few_files(spark, tmp_path):
    spark.range(10_000, 20_000, numPartitions=10).selectExpr(
        "string(id) AS id"
    ).write.parquet(f"{tmp_path}/t")
    batch_df = spark.range(10_000, 20_000, 20).selectExpr("string(id) AS id")
    stored_df = spark.read.parquet(f"{tmp_path}/t")
    null_key_df = make_dataframe(spark, "id string", [(None,)])

    filtered_df = keys.KeyStats.of(batch_df, "id").within(stored_df, "id")

    assert filtered_df._jdf.queryExecution().analyzed().toString().count(" OR ") < 10
    assert batch_df.exceptAll(filtered_df).isEmpty()
    assert keys.KeyStats.of(null_key_df, "id").within(stored_df, "id").isEmpty()


def test_cooccurrence_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_BLOCK", 4)
    rng = Random(2)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 2, 3, 3, 5, 18])))
        for _ in range(60)
    ]
    basket_items_df = make_dataframe(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )

    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert_same_rows(cooccurrence.count_cooccurrences(basket_items_df), expected)


def test_cooccurrence_counts_avoid_pair_explosion_for_large_basket(spark):
    large_basket_df = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_basket_df = make_dataframe(
        spark, "basket int, item bigint", [(1, 5), (1, 199_999), (1, -1)]
    )

    assert_same_rows(
        cooccurrence.count_cooccurrences(
            union_by_name([large_basket_df, small_basket_df])
        ),
        [(5, 199_999, 2, 2, 2)],
    )
