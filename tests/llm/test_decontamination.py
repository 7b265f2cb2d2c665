"""Test benchmark overlap against a brute-force sliding-window search."""

from __future__ import annotations

from random import Random

import duckdb
import pytest

from feedmill.llm import bloom
from feedmill.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from feedmill.llm.queries import benchmark_hits
from feedmill.plain_sql import load_statement
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_edge_case_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_overlap(
    rows: list[tuple], items: list[tuple], window_size: int = 10
) -> list[tuple]:
    item_ids_by_window = {}
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window_size, 0) + bool(words)):
            item_ids_by_window.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)

    def compute_overlap(doc_id, words):
        hit_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids.update(item_ids)
        return (
            doc_id,
            len(words),
            sorted(hit_positions),
            sorted(matched_item_ids - {None}),
        )

    return [
        compute_overlap(doc_id, split_words(text, WORD_PATTERN))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(("size", "overfull"), [(10, False), (2, False), (5, True)])
def test_overlap_matches_reference_on_small_vocabulary_with_near_misses(
    spark, monkeypatch, size, overfull
):
    if overfull:
        monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    rng = Random(size)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    rows = [(doc_id, make_text(rng.randrange(40))) for doc_id in range(200)]
    items = list(enumerate(map(make_text, [2, 3, 4, 6, 9, 10, 11, 30, 30])))

    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), make_dataframe(spark, ITEMS_SCHEMA, items), size
    )

    assert_same_rows(overlap_df, reference_overlap(rows, items, size))


def test_longer_prefix_finds_all_windows_meeting_min_containment(spark):
    generator = TextGenerator(seed=1)
    item = generator.words(30)
    texts = [
        [*generator.words(i % 4), *generator.edited(item, i % 12)] for i in range(100)
    ]

    def find_hit_positions(words):
        starts = {
            start
            for start in range(len(words) - 9)
            for item_start in range(len(item) - 9)
            if sum(
                words[start + n : start + n + 3]
                == item[item_start + n : item_start + n + 3]
                for n in range(8)
            )
            >= 5
        }
        return sorted({start + n for start in starts for n in range(10)})

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    items_df = make_dataframe(spark, ITEMS_SCHEMA, [(1, " ".join(item))])

    overlap_df = compute_benchmark_overlap(docs_df, items_df, min_containment=0.6)

    assert_same_rows(
        overlap_df.select("doc_id", "hit_words"),
        enumerate(map(find_hit_positions, texts)),
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = make_edge_case_rows()
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, rows[-1][1]),
        (20, rows[-3][1]),
        (21, rows[9][1][-90:]),
    ]

    overlap_df = compute_benchmark_overlap(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(make_dataframe(spark, ITEMS_SCHEMA, items)),
    )

    assert_same_rows(overlap_df, reference_overlap(rows, items))


def test_drops_only_rows_matching_a_full_window(spark):
    item = TextGenerator().words(30)
    clean_rows = [
        (1, " ".join(item[:9])),
        (2, " ".join(item[9:18])),
        (3, " ".join(item[::-1])),
        (4, None),
    ]
    contaminated_rows = [(1, f"Quote: {'-'.join(item[20:])}."), (None, " ".join(item))]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))

    clean_df = drop_contaminated(
        docs_df,
        make_dataframe(spark, "item_id string, text string", [("q1", " ".join(item))]),
    )

    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_documents_or_benchmark_returns_no_hits(spark):
    assert_same_rows(
        compute_benchmark_overlap(
            documents(spark, [(1, "a b")]), make_dataframe(spark, ITEMS_SCHEMA, [])
        ),
        [(1, 2, [], [])],
    )
    assert compute_benchmark_overlap(
        documents(spark, []), make_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_query_matches_reference_sql(spark, typical_data):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{typical_data}/{name}.parquet'"
            )
        expected = connection.sql(load_statement("benchmark_hits")).to_arrow_table()

    actual = benchmark_hits(spark, typical_data)

    assert actual.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(actual, expected)
