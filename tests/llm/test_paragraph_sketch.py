"""Test differences decoded from paragraph sketches against Python set differences."""

from __future__ import annotations

import re

import xxhash
from pyspark.sql.functions import lit

from feedmill.llm.paragraph_sketch import (
    compare_versions,
    fingerprint_documents,
    parse_fingerprint,
    peel,
    subtract,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, make_dataframe, records

PAIRS_SCHEMA = "doc_id long, old string, new string"


def digests(text: str | None) -> set[int]:
    lines = {line.strip(" ") for line in re.split("[\r\n]", text or "")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


def reference_difference(doc_id: int | None, old: str | None, new: str | None) -> tuple:
    old, new = digests(old), digests(new)
    return (
        doc_id,
        sorted(old - new),
        sorted(new - old),
        len(old & new) / len(old | new) if old | new else 1.0,
    )


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"Paragraph {number}." for number in range(start, stop))


def test_recovers_all_differing_digests_for_any_difference_size(spark):
    rng = TextGenerator().random
    sizes = [[rng.choice([0, 1, 2, 5, 20, 150]) for _ in range(3)] for _ in range(150)]
    pairs = [
        (make_paragraphs(n, n + a + b), make_paragraphs(n + a, n + a + b + c))
        for n, (a, b, c) in enumerate(sizes)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a\r\n\r\n b \na", "b\na")
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)] + [
        (None, "a", "b")
    ] * 2

    diff_df = compare_versions(
        with_conflicting_columns(make_dataframe(spark, PAIRS_SCHEMA, rows)),
        "old",
        "new",
    )

    assert_same_rows(
        diff_df.drop("n_cells"), [reference_difference(*row) for row in rows]
    )


def test_sketch_size_scales_with_difference_not_text_length(spark):
    rows = [
        (0, make_paragraphs(0, 30_000), make_paragraphs(3, 30_003)),
        (1, make_paragraphs(0, 3000), make_paragraphs(3000, 6000)),
    ]

    diff_df = compare_versions(make_dataframe(spark, PAIRS_SCHEMA, rows), "old", "new")

    assert_same_rows(
        diff_df,
        [
            (*reference_difference(*row), n_cells)
            for row, n_cells in zip(rows, [48, 48 * 4**4])
        ],
    )


def test_fingerprints_match_only_for_equal_paragraph_sets(spark):
    rows = list(
        enumerate([text for _, text in make_edge_case_rows()] + ["a\nb", "b\n\na\nb"])
    )

    actual = records(
        fingerprint_documents(with_conflicting_columns(documents(spark, rows))).orderBy(
            "doc_id"
        )
    )

    digest_sets = [frozenset(digests(text)) for _, text in rows]
    fingerprints = [row["fingerprint"] for row in actual]
    assert [row["n_paragraphs"] for row in actual] == list(map(len, digest_sets))
    assert (
        len(set(digest_sets))
        == len(set(fingerprints))
        == len(set(zip(digest_sets, fingerprints)))
        and fingerprints[0] == ""
    )


def test_recovers_small_difference_from_stored_fingerprints_alone(spark):
    texts = [
        make_paragraphs(0, 500),
        make_paragraphs(2, 501),
        make_paragraphs(400, 900),
    ]
    stored_rows = records(
        fingerprint_documents(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    old, similar, dissimilar = (
        parse_fingerprint(lit(row["fingerprint"])) for row in stored_rows
    )

    small_diff, large_diff = (
        spark.range(1).select(peel(subtract(old, new)).alias("found")).first()[0]
        for new in (similar, dissimilar)
    )

    assert dict(small_diff) == dict.fromkeys(
        digests(make_paragraphs(0, 2)), 1
    ) | dict.fromkeys(digests(make_paragraphs(500, 501)), -1)
    assert large_diff is None


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle_or_python_udf(spark):
    pairs_df = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS old", "string(id % 2) AS new"
    )

    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(compare_versions(pairs_df, "old", "new")),
    )
    assert compare_versions(
        make_dataframe(spark, PAIRS_SCHEMA, []), "old", "new"
    ).isEmpty()
    assert fingerprint_documents(documents(spark, [])).isEmpty()
