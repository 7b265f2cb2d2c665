"""Test the factorisation machine against its definition, and the quality classifier on held-out documents."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from feedmill.llm.arrays import sizes_to_offsets
from feedmill.llm.corpus import load
from feedmill.llm.factorisation import FactorisationMachine, SparseRows
from feedmill.llm.quality import drop_low_quality, fit_quality, score_quality
from feedmill.llm.queries import QUALITY_FOLDS, held_out, quality_scores
from tests.llm.samples import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, records, to_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        np.nonzero(dense)[1],
        dense[dense != 0],
        sizes_to_offsets((dense != 0).sum(axis=1)),
    )


def make_labelled_texts(seed: int, n_docs: int) -> list[tuple[int, str, int]]:
    """Generate (id, text, label) rows in which every third text is deliberately corrupted and labelled 0."""
    generator, rows = TextGenerator(seed), []
    for doc_id in range(n_docs):
        words = generator.words(generator.random.randrange(30, 200))
        corrupted_text = [
            "!!! ".join(words).upper(),
            " ".join(words[:3] * 40),
            " | ".join(words),
        ][doc_id // 3 % 3]
        rows.append(
            (doc_id, " ".join(words), 1) if doc_id % 3 else (doc_id, corrupted_text, 0)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_texts(0, 90)
    docs_df = documents(
        spark, [row[:2] for row in rows + rows[:5]] + [(None, "no id"), (500, None)]
    )
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (0, 1),
        (1, None),
        (None, 0),
        (500, 0),
        (777, 1),
    ]
    return fit_quality(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(make_dataframe(spark, LABELS_SCHEMA, labels)),
        ["source"],
    )


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(
        np.array([0.3]), rng.normal(size=7), rng.normal(size=(7, 3))
    )
    dense = rng.normal(size=(20, 7)) * (rng.random((20, 7)) < 0.5)
    dense[[0, 9, 19]] = 0
    return machine, dense


def test_sum_of_squares_identity_matches_pairwise_interactions(machine_and_rows):
    machine, dense = machine_and_rows
    interactions = sum(
        machine.factors[i] @ machine.factors[j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(7), 2)
    )

    assert machine.log_odds(to_sparse_rows(dense)) == pytest.approx(
        machine.bias + dense @ machine.weights + interactions
    )


def test_gradients_match_finite_differences(machine_and_rows):
    machine = machine_and_rows[0]
    features = to_sparse_rows(machine_and_rows[1])
    labels = np.arange(20) % 2

    def compute_loss():
        return np.logaddexp(0, (1 - 2 * labels) * machine.log_odds(features)).mean()

    for param, gradient in zip(
        [machine.bias, machine.weights, machine.factors],
        machine.gradients(features, labels),
    ):
        for index in np.ndindex(param.shape):
            loss_before = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_factorisation_machine_fits_non_linearly_separable_data():
    features = to_sparse_rows(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )

    machine = FactorisationMachine.fit(
        features, np.array([1, 0, 0, 1]), n_features=4, rank=2
    )

    assert machine.probabilities(features) == pytest.approx([1, 0, 0, 1], abs=0.05)


def test_filters_unseen_documents_and_preserves_columns(spark, model):
    rows = make_labelled_texts(1, 60)
    docs_df = with_conflicting_columns(
        documents(
            spark, [row[:2] for row in rows] + [(None, rows[0][1]), (0, rows[1][1])]
        )
    )

    filtered_df = drop_low_quality(docs_df, model)

    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in rows if row[2]] + [(0, rows[1][1])],
    )


def test_scores_all_edge_case_rows_and_treats_null_text_as_empty(spark, model):
    scores = to_sorted_tuples(
        score_quality(
            documents(spark, make_edge_case_rows()).withColumn("source", lit(None)),
            model,
        )
    )

    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9000] == dict(scores)[9001]


def test_training_sample_is_capped_and_single_class_predicts_smoothed_prior(spark):
    docs_df = documents(spark, [(n % 50, "text") for n in range(100)])
    labels = [(n, 1) for n in range(50)]

    model = fit_quality(
        docs_df, make_dataframe(spark, LABELS_SCHEMA, labels), max_examples=8
    )

    assert_same_rows(score_quality(docs_df, model).select("score").distinct(), [(0.9,)])


def test_model_without_labels_drops_nothing_and_empty_input_returns_no_rows(spark):
    model = fit_quality(documents(spark, []), make_dataframe(spark, LABELS_SCHEMA, []))

    assert drop_low_quality(
        documents(spark, make_edge_case_rows()), model
    ).count() == len(make_edge_case_rows())
    assert score_quality(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, typical_data, tmp_path
):
    labels_df = load(spark, typical_data, "labels")
    flipped_df = labels_df.withColumn(
        "quality",
        when(held_out(QUALITY_FOLDS), 1 - col("quality")).otherwise(col("quality")),
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, typical_data, "documents").drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    scores_df = quality_scores(spark, typical_data)

    held_out_rows = [
        row
        for row in records(scores_df.join(labels_df, "doc_id"))
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    ]
    assert all(row["held_out"] for row in held_out_rows)
    assert sum(
        row["predicted"] == row["quality"] for row in held_out_rows
    ) > 0.96 * len(held_out_rows)
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores_df.toArrow())
