"""Test incremental token totals against a full recount of the remaining documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from feedmill.llm.byte_bpe import default_tokenizer_file
from feedmill.llm.token_ledger import (
    TokenLedger,
    make_bpe_counter,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
    word_counter,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, records

COUNTS = "source string, lang string, tokenizer string, n_tokens long"


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, f"{tmp_path}/ledger")


def test_edge_case_totals_match_reference_counts(spark, ledger):
    docs_df = documents(spark, make_edge_case_rows())
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    n_docs, n_tokens = Counter(), Counter()
    for doc in records(docs_df):
        for version, tokenize in {
            "words": split_words,
            "bpe": tokenizer.encode,
        }.items():
            n_docs[doc["source"], doc["lang"], version] += 1
            n_tokens[doc["source"], doc["lang"], version] += len(
                tokenize(doc["text"] or "")
            )

    ledger.commit(
        build_insert_deltas(
            count_tokens(
                with_conflicting_columns(docs_df),
                {"words": word_counter, "bpe": make_bpe_counter()},
            )
        ),
        0,
    )

    assert_same_rows(
        ledger.totals(), [(*key, n_docs[key], n_tokens[key]) for key in n_docs]
    )


def test_deletes_and_updates_adjust_totals(spark, ledger):
    large_row = ("a", "en", "v1", 2**40)
    small_row = ("a", "en", "v1", 5)
    deleted_row = ("b", None, "v1", 7)
    null_row = (*[None] * 4,)
    ledger.commit(
        build_insert_deltas(
            make_dataframe(
                spark, COUNTS, [large_row, small_row, small_row, deleted_row, null_row]
            )
        ),
        0,
    )
    ledger.commit(build_delete_deltas(make_dataframe(spark, COUNTS, [deleted_row])), 1)
    ledger.commit(
        build_update_deltas(
            make_dataframe(spark, COUNTS, [small_row]),
            make_dataframe(spark, COUNTS, [("a", "de", "v2", 6)]),
        ),
        2,
    )

    assert_same_rows(
        ledger.totals(),
        [("a", "en", "v1", 2, 2**40 + 5), ("a", "de", "v2", 1, 6), (*[None] * 3, 1, 0)],
    )
    assert_same_rows(ledger.totals(0).filter("source = 'b'"), [("b", None, "v1", 1, 7)])


def test_commit_is_idempotent_across_replays_and_failures(spark, ledger, tmp_path):
    batch = build_insert_deltas(make_dataframe(spark, COUNTS, [("a", "en", "v1", 10)]))
    assert [ledger.commit(batch, batch_id) for batch_id in (0, 0, 1, 0, 2)] == [
        True,
        False,
        True,
        False,
        True,
    ]

    (success_marker,) = tmp_path.glob("ledger/batch-2/*/_SUCCESS")
    success_marker.unlink()
    assert_same_rows(ledger.totals(), [("a", "en", "v1", 2, 20)])

    assert TokenLedger(spark, ledger.path).commit(batch, 2)
    assert_same_rows(ledger.totals(), [("a", "en", "v1", 3, 30)])


def test_rejects_batch_id_gaps_and_unmatched_deletes(spark, ledger):
    counts_df = make_dataframe(spark, COUNTS, [("a", "en", "v1", 10)])

    with pytest.raises(ValueError, match="Batch 0"):
        ledger.commit(build_insert_deltas(counts_df), 1)
    with pytest.raises(PySparkException, match="never added"):
        ledger.commit(build_delete_deltas(counts_df), 0)

    assert ledger.batch_count() == 0


def test_empty_ledger_and_empty_batch_have_no_totals(spark, ledger):
    assert ledger.totals().isEmpty()
    assert ledger.commit(
        build_insert_deltas(
            count_tokens(documents(spark, []), {"words": word_counter})
        ),
        0,
    )
    assert ledger.totals().isEmpty() and ledger.batch_count() == 1


def test_commit_works_as_foreach_batch_sink(spark, ledger, tmp_path):
    make_dataframe(
        spark, COUNTS, [("a", "en", "v1", n_tokens) for n_tokens in range(9)]
    ).write.parquet(f"{tmp_path}/counts")
    counts_df = (
        spark.readStream.schema(COUNTS)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/counts")
    )

    writer = (
        build_insert_deltas(counts_df)
        .writeStream.foreachBatch(ledger.commit)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{tmp_path}/progress").awaitTermination()

    assert ledger.batch_count() == 3
    assert_same_rows(ledger.totals(), [("a", "en", "v1", 9, 36)])
