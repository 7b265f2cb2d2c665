"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are sums, so an insert adds a document's count, a delete subtracts it, and an update does both. A batch
therefore processes only its own deltas plus one row per total, regardless of corpus size.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    zeroifnull,
)

from feedmill.llm.batches import map_slices
from feedmill.llm.byte_bpe import ENCODING_SLICE_BYTES, ByteCodec
from feedmill.llm.expressions import record
from feedmill.llm.words import TokenizedTexts
from feedmill.runtime import create_small_dataframe
from feedmill.sources import files

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"

TokenCounter = Callable[[pa.Array], np.ndarray]


def word_counter(texts: pa.Array) -> np.ndarray:
    """Count the whitespace-delimited words in each text."""
    return TokenizedTexts.of(texts).counts


def make_bpe_counter(tokenizer_file: str | None = None) -> TokenCounter:
    """Return a token counter for a byte-level BPE vocabulary."""
    codec = ByteCodec.from_file(tokenizer_file)
    return lambda texts: codec.encode(texts).value_lengths().to_numpy()


def count_tokens(docs: DataFrame, counters: Mapping[str, TokenCounter]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` per row and tokenizer version.

    All versions are counted in one scan. A null or empty text has 0 tokens, duplicate rows are counted each
    time, and other columns are ignored.
    """
    passthrough_cols = ["doc_id", "source", "lang"]
    count_cols = {name: f"count_{i}" for i, name in enumerate(counters)}
    counts = map_slices(
        docs.select(*passthrough_cols, "text"),
        lambda batch: [counter(batch["text"]) for counter in counters.values()],
        ", ".join(f"{column} long" for column in count_cols.values()),
        passthrough_cols,
        ENCODING_SLICE_BYTES,
    )
    count_structs = [
        record(tokenizer=lit(name), n_tokens=col(column))
        for name, column in count_cols.items()
    ]
    return counts.select(*passthrough_cols, inline(array(*count_structs)))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build the deltas for inserted documents. A null token count is treated as 0."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build the deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build the deltas for updated documents. An update may also change the source, language or tokenizer version."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    token_delta = sign * zeroifnull("n_tokens").cast("long")
    return counts.select(
        *KEYS, lit(sign).cast("long").alias("n_docs"), token_delta.alias("n_tokens")
    )


@dataclass(frozen=True)
class TokenLedger:
    """Per-batch snapshots of the totals, stored under ``path``. Batch ids start at 0, as in Structured Streaming.

    Each attempt at a batch writes to its own subdirectory, and is committed only once Spark marks it as successful.
    Failed attempts are therefore never read, and nothing has to be deleted or renamed.
    """

    spark: SparkSession
    path: str

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch idempotently and return whether it was new. Suitable for ``foreachBatch``.

        An empty batch leaves the totals unchanged. A batch is rejected if it skips a batch id or subtracts more
        from a total than was added.
        """
        if self._folder(batch_id):
            return False
        previous_totals = (
            self.totals(batch_id - 1)
            if batch_id
            else create_small_dataframe(self.spark, [], TOTALS)
        )
        n_docs = col("n_docs")
        n_tokens = col("n_tokens")
        is_invalid = (n_docs < 0) | (n_tokens < 0) | ((n_docs == 0) & (n_tokens > 0))
        error_message = concat(
            lit("The batch removes counts that were never added: "),
            to_json(struct(*KEYS)),
        )
        updated_totals = (
            previous_totals.unionByName(deltas.select(*previous_totals.columns))
            .groupBy(*KEYS)
            .agg(F.sum(n_docs).alias("n_docs"), F.sum(n_tokens).alias("n_tokens"))
            .filter(when(is_invalid, raise_error(error_message)).otherwise(n_docs > 0))
        )
        files.write(updated_totals, f"{self.path}/batch-{batch_id}/{uuid.uuid4().hex}")
        return True

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by source, language and tokenizer as of a batch (default: the latest).

        A null source or language forms its own group. Groups whose documents have all been deleted are omitted.
        """
        if batch_id is None:
            n_committed = self.batch_count()
            return (
                self.totals(n_committed - 1)
                if n_committed
                else create_small_dataframe(self.spark, [], TOTALS)
            )
        if not (snapshot_dir := self._folder(batch_id)):
            raise ValueError(f"Batch {batch_id} has not been committed to {self.path}.")
        return files.read_parquet(self.spark, snapshot_dir, TOTALS)

    def batch_count(self) -> int:
        """Return the number of committed batches. Batch ids are contiguous, so a binary search finds the end."""
        upper_bound = 1
        while self._folder(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self._folder(batch_id)
        )

    def _folder(self, batch_id: int) -> str | None:
        successful_attempts = files.finished_outputs(
            self.spark, f"{self.path}/batch-{batch_id}"
        )
        return (
            f"{self.path}/batch-{batch_id}/{min(successful_attempts)}"
            if successful_attempts
            else None
        )
