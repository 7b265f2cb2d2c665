"""Idempotent Parquet sinks that remain correct when a micro-batch is retried.

Each batch writes to a folder named after its batch id. A retry skips a committed folder and overwrites
an incomplete one. Readers see only committed folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedmill.operators.ranking import last_per_key
from feedmill.runtime import create_small_dataframe
from feedmill.sources import files


class BatchTable:
    """An append-only table with one folder per micro-batch."""

    INITIAL_BATCH = -1

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def initialize(self, df: DataFrame) -> None:
        """Seed the table before the first batch. Subsequent calls are no-ops."""
        self.append(df, self.INITIAL_BATCH)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows as read back from storage."""
        return self._write(df, str(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id less than ``before``."""
        return self._read(
            [name for name in self._finished() if before is None or int(name) < before]
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._read([str(batch_id)])

    def batch_count(self) -> int:
        return len(self._finished())

    def _finished(self) -> list[str]:
        return files.finished_outputs(self.spark, self.folder)

    def _has(self, name: str) -> bool:
        return files.is_write_complete(self.spark, f"{self.folder}/{name}")

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        if not self._has(name):
            df.write.mode("overwrite").parquet(f"{self.folder}/{name}")
        return self._read([name])

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{name}" for name in names]
        )


class MergeTable(BatchTable):
    """A keyed merge-on-read table whose write cost is proportional to the micro-batch size.

    ``merge`` reduces rows to one per key and must be associative and commutative, like sum, min and max.
    Each batch writes only its own changes, which are merged at read time. To keep reads fast, every ``FAN_IN``
    batches are compacted into one folder, every ``FAN_IN`` of those folders are compacted again, and so
    on. Nothing is deleted, so concurrent readers are unaffected.
    """

    FAN_IN = 16

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, schema)
        self.merge = merge

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch that has one row per key, compact if due, and return the batch's stored rows."""
        stored = self._write(df, self._name(batch_id, batch_id))
        num_batches, span = batch_id + 1, self.FAN_IN
        while num_batches >= span and num_batches % span == 0:
            compacted = self.merge(
                self._read(self._covering(num_batches - span, num_batches))
            )
            self._write(compacted, self._name(num_batches - span, batch_id))
            span *= self.FAN_IN
        return stored

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot with one row per key, or the snapshot preceding batch ``before``."""
        names = self._covering(self.INITIAL_BATCH, before)
        return self.merge(self._read(names)) if len(names) != 1 else self._read(names)

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Return the rows that :meth:`read` would merge, so callers can filter them first."""
        return self._read(self._covering(self.INITIAL_BATCH, before))

    @staticmethod
    def _name(first_batch_id: int, last_batch_id: int) -> str:
        return f"{first_batch_id}_to_{last_batch_id}"

    def _covering(self, start: int, end: int | None) -> list[str]:
        """Return the fewest non-overlapping folders that cover the batch range ``[start, end)``.

        Folder names are derived from batch ids, so a running query, which knows ``end``, avoids a directory listing.
        """
        if end is None:
            end = max(
                (int(name.partition("_to_")[2]) + 1 for name in self._finished()),
                default=start,
            )
        names = []
        while start < end:
            spans = [1]
            while (
                start % (next_span := spans[0] * self.FAN_IN) == 0
                and start + next_span <= end
            ):
                spans.insert(0, next_span)
            span = next(
                (
                    span
                    for span in spans
                    if self._has(self._name(start, start + span - 1))
                ),
                None,
            )
            if span:
                names.append(self._name(start, start + span - 1))
            start += span or 1
        return names


class HistoryTable(MergeTable):
    """An append-only table optimized for per-batch lookups on ``lookup_column``.

    Compaction sorts older batches by that column, so lookups can skip most of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        lookup_column: str,
    ):
        super().__init__(
            spark, folder, schema, merge=lambda df: df.orderBy(lookup_column)
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self.unmerged(before)


class UpsertTable(MergeTable):
    """A keyed table with upsert semantics: each row replaces any row with the same key from earlier batches."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        latest_per_key = partial(last_per_key, keys=keys, order=["batch_id"])
        super().__init__(spark, folder, f"{schema}, batch_id bigint", latest_per_key)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        return super().append(
            df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).drop("batch_id")

    def follow(self, aggregate: DataFrame) -> DataStreamWriter:
        """Return a stream writer that keeps the table in sync with a streaming aggregation."""

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            # Spark commits a batch's state while computing its rows, so a retried batch must still be evaluated.
            if self._has(self._name(batch_id, batch_id)):
                updates.write.format("noop").mode("append").save()
            self.append(updates, batch_id)

        return aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)
