"""Process a backlog of unordered files in size-bounded steps, in arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, size, unix_micros

from feedmill.runtime import create_small_dataframe, new_work_dir
from feedmill.sources import files
from feedmill.streaming.outputs import BatchTable


class BacklogSplitter:
    """Passes each micro-batch to ``handle``, splitting large batches into steps of about ``step_bytes``.

    A large batch is never cached. It is staged in shared storage and range-partitioned by ``arrived_at``.
    Steps are numbered consecutively across batches, and these step ids replace the batch ids. Split points are
    persisted before the first step runs, so a retried batch produces the same steps with the same ids.
    """

    CUTS = "batch_id bigint, micros array<bigint>"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        step_bytes: int,
        handle: Callable[[DataFrame, int], None],
    ):
        self.spark = spark
        self.step_bytes = step_bytes
        self.handle = handle
        self.saved = BatchTable(spark, folder, self.CUTS)
        self.cuts = (
            dict(self.saved.read().collect()) if self.saved.batch_count() else {}
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first_step_id = batch_id + sum(
            len(splits) for saved_id, splits in self.cuts.items() if saved_id < batch_id
        )
        if batch_id not in self.cuts and _estimate_max_bytes(batch) <= self.step_bytes:
            self.handle(batch, first_step_id)
            return

        work_dir = new_work_dir(self.spark, "backlog")
        arrival_micros = unix_micros("arrived_at")
        staged, (row_count,) = files.write_with_metrics(
            batch, f"{work_dir}/staged", count("*")
        )
        if batch_id not in self.cuts:
            num_steps = (
                min(
                    math.ceil(
                        files.size_bytes(self.spark, f"{work_dir}/staged")
                        / self.step_bytes
                    ),
                    row_count,
                )
                or 1
            )
            upper_bounds = staged.agg(
                percentile_approx(
                    arrival_micros,
                    [step / num_steps for step in range(1, num_steps + 1)],
                )
            ).first()[0]
            entry = {
                "batch_id": batch_id,
                "micros": sorted(set(upper_bounds or []))[:-1],
            }
            self.saved.append(
                create_small_dataframe(self.spark, [entry], self.CUTS), batch_id
            )
            self.cuts[batch_id] = entry["micros"]

        splits = self.cuts[batch_id]
        step_index = size(
            F.filter(
                lit(splits).cast("array<bigint>"), lambda split: split < arrival_micros
            )
        )
        partitioned = staged.withColumn("step", step_index)
        if splits:
            partitioned.write.partitionBy("step").parquet(f"{work_dir}/steps")
            partitioned = batch.sparkSession.read.schema(partitioned.schema).parquet(
                f"{work_dir}/steps"
            )
        for step in range(len(splits) + 1):
            self.handle(
                partitioned.filter(col("step") == step).drop("step"),
                first_step_id + step,
            )


def _estimate_max_bytes(batch: DataFrame) -> int:
    """Return an upper bound on the size of a batch's input files without triggering a Spark job."""
    max_partition_bytes = (
        batch.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return batch._jdf.queryExecution().toRdd().getNumPartitions() * max_partition_bytes
