"""Runtime helpers for jobs: shared work directories, lineage truncation and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]

SCRATCH_SETTINGS = {
    # A materialized step no longer needs its shuffle files, so remove them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Scratch tables are read only a few times, so a higher compression level is not worth the cost.
    "parquet.compression.codec.zstd.level": "1",
    # They contain mostly hashes, for which Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary": "false",
    # A row can be an entire document. Small batches reuse their buffers, whereas large ones have to resize them.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3584k",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder and a cluster gets an error, because
    whatever an executor writes to its own disk is lost with it.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedmill-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory for the outputs of one run."""
    return f"{get_shared_dir(spark)}/feedmill/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a table in the shared directory and read it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics for join planning.
    """
    return files.write(rows, new_work_dir(rows.sparkSession, "step"))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    materialized, (value,) = files.write_with_metrics(
        rows, new_work_dir(rows.sparkSession, "step"), metric
    )
    return materialized, value


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` the session has not set. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` for large intermediate results. Its tables are deleted on exit."""
    with lent_settings(spark, SCRATCH_SETTINGS), files.scratch_folder(
        spark, get_shared_dir(spark)
    ) as scratch_dir:
        yield lambda rows: files.write(
            rows, f"{scratch_dir}/step-{uuid.uuid4().hex[:12]}"
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def side_by_side(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""

    def run_with_session(action: Callable[[], Result]) -> Result:
        # A new thread has no active session, which Spark needs to look up registered data sources.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Sequence[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to all items concurrently and return the results keyed by item."""
    return dict(
        zip(items, side_by_side(spark, [partial(action, item) for item in items]))
    )


def first_lines(rows: DataFrame, count: int) -> list[str]:
    """Return the first ``count`` rows as JSON strings for logging."""
    return [line for (line,) in rows.select(to_json(F.struct("*"))).take(count)]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job timings. It has one partition, so it is written as one file."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    ).coalesce(1)
