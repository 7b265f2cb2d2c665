"""Test helpers for running queries in Spark and DuckDB and comparing the results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmill.plain_sql import load_statement
from feedmill.runtime import create_small_dataframe
from feedmill.schemas import DATASET_SCHEMAS, MESSAGE_SCHEMA, Topic
from feedmill.sources.files import dataset_path
from feedmill.sources.topics import FolderTopics

MAX_CONCURRENT_CASES = 5


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from the given rows, spread across three partitions."""
    struct = StructType.fromDDL(schema)
    return create_small_dataframe(
        spark, [dict(zip(struct.names, row)) for row in rows], struct
    ).repartition(3)


def evaluate(
    spark: SparkSession, expression: Column, value_type: str, values: Iterable[Any]
) -> list[Any]:
    """Evaluate an expression on the ``value`` column and return the results in input order."""
    df = make_dataframe(spark, f"place int, value {value_type}", enumerate(values))
    results = records(df.select("place", expression.alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def send_messages(topics: FolderTopics, topic: Topic, messages: Iterable[dict]) -> None:
    """Append messages to a topic as a single file."""
    topics.append_log(
        topic, create_small_dataframe(topics.spark, messages, MESSAGE_SCHEMA)
    )


def delete_last_commit(job_dir: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash after a batch is written but before it is committed."""
    for commits_dir in Path(job_dir).glob("progress/*/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def simulate_executor_loss(spark: SparkSession) -> int:
    """Drop all shuffle outputs and cached blocks to simulate executor loss. Return the number of cached RDDs lost."""
    spark_env = spark._jsc.sc().env()
    rdd_ids = list(spark._jsc.getPersistentRDDs())

    def count_cached_rdds() -> int:
        first_blocks = [
            spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
            for rdd_id in rdd_ids
        ]
        return sum(
            spark_env.blockManager().getStatus(block).isDefined()
            for block in first_blocks
        )

    cached_before = count_cached_rdds()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in rdd_ids:
        spark_env.blockManager().removeRdd(rdd_id)
    return cached_before - count_cached_rdds()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {dataset} AS FROM '{dataset_path(data_dir, dataset)}'"
            )
        return connection.sql(load_statement(name)).to_arrow_table()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return int(value) if isinstance(value, Decimal) else value


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps normalized to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values so rounding errors cannot affect the order."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = [tuple(row.values()) for row in records(rows)]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple], expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows read from Parquet, using scan metrics. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of ``rows_read`` and ``rows_shuffled`` for the block's jobs in any thread, populated on exit."""
    context = spark._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    for stage in map(context.statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, spark: SparkSession, case: Callable[..., Any]
) -> Iterator[dict[str, Future]]:
    """Submit ``case`` to a thread pool with the parameters of each selected test that uses the requesting fixture.

    Small Spark jobs leave most cores idle, so several cases run concurrently, each in its own session. The yielded
    futures are keyed by test name.
    """
    selected = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    try:
        yield {
            test.name: pool.submit(case, spark.newSession(), **test.callspec.params)
            for test in selected
        }
    finally:
        pool.shutdown(cancel_futures=True)
