"""Metrics job that compares all stored posts with the last hour's, and reports storage usage and engagement."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from feedmill.functions.times import timestamp_literal, format_utc
from feedmill.operators.columns import with_post_time
from feedmill.runtime import side_by_side, create_small_dataframe
from feedmill.schemas import ANALYTICS_DATA, WAREHOUSE_TABLES, Table
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse, Warehouse

log = logging.getLogger(__name__)

RECENT_WINDOW = timedelta(hours=1)
BYTES_PER_MB = 1024 * 1024

# Default as-of time for the data directory queries, fixed so that their results are reproducible.
FIXED_AS_OF = datetime(2025, 1, 13, tzinfo=UTC)


def _is_recent(as_of: datetime) -> Column:
    return col("posted_at") >= timestamp_literal(as_of - RECENT_WINDOW)


def recent_rows(analytics_data: DataFrame, as_of: datetime) -> DataFrame:
    """Return rows posted no earlier than an hour before ``as_of``, with the post time parsed as a timestamp."""
    columns = [
        "posted_at" if name == "timestamp" else name for name in ANALYTICS_DATA.columns
    ]
    return (
        with_post_time(analytics_data, "timestamp")
        .filter(_is_recent(as_of))
        .select(columns)
    )


def compare_modes(analytics_data: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the count, time span and throughput for all rows (``batch``) and for recent rows (``streaming``).

    ``processing_time`` is the event-time span in seconds, so ``throughput`` is the rate at which the posts
    were created. :func:`feedmill.streaming.comparisons.benchmark_modes` measures actual run times.
    """

    def build_mode_stats(mode: str, condition: Column) -> Column:
        posted_at = when(condition, col("posted_at"))
        return struct(
            lit(mode).alias("mode"),
            count_if(condition).alias("tweet_count"),
            F.min(posted_at).alias("start_time"),
            F.max(posted_at).alias("end_time"),
        )

    mode_stats = array(
        build_mode_stats("batch", lit(True)),
        build_mode_stats("streaming", _is_recent(as_of)),
    )
    modes_df = (
        with_post_time(analytics_data, "timestamp")
        .agg(mode_stats.alias("modes"))
        .select(inline("modes"))
    )
    duration = zeroifnull(unix_seconds("end_time") - unix_seconds("start_time")).cast(
        "double"
    )
    return modes_df.withColumns(
        {"processing_time": duration, "throughput": try_divide("tweet_count", duration)}
    )


def summarize_audience_and_engagement(analytics_data: DataFrame) -> DataFrame:
    """Count distinct non-null screen names and languages, and compute the mean and maximum engagement."""
    # Pre-aggregate to reduce the row count before Spark expands the rows for the two distinct counts.
    partials_df = analytics_data.groupBy("username", "language").agg(
        F.sum("engagement").alias("total"),
        count("engagement").alias("known"),
        F.max("engagement").alias("most"),
    )
    return partials_df.agg(
        count_distinct("username").alias("unique_users"),
        count_distinct("language").alias("unique_languages"),
        try_divide(F.sum("total"), F.sum("known")).alias("avg_engagement"),
        F.max("most").alias("max_engagement"),
    )


def storage_use(warehouse: Warehouse) -> DataFrame:
    """Return the exact row count and storage size of each warehouse table, plus a ``total`` row."""

    def get_table_stats(table: Table) -> dict:
        row_count = warehouse.read(table).count()
        return {
            "table_name": table.name,
            "table_rows": row_count,
            "size_bytes": warehouse.size_bytes(table.name),
        }

    table_stats = side_by_side(
        warehouse.spark, [partial(get_table_stats, table) for table in WAREHOUSE_TABLES]
    )
    totals = {
        name: sum(stats[name] for stats in table_stats)
        for name in ("table_rows", "size_bytes")
    }
    schema = "table_name string, table_rows bigint, size_bytes bigint"
    sizes_df = create_small_dataframe(
        warehouse.spark, [*table_stats, {"table_name": "total", **totals}], schema
    )
    return sizes_df.withColumn("size_mb", col("size_bytes") / BYTES_PER_MB)


@dataclass(frozen=True)
class MetricsReport:
    """Materialized results of the metrics job, seven rows in total."""

    modes: DataFrame
    storage: DataFrame
    engagement: DataFrame

    def text(self) -> str:
        modes_df = self.modes.withColumns(
            {name: format_utc(name) for name in ("start_time", "end_time")}
        )
        lines = [
            f"{row.mode}: {row.tweet_count} posts from {row.start_time or '-'} to {row.end_time or '-'}, "
            f"{row.processing_time:.0f} s, {_format_decimal(row.throughput, 4)} posts/s"
            for row in modes_df.collect()
        ]
        lines += [
            f"{row.table_name}: {row.table_rows} rows, {row.size_mb:.2f} MB"
            for row in self.storage.collect()
        ]
        user_count, language_count, mean, maximum = self.engagement.first()
        lines.append(f"{user_count} unique users, {language_count} unique languages")
        lines.append(
            f"engagement: {_format_decimal(mean, 2)} on average, {_format_decimal(maximum, 0)} at most"
        )
        return "\n".join(lines)


def _format_decimal(value: float | None, decimal_places: int) -> str:
    return "-" if value is None else f"{value:.{decimal_places}f}"


def run_metrics(warehouse: Warehouse, as_of: datetime | None = None) -> MetricsReport:
    """Compute warehouse metrics at ``as_of``, which defaults to now. Raises if a table is missing."""
    spark = warehouse.spark
    analytics_data = warehouse.read(ANALYTICS_DATA)

    def materialize_on_driver(df: DataFrame) -> DataFrame:
        return spark.createDataFrame(df.toArrow())

    tasks = [
        partial(
            materialize_on_driver,
            compare_modes(analytics_data, as_of or datetime.now(UTC)),
        ),
        partial(storage_use, warehouse),
        partial(
            materialize_on_driver, summarize_audience_and_engagement(analytics_data)
        ),
    ]
    return MetricsReport(*side_by_side(spark, tasks))


def metrics_report_run(
    spark: SparkSession, data_dir: str, as_of: datetime = FIXED_AS_OF
) -> DataFrame:
    """Run the metrics job on ``data_dir``, log its report, and return the batch and streaming comparison."""
    report = run_metrics(FolderWarehouse(spark, data_dir), as_of)
    log.info("Metrics as of %s\n%s", as_of, report.text())
    return report.modes


def recent_posts(
    spark: SparkSession, data_dir: str, as_of: datetime = FIXED_AS_OF
) -> DataFrame:
    """Return the analytics rows posted in the hour before ``as_of`` or later."""
    return recent_rows(load(spark, data_dir, "analytics_data"), as_of)


def analysis_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct user and language counts, and mean and maximum engagement, for the whole analytics table."""
    return summarize_audience_and_engagement(load(spark, data_dir, "analytics_data"))


def storage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and file sizes for the three warehouse tables in ``data_dir``, plus their total."""
    return storage_use(FolderWarehouse(spark, data_dir))
