"""Date-partitioned live analytics table. Post times are parsed at ingest to keep last-hour queries cheap."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DateType

from feedmill.functions.times import timestamp_literal, utc_date
from feedmill.operators.columns import with_post_time
from feedmill.plans.metrics import RECENT_WINDOW
from feedmill.schemas import (
    ANALYTICS,
    ANALYTICS_DATA,
    MESSAGE_ID_COLUMNS,
    TIMESTAMP,
    Field,
    Table,
)
from feedmill.sources.files import load
from feedmill.sources.topics import Topics
from feedmill.streaming.ingest import TopicIngest

# Default reference time for the lookback window in stream_dated_warehouse.
FIXED_AS_OF = datetime(2025, 1, 16, tzinfo=UTC)

DATED_ANALYTICS = Table(
    "dated_analytics",
    (
        *ANALYTICS_DATA.traced().fields,
        Field("posted_at", TIMESTAMP),
        Field("post_date", DateType()),
    ),
    generated_key=True,
    partitioned_by="post_date",
)


class DatePartitionedIngest(TopicIngest):
    """Backfills ``analytics_data`` and then ingests every valid message, partitioned by UTC post date.

    Rows with an unparseable timestamp have a null date. The message id columns are null for backfilled rows.
    """

    def __init__(self, topics: Topics, folder: str, analytics_data: DataFrame):
        super().__init__(topics, folder, ANALYTICS, table=DATED_ANALYTICS, reports=())
        self.initial = _with_post_date(analytics_data).withColumns(
            dict.fromkeys(MESSAGE_ID_COLUMNS, lit(None))
        )

    def prepare(self) -> None:
        self.warehouse.append_once(self.table, self.initial, "initial-copy")
        super().prepare()

    def records(self, messages: DataFrame) -> DataFrame:
        return _with_post_date(super().records(messages))

    def recent(self, as_of: datetime | None = None) -> DataFrame:
        """Return rows posted no earlier than an hour before ``as_of`` (default: now), pruning older partitions."""
        cutoff = timestamp_literal((as_of or datetime.now(UTC)) - RECENT_WINDOW)
        return self.result().filter(
            (col("post_date") >= utc_date(cutoff)) & (col("posted_at") >= cutoff)
        )


def _with_post_date(df: DataFrame) -> DataFrame:
    return with_post_time(df, "timestamp").withColumn(
        "post_date", utc_date("posted_at")
    )


def stream_dated_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = FIXED_AS_OF
) -> DataFrame:
    """Ingest the analytics topic and return row counts, post time range and last-hour metrics per date partition."""
    ingest = DatePartitionedIngest.over(
        spark, data_dir, load(spark, data_dir, "analytics_data")
    ).catch_up()
    daily_stats = (
        ingest.result()
        .groupBy("post_date")
        .agg(
            count("*").alias("row_count"),
            count("msg_offset").alias("streamed_rows"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    recent_stats = (
        ingest.recent(as_of)
        .groupBy("post_date")
        .agg(
            count("*").alias("recent_rows"),
            F.sum("engagement").alias("recent_engagement"),
        )
    )
    return daily_stats.join(recent_stats, "post_date", "left").fillna(
        0, ["recent_rows"]
    )
