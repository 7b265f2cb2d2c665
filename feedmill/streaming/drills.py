"""Recovery drills that simulate a restart and a crash while replaying archived traffic.

Run them on a cluster to verify that its storage provides the guarantees that exactly-once ingestion requires.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from feedmill.operators.columns import union_by_name
from feedmill.runtime import create_small_dataframe, new_work_dir
from feedmill.schemas import (
    ANALYTICS,
    MESSAGE_ID_COLUMNS,
    PROCESSED,
    PROCESSED_TWEETS,
    Table,
)
from feedmill.sources.topics import FolderTopics
from feedmill.sources.warehouse import FolderWarehouse
from feedmill.streaming.ingest import TopicIngest
from feedmill.streaming.replay import Replay

log = logging.getLogger(__name__)

FIRST_STOP = datetime(2025, 1, 14, 12, tzinfo=UTC)

RESTART_STATS_SCHEMA = "start_no int, messages_read bigint, rejected bigint, rows_total bigint, total_engagement bigint"

CRASH_MESSAGE = "drill: the write was cut off halfway"


def stream_restart_resume(
    spark: SparkSession, data_dir: str, first_stop: datetime = FIRST_STOP
) -> DataFrame:
    """Run the analytics ingest three times and return the message counts and table totals for each run.

    The first run reads the messages that arrived before ``first_stop``, the second reads the rest, and the third
    finds no new data. The runs share state only through their checkpoint and output folder.
    """
    work_dir = new_work_dir(spark, "restart-drill")
    replay = Replay(FolderTopics(spark, data_dir), f"{work_dir}/topics", [ANALYTICS])

    def run_ingest(run_number: int) -> dict:
        ingest = TopicIngest(replay.live, f"{work_dir}/ingest", ANALYTICS, reports=())
        prior_batch_count = ingest.batch_log.batch_count()
        run_outcomes = ingest.catch_up().outcomes(since_batch=prior_batch_count)
        totals = ingest.result().agg(
            count("*").alias("rows_total"),
            F.sum("engagement").alias("total_engagement"),
        )
        counts = {
            "messages_read": run_outcomes["messages"],
            "rejected": run_outcomes["rejected"],
        }
        return {"start_no": run_number, **counts, **totals.first().asDict()}

    replay.deliver(until=first_stop)
    first_run_stats = run_ingest(1)
    replay.deliver()
    return create_small_dataframe(
        spark, [first_run_stats, run_ingest(2), run_ingest(3)], RESTART_STATS_SCHEMA
    )


class CrashingWarehouse(FolderWarehouse):
    """A fault-injecting warehouse whose appends fail after writing about half of their rows."""

    def append_once(self, table: Table, df: DataFrame, batch_key: str) -> int:
        partial_writer = (
            df.select(table.columns)
            .sample(fraction=0.5, seed=0)
            .write.mode("overwrite")
        )
        partial_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        partial_writer.parquet(self.batch_path(table.name, batch_key))
        raise OSError(CRASH_MESSAGE)


def stream_failure_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the processed ingest while it writes its second batch, restart it, and return each message's outcome."""
    work_dir = new_work_dir(spark, "crash-drill")
    replay = Replay(FolderTopics(spark, data_dir), f"{work_dir}/topics", [PROCESSED])

    def run_ingest(warehouse_cls: type[FolderWarehouse]) -> TopicIngest:
        warehouse = warehouse_cls(spark, f"{work_dir}/warehouse")
        table = PROCESSED_TWEETS.traced()
        return TopicIngest(
            replay.live,
            f"{work_dir}/ingest",
            PROCESSED,
            warehouse,
            table,
            reports=(),
            list_repeats=True,
        ).catch_up()

    replay.deliver(until=replay.even_steps(2)[0])
    run_ingest(FolderWarehouse)
    replay.deliver()
    try:
        run_ingest(CrashingWarehouse)
    except StreamingQueryException as exc:
        if CRASH_MESSAGE not in str(exc):
            raise
        log.warning(
            "The processed ingest stopped (%s) and is started again.", CRASH_MESSAGE
        )
    else:
        raise RuntimeError("The failed write did not stop the stream.")
    return get_message_outcomes(run_ingest(FolderWarehouse))


def get_message_outcomes(ingest: TopicIngest) -> DataFrame:
    """Return each message's outcome in a processed-topic ingest, with its post's stored retweet and like counts."""
    stored = ingest.result().select(
        *MESSAGE_ID_COLUMNS, "tweet_id", "retweets", "likes"
    )
    duplicates = ingest.repeats.read().withColumnRenamed("post_id", "tweet_id")
    outcomes = {
        "stored": stored,
        "duplicate": duplicates.join(
            stored.drop(*MESSAGE_ID_COLUMNS), "tweet_id", "left"
        ),
        "rejected": ingest.quarantine.read().select(*MESSAGE_ID_COLUMNS),
    }
    messages = union_by_name(
        df.withColumn("outcome", lit(outcome)) for outcome, df in outcomes.items()
    )
    return messages.select(
        *MESSAGE_ID_COLUMNS, "outcome", "tweet_id", "retweets", "likes"
    )
