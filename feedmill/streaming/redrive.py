"""Redrive corrected messages from an ingest's quarantine through its validation rules.

A run first logs the outcome of each correction, then appends the released records as a batch named after the run.
The next run can therefore complete an interrupted one without retrying a correction or storing a record twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedmill.operators.columns import union_by_name
from feedmill.operators.joins import skew_join
from feedmill.operators.keys import KeyStats, semi_join_stored
from feedmill.operators.ranking import first_per_key
from feedmill.runtime import (
    map_concurrently,
    materialize,
    materialize_with_metric,
    new_work_dir,
)
from feedmill.schemas import ANALYTICS, MESSAGE_ID_COLUMNS, PROCESSED, RAW
from feedmill.sources.files import load
from feedmill.sources.topics import FolderTopics
from feedmill.sources.warehouse import FolderWarehouse, copy_tables
from feedmill.streaming.ingest import TopicIngest
from feedmill.streaming.outputs import BatchTable
from feedmill.streaming.quarantine import validate_messages
from feedmill.streaming.service import IngestService

MESSAGE_JOIN_KEYS = list(MESSAGE_ID_COLUMNS)
CORRECTION_ORDER = ("mended_at", "mend_id")
ATTEMPT_SCHEMA = "partition_no bigint, msg_offset bigint, mend_id bigint, mended_at timestamp, reason string, outcome string"

# Each topic's author column, post time column, and the count columns that sum to its engagement.
OUTPUT_FIELDS = {
    RAW: ("user_name", "created_at", "retweet_count", "favorite_count"),
    PROCESSED: ("user", "timestamp", "retweets", "likes"),
    ANALYTICS: ("username", "timestamp", "engagement"),
}


class Redrive:
    """Applies corrections to an ingest's quarantine and logs them in ``attempts``. The ingest must not be running."""

    def __init__(self, ingest: TopicIngest):
        self.ingest = ingest
        self.topic = ingest.topic
        self.table = ingest.table
        schema = StructType([*StructType.fromDDL(ATTEMPT_SCHEMA), *self.topic.schema])
        self.attempts = BatchTable(ingest.spark, f"{ingest.folder}/redrives", schema)

    def run(self, corrections: DataFrame) -> DataFrame | None:
        """Try each pending message's new corrections in order, stopping at the first that passes validation.

        That correction releases the message as ``stored``, or as ``duplicate`` if its post id is already stored.
        If the run queried the table, return the stored rows of all released posts for reuse in :meth:`account`.
        """
        run_id = self.attempts.batch_count()
        if run_id:
            self._store(run_id - 1)
        new_attempts, attempt_count = materialize_with_metric(
            self._tried(corrections), count("*")
        )
        if not attempt_count:
            return None
        has_natural_key = not self.table.generated_key
        existing = (
            materialize(
                self._stored_posts(union_by_name([self.attempts.read(), new_attempts]))
            )
            if has_natural_key
            else None
        )
        self.attempts.append(
            self._with_outcome(new_attempts, existing).select(
                self.attempts.schema.names
            ),
            run_id,
        )
        appended = self._store(run_id)
        return (
            existing.union(appended.select(existing.columns))
            if has_natural_key
            else None
        )

    def waiting(self) -> DataFrame:
        """Return the quarantined rows that no correction has released."""
        return self.ingest.quarantine.read().join(
            self.attempts.read().dropna(subset="outcome"),
            MESSAGE_JOIN_KEYS,
            "left_anti",
        )

    def account(self, posts: DataFrame | None = None) -> DataFrame:
        """Report the attempt count, outcome and stored fields of every message that was ever quarantined.

        Pass the ``posts`` returned by the latest run to avoid a second table lookup.
        """
        attempts = self.attempts.read()
        stored = self.ingest.result()
        attempt_stats = attempts.groupBy(MESSAGE_JOIN_KEYS).agg(
            count("*").alias("attempts"),
            max_by("reason", struct(*CORRECTION_ORDER)).alias("last_reason"),
        )
        released = attempts.dropna(subset="outcome").drop("reason")
        post_id = lit(None).cast("string")
        if not self.table.generated_key:
            key = self.table.key
            post_id = col(self.table.key)
            stored_posts = self._stored_posts(attempts) if posts is None else posts
            released = released.select(*MESSAGE_JOIN_KEYS, "outcome", key).join(
                stored_posts, key
            )

        author_col, time_col, *count_cols = OUTPUT_FIELDS[self.topic]
        messages = (
            self.ingest.quarantine.read()
            .join(attempt_stats, MESSAGE_JOIN_KEYS, "left")
            .join(released, MESSAGE_JOIN_KEYS, "left")
        )
        return messages.select(
            "topic",
            *MESSAGE_JOIN_KEYS,
            "reason",
            zeroifnull("attempts").alias("attempts"),
            coalesce("outcome", lit("quarantined")).alias("outcome"),
            when(isnull("outcome"), coalesce("last_reason", "reason")).alias(
                "last_reason"
            ),
            post_id.alias("tweet_id"),
            col(author_col).alias("author"),
            col(time_col).alias("created_at"),
            sum(col(name).cast("bigint") for name in count_cols).alias("engagement"),
            stored.select(count("*")).scalar().alias("table_rows"),
        )

    def _tried(self, corrections: DataFrame) -> DataFrame:
        pending = corrections.join(self.attempts.read(), "mend_id", "left_anti").join(
            self.waiting(), MESSAGE_JOIN_KEYS, "left_semi"
        )
        validated = validate_messages(
            pending.withColumn("msg_key", lit("")), self.topic, self.table
        )
        sort_key = struct(*CORRECTION_ORDER)
        first_valid = (
            validated.filter(isnull("reason"))
            .groupBy(MESSAGE_JOIN_KEYS)
            .agg(F.min(sort_key).alias("release"))
        )
        return skew_join(validated, first_valid, MESSAGE_JOIN_KEYS, "left").filter(
            isnull("release") | (sort_key <= col("release"))
        )

    def _stored_posts(self, attempts: DataFrame) -> DataFrame:
        """Return the id and output fields of each stored post referenced by an accepted correction."""
        key = self.table.key
        accepted = attempts.filter(isnull("reason"))
        stored_posts = self.ingest.result().select(key, *OUTPUT_FIELDS[self.topic])
        return semi_join_stored(stored_posts, accepted, key, KeyStats.of(accepted, key))

    def _with_outcome(
        self, attempts: DataFrame, existing: DataFrame | None
    ) -> DataFrame:
        inserts = attempts.filter(isnull("reason"))
        if not self.table.generated_key:
            key = self.table.key
            inserts = first_per_key(
                inserts.select(key, *CORRECTION_ORDER), [key], CORRECTION_ORDER
            ).join(existing, key, "left_anti")
        flagged = attempts.join(
            inserts.select("mend_id", lit("stored").alias("outcome")), "mend_id", "left"
        )
        return flagged.withColumn(
            "outcome", when(isnull("reason"), coalesce("outcome", lit("duplicate")))
        )

    def _store(self, run_id: int) -> DataFrame:
        rows = self.attempts.batch(run_id).filter(col("outcome") == "stored")
        if self.table.generated_key:
            rows = rows.withColumn(
                self.table.key,
                monotonically_increasing_id() + self.ingest.highest_id() + 1,
            )
        batch_name = f"redrive-{uuid.uuid5(uuid.NAMESPACE_URL, self.attempts.folder).hex}-{run_id}"
        self.ingest.warehouse.append_once(self.table, rows, batch_name)
        return rows


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a data folder's topics into a copy of its warehouse, redrive its corrections, and report the outcomes."""
    folder = new_work_dir(spark, "redrive")
    warehouse = FolderWarehouse(spark, f"{folder}/warehouse")
    copy_tables(FolderWarehouse(spark, data_dir), warehouse)
    service = IngestService(
        FolderTopics(spark, data_dir), warehouse, folder, with_reports=False
    )
    service.run()
    return redrive_service(service, data_dir)


def redrive_service(service: IngestService, corrections_dir: str) -> DataFrame:
    """Redrive a service's three quarantines with a data folder's corrections, and return the combined report."""
    spark = service.topics.spark

    def redrive_ingest(ingest: TopicIngest) -> DataFrame:
        redrive = Redrive(ingest)
        posts = redrive.run(load(spark, corrections_dir, ingest.topic.mends))
        return redrive.account(posts)

    return union_by_name(
        map_concurrently(spark, service.ingests, redrive_ingest).values()
    )
