"""Replay archived topics in message arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql.functions import col, lit, percentile_approx, unix_seconds

from feedmill.functions.times import timestamp_literal
from feedmill.operators.columns import union_by_name
from feedmill.runtime import side_by_side
from feedmill.schemas import Topic
from feedmill.sources.topics import FolderTopics, Topics


class Replay:
    """Replays an archive into the ``live`` topics in consecutive arrival-time ranges.

    Archive files may be in any order, so a stream has to read them in a single batch. A job that catches
    up on ``live`` after each delivery processes the same messages in multiple batches.
    """

    def __init__(self, archive: Topics, folder: str, topics: Sequence[Topic]):
        self.archive = archive
        self.topics = topics
        self.live = FolderTopics(archive.spark, folder)
        self._pending = lit(True)

    def even_steps(self, num_batches: int) -> list[datetime | None]:
        """Return cutoff times that split the archive into ``num_batches`` deliveries of roughly equal size."""
        messages = union_by_name(self.archive.read(topic) for topic in self.topics)
        quantiles = [step / num_batches for step in range(1, num_batches + 1)]
        cutoff_seconds = (
            messages.agg(
                percentile_approx(unix_seconds("arrived_at"), quantiles)
            ).first()[0]
            or []
        )
        return [
            *(datetime.fromtimestamp(cutoff, UTC) for cutoff in cutoff_seconds[:-1]),
            None,
        ]

    def deliver(self, until: datetime | None = None) -> None:
        """Deliver pending messages that arrived before ``until``, or all pending messages if it is None."""
        is_due = (
            lit(True) if until is None else col("arrived_at") < timestamp_literal(until)
        )
        batches = {
            topic: self.archive.read(topic).filter(self._pending & is_due)
            for topic in self.topics
        }
        side_by_side(
            self.archive.spark,
            [partial(self.live.append_log, *item) for item in batches.items()],
        )
        self._pending = self._pending & ~is_due
