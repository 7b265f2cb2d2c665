"""Archive of the raw table, partitioned by UTC date so that individual days can be read or overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from feedmill.functions.times import utc_date, format_utc
from feedmill.operators.columns import with_post_time
from feedmill.runtime import new_work_dir
from feedmill.sources.files import load


class DailyArchive:
    """Date-partitioned archive of ``raw_tweets`` at ``path``. Unparseable timestamps get their own partition."""

    def __init__(self, raw_tweets: DataFrame, path: str):
        self.path = path
        self._rows = with_post_time(raw_tweets, "created_at").withColumns(
            {"post_date": utc_date("posted_at"), "posted_text": format_utc("posted_at")}
        )

    def write(self, epoch_day: int | None = None) -> None:
        """Write all days, or only ``epoch_day`` (days since 1970-01-01). Other partitions are left untouched."""
        df = (
            self._rows
            if epoch_day is None
            else self._rows.filter(unix_date("post_date") == epoch_day)
        )
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        writer = df.hint("rebalance", "post_date").write.partitionBy("post_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Read the archive. Filtering on ``post_date`` enables partition pruning."""
        archived_df = self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self.path
        )
        return archived_df.select(self._rows.columns)

    def latest_day(self) -> int | None:
        """Return the latest archived date as an epoch day, since post timestamps can exceed Python's date range."""
        return self.read().agg(unix_date(F.max("post_date"))).first()[0]


def daily_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw table in ``data_dir``, rewrite the latest day as a nightly refresh would, and read it back."""
    archive = DailyArchive(
        load(spark, data_dir, "raw_tweets"), new_work_dir(spark, "archive")
    )
    archive.write()
    if (latest_day := archive.latest_day()) is not None:
        archive.write(latest_day)
    return archive.read()
