"""End-to-end pipeline: publish exported files to topics, ingest them into tables, and rebuild the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmill.operators.columns import union_by_name
from feedmill.plans.batch_report import HASHTAGS, LANGUAGES, USERS, rebuild_summaries
from feedmill.plans.publish import publish
from feedmill.plans.run_log import RunLog
from feedmill.runtime import new_work_dir
from feedmill.schemas import WAREHOUSE_TABLES
from feedmill.sources.files import dataset_path
from feedmill.sources.topics import FolderTopics, Topics
from feedmill.sources.warehouse import FolderWarehouse, Warehouse
from feedmill.streaming.service import IngestService

SUMMARIES = {"user": USERS, "language": LANGUAGES, "hashtag": HASHTAGS}


def run_all(
    input_path: str, topics: Topics, warehouse: Warehouse, state_dir: str
) -> DataFrame:
    """Publish the files, ingest the topics, rebuild the three summary tables and return their rows.

    ``state_dir`` holds the streaming checkpoints and each stage's rejected records.
    """
    publish(input_path, topics, f"{state_dir}/rejected_posts")
    IngestService(topics, warehouse, state_dir, with_reports=False).run()
    tables = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    summary_dfs = rebuild_summaries(tables, warehouse, RunLog())
    return union_by_name(
        breakdown.with_common_names(summary_dfs[breakdown]).select(
            lit(name).alias("summary"), "*"
        )
        for name, breakdown in SUMMARIES.items()
    )


def files_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post files in ``data_dir`` through new topics and a new warehouse, and return the three summaries."""
    work_dir = new_work_dir(spark, "end-to-end")
    topics = FolderTopics(spark, f"{work_dir}/data")
    warehouse = FolderWarehouse(spark, f"{work_dir}/data")
    return run_all(
        dataset_path(data_dir, "post_files"), topics, warehouse, f"{work_dir}/state"
    )
