"""Command-line interface. Locations are passed as arguments, and credentials as environment variables."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmill.catalog import discover_queries
from feedmill.plans.batch_report import run_batch
from feedmill.plans.end_to_end import run_all
from feedmill.plans.erasure import erase_inactive_authors
from feedmill.plans.gap_repair import POST_TABLES, repair_gaps
from feedmill.plans.metrics import run_metrics
from feedmill.plans.publish import publish
from feedmill.plans.transfers import compact
from feedmill.schemas import (
    ANALYTICS,
    ANALYTICS_DATA,
    PROCESSED,
    PROCESSED_TWEETS,
    TOPICS,
    Table,
)
from feedmill.session import build_session
from feedmill.sources.database import Database, DatabaseWarehouse
from feedmill.sources.topics import FolderTopics, KafkaTopics, Topics
from feedmill.sources.warehouse import FolderWarehouse, MissingTableError, Warehouse
from feedmill.streaming import (
    alerts,
    dated,
    landing,
    post_time,
    quarantine,
    redrive,
    reports,
    upserts,
)
from feedmill.streaming.jobs import run_concurrently
from feedmill.streaming.service import IngestService
from feedmill.streaming.topic_join import TopicJoin

KAFKA_SCHEME = "kafka://"
KAFKA_VARIABLE_PREFIX = "FEEDMILL_KAFKA_"
MAX_DISPLAY_ROWS = 50

# The jobs that ``watch`` can run, with their extra arguments. ``Table`` arguments are read from the warehouse.
LIVE_JOBS = {
    **{
        report.name: (reports.RunningReports, report) for report in reports.LIVE_REPORTS
    },
    "processed_top_lists": (reports.IntervalTopLists, PROCESSED),
    "analytics_top_lists": (reports.IntervalTopLists, ANALYTICS),
    **{
        f"{topic.name}_records": (landing.LandingJob, landing.decoded_records, [topic])
        for topic in TOPICS
    },
    "rejected_messages": (landing.LandingJob, quarantine.rejected_messages),
    "incomplete_records": (landing.LandingJob, quarantine.incomplete_records),
    "hourly_engagement": (post_time.HourlyEngagement,),
    "hashtag_authors": (post_time.DailyHashtagAuthors,),
    "sliding_hashtags": (post_time.SlidingHashtags,),
    "sessions": (post_time.UserSessions,),
    "topic_join": (TopicJoin,),
    "follower_jumps": (alerts.FollowerChangeAlerts,),
    "engagement_alerts": (alerts.EngagementAlerts, ANALYTICS_DATA),
    "dated_analytics": (dated.DatePartitionedIngest, ANALYTICS_DATA),
    "counts": (upserts.CountsUpsert, PROCESSED_TWEETS),
    "user_summary": (upserts.UserSummaryUpsert, ANALYTICS_DATA),
    "profiles": (upserts.ProfileUpsert, ANALYTICS_DATA),
}


def open_topics(spark: SparkSession, location: str) -> Topics:
    """Open the topics at ``kafka://host:port`` or in a data folder.

    An environment variable such as ``FEEDMILL_KAFKA_SASL_JAAS_CONFIG`` maps to the option ``kafka.sasl.jaas.config``.
    """
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopics(spark, location)
    options = {
        "kafka."
        + name.removeprefix(KAFKA_VARIABLE_PREFIX).lower().replace("_", "."): value
        for name, value in os.environ.items()
        if name.startswith(KAFKA_VARIABLE_PREFIX)
    }
    return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME), options)


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse at a JDBC URL or in a data folder."""
    if location.startswith("jdbc:"):
        return DatabaseWarehouse(spark, Database.at(location))
    return FolderWarehouse(spark, location)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _publish(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish posts from exported JSON files to the three topics."""
    stats = publish(
        given.input, open_topics(spark, given.topics), f"{given.state}/rejected_posts"
    )
    print(
        f"{stats.posts_published} of {stats.posts_read} posts published, {stats.broken_files} broken files"
    )


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    """Stream the three topics into the three warehouse tables."""
    service = IngestService(
        open_topics(spark, given.topics),
        open_warehouse(spark, given.warehouse),
        given.state,
    )
    if given.every:
        service.run(given.every)
    else:
        _show(service.catch_up())


def _watch(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a streaming report, upsert, join or alert on the topics."""

    def resolve_arg(arg: object) -> object:
        if not isinstance(arg, Table):
            return arg
        if not given.warehouse:
            raise SystemExit(
                f"{given.job} starts from the table {arg.name}: give --warehouse."
            )
        return open_warehouse(spark, given.warehouse).read(arg)

    job_class, *job_args = LIVE_JOBS[given.job]
    job = job_class(
        open_topics(spark, given.topics),
        f"{given.state}/{given.job}",
        *map(resolve_arg, job_args),
    )
    run_concurrently([job], given.every)
    _show(job.result())


def _report(spark: SparkSession, given: argparse.Namespace) -> None:
    """Report on the warehouse and rebuild its summary tables."""
    result = run_batch(
        open_warehouse(spark, given.warehouse),
        open_warehouse(spark, given.output or given.warehouse),
    )
    print(result.text())


def _metrics(spark: SparkSession, given: argparse.Namespace) -> None:
    """Compare all stored posts with the last hour, and report storage and engagement metrics."""
    print(run_metrics(open_warehouse(spark, given.warehouse), given.as_of).text())


def _run_all(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish files, ingest the topics and rebuild the summary tables."""
    _show(
        run_all(
            given.input,
            open_topics(spark, given.topics),
            open_warehouse(spark, given.warehouse),
            given.state,
        )
    )


def _compact(spark: SparkSession, given: argparse.Namespace) -> None:
    """Copy the warehouse tables, sorted by key, to a new warehouse."""
    _show(
        compact(
            open_warehouse(spark, given.warehouse), open_warehouse(spark, given.target)
        )
    )


def _redrive(spark: SparkSession, given: argparse.Namespace) -> None:
    """Redrive quarantined messages with corrections applied. The ingest must not be running."""
    service = IngestService(
        open_topics(spark, given.topics),
        open_warehouse(spark, given.warehouse),
        given.state,
    )
    _show(
        redrive.redrive_service(service, given.mends)
        .groupBy("topic", "outcome")
        .count()
        .orderBy("topic", "outcome")
    )


def _repair(spark: SparkSession, given: argparse.Namespace) -> None:
    """Backfill missing posts in the raw and processed tables from each other."""
    warehouse = open_warehouse(spark, given.warehouse)
    batch = repair_gaps(warehouse, warehouse.read(ANALYTICS_DATA))
    for table in POST_TABLES:
        print(f"{table.name}: {warehouse.batch_rows(table, batch)} posts restored")


def _erase(spark: SparkSession, given: argparse.Namespace) -> None:
    """Copy the warehouse to a new one, excluding authors who have not posted since the cutoff."""
    _show(
        erase_inactive_authors(
            open_warehouse(spark, given.warehouse),
            open_warehouse(spark, given.target),
            given.cutoff,
        )
    )


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a built-in query on a data folder."""
    result_df = discover_queries()[given.name](spark, given.data_dir)
    if given.output:
        result_df.write.parquet(given.output)
    else:
        _show(result_df)


def build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "input": {"help": "a JSON file of posts, or a folder of them"},
        "job": {"choices": LIVE_JOBS, "metavar": "job", "help": "one of %(choices)s"},
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "as shown by the command 'list'",
        },
        "data_dir": {"help": "a folder that holds the datasets as <name>.parquet"},
        "target": {"help": "the new warehouse: a JDBC URL, or a data folder"},
        "mends": {"help": "a data folder that holds the mends of the three topics"},
        "--cutoff": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "an ISO time, like --as-of",
        },
        "--topics": {"required": True, "help": "kafka://host:port, or a data folder"},
        "--warehouse": {"required": True, "help": "a JDBC URL, or a data folder"},
        "--state": {
            "required": True,
            "help": "a shared folder for saved progress, rejects and reports",
        },
        "--every": {
            "help": "keep running, with a batch at this interval, such as '30 seconds'"
        },
        "--output": {"help": "where to store the results"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "an ISO time, in UTC unless it has an offset",
        },
    }
    parser = argparse.ArgumentParser(prog="feedmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        return subparser

    add_command("publish", _publish, "input", "--topics", "--state")
    add_command("ingest", _ingest, "--topics", "--warehouse", "--state", "--every")
    watch_parser = add_command("watch", _watch, "job", "--topics", "--state", "--every")
    watch_parser.add_argument(
        "--warehouse", help="for jobs that start from a stored table"
    )
    add_command("report", _report, "--warehouse", "--output")
    add_command("metrics", _metrics, "--warehouse", "--as-of")
    add_command("run-all", _run_all, "input", "--topics", "--warehouse", "--state")
    add_command("compact", _compact, "target", "--warehouse")
    add_command("redrive", _redrive, "mends", "--topics", "--warehouse", "--state")
    add_command("repair", _repair, "--warehouse")
    add_command("erase", _erase, "target", "--warehouse", "--cutoff")
    add_command("query", _query, "name", "data_dir", "--output")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def log_to_console() -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedmill").setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    log_to_console()
    try:
        args.run(build_session(f"feedmill {args.command}"), args)
    except (MissingTableError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(str(exc)) from exc
