"""Batch job that builds a six-section warehouse report and rebuilds three summary tables.

Metrics are computed over stored rows. Duplicate records are counted each time, followers are summed once per
post, and ``user_count`` counts rows. Users are grouped by screen name, so authors who share one are merged.
See :mod:`feedmill.analytics.authors` for per-author metrics.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from feedmill.operators.columns import union_by_name
from feedmill.operators.ranking import build_descending_order, top_k
from feedmill.operators.summaries import (
    Mean,
    RowCount,
    Summary,
    Total,
    compute_summaries,
)
from feedmill.plans.run_log import RUN_LOG, RunLog
from feedmill.runtime import map_concurrently, create_small_dataframe
from feedmill.schemas import (
    ANALYTICS_DATA,
    PROCESSED_TWEETS,
    RAW_TWEETS,
    WAREHOUSE_TABLES,
    Table,
)
from feedmill.sources.files import load
from feedmill.sources.warehouse import FolderWarehouse, Warehouse

REPORT_SCHEMA = (
    "section string, position int, name string, row_count bigint, total_followers bigint, "
    "avg_followers double, total_engagement bigint, avg_engagement double, "
    "avg_retweets double, max_retweets int, avg_likes double, max_likes int"
)


@dataclass(frozen=True, eq=False)
class Breakdown:
    """A summary of a warehouse table. The report lists its ``top`` groups by the measure ``ranked_by``.

    The summary's first measure must be its row count. If ``stored_as`` is set, all groups are written to that table.
    """

    section: str
    source: Table
    summary: Summary
    ranked_by: str
    top: int
    stored_as: str | None = None

    def of(self, warehouse: Warehouse) -> DataFrame:
        return self.summary.of(warehouse.read(self.source))

    def leaders(self, groups: DataFrame) -> DataFrame:
        return top_k(
            groups, self.top, build_descending_order(self.ranked_by, *self.summary.keys)
        )

    def with_common_names(self, groups: DataFrame) -> DataFrame:
        """Rename the key to ``name`` and the count to ``row_count`` so that different breakdowns can be unioned."""
        (key_col,), (count_col, *_) = self.summary.keys, self.summary.measures
        return groups.withColumnsRenamed({key_col: "name", count_col: "row_count"})


USER_SUMMARY = Summary(
    ("username",),
    {
        "tweet_count": RowCount(),
        "total_followers": Total("followers"),
        "avg_followers": Mean("followers"),
        "total_engagement": Total("engagement"),
    },
)
LANGUAGE_SUMMARY = Summary(
    ("language",),
    {
        "tweet_count": RowCount(),
        "avg_engagement": Mean("engagement"),
        "total_engagement": Total("engagement"),
    },
)
LOCATION_SUMMARY = Summary(
    ("location",),
    {
        "user_count": RowCount(),
        "total_followers": Total("followers"),
        "avg_engagement": Mean("engagement"),
    },
)
HASHTAG_SUMMARY = Summary(
    ("hashtags",),
    {
        "usage_count": RowCount(),
        "avg_retweets": Mean("retweets"),
        "avg_likes": Mean("likes"),
    },
)

USERS = Breakdown(
    "users", ANALYTICS_DATA, USER_SUMMARY, "total_engagement", 5, "user_metrics_summary"
)
LANGUAGES = Breakdown(
    "languages",
    ANALYTICS_DATA,
    LANGUAGE_SUMMARY,
    "tweet_count",
    20,
    "language_metrics_summary",
)
LOCATIONS = Breakdown(
    "locations", ANALYTICS_DATA, LOCATION_SUMMARY, "total_followers", 5
)
HASHTAGS = Breakdown(
    "hashtags",
    PROCESSED_TWEETS,
    HASHTAG_SUMMARY,
    "usage_count",
    10,
    "hashtag_metrics_summary",
)

BREAKDOWNS = (USERS, LANGUAGES, LOCATIONS, HASHTAGS)
SECTIONS = ("basic", "engagement", *(breakdown.section for breakdown in BREAKDOWNS))


def compute_overall_counts(
    raw_tweets: DataFrame, groups: Mapping[Breakdown, DataFrame]
) -> DataFrame:
    """Count posts and distinct users, languages and locations. Null counts as a distinct value."""
    dfs_by_name = {
        "tweets": raw_tweets,
        **{b.section: groups[b] for b in (USERS, LANGUAGES, LOCATIONS)},
    }
    return union_by_name(
        df.agg(
            lit(position).alias("position"),
            lit(name).alias("name"),
            count("*").alias("row_count"),
        )
        for position, (name, df) in enumerate(dfs_by_name.items(), start=1)
    )


def compute_overall_engagement(processed_tweets: DataFrame) -> DataFrame:
    """Compute the mean and maximum number of retweets and likes."""
    agg_funcs = {"avg": avg, "max": F.max}
    return processed_tweets.agg(
        *[
            func(col).alias(f"{name}_{col}")
            for col in ("retweets", "likes")
            for name, func in agg_funcs.items()
        ]
    )


def compute_breakdowns(
    table: Table, df: DataFrame
) -> tuple[dict[Breakdown, DataFrame], int]:
    """Compute a table's breakdowns and row count. Multiple breakdowns share a single scan."""
    breakdowns = [breakdown for breakdown in BREAKDOWNS if breakdown.source == table]
    if len(breakdowns) < 2:
        return {
            breakdown: breakdown.summary.of(df) for breakdown in breakdowns
        }, df.count()
    groups, row_count = compute_summaries(
        df, [breakdown.summary for breakdown in breakdowns]
    )
    return dict(zip(breakdowns, groups)), row_count


def rebuild_summaries(
    tables: Mapping[Table, DataFrame], output: Warehouse, run_log: RunLog
) -> dict[Breakdown, DataFrame]:
    """Overwrite the three summary tables. Return each breakdown's groups, read from its table if it has one."""

    def write_summary(
        breakdown: Breakdown, groups: Mapping[Breakdown, DataFrame]
    ) -> DataFrame:
        if not breakdown.stored_as:
            return groups[breakdown]
        with run_log.step("write", breakdown.stored_as):
            return output.overwrite(breakdown.stored_as, groups[breakdown])

    def rebuild_table_summaries(table: Table) -> dict[Breakdown, DataFrame]:
        with run_log.step("load", table.name) as entry:
            groups, entry["row_count"] = compute_breakdowns(table, tables[table])
        return map_concurrently(
            output.spark, list(groups), partial(write_summary, groups=groups)
        )

    return dict(
        ChainMap(
            *map_concurrently(
                output.spark, list(tables), rebuild_table_summaries
            ).values()
        )
    )


def build_report_section(
    section: str,
    tables: Mapping[Table, DataFrame],
    groups: Mapping[Breakdown, DataFrame],
) -> DataFrame:
    """Build one report section of at most twenty rows."""
    if section == "basic":
        return compute_overall_counts(tables[RAW_TWEETS], groups)
    if section == "engagement":
        return compute_overall_engagement(tables[PROCESSED_TWEETS]).withColumn(
            "position", lit(1)
        )
    (breakdown,) = [b for b in BREAKDOWNS if b.section == section]
    return breakdown.with_common_names(breakdown.leaders(groups[breakdown]))


@dataclass(frozen=True)
class BatchRun:
    """The report and step timings of one batch run."""

    report: DataFrame
    timings: DataFrame

    def text(self) -> str:
        """Render the sections in order as text, omitting each section's all-null columns."""
        section_texts = []
        for section in SECTIONS:
            pdf = (
                self.report.where(F.col("section") == section)
                .drop("section")
                .toPandas()
                .sort_values("position")
            )
            section_texts.append(
                f"{section}\n{pdf.dropna(axis='columns', how='all').round(2).to_string(index=False)}"
            )
        return "\n\n".join(section_texts)


def run_batch(warehouse: Warehouse, output: Warehouse) -> BatchRun:
    """Run the batch job on ``warehouse`` and write the summaries, report and timings to ``output``.

    The two warehouses may be the same. Raises if a table is missing or a write fails.
    """
    spark, run_log = warehouse.spark, RunLog()

    def collect_section(section: str, **inputs: Mapping) -> list[dict]:
        with run_log.step("section", section) as entry:
            rows = [
                {"section": section, **row.asDict()}
                for row in build_report_section(section, **inputs).collect()
            ]
            entry["row_count"] = len(rows)
        return rows

    with run_log.step("run", "total"):
        tables = map_concurrently(spark, WAREHOUSE_TABLES, warehouse.read)
        groups = rebuild_summaries(tables, output, run_log)
        sections = map_concurrently(
            spark, SECTIONS, partial(collect_section, tables=tables, groups=groups)
        )
        report_df = output.overwrite(
            "batch_report",
            create_small_dataframe(spark, chain(*sections.values()), REPORT_SCHEMA),
        )

    timings_df = run_log.table(spark)
    output.ensure([RUN_LOG])
    output.append(RUN_LOG, timings_df)
    return BatchRun(report_df, timings_df)


def _run_batch_on_data_dir(spark: SparkSession, data_dir: str) -> BatchRun:
    return run_batch(
        FolderWarehouse(spark, data_dir), FolderWarehouse.scratch(spark, "batch-report")
    )


def _rebuild_summary(
    spark: SparkSession, data_dir: str, breakdown: Breakdown
) -> DataFrame:
    summary_df = breakdown.of(FolderWarehouse(spark, data_dir))
    return FolderWarehouse.scratch(spark, "summary").overwrite(
        breakdown.stored_as, summary_df
    )


def _get_top_groups(
    spark: SparkSession, data_dir: str, breakdown: Breakdown
) -> DataFrame:
    return breakdown.leaders(breakdown.of(FolderWarehouse(spark, data_dir)))


def batch_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on ``data_dir`` and return its report, one row per section and position."""
    return _run_batch_on_data_dir(spark, data_dir).report


def batch_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on ``data_dir`` and return the duration of each load, section and write, plus the total."""
    return _run_batch_on_data_dir(spark, data_dir).timings.drop("entry_id")


def user_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the summary table of post count, followers and engagement per screen name."""
    return _rebuild_summary(spark, data_dir, USERS)


def hashtag_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the summary table of usage count, mean retweets and mean likes per first hashtag."""
    return _rebuild_summary(spark, data_dir, HASHTAGS)


def language_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the summary table of post count and engagement per language."""
    return _rebuild_summary(spark, data_dir, LANGUAGES)


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, total followers and mean engagement per location."""
    return LOCATIONS.of(FolderWarehouse(spark, data_dir))


def basic_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's counts of posts, users, languages and locations."""
    warehouse = FolderWarehouse(spark, data_dir)
    return compute_overall_counts(
        warehouse.read(RAW_TWEETS), {b: b.of(warehouse) for b in BREAKDOWNS}
    )


def engagement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's mean and maximum retweets and likes."""
    return compute_overall_engagement(load(spark, data_dir, "processed_tweets"))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five screen names by total engagement."""
    return _get_top_groups(spark, data_dir, USERS)


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty languages by post count."""
    return _get_top_groups(spark, data_dir, LANGUAGES)


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five locations by total followers."""
    return _get_top_groups(spark, data_dir, LOCATIONS)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags by post count, using only each post's first hashtag."""
    return _get_top_groups(spark, data_dir, HASHTAGS)
