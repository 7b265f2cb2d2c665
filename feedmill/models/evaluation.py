"""Time-based holdout evaluation: models are trained on posts before a cutoff and evaluated on the rest."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.functions.times import timestamp_literal
from feedmill.operators.columns import filter_tagged, filter_valid_post_time
from feedmill.runtime import create_small_dataframe
from feedmill.sources import files

log = logging.getLogger(__name__)

# Default train/test cutoff for the queries that read from a data directory.
DEFAULT_CUTOFF = datetime(2025, 1, 6, tzinfo=UTC)

EVALUATION_SCHEMA = "metric string, cases bigint, model double, baseline double"


def split_by_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split on ``posted_at`` into the rows before the cutoff and the rows at or after it."""
    return df.filter(col("posted_at") < timestamp_literal(cutoff)), df.filter(
        col("posted_at") >= timestamp_literal(cutoff)
    )


def get_tagged_posts(raw_tweets: DataFrame) -> DataFrame:
    """Return the raw rows with a valid first hashtag and a parseable timestamp, as ``tag`` and ``posted_at``."""
    return filter_valid_post_time(
        filter_tagged(raw_tweets), "created_at"
    ).withColumnRenamed("hashtag", "tag")


def report(
    spark: SparkSession,
    output_dir: str,
    metric: str,
    n_cases: int,
    model_score: float | None,
    baseline_score: float | None,
) -> None:
    """Log the model and baseline scores, and write them to the ``evaluation`` table in ``output_dir``."""
    results = {
        "metric": metric,
        "cases": n_cases,
        "model": model_score,
        "baseline": baseline_score,
    }
    log.info(
        "%(metric)s on %(cases)d held-out cases: model %(model)s, baseline %(baseline)s",
        results,
    )
    files.write(
        create_small_dataframe(spark, [results], EVALUATION_SCHEMA),
        f"{output_dir}/evaluation",
    )
