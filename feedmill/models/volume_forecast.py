"""Week-ahead forecast of hourly post volume per language, for stream capacity planning."""

from __future__ import annotations

from datetime import datetime
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    least,
    lit,
    median,
    percentile,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from feedmill.functions.times import (
    floor_div,
    epoch_hour,
    hour_start,
    timestamp_literal,
)
from feedmill.models.evaluation import DEFAULT_CUTOFF, report
from feedmill.operators.columns import filter_valid_post_time
from feedmill.runtime import materialize, new_work_dir
from feedmill.sources import files

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY

# Averaging window of the flat baseline forecast that the model is evaluated against.
BASELINE_HOURS = 3 * HOURS_PER_WEEK

# Hyperbolic decay: a day of this age gets half the weight of the latest day, and a day twice as old gets a third.
HALF_LIFE_DAYS = 28

# A day below this fraction of typical daily volume is treated as incomplete and counts as a partial day.
COLLECTED_SHARE = 0.1

# Post count at which a language's own hourly seasonality gets the same weight as the global prior.
SEASONALITY_PRIOR_POSTS = 5_000


def _sum_by_hour_of_day(value: Column) -> Column:
    hour_of_day = pmod("hour", lit(HOURS_PER_DAY))
    return array(
        *[
            zeroifnull(F.sum(when(hour_of_day == hour, value)))
            for hour in range(HOURS_PER_DAY)
        ]
    )


def _estimate_global_seasonality(
    history: DataFrame,
) -> tuple[list[float], list[float], float]:
    """Return hourly shares, weekday factors relative to the mean, and total day weight across all languages.

    Hours and weekdays are indexed from the cutoff. Medians keep one-off news spikes out of the forecast.
    """
    posts = col("posts")
    daily = history.groupBy("day", "weight").agg(
        F.sum(posts).alias("posts"), _sum_by_hour_of_day(posts).alias("by_time")
    )
    min_daily_posts = COLLECTED_SHARE * (
        daily.agg(percentile(posts, 0.5, posts)).first()[0] or 1
    )

    def complete_day_median(value: Column) -> Column:
        return median(when(posts >= min_daily_posts, value))

    weekday = pmod("day", lit(DAYS_PER_WEEK))
    profile, volumes, median_volume, total_weight = daily.agg(
        array(
            *[
                zeroifnull(complete_day_median(col("by_time")[hour])) + 1
                for hour in range(HOURS_PER_DAY)
            ]
        ),
        array(
            *[
                complete_day_median(when(weekday == day, posts))
                for day in range(DAYS_PER_WEEK)
            ]
        ),
        complete_day_median(posts),
        F.sum(col("weight") * least(posts / min_daily_posts, lit(1))),
    ).first()
    volumes = [volume or median_volume or 1 for volume in volumes]
    return (
        [count / sum(profile) for count in profile],
        [volume / fmean(volumes) for volume in volumes],
        total_weight or 1,
    )


def forecast_week(hourly: DataFrame) -> DataFrame:
    """Return ``predicted_posts`` and the ``flat`` baseline for each language and ``hour`` of the next week.

    ``hourly`` holds ``posts`` per ``lang`` and ``hour``, a negative offset from the cutoff. Each prediction is
    the product of the language's daily volume, the weekday factor and the hour's share of the day. The full
    history is used, with recent days weighted more heavily.
    """
    day = floor_div(col("hour"), HOURS_PER_DAY)
    hour_of_day = pmod("hour", lit(HOURS_PER_DAY))
    history = hourly.withColumns(
        {"day": day, "weight": HALF_LIFE_DAYS / (HALF_LIFE_DAYS - 1 - day)}
    )
    hourly_shares, weekday_factors, total_weight = _estimate_global_seasonality(history)

    weighted_posts = col("weight") * col("posts")
    language_stats = history.groupBy("lang").agg(
        _sum_by_hour_of_day(weighted_posts).alias("by_time"),
        F.sum(weighted_posts).alias("weighed"),
        (
            zeroifnull(F.sum(when(col("hour") >= -BASELINE_HOURS, col("posts"))))
            / BASELINE_HOURS
        ).alias("flat"),
    )
    share = (
        get("by_time", hour_of_day)
        + SEASONALITY_PRIOR_POSTS * get(lit(hourly_shares), hour_of_day)
    ) / (col("weighed") + SEASONALITY_PRIOR_POSTS)
    predicted = (
        col("weighed")
        / total_weight
        * get(lit(weekday_factors), day.cast("int"))
        * share
    )
    return language_stats.withColumn(
        "hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select("lang", "hour", predicted.alias("predicted_posts"), "flat")


def train_and_test(
    raw_tweets: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Forecast the week starting at ``cutoff`` and write it to ``output_dir`` with the actual post counts.

    ``cutoff`` must fall on the hour. The model's error is reported alongside that of the flat baseline, each
    language's hourly mean over three weeks.
    """
    cutoff_hour = epoch_hour(timestamp_literal(cutoff))
    hourly = materialize(
        filter_valid_post_time(raw_tweets.dropna(subset="lang"), "created_at")
        .groupBy("lang", (epoch_hour("posted_at") - cutoff_hour).alias("hour"))
        .agg(F.count("*").alias("posts"))
    )
    test_week = forecast_week(hourly.filter(col("hour") < 0)).join(
        hourly, ["lang", "hour"], "left"
    )
    columns = [
        "lang",
        hour_start(cutoff_hour + col("hour")).alias("hour_start"),
        zeroifnull("posts").alias("actual_posts"),
        "predicted_posts",
        "flat",
    ]
    errors = [
        F.sum((col("actual_posts") - col(forecast_col)) ** 2)
        for forecast_col in ("predicted_posts", "flat")
    ]
    forecast, metrics = files.write_with_metrics(
        test_week.select(columns), f"{output_dir}/forecast", F.count("*"), *errors
    )
    report(raw_tweets.sparkSession, output_dir, "summed squared error", *metrics)
    return forecast.drop("flat")


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return actual and predicted post counts per language for the 168 hours starting at ``cutoff``."""
    return train_and_test(
        files.load(spark, data_dir, "raw_tweets"),
        cutoff,
        new_work_dir(spark, "forecast"),
    )
